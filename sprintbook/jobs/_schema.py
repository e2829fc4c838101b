"""Output schemas of the jobs: each job returns exactly its declared columns and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string


def conform(df: DataFrame, columns: str) -> DataFrame:
    """Select ``columns`` (``"name type, ..."``) in that order, casting each to its type."""
    out = []
    for part in _split(columns):
        name, typ = part.strip().split(" ", 1)
        out.append(F.col(name).cast(_parse_datatype_string(typ.strip())).alias(name))
    return df.select(*out)


def _split(columns: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in columns:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur))
    return parts
