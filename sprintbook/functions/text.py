"""String cleaning expressions for plan sheets and search terms.

Spark's ``trim`` only removes ASCII spaces and Java's ``\\s`` misses the no-break space,
so white space here is the Unicode class plus the information separators \\x1c-\\x1f,
matching what a spreadsheet user sees as blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII information separators \x1c-\x1f (Java regex syntax).
_WS_RUN = r"(?U)[\s\x1c-\x1f]+"
_OUTER = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_ws(s: Column) -> Column:
    """Remove outer white space, keeping inner runs as they are."""
    return F.regexp_replace(s, _OUTER, "")


def squeeze(s: Column) -> Column:
    """Remove outer white space and collapse inner runs to one space."""
    return strip_ws(F.regexp_replace(s, _WS_RUN, " "))


def blank_to_null(s: Column) -> Column:
    """NULL when the string is empty."""
    return F.when(s != F.lit(""), s)


def upper_first(s: Column) -> Column:
    """Upper-case the first character only; ``qA lead`` becomes ``QA lead``."""
    return F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 1 << 30))


def expand_ops(s: Column) -> Column:
    """Each whole lower-case word ``ops`` becomes ``Operations``; ``Ops`` and ``Devops`` stay."""
    return F.regexp_replace(s, r"(?U)\bops\b", "Operations")


def like_term(term: str) -> str:
    """Pattern for a case-insensitive substring test where ``%`` and ``_`` stay wildcards.

    Every other character, a backslash too, stands for itself.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def matches(value: Column, term: str) -> Column:
    """Value contains ``term`` ignoring case; NULL values never match."""
    return F.coalesce(value.ilike(like_term(term)), F.lit(False))
