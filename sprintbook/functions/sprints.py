"""Sprint-set expressions.

A quarter has six sprints. Tables store them as the boolean columns ``s1`` .. ``s6``;
inside operators a set is a 6-bit integer mask where bit ``i - 1`` stands for sprint ``i``.
Every helper here is a native Column expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPRINTS = (1, 2, 3, 4, 5, 6)


def flags_to_mask(prefix: str = "") -> Column:
    """Mask of the true flags ``s1..s6``; a NULL flag counts as false."""
    total = F.lit(0)
    for i in SPRINTS:
        total = total + F.when(F.col(f"{prefix}s{i}"), F.lit(1 << (i - 1))).otherwise(F.lit(0))
    return total.cast("int")


def mask_to_array(mask: Column) -> Column:
    """Ascending ``array<int>`` of the sprints in ``mask``; NULL mask gives NULL."""
    items = [F.when((mask.bitwiseAND(F.lit(1 << (i - 1)))) != 0, F.lit(i)) for i in SPRINTS]
    return F.when(mask.isNotNull(), F.array_compact(F.array(*items)).cast("array<int>"))


def mask_to_flags(mask: Column) -> list[Column]:
    """Six boolean columns ``s1..s6`` from a mask."""
    return [((mask.bitwiseAND(F.lit(1 << (i - 1)))) != 0).alias(f"s{i}") for i in SPRINTS]


def mask_to_vector(mask: Column) -> Column:
    """Six 0/1 integers, position ``i`` for sprint ``i``."""
    return F.array(*[
        F.when((mask.bitwiseAND(F.lit(1 << (i - 1)))) != 0, F.lit(1)).otherwise(F.lit(0))
        for i in SPRINTS
    ])


def mask_size(mask: Column) -> Column:
    """Number of sprints in a mask."""
    return F.bit_count(mask).cast("long")


def sprint_bit(sprint: Column) -> Column:
    """The mask bit of a sprint number held in a column."""
    return F.pow(F.lit(2), sprint - F.lit(1)).cast("int")


def sprint_label(mask: Column) -> Column:
    """``'S1, S3'`` for a set, or an em dash when it is empty."""
    parts = [F.when((mask.bitwiseAND(F.lit(1 << (i - 1)))) != 0, F.lit(f"S{i}")) for i in SPRINTS]
    return F.coalesce(F.nullif(F.concat_ws(", ", *parts), F.lit("")), F.lit("—"))
