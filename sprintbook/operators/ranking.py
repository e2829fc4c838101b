"""Dense 1..n positions in a total order without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single partition.
Instead the rows are range-partitioned on the order, ranked inside each range, and each
range's rank is shifted by the sizes of the ranges before it. Only one row per
(range, group) travels to compute those offsets, so the work scales with the data.

Range boundaries come from sampling, and a recomputation may sample differently, so the
range-partitioned rows are checkpointed (to the session's reliable checkpoint folder)
before their partition ids are used twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_positions(df: DataFrame, order: list[Column], groups: list[str] | None = None,
                    name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n in ``order`` within each group (all rows when ``groups`` is empty).

    Ties in ``order`` are broken arbitrarily, so give a total order when positions must be
    reproducible.
    """
    groups = groups or []
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_cols = [F.col(g) for g in groups]
    ranged = df.repartitionByRange(n, *group_cols, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("_part", *groups).orderBy(*order)
    ranked = ranged.withColumn("_local", F.row_number().over(local_w))
    sizes = ranked.groupBy("_part", *groups).agg(F.max("_local").alias("_size"))
    offset_w = Window.partitionBy(*groups).orderBy("_part") if groups else Window.orderBy("_part")
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(offset_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_size")
    offsets = offsets.withColumnsRenamed({g: f"_group_{g}" for g in groups}).withColumnRenamed("_part", "_offset_part")
    same = F.col("_part") == F.col("_offset_part")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_group_{g}"))
    return (
        ranked.join(F.broadcast(offsets), same)
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset", "_offset_part", *[f"_group_{g}" for g in groups])
    )
