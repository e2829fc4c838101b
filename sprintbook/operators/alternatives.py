"""Other people a tribe could book instead of one it was refused."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintbook.functions.sprints import SPRINTS, flags_to_mask
from sprintbook.operators.admission import add_targets
from sprintbook.operators.ledger import DEDICATED, DEFAULT_SHARED_CAP

#: Suggestions per request.
MOST = 3
_TEAM = ["quarter_id", "tribe", "role"]


def open_reservations(reservations: DataFrame, resources: DataFrame, bookings: DataFrame, shared_cap: int = DEFAULT_SHARED_CAP) -> DataFrame:
    """What each reservation still allows by the rules for adds.

    Returns (reservation_id, resource_id, resource_name, quarter_id, tribe, role, closed, quota_left):
    ``closed`` is the mask of sprints that the tribe holds on this person or that sharing limits rule out.
    """
    held = bookings.select("quarter_id", F.col("resource_name").alias("a_res"), F.col("tribe_name").alias("a_tribe"), F.col("role").alias("a_role"), flags_to_mask().alias("mask"))
    bits = [F.sum(F.col("mask").bitwiseAND(F.lit(1 << i - 1)) / F.lit(1 << i - 1)).alias(f"n{i}") for i in SPRINTS]
    people = held.groupBy("quarter_id", "a_res", "a_role").agg(*bits)
    counted = held.groupBy("quarter_id", "a_res", "a_tribe", "a_role").agg(F.sum(F.bit_count("mask")).alias("counted"))
    own = held.groupBy("quarter_id", "a_res", "a_tribe").agg(F.bit_or("mask").alias("own"))
    limit = F.when(F.col("a_type") == DEDICATED, F.lit(1)).otherwise(F.lit(shared_cap))
    full = sum((F.when(F.col(f"n{i}") >= limit, F.lit(1 << i - 1)).otherwise(F.lit(0)) for i in SPRINTS), F.lit(0))
    targets = (add_targets(reservations, resources)
               .join(people, ["quarter_id", "a_res", "a_role"], "left")
               .join(counted, ["quarter_id", "a_res", "a_tribe", "a_role"], "left")
               .join(own, ["quarter_id", "a_res", "a_tribe"], "left"))
    return targets.select(
        "reservation_id", F.col("a_rid").alias("resource_id"), F.col("a_res").alias("resource_name"), "quarter_id",
        F.col("a_tribe").alias("tribe"), F.col("a_role").alias("role"),
        full.bitwiseOR(F.coalesce("own", F.lit(0))).alias("closed"), (F.col("a_cap") - F.coalesce("counted", F.lit(0))).cast("int").alias("quota_left"))


def suggest_alternatives(refused: DataFrame, reservations: DataFrame, resources: DataFrame, bookings: DataFrame) -> DataFrame:
    """Up to three other people of the same role per refused add (seq, reservation_id, want).

    They are people whom the tribe has reserved and could book for all the wanted sprints, those with most
    quota left first. What suits depends only on quarter, tribe, role and the wanted sprints, so reservations are
    judged once for each of these, and not for each request; one more than needed is kept, as the refused
    person may be among them.
    """
    free = open_reservations(reservations, resources, bookings)
    asked = refused.join(free.select("reservation_id", F.col("resource_id").alias("refused_id"), *_TEAM), "reservation_id")
    suits = (F.col("closed").bitwiseAND(F.col("want")) == 0) & (F.bit_count("want") <= F.col("quota_left"))
    fitting = asked.select(*_TEAM, "want").distinct().join(free, _TEAM).where(suits).groupBy(*_TEAM, "want", "resource_id", "resource_name").agg(
        F.min(F.struct("reservation_id", "quota_left")).alias("r")).select(*_TEAM, "want", "resource_id", "resource_name", "r.*")
    order = [F.desc("quota_left"), F.asc("reservation_id")]
    best = fitting.withColumn("place", F.row_number().over(Window.partitionBy(*_TEAM, "want").orderBy(*order))).where(F.col("place") <= MOST + 1)
    few = best.groupBy(*_TEAM, "want").agg(F.array_sort(F.collect_list(F.struct("place", "reservation_id", "resource_id", "resource_name", "quota_left"))).alias("best"))
    others = F.slice(F.filter("best", lambda x: x["resource_id"] != F.col("refused_id")), 1, MOST)
    return asked.join(few, [*_TEAM, "want"]).select("seq", F.posexplode(others).alias("at", "r")).select("seq", (F.col("at") + 1).alias("rank"), "r.*")
