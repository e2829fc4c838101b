"""What booking history says: how clean it is, and where demand is heading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintbook.functions.sprints import flags_to_mask, mask_size
from sprintbook.tables import HISTORY_COLUMNS


def history_slices(history: DataFrame) -> DataFrame:
    """Per archived quarter: rows, distinct bookings, repeated rows, and bookings whose copies differ.

    Equal rows are counted first, so one booking copied very often costs no task more than one row.
    """
    rows = history.groupBy(*HISTORY_COLUMNS).agg(F.count("*").alias("n"))
    bookings = rows.groupBy("quarter_id", "orig_id").agg(F.sum("n").alias("n"), F.count("*").alias("versions"))
    return bookings.groupBy("quarter_id").agg(
        F.sum("n").alias("n_rows"), F.count("orig_id").alias("bookings"), F.sum(F.col("n") - F.col("versions")).alias("repeats"),
        F.count_if(F.col("orig_id").isNotNull() & (F.col("versions") > 1)).alias("conflicts"))


def role_forecast(history: DataFrame, bookings: DataFrame, resources: DataFrame, quarter_id: int) -> DataFrame:
    """Sprints likely to be booked per role in the quarter after ``quarter_id``, against six per person.

    The forecast lies on the straight line with least squared error through the role's bookings of all
    quarters that have any; a role without bookings in one of them counts as 0 there. With a single quarter it is that
    quarter's number. NULL is a role of its own.
    """
    held = mask_size(flags_to_mask()).alias("held")
    past = history.where(F.col("quarter_id") < quarter_id).select(*HISTORY_COLUMNS).distinct().select("quarter_id", "role", held)
    demand = past.unionByName(bookings.where(F.col("quarter_id") == quarter_id).select("quarter_id", "role", held)).groupBy(
        "quarter_id", "role").agg(F.sum("held").cast("double").alias("y"))
    # Quarters are counted back from the forecast one, so the line's value there is its intercept.
    x = (F.col("quarter_id") - (quarter_id + 1)).cast("double")
    quarters = demand.select("quarter_id").distinct().agg(F.count("*").alias("n"), F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"))
    roles = demand.groupBy("role").agg(F.sum("y").alias("sy"), F.sum(x * F.col("y")).alias("sxy"))
    people = resources.groupBy(F.col("role").alias("of_role")).agg((6 * F.count("*")).alias("capacity"))
    every = roles.join(people, F.col("role").eqNullSafe(F.col("of_role")), "full").select(
        F.coalesce("role", "of_role").alias("role"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("sy", "sxy", "capacity")])
    spread = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    line = F.when(spread == 0, F.col("sy") / F.greatest("n", F.lit(1))).otherwise((F.col("sy") * F.col("sxx") - F.col("sx") * F.col("sxy")) / spread)
    out = every.withColumn("key", F.lit(1)).join(F.broadcast(quarters.withColumn("key", F.lit(1))), "key")
    forecast = F.greatest(F.coalesce(line, F.lit(0.0)), F.lit(0.0))
    return out.select(F.lit(quarter_id + 1).alias("quarter_id"), "role", forecast.alias("forecast"), "capacity",
                      F.greatest(forecast - F.col("capacity"), F.lit(0.0)).alias("shortfall"))
