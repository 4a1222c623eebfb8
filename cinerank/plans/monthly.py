"""Viewers active in the last 28 days, from stored daily summaries.

Each day's viewers are kept as a sketch of fixed size from which their number can be
estimated. Sketches of several days merge into that of their union, so a new day
needs its own views and the stored sketches of the 27 days before, never old views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.plans.history import utc_day

DAYS = 28
# The logarithm of a sketch's cells; 2**14 give a standard error below 1%.
PRECISION = 14


def store_daily_viewers(views: DataFrame, path: str) -> None:
    """Write the sketch of each day in ``views``, replacing those stored for these days only."""
    sketches = views.groupBy(utc_day("viewed_at").alias("day")).agg(
        F.hll_sketch_agg("user_id", PRECISION).alias("viewers"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def monthly_viewers(spark: SparkSession, path: str, since: str | None = None) -> DataFrame:
    """Per calendar day, about how many viewers were active on it or the 27 days before.

    Reads stored sketches only. With ``since`` (a date), rows begin with that day, and only
    the sketches they need are read.
    """
    stored = spark.read.schema("viewers binary, day date").parquet(path)
    span = stored.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    if since is not None:
        days = days.where(F.col("day") >= F.lit(since).cast("date"))
        stored = stored.where(F.col("day") > F.date_sub(F.lit(since).cast("date"), DAYS))
    # A sketch counts for its own day and the 27 after it.
    counted = stored.select("viewers", F.explode(F.sequence("day", F.date_add("day", DAYS - 1))).alias("day"))
    merged = counted.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("viewers"))
    return days.join(merged, "day", "left").select("day", F.coalesce("viewers", F.lit(0).cast("long")).alias("viewers"))
