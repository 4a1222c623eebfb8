"""What viewers watch soon after updating their profile, from two streams.

Both streams are deduplicated and joined within their state. Watermarks tell Spark when
a row can no longer meet a permitted partner, and it forgets the row then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.sources.tables import ddl
from cinerank.streaming.profiles import _run, profile_stream

RESPONSES = "user_id string, updated_at timestamp, tconst string, viewed_at timestamp"


def views_after_update(profiles: DataFrame, views: DataFrame, lateness: str, hours: int = 168) -> DataFrame:
    """Pairs of a profile update and a view that begins less than ``hours`` after it.

    Rows may arrive up to ``lateness`` (such as "2 days") behind the newest row of their
    stream. Repeated rows change nothing.
    """
    updates = profiles.select("user_id", "updated_at").withWatermark("updated_at", lateness).dropDuplicates()
    seen = views.select(F.col("user_id").alias("viewer"), "tconst", "viewed_at").withWatermark(
        "viewed_at", lateness).dropDuplicates()
    soon = (F.col("viewed_at") >= F.col("updated_at")) & (
        F.col("viewed_at") < F.col("updated_at") + F.expr(f"INTERVAL {int(hours)} HOURS"))
    return updates.join(seen, (F.col("user_id") == F.col("viewer")) & soon).select(
        "user_id", "updated_at", "tconst", "viewed_at")


def stream_views_after_update(spark: SparkSession, profiles: str, views: str, path: str, checkpoint: str,
                              lateness: str, files_per_batch: int | None = None, available_now: bool = True):
    """Join the streams read from two folders and append the pairs to the table at ``path``.

    Spark's file sink records which files belong to finished batches, so readers see every
    pair once, also after a restart.
    """
    reader = spark.readStream.schema(ddl("views"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    pairs = views_after_update(profile_stream(spark, profiles, files_per_batch), reader.parquet(views), lateness)
    return _run(pairs.writeStream.format("parquet").option("path", path), checkpoint, available_now)
