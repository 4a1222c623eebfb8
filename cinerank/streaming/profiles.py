"""Streaming jobs over arriving profile versions.

``upsert_profiles`` keeps a current-profile table keyed by user_id: each
micro-batch is reduced to one version per viewer and stored, and the table takes
the greatest stored version of each viewer. Late, older versions and exact
repeats therefore change nothing, and the final table equals the batch snapshot
of all rows, however the rows were split.

``daily_profile_updates`` counts, per UTC day of ``updated_at``, distinct
profile rows and distinct viewers. Both counts come from one stateful
streaming pipeline: every row yields a "version" fact keyed by the whole row
and a "viewer" fact keyed by user_id; Spark's streaming deduplication keeps
each fact once (in the checkpointed state store), and a streaming aggregation
counts facts per day. No watermark is set, because a row may arrive arbitrarily
late and must still be counted exactly once.

Both write through ``foreachBatch`` into a partition per batch (see ``batches``) and keep
progress in their checkpoint folder, so a restart resumes without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.profiles import PROFILE_COLUMNS, profile_latest
from cinerank.sources.tables import bind_by_name, ddl
from cinerank.streaming.batches import BATCH, BatchTable, newest_rows


def profile_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Profile rows read as a stream from a folder (or glob) of Parquet files."""
    reader = spark.readStream.schema(ddl("profiles"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return bind_by_name(reader.parquet(source), "profiles")


def _run(query_writer, checkpoint: str, available_now: bool, *tables: BatchTable):
    """Start a stream; one over the rows at hand is awaited, and its tables are published."""
    for table in tables:
        table.prepare()
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
        for table in tables:
            table.publish()
    return query


def profile_table(spark: SparkSession, root: str) -> BatchTable:
    """The profile versions of all batches, and one current profile per viewer."""
    return BatchTable(spark, root, ddl("profiles"),
                      lambda rows: profile_latest(rows.drop(BATCH)).select(*PROFILE_COLUMNS))


def daily_table(spark: SparkSession, root: str) -> BatchTable:
    """The counts of the days each batch changed, and the newest count of each day."""
    return BatchTable(spark, root, "day date, versions long, users long", newest_rows("day"))


def upsert_profiles(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                    files_per_batch: int | None = None, available_now: bool = True):
    """Start (and, with ``available_now``, finish) the profile upsert stream."""
    table = profile_table(spark, table_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write(profile_latest(batch).select(*PROFILE_COLUMNS), batch_id)

    writer = profile_stream(spark, source, files_per_batch).writeStream.foreachBatch(upsert)
    return _run(writer, checkpoint, available_now, table)


def daily_facts(stream: DataFrame) -> DataFrame:
    """Per-day counts of distinct profile rows and distinct viewers, as a stream."""
    # Microseconds since 1970 keep the exact instant and don't depend on the session's time zone.
    instant = F.unix_micros("updated_at")
    row_key = F.to_json(F.struct(
        *[instant.alias(c) if c == "updated_at" else F.col(c) for c in PROFILE_COLUMNS]))
    facts = stream.select(
        F.date_from_unix_date(F.floor(instant / 86_400_000_000).cast("int")).alias("day"),
        F.explode(F.array(
            F.struct(F.lit("version").alias("kind"), row_key.alias("key")),
            F.struct(F.lit("viewer").alias("kind"), F.col("user_id").alias("key")))).alias("f"))
    unique = facts.select("day", "f.kind", "f.key").dropDuplicates(["day", "kind", "key"])
    return unique.groupBy("day").agg(
        F.sum((F.col("kind") == "version").cast("long")).alias("versions"),
        F.sum((F.col("kind") == "viewer").cast("long")).alias("users"))


def daily_profile_updates(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True):
    """Start the daily-counts stream; changed days replace their stored row."""
    table = daily_table(spark, table_root)

    def update_days(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select("day", "versions", "users"), batch_id)

    counts = daily_facts(profile_stream(spark, source, files_per_batch))
    writer = counts.writeStream.outputMode("update").foreachBatch(update_days)
    return _run(writer, checkpoint, available_now, table)
