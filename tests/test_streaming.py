"""Stream jobs end in the same state as the batch jobs over the same rows."""

from __future__ import annotations

import os

import pytest

from cinerank import jobs
from cinerank.operators.catalog import build_catalog
from cinerank.operators.profiles import PROFILE_COLUMNS, profile_latest
from cinerank.plans.recommend import BATCH_SETTINGS, recommend
from cinerank.sources.tables import read_table
from cinerank.streaming.profiles import (
    daily_facts, daily_profile_updates, daily_table, profile_table, upsert_profiles,
)
from cinerank.streaming.batches import BatchTable, newest_rows
from cinerank.streaming.recommend import recommendation_table, refresh_recommendations
from cinerank.streaming.responses import stream_views_after_update

from frames import rows
from test_favorites_places import tables
from pyspark.sql import functions as F


def _split_profiles(spark, data_root, scratch, parts=4):
    """The smallest profile table rewritten as several files, one per micro-batch."""
    profiles = read_table(spark, os.path.join(data_root, "sf0.001"), "profiles")
    source = os.path.join(scratch, "profiles-source")
    profiles.repartition(parts).write.parquet(source)
    return profiles, source


def test_refreshed_lists_are_kept_as_one_row_per_viewer(spark, scratch):
    """The second batch takes away a viewer's list and leaves the other viewer's as it was."""
    catalog, latest = tables(spark)
    first = latest.where("user_id IN ('u1', 'u2')")
    everything = ",".join(r.tconst for r in catalog.select("tconst").distinct().collect())
    second = first.where("user_id = 'u2'").withColumns({
        "favorite_movies": F.lit(everything), "updated_at": F.col("updated_at") + F.expr("INTERVAL 1 DAY")})
    source, root, checkpoint = (os.path.join(scratch, name) for name in ("source", "lists", "progress"))
    for arrived in (first, second):
        arrived.coalesce(1).write.mode("append").parquet(source)
        refresh_recommendations(spark, catalog, source, os.path.join(scratch, "profiles"), root, checkpoint)
    table = recommendation_table(spark, root)
    assert sorted((r.batch_id, r.user_id) for r in table.rows().collect()) == [(0, "u1"), (0, "u2"), (1, "u2")]
    assert _same(spark.read.parquet(table.path), recommend(first.where("user_id = 'u1'"), catalog, BATCH_SETTINGS))
    assert not spark.read.parquet(table.path).isEmpty()


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_stream_equals_latest_profiles(spark, data_root, scratch):
    profiles, source = _split_profiles(spark, data_root, scratch)
    root = os.path.join(scratch, "profiles-table")
    upsert_profiles(spark, source, root, os.path.join(scratch, "ckpt"), files_per_batch=1)
    streamed = spark.read.parquet(profile_table(spark, root).path).select(*PROFILE_COLUMNS)
    assert _same(streamed, profile_latest(profiles).select(*PROFILE_COLUMNS))


def test_upsert_stream_resumes_without_reprocessing(spark, data_root, scratch):
    profiles, source = _split_profiles(spark, data_root, scratch)
    root = os.path.join(scratch, "profiles-table")
    ckpt = os.path.join(scratch, "ckpt")
    upsert_profiles(spark, source, root, ckpt, files_per_batch=2)
    first = spark.read.parquet(profile_table(spark, root).path).toPandas()
    upsert_profiles(spark, source, root, ckpt, files_per_batch=2)
    assert rows(spark.read.parquet(profile_table(spark, root).path).toPandas()) == rows(first)


def test_daily_counts_stream_equals_batch_counts(spark, data_root, scratch):
    profiles, source = _split_profiles(spark, data_root, scratch)
    root = os.path.join(scratch, "daily")
    daily_profile_updates(spark, source, root, os.path.join(scratch, "ckpt"), files_per_batch=1)
    streamed = spark.read.parquet(daily_table(spark, root).path).select("day", "versions", "users")
    batch = (profiles.distinct().groupBy(F.to_date("updated_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("versions"),
                  F.countDistinct("user_id").alias("users")))
    assert _same(streamed, batch)
    assert daily_facts(profiles).columns == ["day", "versions", "users"]


def test_batches_replace_rows_by_key(spark, scratch):
    table = BatchTable(spark, os.path.join(scratch, "changes"), "k string, n int", newest_rows("k"))
    table.prepare()
    assert table.current().collect() == []
    batches = [[("a", 1), ("b", 1)], [("a", 2), ("a", 3)], [("c", 4)], [("b", 5)]]
    expected = [[("a", 1), ("b", 1)], [("a", 2), ("a", 3), ("b", 1)], [("a", 2), ("a", 3), ("b", 1), ("c", 4)],
                [("a", 2), ("a", 3), ("b", 5), ("c", 4)]]
    for batch_id, (rows, want) in enumerate(zip(batches, expected)):
        for _ in range(2):  # the second time as after a failure
            table.write(spark.createDataFrame(rows, table.schema), batch_id)
            table.publish()
            assert sorted(map(tuple, spark.read.parquet(table.path).collect())) == want
    assert sorted(map(tuple, table.current(before=1).collect())) == expected[0]


def test_joined_streams_equal_the_joined_tables(spark, data_root, scratch):
    """Rows arrive out of order in several batches, with a stop in between."""
    folder = os.path.join(data_root, "sf0.001")
    tables = {name: read_table(spark, folder, name) for name in ("profiles", "views")}
    paths = [os.path.join(scratch, name) for name in ("profiles", "views", "pairs", "progress")]
    for seed in (1, 2):
        for path, table in zip(paths, tables.values()):
            table.randomSplit([0.5, 0.5], seed=5)[seed - 1].repartition(2).write.mode("append").parquet(path)
        stream_views_after_update(spark, *paths, lateness="2000 days", files_per_batch=1)
    p, v = tables["profiles"].alias("p"), tables["views"].alias("v")
    soon = "p.user_id = v.user_id AND viewed_at >= updated_at AND viewed_at < updated_at + INTERVAL 168 HOURS"
    joined = p.join(v, F.expr(soon)).select("p.user_id", "updated_at", "tconst", "viewed_at").distinct()
    assert joined.count() > 0 and _same(spark.read.parquet(paths[2]), joined)


@pytest.fixture
def restarted(spark, scratch):
    """Gives the session a new checkpoint subfolder, as every new session gets one; tables lie beside it."""
    before, output = spark.sparkContext.getCheckpointDir(), spark.conf.get("spark.cinerank.output.dir")
    spark.conf.unset("spark.cinerank.output.dir")
    yield lambda: spark.sparkContext.setCheckpointDir(os.path.join(scratch, "shared"))
    spark.sparkContext.setCheckpointDir(before)
    spark.conf.set("spark.cinerank.output.dir", output)


def test_profile_jobs_go_on_after_a_restart(spark, data_root, scratch, restarted):
    early, late = read_table(spark, os.path.join(data_root, "sf0.001"), "profiles").randomSplit([0.7, 0.3], seed=3)
    folder = os.path.join(scratch, "films")
    for part in (early, late):
        part.write.mode("append").parquet(f"{folder}/profiles.parquet")
        restarted()
        received = read_table(spark, folder, "profiles")
        assert _same(jobs.stream_profile_upsert(spark, folder).select(*PROFILE_COLUMNS),
                     profile_latest(received).select(*PROFILE_COLUMNS))
        versions = received.distinct().groupBy(F.to_date("updated_at").alias("day")).agg(F.count("*").alias("versions"))
        assert _same(jobs.stream_profile_updates_per_day(spark, folder).select("day", "versions"), versions)


def test_catalog_job_goes_on_after_a_restart(spark, data_root, scratch, restarted):
    given, folder = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "films")
    halves = {name: read_table(spark, given, name).randomSplit([0.5, 0.5], seed=3)
              for name in ("movies", "akas", "ratings")}
    for half in (0, 1):
        for name, parts in halves.items():
            parts[half].write.mode("append").parquet(f"{folder}/{name}.parquet")
        restarted()
        assert _same(jobs.stream_catalog_refresh(spark, folder), build_catalog(
            *[read_table(spark, folder, name) for name in ("movies", "akas", "ratings")]))


def test_recommendation_job_goes_on_after_a_restart(spark, data_root, scratch, restarted):
    given, folder = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "films")
    for name in ("movies", "akas", "ratings"):
        read_table(spark, given, name).write.parquet(f"{folder}/{name}.parquet")
    for part in read_table(spark, given, "profiles").randomSplit([0.7, 0.3], seed=3):
        part.write.mode("append").parquet(f"{folder}/profiles.parquet")
        restarted()
        streamed = jobs.stream_recommend_refresh(spark, folder)
    catalog = build_catalog(*[read_table(spark, folder, name) for name in ("movies", "akas", "ratings")])
    assert _same(streamed, recommend(profile_latest(read_table(spark, folder, "profiles")), catalog, BATCH_SETTINGS))
