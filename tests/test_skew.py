"""Splitting hot keys and shortening the diverse prefixes never changes results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinerank import jobs
from cinerank.operators.joins import hot_key_join, hot_keys
from cinerank.operators.neighbours import catalog_items
from cinerank.operators.ranking import diverse_lists, viewer_groups
from cinerank.plans.recommend import Settings, recommend, viewers_of
from frames import rows


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_key_join_equals_plain_join(spark):
    # One key holds most rows of the large side; another has no partner; one is null.
    large = spark.createDataFrame(
        [(i, "hot") for i in range(50)] + [(100, "cold"), (101, "lonely"), (102, None)],
        "id long, k string")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("cold", 3), (None, 4)],
                                  "k string, v int")
    plain = large.join(small, ["k"])
    split = hot_key_join(large, small, ["k"], "id", rows_per_bucket=7)
    assert _same(split.select("k", "id", "v"), plain.select("k", "id", "v"))
    assert split.count() == 101


def test_hot_keys_are_bounded_by_rows_per_bucket(spark):
    counts = spark.createDataFrame([("a", 10), ("b", 3), ("c", 40_000)], "k string, rows long")
    got = {r.k: r._buckets for r in hot_keys(counts, 4).collect()}
    assert got == {"a": 3, "c": 4096}


@pytest.fixture(scope="module")
def small_inputs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return jobs._materialized(spark, folder)


def test_recommend_with_every_group_split(small_inputs):
    catalog, latest = small_inputs
    base = recommend(latest, catalog, Settings(n=10, ratio=0.5, min_rating=8.0))
    split = recommend(latest, catalog, Settings(n=10, ratio=0.5, min_rating=8.0, hot_group_rows=1))
    assert rows(split.toPandas()) == rows(base.toPandas())


def test_diverse_lists_do_not_depend_on_prefixes(small_inputs):
    catalog, latest = small_inputs
    viewers = viewers_of(latest, catalog)
    groups = viewer_groups(viewers)
    items = catalog_items(catalog)
    cols = ["U", "w_missing", "w_value", "place", "tconst"]
    whole = diverse_lists(groups, items, 7.0, 3, prefixes=()).select(*cols)
    stepped = diverse_lists(groups, items, 7.0, 3, prefixes=(1, 4, 9)).select(*cols)
    assert rows(stepped.withColumn("U", F.array_join("U", "|")).toPandas()) == \
        rows(whole.withColumn("U", F.array_join("U", "|")).toPandas())


def test_hot_key_join_without_broadcast_when_hot_keys_are_many(spark, monkeypatch):
    from cinerank.operators import joins

    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 0)
    large = spark.createDataFrame([(i, f"k{i % 3}") for i in range(60)], "id long, k string")
    small = spark.createDataFrame([("k0", 1), ("k1", 2), ("k2", 3), ("k2", 4)], "k string, v int")
    split = hot_key_join(large, small, ["k"], "id", rows_per_bucket=4)
    assert _same(split.select("k", "id", "v"), large.join(small, ["k"]).select("k", "id", "v"))


def test_class_heads_keep_the_first_rows_of_each_class(spark):
    from cinerank.operators.ranking import class_heads

    rows_in = [
        # (tconst, rating, runtime, G, votes): four rows of one class, two of another,
        # one with a null running time (a class of its own).
        ("t4", 8.0, 90, ["A"], 10), ("t1", 8.0, 90, ["A"], 5), ("t3", 8.0, 90, ["A"], 7),
        ("t1", 8.0, 90, ["A"], 9), ("t2", 8.0, 90, ["B"], 1), ("t9", 8.0, 90, ["B"], 1),
        ("t5", 8.0, None, ["A"], 1),
    ]
    df = spark.createDataFrame(rows_in, "tconst string, rating double, runtimeMinutes int, "
                                        "G array<string>, numVotes long")
    got = sorted((r.tconst, r.numVotes) for r in class_heads(df, 2).collect())
    # Class order is tconst, then votes descending: t1/9 and t1/5 lead the "A" class.
    assert got == [("t1", 5), ("t1", 9), ("t2", 1), ("t5", 1), ("t9", 1)]
