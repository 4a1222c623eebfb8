"""Hits of recommendations among later views."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cinerank import jobs
from cinerank.plans.evaluation import CUTOFF, list_hits, split_at
from cinerank.sources.tables import ddl

BEFORE, AFTER = CUTOFF - dt.timedelta(microseconds=1), CUTOFF


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_earlier_profiles_and_later_views_count(spark):
    profiles = spark.createDataFrame(
        [("u", "old", None, 90, "Drama", BEFORE), ("u", "new", None, 90, "Drama", AFTER),
         ("v", "", None, 90, "Drama", AFTER), ("w", "", None, 90, "Drama", BEFORE)], ddl("profiles"))
    views = spark.createDataFrame(
        [("u", "a", AFTER, 5), ("u", "a", AFTER, 9), ("u", "b", BEFORE, 5), ("v", "a", AFTER, 5), ("w", "a", BEFORE, 5)],
        ddl("views"))
    snapshot, later = split_at(profiles, views, CUTOFF)
    assert rows(snapshot.select("user_id", "favorite_movies")) == [("u", "old")]
    assert rows(later) == [("u", "a"), ("v", "a")]


def test_hits_by_arm(spark):
    lists = spark.createDataFrame(
        [("u", 1, "tailored", "a"), ("u", 2, "tailored", "b"), ("u", 3, "diverse", "c"), ("v", 1, "diverse", "a")],
        "user_id string, position int, arm string, tconst string")
    snapshot = spark.createDataFrame([("u",), ("v",), ("w",)], "user_id string")
    later = spark.createDataFrame([("u", "b"), ("u", "c"), ("u", "x"), ("v", "b"), ("w", "a")],
                                  "user_id string, tconst string")
    assert rows(list_hits(lists, snapshot, later)) == [
        ("u", 3, 3, 1, 1, 2), ("v", 1, 1, 0, 0, None), ("w", 0, 1, 0, 0, None)]


def test_comparison_agrees_with_the_hits_of_one_setting(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    settings = {(r["min_rating"], r["ratio"]): r for r in jobs.compare_settings(spark, folder).collect()}
    assert sorted(settings) == [(m, r) for m in (7.0, 8.0) for r in (0.0, 0.25, 0.5)]
    hits = F.col("tailored_hits") + F.col("diverse_hits")
    users, users_hit, total = jobs.heldout_hits(spark, folder).agg(
        F.count("*"), F.count_if(hits > 0), F.sum(hits)).first()
    assert users > 0
    assert tuple(settings[8.0, 0.5])[2:] == (users, users_hit, total, users_hit / users)


def test_later_films_are_compared_within_the_viewers_row(spark, data_root):
    plan = jobs.compare_settings(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect" in plan and "tconst" not in "".join(line for line in plan.splitlines() if "Join" in line)
