"""Approximate reports stay within their stated distance of the exact ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinerank import jobs
from cinerank.functions.text import parse_number
from cinerank.plans.reports import favorite_tokens, genre_tokens_of_viewers
from cinerank.sources.tables import read_table


@pytest.fixture
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_median_is_a_value_next_to_the_exact_one(spark, folder):
    exact, near = jobs.runtime_median(spark, folder).first(), jobs.approx_runtime_median(spark, folder).first()
    assert near["values"] == exact["values"]
    low, high = sorted([exact["median_runtime"], near["median_runtime"]])
    joined = jobs.join_ratings(spark, folder).join(read_table(spark, folder, "movies"), "tconst").select(
        parse_number("runtimeMinutes").alias("v"))
    assert joined.where(F.col("v") == near["median_runtime"]).count() > 0
    assert joined.where((F.col("v") > low) & (F.col("v") < high)).count() <= 0.001 * exact["values"]


def test_viewers_per_label_within_five_percent(spark, folder):
    tokens = genre_tokens_of_viewers(jobs.profile_latest(spark, folder))
    exact = {row["label"]: row["users"] for row in
             tokens.groupBy("label").agg(F.countDistinct("user_id").alias("users")).collect()}
    near = {row["label"]: row["users"] for row in jobs.approx_distinct_viewers_per_genre(spark, folder).collect()}
    assert near.keys() == exact.keys()
    for label, users in exact.items():
        assert abs(near[label] - users) <= (5 if users < 100 else 0.05 * users), label


def test_top_favorites_reach_the_hundredth_count(spark, folder):
    latest = jobs.profile_latest(spark, folder)
    exact = {row["tconst"]: row["users"] for row in
             favorite_tokens(latest).groupBy("tconst").agg(F.countDistinct("user_id").alias("users")).collect()}
    near, slack = jobs.approx_top_favorites(spark, folder).collect(), 0.001 * latest.count()
    assert len({row["tconst"] for row in near}) == len(near) == min(100, len(exact))
    lowest = sorted(exact.values(), reverse=True)[len(near) - 1]
    for row in near:
        assert exact[row["tconst"]] >= lowest - slack
        assert abs(row["users"] - exact[row["tconst"]]) <= slack


def test_pool_rows_are_as_near_as_the_exact_ones(spark, folder):
    exact = jobs.knn_pool(spark, folder).groupBy("user_id").agg(
        F.count("*").alias("k"), F.min("similarity").alias("last"))
    near = jobs.approx_knn_pool(spark, folder).groupBy("user_id").agg(
        F.count("*").alias("rows"), F.count_distinct("pool_rank").alias("ranks"), F.max("pool_rank").alias("top"),
        F.min("similarity").alias("near_last"))
    both = exact.join(near, "user_id", "full")
    assert both.count() > 0
    right = (F.col("rows") == F.col("k")) & (F.col("ranks") == F.col("k")) & (F.col("top") == F.col("k")) & (
        F.col("near_last") >= F.col("last") - 1e-9)
    assert both.where(~F.coalesce(right, F.lit(False))).count() == 0
