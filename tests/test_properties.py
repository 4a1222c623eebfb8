"""Invariants of the blended recommendations, and the shape of their plans.

The invariants hold for any input, so they are checked on the smallest scale
and on the odd copy with nulls, repeated rows and repeated keys:
no favourite is returned, every row meets the rating threshold, diverse rows
share no label with the viewer, each arm keeps its quota, a film appears once
per viewer, positions run 1..n without gaps, and repartitioning the inputs
changes nothing. The plan checks make sure the work stays JVM-side and never
forms the viewers x films product.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinerank import jobs
from cinerank.functions.text import nonempty_token_set
from cinerank.operators.neighbours import catalog_items, signature_pool
from cinerank.plans.recommend import Settings, quotas, recommend, viewers_of
from frames import rows

SETTINGS = Settings(n=10, ratio=0.5, min_rating=8.0)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} is not under TEST_DATA_DIR")
    catalog, latest = jobs._materialized(spark, folder)
    recs = recommend(latest, catalog, SETTINGS).cache()
    yield catalog, latest, recs
    recs.unpersist()


def _with_viewer(recs, latest, catalog):
    viewers = viewers_of(latest, catalog).select("user_id", "U", "favorites")
    films = catalog_items(catalog).select("tconst", "G").dropDuplicates(["tconst"])
    return recs.join(viewers, "user_id").join(films, "tconst")


def test_no_favourite_is_returned(case):
    catalog, latest, recs = case
    favs = latest.select("user_id", F.explode(nonempty_token_set("favorite_movies")).alias("tconst"))
    assert recs.join(favs, ["user_id", "tconst"]).count() == 0


def test_ratings_meet_the_threshold(case):
    _, _, recs = case
    assert recs.where(F.coalesce("averageRating", F.lit(0.0)) < SETTINGS.min_rating).count() == 0


def test_diverse_rows_share_no_label_with_the_viewer(case):
    catalog, latest, recs = case
    diverse = _with_viewer(recs.where(F.col("arm") == "diverse"), latest, catalog)
    assert diverse.where(F.arrays_overlap("U", "G")).count() == 0


def test_quotas_hold(case):
    _, _, recs = case
    t_quota, d_quota = quotas(SETTINGS.n, SETTINGS.ratio)
    per_arm = recs.groupBy("user_id", "arm").count()
    assert per_arm.where((F.col("arm") == "tailored") & (F.col("count") > t_quota)).count() == 0
    assert per_arm.where((F.col("arm") == "diverse") & (F.col("count") > d_quota)).count() == 0


def test_pairs_are_unique_and_positions_gapless(case):
    _, _, recs = case
    assert recs.groupBy("user_id", "tconst").count().where("count > 1").count() == 0
    gaps = recs.groupBy("user_id").agg(F.max("position").alias("last"), F.count(F.lit(1)).alias("n"))
    assert gaps.where(F.col("last") != F.col("n")).count() == 0
    tailored_after_diverse = (recs.groupBy("user_id")
                              .agg(F.max(F.when(F.col("arm") == "tailored", F.col("position"))).alias("t"),
                                   F.min(F.when(F.col("arm") == "diverse", F.col("position"))).alias("d"))
                              .where(F.col("t") > F.col("d")))
    assert tailored_after_diverse.count() == 0


def test_repartitioning_changes_nothing(case):
    catalog, latest, recs = case
    shuffled = recommend(latest.repartition(7, "updated_at"), catalog.repartition(5), SETTINGS)
    assert rows(shuffled.toPandas()) == rows(recs.toPandas())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommend_plan_stays_in_the_jvm(case):
    catalog, latest, _ = case
    plan = _plan(recommend(latest, catalog, SETTINGS))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_neighbour_search_uses_partial_top_k_and_no_product(case):
    catalog, latest, _ = case
    plan = _plan(signature_pool(viewers_of(latest, catalog), catalog_items(catalog), 200))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
