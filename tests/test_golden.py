"""The catalog steps and the blended recommender on the hand-worked tables."""

from __future__ import annotations

import golden
from cinerank.operators.catalog import build_catalog
from cinerank.operators.features import genre_vocabulary
from cinerank.operators.profiles import profile_latest
from cinerank.plans.recommend import Settings, quotas, recommend

import pytest


@pytest.fixture(scope="module")
def inputs(spark):
    return golden.frames(spark)


@pytest.fixture(scope="module")
def catalog(inputs):
    movies, akas, ratings, _ = inputs
    return build_catalog(movies, akas, ratings).cache()


def test_catalog_films(catalog):
    assert {r.tconst for r in catalog.select("tconst").collect()} == golden.EXPECTED_CATALOG


def test_regional_title_is_first_by_numeric_ordering(catalog):
    titles = {r.tconst: r.primaryTitle for r in catalog.select("tconst", "primaryTitle").collect()}
    assert titles["m01"] == "Uno"
    assert titles["m02"] == 'Dos, "la" señal'


def test_missing_runtime_takes_median_of_joined_rows(catalog):
    # The eleven films with an ES title (m11 has none) are joined before the genre
    # filters; their ten parsable runtimes have median (103 + 120) / 2 = 111.5,
    # truncated to 111.
    row = catalog.where("tconst = 'm05'").select("runtimeMinutes").first()
    assert row.runtimeMinutes == 111


def test_vocabulary(catalog):
    vocab = genre_vocabulary(catalog).orderBy("label_index").collect()
    assert [r.label for r in vocab] == golden.EXPECTED_VOCABULARY
    assert [r.label_index for r in vocab] == list(range(len(vocab)))


def test_recommendations(inputs, catalog):
    _, _, _, profiles = inputs
    recs = recommend(profile_latest(profiles), catalog,
                     Settings(n=6, ratio=0.5, min_rating=8.0, k=4))
    got = sorted((r.user_id, r.position, r.arm, r.tconst, r.total_score) for r in recs.collect())
    assert got == sorted(golden.EXPECTED_RECOMMENDATIONS)


def test_result_columns(inputs, catalog):
    _, _, _, profiles = inputs
    recs = recommend(profile_latest(profiles), catalog, Settings(n=4, ratio=0.5, min_rating=8.0, k=4))
    assert recs.columns == ["user_id", "position", "arm", "tconst", "primaryTitle", "genres",
                            "runtimeMinutes", "averageRating", "total_score"]


def test_quotas():
    assert quotas(10, 0.5) == (5, 5)
    # 100 * 0.29 is 28.999999999999996 as a double, so the diverse arm gets 28.
    assert quotas(100, 0.29) == (72, 28)
    assert quotas(7, 0.5) == (4, 3)
    assert quotas(3, 0.0) == (3, 0)
    with pytest.raises(ValueError):
        quotas(-1, 0.5)
    with pytest.raises(ValueError):
        quotas(10, 1.5)
