"""A favourite film with several ratings rows takes several places, and no list may fall short for it."""

from __future__ import annotations

import datetime as dt

from cinerank.operators.catalog import build_catalog
from cinerank.plans.recommend import Settings, diverse_top_n, recommend
from cinerank.sources.tables import ddl

T = dt.datetime(2025, 1, 1)


def tables(spark, favorite_ratings=3):
    """Made-up films: f0 is the favourite, with several ratings rows; f* are Drama, g* Comedy."""
    films = [f"{genre}{i}" for genre in "fg" for i in range(8)]
    movies = [(f, "movie", f, f, 2000, "100", "Drama" if f[0] == "f" else "Comedy") for f in films]
    akas = [(f, 1, f, "ES", None, 0) for f in films]
    ratings = [(f, 8.5, 100) for f in films if f not in ("f0", "g0")]
    ratings += [(f, 9.5 - i / 10, 100 + i) for f in ("f0", "g0") for i in range(favorite_ratings)]
    profiles = [("u1", "f0, g0, gone", None, 100, "Drama", T), ("u2", None, None, 100, "Drama", T)]
    frame = lambda rows, name: spark.createDataFrame(rows, ddl(name))
    return (build_catalog(frame(movies, "movies"), frame(akas, "akas"), frame(ratings, "ratings")),
            frame(profiles, "profiles"))


def test_both_arms_fill_their_quotas(spark):
    catalog, latest = tables(spark)
    rows = recommend(latest, catalog, Settings(n=8, ratio=0.5, min_rating=8.0, k=200)).collect()
    mine = sorted((r.position, r.arm, r.tconst) for r in rows if r.user_id == "u1")
    assert [(arm, film) for _, arm, film in mine] == [("tailored", f"f{i}") for i in range(1, 5)] + [
        ("diverse", f"g{i}") for i in range(1, 5)]


def test_diverse_list_alone(spark):
    catalog, latest = tables(spark)
    rows = diverse_top_n(latest, catalog, d=2, min_rating=8.0).where("user_id = 'u1'").collect()
    assert sorted(r.tconst for r in rows) == ["g1", "g2"]
