"""Reports on changes, title types, stated tastes and viewing history, over hand-made rows."""

from __future__ import annotations

import datetime as dt

from cinerank.plans import viewing
from cinerank.sources.tables import ddl

T = dt.datetime(2025, 1, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_recommendation_changes(spark):
    columns = "user_id string, tconst string, arm string, position int"
    old = spark.createDataFrame([("u", "a", "tailored", 1), ("u", "b", "diverse", 2)], columns)
    new = spark.createDataFrame([("u", "b", "tailored", 1), ("v", "a", "diverse", 1)], columns)
    assert rows(viewing.recommendation_changes(old, new)) == [
        ("u", "a", "left", "tailored", 1), ("v", "a", "entered", "diverse", 1)]
    assert rows(viewing.recommendation_changes(old, old)) == []


def catalog(spark):
    return spark.createDataFrame(
        [("a", ["Drama"], 90, 8.0), ("a", ["Drama"], 90, None), ("b", ["Comedy", ""], 101, None),
         ("c", ["Drama"], 60, 7.0)],
        "tconst string, genres_list array<string>, runtimeMinutes int, averageRating double")


def movies(spark):
    genres = {"a": "Drama, Crime,Drama", "b": "\\N", "c": "Comedy ,Drama", "d": None}
    return spark.createDataFrame(
        [(f, "short" if f == "c" else "movie", f, f, 2000, "90", genres[f]) for f in genres], ddl("movies"))


def test_catalog_by_title_type(spark):
    assert rows(viewing.catalog_by_title_type(catalog(spark), movies(spark))) == [
        ("movie", 2, 0.5, 95.5), ("short", 1, 1.0, 60.0)]


def test_favorite_genre_agreement(spark):
    latest = spark.createDataFrame([
        ("u", "a, b,a , x", None, 90, "Drama,", T), ("v", "b", None, 90, None, T), ("w", "x", None, 90, "Drama", T),
        ("x", "b", None, 90, " , ", T)], ddl("profiles"))
    assert rows(viewing.favorite_genre_agreement(latest, catalog(spark))) == [
        ("u", 2, 1, 0.5), ("v", 1, 0, 0.0), ("x", 1, 0, 0.0)]


def test_profiles_from_views(spark):
    views = spark.createDataFrame(
        [("u", "c", T, 10), ("u", "c", T, 10), ("u", "a", T, 15), ("u", "gone", T.replace(day=3), None), ("v", "b", T, None)],
        ddl("views"))
    assert rows(viewing.profiles_from_views(views, movies(spark))) == [
        ("u", "a, c, gone", None, 12, "Drama, Comedy, Crime", T.replace(day=3)), ("v", "b", None, None, None, T)]


def test_also_viewed(spark):
    seen = {"u": "abc", "v": "ab", "w": "bc", "x": "c", "y": "ax"}
    views = spark.createDataFrame([(u, f, T, 5) for u, films in seen.items() for f in films * 2], ddl("views"))
    found = [(r.tconst, r.rank, r.other_tconst, r.common_viewers, round(r.similarity, 6))
             for r in viewing.also_viewed(catalog(spark), views).collect()]
    third = round(2 / 3, 6)
    assert sorted(found) == [("a", 1, "b", 2, third), ("a", 2, "c", 1, round(1 / 3, 6)), ("b", 1, "a", 2, third),
                             ("b", 2, "c", 2, third), ("c", 1, "b", 2, third), ("c", 2, "a", 1, round(1 / 3, 6))]


def test_long_histories_are_paired_block_by_block(spark):
    seen = spark.createDataFrame([(u, f"t{i}") for u, n in (("ann", 30), ("ben", 4), ("eve", 1)) for i in range(n)],
                                 "user_id string, tconst string")
    whole, dealt = (sorted(map(tuple, viewing.common_viewers(seen, block).collect())) for block in (1000, 7))
    assert whole == dealt and len(whole) == 30 * 29
    assert {(a, b): n for a, b, n in whole}["t3", "t0"] == 2
