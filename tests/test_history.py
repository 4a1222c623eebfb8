"""Jobs on viewing history against hand-worked and exact results. Small tables are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cinerank.operators.label_sets import label_subsets, overlap_counts, sets_in_tiers
from cinerank.operators.ranking import diverse_lists
from cinerank.plans.history import taste_at_view, viewing_sessions
from cinerank.plans.monthly import monthly_viewers, store_daily_viewers
from cinerank.sources.tables import ddl, read_table

DAY = dt.datetime(2024, 5, 1)


def at(hours, minutes=0):
    return DAY + dt.timedelta(hours=hours, minutes=minutes)


def test_sittings_split_at_a_pause_of_exactly_two_hours(spark):
    views = spark.createDataFrame([
        ("ann", "t1", at(20), 100), ("ann", "t2", at(20, 10), 5), ("ann", "t1", at(23, 39), 60),
        ("ann", "t3", at(26, 39), None), ("ann", "t3", at(26, 39), 30), ("ann", "t3", at(26, 39), 30),
        ("ben", "t1", at(1), -5), ("ben", "t1", at(2, 59), 1),
    ], "user_id string, tconst string, viewed_at timestamp, minutes int")
    found = {(r.user_id, r.session_start): (r.session_end, r.views, r.films, r.minutes)
             for r in viewing_sessions(views).collect()}
    assert found == {
        ("ann", at(20)): (at(24, 39), 3, 2, 165),
        ("ann", at(26, 39)): (at(27, 9), 2, 1, 30),
        ("ben", at(1)): (at(3), 2, 1, 1),
    }


def test_the_version_in_force_is_the_last_one_recorded_by_then(spark):
    profiles = spark.createDataFrame([
        ("ann", "x", None, 90, "Drama", at(0)), ("ann", "x", None, 90, "Comedy", at(5)),
        ("ann", "x", None, 90, "Drama, War", at(5)), ("ann", "x", None, 90, None, at(24 * 70)),
    ], "user_id string, favorite_movies string, favorite_actors string, average_watch_time int, "
       "preferred_genres string, updated_at timestamp")
    views = spark.createDataFrame(
        [("ann", "t1", at(h), 10) for h in (-1, 0, 4, 5, 24 * 69, 24 * 71)] + [("ann", "none", at(5), 1), ("ben", "t1", at(5), 1)],
        "user_id string, tconst string, viewed_at timestamp, minutes int")
    movies = spark.createDataFrame([("t1", "movie", "a", "a", 2000, "90", "War , \\N")], ddl("movies"))
    found = {(r.user_id, r.tconst, r.viewed_at): (r.preferred_genres, r.fits)
             for r in taste_at_view(views, profiles, movies).collect()}
    assert found == {
        ("ann", "t1", at(-1)): (None, None), ("ann", "t1", at(0)): ("Drama", False), ("ann", "t1", at(4)): ("Drama", False),
        ("ann", "t1", at(5)): ("Drama, War", True), ("ann", "t1", at(24 * 69)): ("Drama, War", True),
        ("ann", "t1", at(24 * 71)): (None, False), ("ann", "none", at(5)): ("Drama, War", None),
        ("ben", "t1", at(5)): (None, None),
    }


def test_monthly_viewers_are_near_the_exact_count_and_grow_by_day(spark, data_root, scratch):
    views = read_table(spark, os.path.join(data_root, "sf0.01"), "views").where("viewed_at < '2024-06-01'")
    path = os.path.join(scratch, "daily")
    last = views.agg(F.max(F.to_date("viewed_at"))).first()[0]
    store_daily_viewers(views.where(F.to_date("viewed_at") < F.lit(last)), path)
    before = dict(monthly_viewers(spark, path).collect())
    store_daily_viewers(views.where(F.to_date("viewed_at") == F.lit(last)), path)
    new = dict(monthly_viewers(spark, path, since=str(last)).collect())
    after = dict(monthly_viewers(spark, path).collect())
    assert after == before | new and set(new) == {last}

    seen = views.select("user_id", F.to_date("viewed_at").alias("day")).distinct().toPandas()
    assert len(after) == (max(seen.day) - min(seen.day)).days + 1
    for day, viewers in after.items():
        exact = seen[(seen.day <= day) & (seen.day > day - dt.timedelta(days=28))].user_id.nunique()
        assert abs(viewers - exact) <= max(5, 0.05 * exact), day


SETS = [list("A"), list("AB"), list("BC"), list("ACD"), list("ABCD"), list("ABCDE"), list("CDEFG"), list("XYZ")]


def test_overlaps_are_counted_without_forming_pairs(spark):
    users = spark.createDataFrame([(list(u),) for u in ("A", "AB", "BCDE", "ABCDEFG", "Q")], "U array<string>")
    sets = spark.createDataFrame([(g, n + 1) for n, g in enumerate(SETS)], "G array<string>, films long")
    counted = {}
    for row in overlap_counts(users, sets, "films").collect():
        counted["".join(row.U), row.labels, row.shared] = row.films
    expected, pairs = {}, set()
    for u in ("A", "AB", "BCDE", "ABCDEFG", "Q"):
        for n, g in enumerate(SETS):
            if shared := len(set(u) & set(g)):
                key = u, len(g), shared
                expected[key] = expected.get(key, 0) + n + 1
                pairs.add((*key, "".join(g)))
    assert counted == expected
    tiers = overlap_counts(users, sets, "films").select("U", "labels", "shared")
    reached = [("".join(r.U), r.labels, r.shared, "".join(r.G)) for r in sets_in_tiers(tiers, sets).collect()]
    assert len(reached) == len(pairs) and set(reached) == pairs


def test_subsets_are_listed_once(spark):
    row = spark.range(1).select(label_subsets(F.array(*map(F.lit, "dbca")), 3).alias("s")).first()
    assert len(row.s) == len(set(map(tuple, row.s))) == 4 + 6 + 4 and ["a", "b", "d"] in row.s


@pytest.mark.parametrize("prefixes", [None, (), (1, 3)])
def test_diverse_lists_equal_a_plain_ranking(spark, prefixes):
    """One viewer with very many favourites gets a long list; all other lists keep their length."""
    films = [(f"t{i:03d}", "x", "G", 80 + i * 7 % 50, 7.0 + i * 3 % 20 / 10, i, [["A"], ["B"], ["A", "C"], ["D"]][i % 4])
             for i in range(120)]
    items = spark.createDataFrame(films, "tconst string, primaryTitle string, genres string, runtimeMinutes int, "
                                         "averageRating double, numVotes long, G array<string>")
    groups = [(["A"], False, 90, 0), (["B", "D"], False, 101, 2), (["A"], False, 120, 55), (["D"], True, 0, 1),
              (["A", "B", "C", "D"], False, 90, 4)]
    lists = diverse_lists(spark.createDataFrame([(*g, 1) for g in groups],
                          "U array<string>, w_missing boolean, w_value int, max_favorites int, viewers long"),
                          items, 7.5, 5, prefixes)
    found = {}
    for row in lists.orderBy("place").collect():
        found.setdefault((tuple(row.U), row.w_missing, row.w_value), []).append(row.tconst)
    for u, missing, w, favourites in groups:
        def score(film):
            return 0 if missing else -round(100 * 0.3 * ((film[4] / 10 + 1 / (1 + abs(film[3] - w))) / 2)) / 100
        ranked = sorted((f for f in films if f[4] >= 7.5 and not set(u) & set(f[6])), key=lambda f: (score(f), f[0]))
        assert found.get((tuple(u), missing, w), []) == [f[0] for f in ranked[:5 + favourites]]
