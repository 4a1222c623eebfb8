"""Jobs over all viewers shuffle each viewer or view a fixed number of times. Small tables are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from cinerank.operators.joins import deal
from cinerank.operators.profiles import profile_latest, scoring_profiles
from cinerank.plans.history import viewing_sessions, viewing_totals
from cinerank.plans.recommend import Settings, list_rows, recommend, viewer_lists
from cinerank.plans.reports import list_genre_coverage
from cinerank.plans.viewing import recommendation_changes
from cinerank.sources.tables import ddl
from test_favorites_places import tables

DAY = dt.datetime(2024, 5, 1)


def plan_of(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture(scope="module")
def lists(spark):
    catalog, latest = tables(spark)
    return recommend(latest, catalog, Settings(n=8, min_rating=8.0)), latest


def test_lists_are_cut_within_the_viewers_row(lists):
    assert "Window" not in plan_of(lists[0]) and exchanges(lists[0]) <= 2


def test_lists_are_put_in_order_as_one_row_per_viewer(spark):
    catalog, latest = tables(spark)
    rows = list_rows(*viewer_lists(latest, catalog, Settings(n=8, min_rating=8.0)), ordered=True)
    found = [(r.user_id, r.position) for r in rows.collect()]
    assert found and found == sorted(found)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate posexplode") < plan.index("Exchange rangepartitioning")


def test_scoring_reads_the_current_version_without_people(spark):
    old, new = DAY, DAY + dt.timedelta(1)
    profiles = spark.createDataFrame([("u", "a", "p", 90, "War", old), ("u", "b", "p", 80, "Drama", new),
                                      ("u", "b", "q", 80, "Drama", new), ("v", None, None, None, None, old)], ddl("profiles"))
    current = scoring_profiles(profiles)
    assert "favorite_actors" not in current.columns
    expected = profile_latest(profiles).select(current.columns)
    assert sorted(map(str, current.collect())) == sorted(map(str, expected.collect()))


def test_a_film_of_both_arms_takes_its_tailored_place(spark):
    catalog, latest = tables(spark, favorite_ratings=1)
    found = recommend(latest, catalog, Settings(n=20, ratio=0.5, min_rating=8.0)).where("user_id = 'u2'").collect()
    assert sorted(r.position for r in found) == list(range(1, len(found) + 1))
    # Ten tailored places take all eight Drama films and two Comedy films, which aren't repeated as diverse ones.
    assert [sum(r.arm == arm for r in found) for arm in ("tailored", "diverse")] == [10, 6]
    assert len({r.tconst for r in found}) == 16


def test_changes_shuffle_each_table_once(spark):
    columns = "user_id string, tconst string, arm string, position int, primaryTitle string"
    old = spark.createDataFrame([("u", "a", "tailored", 1, "A"), ("u", "b", "diverse", 2, "B")], columns)
    new = spark.createDataFrame([("u", "b", "tailored", 1, "B"), ("v", "a", "diverse", 1, "A")], columns)
    changes = recommendation_changes(old, new)
    assert sorted(map(tuple, changes.collect())) == [("u", "a", "left", "tailored", 1), ("v", "a", "entered", "diverse", 1)]
    assert plan_of(changes).count("Join") == 1


def test_coverage_groups_once_per_viewer(spark):
    recs = spark.createDataFrame([("u", "Drama, War"), ("u", "War"), ("v", None)], "user_id string, genres string")
    latest = spark.createDataFrame([("u", None, None, 90, "War", DAY)], ddl("profiles"))
    coverage = list_genre_coverage(recs, latest)
    assert sorted(map(tuple, coverage.collect())) == [("u", 2, 1), ("v", 0, 0)]


VIEWS = [("ann", "t1", DAY, 5), ("ann", "t1", DAY, 5), ("ann", "t2", DAY, None), ("ben", "t1", DAY + dt.timedelta(40), 5),
         ("ben", "gone", DAY, 5)]


def test_totals_count_viewers_once_in_every_subtotal(spark):
    movies = spark.createDataFrame([("t1", "movie", "a", "a", 2000, "90", "War,Drama,War"),
                                    ("t2", "short", "b", "b", 2000, "9", None)], ddl("movies"))
    totals = viewing_totals(spark.createDataFrame(VIEWS, ddl("views")), movies)
    found = {(r.titleType, r.genre, r.month and r.month.month): (r.views, r.films, r.viewers) for r in totals.collect()}
    assert len(found) == totals.count() == 20
    assert found[None, None, None] == (3, 2, 2) and found[None, None, 5] == (2, 2, 1)
    assert found["movie", None, None] == found[None, "War", None] == (2, 1, 2)
    assert "count(distinct" not in plan_of(totals)


def test_more_rows_are_dealt_over_more_tasks(spark):
    rows = spark.range(100)
    assert deal(rows, 100, "id", rows_per_task=2).rdd.getNumPartitions() == 50
    assert exchanges(viewing_sessions(spark.createDataFrame(VIEWS, ddl("views")))) == 1
