"""Sampled profiles: ranges, ids from the tables, and independence from partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinerank.functions.text import nonempty_tokens
from cinerank.operators.catalog import build_catalog
from cinerank.operators.features import vocabulary_array
from cinerank.sources.sampled_profiles import format_id_list, positioned_ids, sample_profiles
from cinerank.sources.tables import read_table
from frames import rows

STAMP = "2025-06-01 00:00:00"


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    movies, actors = read_table(spark, folder, "movies"), read_table(spark, folder, "actors")
    catalog = build_catalog(movies, read_table(spark, folder, "akas"),
                            read_table(spark, folder, "ratings")).cache()
    return movies, actors, catalog


@pytest.fixture(scope="module")
def sampled(spark, tables):
    movies, actors, catalog = tables
    return sample_profiles(spark, movies, actors, vocabulary_array(catalog), 300, 11, F.lit(STAMP)).cache()


def test_one_row_per_profile(sampled):
    assert sampled.count() == 300
    assert sampled.select("user_id").distinct().count() == 300
    assert sampled.columns == ["user_id", "favorite_movies", "favorite_actors",
                               "average_watch_time", "preferred_genres", "updated_at"]


def test_fields_stay_in_their_ranges(sampled):
    sizes = sampled.select(F.size(nonempty_tokens("favorite_movies")).alias("films"),
                           F.size(nonempty_tokens("favorite_actors")).alias("people"),
                           F.size(F.array_distinct(nonempty_tokens("preferred_genres"))).alias("genres"),
                           F.size(nonempty_tokens("preferred_genres")).alias("genre_tokens"),
                           "average_watch_time")
    got = sizes.agg(*[f(c) for c in sizes.columns for f in (F.min, F.max)]).first()
    assert 3 <= got[0] and got[1] <= 6
    assert 3 <= got[2] and got[3] <= 6
    assert 2 <= got[4] and got[5] <= 4
    assert got[4] == got[6] and got[5] == got[7]
    assert 60 <= got[8] and got[9] <= 180


def test_ids_and_genres_come_from_the_tables(sampled, tables):
    movies, actors, catalog = tables
    films = sampled.select(F.explode(nonempty_tokens("favorite_movies")).alias("tconst"))
    people = sampled.select(F.explode(nonempty_tokens("favorite_actors")).alias("nconst"))
    genres = sampled.select(F.explode(nonempty_tokens("preferred_genres")).alias("label"))
    assert films.join(movies, "tconst", "left_anti").count() == 0
    assert people.join(actors, "nconst", "left_anti").count() == 0
    labels = catalog.select(F.explode("genres_list").alias("label")).distinct()
    assert genres.join(labels, "label", "left_anti").count() == 0


def test_partitioning_does_not_change_the_sample(spark, tables, sampled):
    movies, actors, catalog = tables
    again = sample_profiles(spark, movies.repartition(5), actors.repartition(3),
                            vocabulary_array(catalog), 300, 11, F.lit(STAMP))
    assert rows(again.toPandas()) == rows(sampled.toPandas())
    other_seed = sample_profiles(spark, movies, actors, vocabulary_array(catalog), 300, 12, F.lit(STAMP))
    assert rows(other_seed.toPandas()) != rows(sampled.toPandas())


def test_positions_are_dense(spark):
    ids = spark.createDataFrame([(f"tt{i:07d}",) for i in range(50)] + [("tt0000001",), (None,)],
                                "tconst string")
    got = sorted(r.position for r in positioned_ids(ids, "tconst", buckets=8).collect())
    assert got == list(range(50))


def test_format_id_list(spark):
    df = spark.createDataFrame([(["1", "22"],), ([],)], "ids array<string>")
    got = [r.t for r in df.select(format_id_list(F.col("ids"), "tt").alias("t")).collect()]
    assert got == ["tt1, tt22", ""]
