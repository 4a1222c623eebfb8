"""Lists of similar films: every place against brute force, and the size of what is stored on the way."""

from __future__ import annotations

import math
import random

import pytest

from cinerank.plans import similar

COLUMNS = "tconst string, genres_list array<string>, runtimeMinutes int, averageRating double"


def score(similarity: float, rating: float, apart: int) -> float:
    return round((0.7 * similarity + 0.3 * ((rating / 10 + 1 / (1 + apart)) / 2)) * 100) / 100


def brute_force(films, keep):
    rows = []
    for film, genres, minutes, _ in films:
        others = []
        for other, labels, length, rating in films:
            if other != film:
                shared = len(set(genres) & set(labels))
                similarity = math.sqrt(shared * shared / (len(set(genres)) * len(set(labels))))
                others.append((-score(similarity, rating or 0.0, abs(length - minutes)), other, similarity))
        rows += [(film, rank, other, similarity, -least)
                 for rank, (least, other, similarity) in enumerate(sorted(others)[:keep], 1)]
    return sorted(rows)


@pytest.mark.parametrize("seed, count, labels, minutes", [(1, 250, 7, 4), (2, 250, 12, 200), (3, 6, 9, 30)])
def test_lists_equal_brute_force(spark, seed, count, labels, minutes):
    rng = random.Random(seed)
    # Some films have more labels than the index of label sets takes.
    films = [(f"tt{i:04}", rng.sample("abcdefghijkl"[:labels], rng.choice((1, 1, 2, 2, 3, 4, 6))),
              90 + rng.randrange(minutes), rng.choice((None, 2.0, 6.5, 6.6, 7.1, 9.9))) for i in range(count)]
    found = similar.similar_films(spark.createDataFrame(films, COLUMNS), keep=5).collect()
    assert sorted(tuple(row) for row in found) == brute_force(films, 5)


def test_genre_sets_with_a_common_label_are_not_paired(spark, monkeypatch):
    films = [(f"tt{i:04}", ["Drama", f"a{i % 20}", f"b{i // 20}"], 90 + i % 7, 5.0) for i in range(400)]
    stored = []

    def counted(rows):
        kept = materialize(rows)
        stored.append(kept.count())
        return kept

    materialize = similar.materialize
    monkeypatch.setattr(similar, "materialize", counted)
    assert similar.similar_films(spark.createDataFrame(films, COLUMNS)).count() == 4000
    assert max(stored) <= 20 * len(films)
