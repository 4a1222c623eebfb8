"""The pruned per-signature neighbour search against a brute-force ranking.

The brute force scores every (viewer signature, catalog row) pair in pandas
and sorts by similarity, then the tie order. The catalogs are small random
ones with many ties: repeated signatures, repeated films, null ratings, and
signatures larger than k.
"""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

from cinerank.operators.neighbours import catalog_items, check_k, signature_pool

LABELS = ["A", "B", "C", "D", "E", "F"]
SCHEMA = ("tconst string, primaryTitle string, genres string, genres_list array<string>, "
          "runtimeMinutes int, averageRating double, numVotes bigint")


def random_catalog(rng: random.Random, n: int):
    rows = []
    for i in range(n):
        labels = rng.sample(LABELS, rng.choice([1, 1, 2, 2, 3]))
        rating = rng.choice([None, 7.5, 8.0, 8.0, 9.1])
        votes = rng.choice([None, 10, 10, 500])
        film = f"t{rng.randrange(n):04d}" if rng.random() < 0.2 else f"t{i:04d}"
        rows.append((film, f"title {i}", ",".join(labels), labels, 100, rating, votes))
    return rows


def brute_force(catalog_rows, signatures, k):
    out = []
    for u in signatures:
        su = set(u)
        scored = []
        for r in catalog_rows:
            g = set(r[3])
            sim = len(su & g) / math.sqrt(len(su) * len(g)) if su and g else 0.0
            scored.append((sim, r))

        def order(x):
            sim, r = x
            rating = -r[5] if r[5] is not None else math.inf
            votes = -r[6] if r[6] is not None else math.inf
            return (-round(sim, 12), r[0], rating, votes)

        for rank, (sim, r) in enumerate(sorted(scored, key=order)[:k], start=1):
            out.append((tuple(u), rank, round(sim, 9), r[0], r[5], r[6]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed,n,k", [(1, 40, 5), (2, 60, 12), (3, 25, 30), (4, 80, 1)])
def test_signature_pool_equals_brute_force(spark, seed, n, k):
    rng = random.Random(seed)
    rows = random_catalog(rng, n)
    signatures = [["A"], ["A", "B"], ["C", "E", "F"], ["B", "D"], ["A", "B", "C", "D", "E", "F"],
                  ["Z"]]
    catalog = spark.createDataFrame(rows, SCHEMA)
    # A viewer signature only carries known labels; ["Z"] stands for one made
    # of labels outside the vocabulary, which reaches the zero tier only.
    sigs = spark.createDataFrame(pd.DataFrame({"U": signatures}))
    pool = signature_pool(sigs, catalog_items(catalog), k).toPandas()
    got = sorted(((tuple(r.U), int(r.pool_rank), round(float(r.similarity), 9), r.tconst,
                   None if pd.isna(r.averageRating) else r.averageRating,
                   None if pd.isna(r.numVotes) else int(r.numVotes))
                  for r in pool.itertuples()), key=repr)
    assert got == brute_force(rows, signatures, k)


def test_check_k_rejects_bad_values():
    assert check_k(200) == 200
    for bad in (0, -3, 2.5, 10**7):
        with pytest.raises(ValueError):
            check_k(bad)
