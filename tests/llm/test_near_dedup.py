"""Near duplicates against all pairs of shingle sets."""

from __future__ import annotations

import random
from math import comb

import numpy as np
from corpus import by_id, documents

from cinerank.llm import near_dedup
from cinerank.llm.near_dedup import near_duplicates

SPACE = " \t\n\x0b\f\r"


def shingles(text):
    words = "".join(" " if c in SPACE else c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    changed = True
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
              if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    while changed:
        changed = False
        for i, j in linked:
            low = min(group[i], group[j])
            changed |= (group[i], group[j]) != (low, low)
            group[i] = group[j] = low
    return {i: {"doc_id": i, "n_shingles": len(sets[i]), "component_id": group[i], "kept": group[i] == i}
            for i in range(len(texts))}


def made_up(n, seed):
    """Texts with words changed at random, so that similarities lie around the threshold."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(4))
    bases = [[word() for _ in range(draw.choice([3, 30, 120]))] for _ in range(6)]
    texts = []
    for _ in range(n):
        own = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 2, 3, 4])):
            own[draw.randrange(len(own))] = word()
        texts.append(" ".join(own))
    return texts


def test_groups_equal_all_pairs(spark, monkeypatch):
    odd = [None, "", " \n", "One two", "one\ttwo", "one two three", "É x", "é x", "word " * 50_000]
    texts = odd + made_up(220, 3)
    assert by_id(near_duplicates(documents(spark, texts))) == expected(texts)
    for name in ("BLOCK_ROWS", "SHARD_ROWS"):
        monkeypatch.setattr(near_dedup, name, 15)
    assert by_id(near_duplicates(documents(spark, texts))) == expected(texts)


def test_batches_together_lose_hardly_any_pair_at_the_threshold():
    size = near_dedup.BATCH
    batch = [comb(size, k) * 0.75 ** k * 0.25 ** (size - k) for k in range(size + 1)]
    alive = np.ones(1)
    for needed in near_dedup.least_matches(0.75, near_dedup.MISS_PROBABILITY):
        alive = np.convolve(alive, batch)
        alive[:needed] = 0
    assert 1 - alive.sum() < 2e-6


def test_odd_tables(spark):
    docs = documents(spark, ["a b c", "a b c", "x"]).withColumnsRenamed({"lang": "digest", "n_chars": "bucket"})
    assert near_duplicates(docs.limit(0)).collect() == []
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(docs.union(docs)).collect()) == [
        (0, 0), (0, 0), (1, 0), (1, 0), (2, 2), (2, 2)]
