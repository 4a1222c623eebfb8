"""The unigram base against plain counts, the hidden Markov model against sums over all state paths."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from corpus import by_id, documents
from pyspark.sql import functions as F

from cinerank.llm.language_model import HiddenMarkov, TimeMajor, most_used, score_texts


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def made_up(i):
    """Texts in one of two invented languages."""
    draw = random.Random(i)
    own = [f"{'xy'[i % 2]}{draw.randrange(12)}" for _ in range(draw.randrange(5, 60))]
    return " ".join(own + [f"rare{i}"])


def test_base_counts_and_gain(spark):
    texts = [None, "", " \n", "X1 x1\tÉ é", "y2 " * 30_000, *[made_up(i) for i in range(300)]]
    docs = documents(spark, texts).withColumnRenamed("lang", "symbols")
    trained = [i for i in range(len(texts)) if i % 4]
    counts = Counter(w for i in trained for w in words(texts[i]))
    total = sum(counts.values())
    for frequent in (5, 20_000):
        rows = by_id(score_texts(docs, F.col("doc_id") % 4 != 0, frequent))
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            own, row = words(text), rows[i]
            base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
            assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
                len(own), sum(counts[w] > 0 for w in own), total)
            assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    held_out = [row for i, row in rows.items() if i % 4 == 0 and i > 4]
    assert sum(r["score"] for r in held_out) > 0.9 * sum(r["base_score"] for r in held_out)


def test_forward_and_counts_equal_sums_over_all_paths():
    draw = np.random.default_rng(1)
    share = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(draw.random(shape))
    model = HiddenMarkov(share(3), share(3, 3), share(3, 4).T)
    sequences = [np.array(s) for s in ([1, 0, 3, 3], [2], [0, 2])]
    likelihood, first, steps, emitted = [], np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for sequence in sequences:
        paths = {}
        for path in itertools.product(range(3), repeat=len(sequence)):
            p = model.start[path[0]] * math.prod(model.step[a, b] for a, b in itertools.pairwise(path))
            paths[path] = p * math.prod(model.emit[s, state] for s, state in zip(sequence, path))
        total = sum(paths.values())
        likelihood.append(math.log(total))
        for path, p in paths.items():
            first[path[0]] += p / total
            for a, b in itertools.pairwise(path):
                steps[a, b] += p / total
            for s, state in zip(sequence, path):
                emitted[s, state] += p / total
    by_time = TimeMajor.of(sequences)
    assert model.forward(by_time)[0] == pytest.approx(np.array(likelihood)[by_time.order])
    for found, wanted in zip(model.expected_counts(by_time), (first, steps, emitted)):
        assert found == pytest.approx(wanted)


def test_frequent_words_fill_their_limit(spark):
    """Many words of equal use don't push each other out, and the most used ones come first."""
    counts = spark.range(5_000).select(F.xxhash64("id").alias("word"), F.lit(3).alias("length"),
                                       F.when(F.col("id") < 7, 90).otherwise(2).alias("uses"))
    for most in (0, 5, 7, 8, 1_000, 4_999, 5_000, 9_000):
        taken = most_used(counts, most)
        assert len({row.word for row in taken}) == len(taken) == min(most, 5_000)
        assert sum(row.uses == 90 for row in taken) == min(most, 7)
    with pytest.raises(ValueError):
        score_texts(documents(spark, ["a"]), F.lit(True), 1 << 16)


def test_empty_tables(spark):
    docs = documents(spark, ["a b", None])
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
    rows = by_id(score_texts(docs, F.lit(False)))
    assert rows[0]["n_known"] == 0 and rows[0]["base_score"] == 0 and rows[0]["n_tokens"] == 3
