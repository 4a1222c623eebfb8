"""Source targets against step-by-step resharing, and how close the mix comes to them."""

from __future__ import annotations

from collections import defaultdict

import pytest
from corpus import by_id, documents

from cinerank.llm.source_mix import mix_sources


def reshared(sizes, weights=(5, 2, 1), most=3):
    """Share the total by weight; while a source is over its limit, fix it there and reshare the rest."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, open_, target = float(sum(sizes.values())), set(order), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_targets_and_taken_words(spark):
    sources = (["b"] * 400 + ["a"] * 30 + [None] * 200 + ["c"] * 5 + ["é"] * 300)
    texts = ["w " * (1 + i * 7919 % 60) for i in range(len(sources))]
    docs = documents(spark, texts, sources)
    rows = by_id(mix_sources(docs))
    sizes = defaultdict(int)
    for text, source in zip(texts, sources):
        sizes[source] += text.count("w")
    targets, taken = reshared(sizes), defaultdict(int)
    for i, source in enumerate(sources):
        assert rows[i]["size"] == texts[i].count("w") and rows[i]["source_size"] == sizes[source]
        assert rows[i]["target"] == pytest.approx(targets[source])
        assert rows[i]["taken"] == rows[i]["copies"] * rows[i]["size"] and 0 <= rows[i]["copies"] <= 3
        taken[source] += rows[i]["taken"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 60 + 0.02 * target
    assert by_id(mix_sources(docs.repartition(7, "n_chars"))) == rows


def test_few_long_documents_come_near_the_target(spark):
    """Sources of few documents of very different lengths get the best of many offsets."""
    sizes = {"a": [900, 20, 20, 15, 10] * 6, "b": [300, 200, 100, 50] * 8, "c": [170, 130, 1, 40] * 5}
    rows = [(size, source) for source, own in sizes.items() for size in own]
    found = mix_sources(documents(spark, ["w " * size for size, _ in rows], [source for _, source in rows]))
    for own in found.join(documents(spark, [""] * len(rows), [source for _, source in rows]), "doc_id").groupBy(
            "source").agg({"taken": "sum", "target": "max"}).collect():
        assert abs(own["sum(taken)"] - own["max(target)"]) <= 0.1 * own["max(target)"], own


def test_repeated_rows_count_as_documents(spark):
    docs = documents(spark, ["a b c"] * 3, ["x"] * 3)
    rows = mix_sources(docs.union(docs)).collect()
    assert len(rows) == 6 and {row.source_size for row in rows} == {18} and sum(row.taken for row in rows) == 18


def test_odd_rows(spark):
    rows = by_id(mix_sources(documents(spark, [None, "", " \n", "a b"], [None, "x", "x", None])))
    assert [rows[i]["taken"] for i in range(3)] == [0, 0, 0]
    assert rows[3]["size"] == rows[3]["source_size"] == rows[3]["taken"] == 2
    empty = documents(spark, [None, ""])
    assert [r.taken for r in mix_sources(empty).collect()] == [0, 0]
    assert mix_sources(empty.limit(0)).collect() == []
    clashing = documents(spark, ["a b"]).withColumnsRenamed({"lang": "size", "n_chars": "rank"})
    assert mix_sources(clashing).first().taken == 2
