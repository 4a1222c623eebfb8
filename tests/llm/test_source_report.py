"""The report per source on made-up documents."""

from __future__ import annotations

import pytest
from corpus import documents

from cinerank.llm.source_report import source_report


def test_shares_are_parts_of_the_characters(spark):
    good, bad = "A calm and well made sentence about boats. ", "zxq!! 1!1 WIN $$$ zxq "
    texts = [good * 3, bad * 3, good * 3, None, "x", "ALL\n rights Reserved", good * 4, bad * 4]
    docs = documents(spark, texts, ["a", "a", "b", "b", None, None, "b", "a"])
    labels = spark.createDataFrame([(i, int(i not in (1, 4)), 0) for i in range(6)], "doc_id long, quality int, toxic int")
    found = {row.source: row for row in source_report(docs, labels).collect()}
    size = lambda *ids: sum(len(texts[i] or "") for i in ids)
    assert {s: (r.documents, r.characters) for s, r in found.items()} == {
        "a": (3, size(0, 1, 7)), "b": (3, size(2, 6)), None: (2, size(4, 5))}
    assert found["b"].duplicate_share == pytest.approx(size(2) / size(2, 6)) and found["a"].duplicate_share == 0
    assert found[None].license_share == pytest.approx(size(5) / size(4, 5)) and found["a"].license_share == 0
    assert found[None].rejected_share == pytest.approx(size(4) / size(4, 5))
    assert found["a"].rejected_share >= size(1) / size(0, 1, 7)


def test_odd_rows(spark):
    docs = documents(spark, [None, "a", "a"], ["x", "y", "y"])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {row.source: row for row in source_report(docs, labels).collect()}
    assert found["x"][2:] == (0, None, None, None) and found["y"].duplicate_share == 0.5
    assert source_report(docs.limit(0), labels).collect() == []
