"""The classifier's held-out accuracy on made-up good and bad texts, and odd rows."""

from __future__ import annotations

import random

from corpus import by_id, documents

from cinerank.llm.quality import score_quality

WORDS = "the river runs past old mills where people once made paper and flour for small towns nearby".split()


def made_up(i):
    """Even ids: sentences; odd ids: shouting junk or one word again and again."""
    draw = random.Random(i)
    own = [draw.choice(WORDS) for _ in range(draw.randint(30, 300))]
    if i % 2 == 0:
        return " ".join(own).capitalize() + "."
    return " ".join(w.upper() + "!!" for w in own) if i % 4 == 1 else (own[0] + " ") * len(own)


def test_held_out_accuracy(spark):
    docs = documents(spark, [made_up(i) for i in range(400)])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(240)], "doc_id long, quality int")
    rows = by_id(score_quality(docs, labels))
    right = [rows[i]["predicted"] == 1 - i % 2 for i in range(240, 400)]
    assert sum(right) >= 0.97 * len(right)
    assert all(0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5) for row in rows.values())


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "word " * 100_000, *[made_up(i) for i in range(20)]]).withColumnRenamed(
        "lang", "quality")
    labels = spark.createDataFrame(
        [(i + 3, 1 - i % 2) for i in range(20)] + [(3, 1), (4, None), (0, 1), (99, 0)], "doc_id long, quality int")
    rows = by_id(score_quality(docs, labels))
    assert len(rows) == 23 and rows[0]["score"] == rows[1]["score"]
    assert {r["score"] for r in by_id(score_quality(docs, labels.limit(0))).values()} == {0.5}
    assert score_quality(docs.limit(0), labels).collect() == []
