"""Rows that repeat: each operator's stated result."""

from __future__ import annotations

import pytest
from corpus import documents
from pyspark.sql import functions as F

from cinerank.llm.language_model import score_texts
from cinerank.llm.license_scan import scan_licenses
from cinerank.llm.line_dedup import drop_common_lines
from cinerank.llm.quality import score_quality
from cinerank.llm.repeat_dedup import remove_repeats


@pytest.fixture(scope="module")
def docs(spark):
    """Three made-up documents, the second of them twice."""
    own = documents(spark, ["menu\nfirst", "menu\nReleased under the MIT License\n" + "long passage " * 20, "menu"])
    return own.union(own.where("doc_id = 1"))


def test_each_repeated_row_gets_the_same_result(spark, docs):
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    for result in (scan_licenses(docs), score_quality(docs, labels), score_texts(docs, F.lit(True)).drop("n_known", "base_score", "score")):
        rows = sorted(map(str, result.collect()))
        assert len(rows) == 4 and len(set(rows)) == 3


def test_repeated_rows_count_as_one_document(docs):
    kept = {row.text for row in drop_common_lines(docs, 3).collect()}
    assert len(kept) == 3 and not any("menu" in text for text in kept)
    rows = [row for row in remove_repeats(docs).collect() if row.doc_id == 1]
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].n_removed > 0
