"""Completeness figures over hand-made rows."""

from __future__ import annotations

from cinerank.plans.quality import input_quality_report


def test_every_column_gets_its_figures(spark):
    rows = [("a", 1), ("a", 1), (None, None), (" ", 2), ("", 1), (" NA", 1), ("\\N", 1), ("NaN ", 1), ("na", 1)]
    texts = spark.createDataFrame(rows, "name string, size int")
    empty = spark.createDataFrame([], "size double")
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:]
             for r in input_quality_report({"texts": texts, "empty": empty}).collect()}
    assert found == {("texts", "name"): (9, 1, 2, 3, 7), ("texts", "size"): (9, 1, 0, 0, 2),
                     ("empty", "size"): (0, 0, 0, 0, 0)}
