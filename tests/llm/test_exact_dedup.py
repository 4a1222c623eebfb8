"""Exact duplicates against a plain Python grouping."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from corpus import by_id, documents

from cinerank.llm.exact_dedup import exact_duplicates

TEXTS = ["one two", "one  two", "one\ttwo\n", None, "", " \n", "onetwo!", "One two", "é x", "éx", "one two",
         "word " * 50_000, "word" * 50_000]


def expected(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(i)
    out = {}
    for body, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            out[i] = {"doc_id": i, "keep_id": keep, "group_size": len(ids), "kept": i == keep,
                      "text_sha256": hashlib.sha256(body.encode()).hexdigest()}
    return out


def test_groups_equal_a_plain_grouping(spark):
    assert by_id(exact_duplicates(documents(spark, TEXTS))) == expected(TEXTS)


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    docs = documents(spark, ["a", "a", "b"])
    assert exact_duplicates(docs.limit(0)).collect() == []
    clashing = docs.withColumnsRenamed({"lang": "digest", "source": "body", "n_chars": "length"})
    assert by_id(exact_duplicates(clashing)) == expected(["a", "a", "b"])
    rows = exact_duplicates(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.group_size, r.kept) for r in rows) == [
        (0, 4, True), (0, 4, True), (1, 4, False), (1, 4, False), (2, 2, True), (2, 2, True)]
