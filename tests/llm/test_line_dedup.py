"""Common lines against a plain Python count."""

from __future__ import annotations

from collections import Counter

from corpus import by_id, documents

from cinerank.llm.line_dedup import drop_common_lines

SPACE = " \t\n\x0b\f\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def key(line):
    return line.strip(SPACE).translate(LOWER)


def expected(texts, min_docs):
    lines = [(text or "").split("\n") for text in texts]
    counts = Counter(k for own in lines for k in {key(line) for line in own} if k)
    out = {}
    for i, own in enumerate(lines):
        kept = [line for line in own if counts[key(line)] < min_docs]
        out[i] = {"doc_id": i, "text": "\n".join(kept), "n_lines": len(own), "n_dropped": len(own) - len(kept)}
    return out


TEXTS = ["Menu\nfirst\n", " menu \r\nsecond\n\nMENU", "menu", None, "", "\n\n", "É\nmenu ", "é\nfirst\nfirst",
         "first\nFirst\n third", "\n".join(f"line {i}\nmenu" for i in range(20_000))]


def test_lines_drop_as_in_a_plain_count(spark):
    for min_docs in (1, 2, 3, 4, 10):
        assert by_id(drop_common_lines(documents(spark, TEXTS), min_docs)) == expected(TEXTS, min_docs)


def test_empty_table_and_clashing_columns(spark):
    docs = documents(spark, ["a\nb", "a", None])
    assert drop_common_lines(docs.limit(0)).collect() == []
    clashing = docs.withColumnsRenamed({"lang": "lines", "source": "key", "n_chars": "dropped"})
    assert by_id(drop_common_lines(clashing, 2)) == expected(["a\nb", "a", None], 2)
