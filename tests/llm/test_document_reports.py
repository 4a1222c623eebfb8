"""Reports over the documents of a folder against plain Python over the same texts."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import pytest
from corpus import by_id

from cinerank.llm import language_model, line_dedup, quality, repeat_dedup

SPACE = " \t\n\x0b\f\r"
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not under TEST_DATA_DIR")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {row.doc_id: row.text or "" for row in sorted(rows)}


def test_texts_without_repeated_passages(spark, folder, texts, width=100):
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        gone = bytearray(len(data))
        for start in range(len(data) - width + 1):
            passage = hashlib.blake2b(data[start:start + width], digest_size=12).digest()
            if passage in seen:
                gone[start:start + width] = b"\1" * width
            seen.add(passage)
        kept = bytes(byte for byte, drop in zip(data, gone) if not drop)
        spans = sum(drop and not before for before, drop in zip(b"\0" + gone, gone))
        expected[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    found = by_id(repeat_dedup.documents_without_repeats(spark, folder))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for i, r in found.items()} == expected


def test_texts_without_common_lines(spark, folder, texts):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    counts = Counter(k for text in texts.values() for k in {key(line) for line in text.split("\n")} if k)
    found = by_id(line_dedup.documents_without_common_lines(spark, folder))
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if counts[key(line)] < 10]
        row = found.pop(doc_id)
        assert (row["n_lines"], row["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert row["kept_sha256"] == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert not found


def test_held_out_documents(spark, folder, texts):
    """Both models keep a fixed share of all ids from training, and say which."""
    share = lambda doc_id, parts: zlib.crc32(str(doc_id).encode()) % parts
    judged = by_id(quality.document_quality(spark, folder))
    assert {i: row["held_out"] for i, row in judged.items()} == {i: share(i, 3) == 1 for i in texts}
    assert all(0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5) for row in judged.values())
    scored = by_id(language_model.document_likelihoods(spark, folder))
    assert {i: row["held_out"] for i, row in scored.items()} == {i: share(i, 7) == 2 for i in texts}
    tokens = sum(len(text.encode().split()) + 1 for i, text in texts.items() if share(i, 7) != 2)
    assert {row["train_tokens"] for row in scored.values()} == {tokens}
