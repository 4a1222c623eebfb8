"""Small made-up documents for the corpus tests, and a way to build tables of them."""

from __future__ import annotations

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """A documents table with ids from 0; texts and sources may be null."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, text, "en", source, len(text or "")) for i, (text, source) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOCUMENT)


def by_id(df, key="doc_id"):
    return {row[key]: row.asDict() for row in df.collect()}
