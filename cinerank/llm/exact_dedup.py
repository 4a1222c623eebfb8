"""Exact deduplication: documents whose texts differ in white space at most.

Texts are grouped by a 128-bit content hash together with the text itself, so
equal hashes of different texts never merge. Partial aggregation collapses the
copies within each input partition before the shuffle, so a text that fills a
third of the table costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank.llm.columns import SPACE_CLASS, whole_text
from cinerank.operators.joins import ROWS, hot_key_join
from cinerank.session import materialize


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document to its group of equal texts and name the one to keep.

    Texts are equal when identical after all ASCII white space is deleted. The
    longest original text of a group stays (in code points), then the smallest
    id. Returns one row per input row: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space).

    A missing text counts as empty, and all empty texts are one group. Repeated
    rows each count and each get a row; rows that share the kept id are all
    marked kept. Other columns are ignored. An empty table gives an empty one.
    """
    text = whole_text(text_col)
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.char_length(text).alias("length"),
        F.regexp_replace(text, SPACE_CLASS + "+", "").alias("body"),
    ).withColumn("digest", F.unhex(F.md5("body")))
    distinct = texts.groupBy("digest", "body", "length").agg(
        F.count("*").alias("rows"), F.min("id").alias("id"))
    groups = materialize(distinct.select("digest", F.sha2("body", 256).alias("sha256"), "length", "rows", "id").groupBy(
        "digest", "sha256").agg(
        F.sum("rows").alias("group_size"),
        F.min(F.struct((-F.col("length")).alias("shortness"), "id")).alias("best")))
    members = texts.select("id", "digest", F.sha2("body", 256).alias("sha256"))
    # A text with very many copies is dealt over several tasks.
    return hot_key_join(members, groups, ["digest", "sha256"], "id", counts=groups.select(
        "digest", "sha256", F.col("group_size").alias(ROWS))).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("id") == F.col("best.id")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents of a folder."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
