"""A report per source of documents, to set the weights of a mix.

Copies are counted without joining them: what a source holds beyond the first
occurrences of texts is copied. So a text that very many documents share is
reduced to one row per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank.llm.columns import whole_text
from cinerank.llm.quality import quality_score

#: Words that mark a license, with any white space between them and in any letter case.
LICENSE_MARK = r"(?i)all[\s\p{Z}]+rights[\s\p{Z}]+reserved|licensed[\s\p{Z}]+under|released[\s\p{Z}]+under[\s\p{Z}]+the"


def source_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents and characters per source, and the shares of them that are of little use.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id`` and ``quality``.
    Shares are parts of the characters: ``rejected_share`` of texts labelled 0, or judged poor by a
    classifier fitted on the labels where there is none; ``duplicate_share`` of texts that equal one
    with a smaller id; ``license_share`` of texts that mention a license.

    A missing source is one source. A missing text has no characters, and a source without characters
    has no shares. Repeated rows are copies of each other. Other columns are ignored. An empty table
    gives an empty one.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").alias("labelled")).agg(
        F.min("quality").alias("quality"))
    texts = docs.select("doc_id", "source", whole_text("text").alias("text"))
    judged = texts.withColumn("predicted", quality_score(texts, labels)).join(
        known, F.col("doc_id") == F.col("labelled"), "left")
    poor = F.coalesce(F.col("quality") == 0, F.col("predicted") < 0.5)
    rows = judged.select(
        "source", F.char_length("text").alias("size"),
        poor.alias("poor"), F.col("text").rlike(LICENSE_MARK).alias("licensed"))
    part = lambda condition: F.sum(F.when(condition, F.col("size")).otherwise(0))
    sources = rows.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("characters"),
        part(F.col("poor")).alias("rejected"), part(F.col("licensed")).alias("licensed"))

    own = texts.select(F.sha2("text", 256).alias("digest"), F.struct(
        "doc_id", "source", F.char_length("text").alias("size")).alias("row"))
    originals = own.groupBy("digest").agg(F.min("row").alias("first")).groupBy(
        F.col("first.source").alias("owner")).agg(F.sum("first.size").alias("originals"))
    share = lambda characters: F.try_divide(characters, F.col("characters"))
    return sources.join(originals, F.col("source").eqNullSafe(F.col("owner")), "left").select(
        "source", "documents", "characters", share(F.col("rejected")).alias("rejected_share"),
        share(F.col("characters") - F.coalesce("originals", F.lit(0))).alias("duplicate_share"),
        share(F.col("licensed")).alias("license_share"))


def corpus_source_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report over all documents of a folder."""
    return source_report(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")))
