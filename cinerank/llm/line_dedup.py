"""Line deduplication: drop lines that many documents share.

Lines are compared by a hash of their normalised text. Each document counts
once per line, the counts are aggregated before the shuffle, and only hashes
over the threshold are joined back, so boilerplate found in every document
costs one row per partition when counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinerank.llm.columns import WHITESPACE, ascii_lower, whole_text
from cinerank.operators.joins import ROWS, hot_key_join
from cinerank.session import materialize


def line_keys(text: Column) -> Column:
    """Hashes of a text's lines without outer white space and letter case (A-Z); null for a blank line."""
    return F.transform(
        F.transform(F.split(ascii_lower(text), "\n", -1), lambda line: F.btrim(line, F.lit(WHITESPACE))),
        lambda line: F.when(line != "", F.md5(line)))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id",
                      text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Remove every line whose normalised text occurs in at least ``min_docs`` documents.

    Returns one row per document: the id, ``text`` (the lines that stay, in
    order, joined by line feeds), ``n_lines`` before dropping and ``n_dropped``,
    then the columns named in ``carry``.

    Blank lines always stay. A missing or empty text is one blank line. A text
    that loses every line becomes empty. Ids must be unique: rows that repeat
    an id are treated as copies of one document whose lines drop by position.
    Other columns are ignored. An empty table gives an empty one.
    """
    rest = F.struct(F.lit(None).alias("none"), *carry).alias("rest")
    texts = docs.select(F.col(id_col).alias("id"), F.split(whole_text(text_col), "\n", -1).alias("lines"), rest)
    keys = docs.select(F.col(id_col).alias("id"), line_keys(whole_text(text_col)).alias("keys"))
    common = materialize(
        keys.select(F.explode(F.array_distinct(F.array_compact("keys"))).alias("key"))
        .groupBy(F.unhex("key").alias("key")).count()
        .where(F.col("count") >= min_docs).withColumnRenamed("count", ROWS)
    )
    placed = keys.select("id", F.posexplode("keys").alias("place", "key")).where(F.col("key").isNotNull())
    # A line in very many documents is dealt over several tasks.
    dropped = (
        hot_key_join(placed.select("id", "place", F.unhex("key").alias("key")), common.select("key"), ["key"], "id",
                     counts=common)
        .groupBy("id").agg(F.collect_set("place").alias("dropped"))
    )
    lines, places = F.col("lines"), F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.when(F.col("dropped").isNull(), lines).otherwise(
        F.transform(F.array_except(places, F.col("dropped")), lambda place: F.get(lines, place)))
    return texts.join(dropped, "id", "left").select(
        F.col("id").alias(id_col),
        F.array_join(kept, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        *[F.col("rest")[column].alias(column) for column in carry],
    )


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of the text that stays, for all documents of a folder."""
    cleaned = drop_common_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
