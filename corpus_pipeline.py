"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and returns a table
with the same columns; the last one returns the sequences. The stages:

1. documents that the quality classifier rejects go;
2. lines that many documents share are cut out;
3. one document of each group of near duplicates stays;
4. sources are mixed to their target weights, which drops or repeats documents;
5. the mix is packed into sequences of the permitted lengths. Each row is a piece
   of a sequence with its text, as the stages before have left it.

Missing texts count as empty. An empty text scores like a text without
evidence, is no duplicate of anything, and has no words to mix. Ids are unique
in the input; rows that share an id stay or go together, and rows without an id are
no duplicates of anything. An empty table passes through all stages. Columns beyond
those of ``documents`` pass through as well, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank.llm.line_dedup import drop_common_lines
from cinerank.llm.near_dedup import near_duplicates
from cinerank.llm.packing import pack_documents
from cinerank.llm.quality import quality_score
from cinerank.llm.source_mix import mix_sources
from cinerank.session import fresh_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, takes for good."""
    return docs.where(quality_score(docs, spark.read.parquet(f"{folder}/labels.parquet")) >= 0.5)


def cut_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    cleaned = drop_common_lines(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")), carry=["row"])
    text = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*[text.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    copies = mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    return rows.join(copies, rows["doc_id"].eqNullSafe(copies["doc_id"])).select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences made of the mix."""
    return pack_documents(docs, with_text=True)


STAGES = [
    ("quality classifier", keep_good),
    ("line deduplication", cut_common_lines),
    ("near deduplication", keep_one_of_each),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
