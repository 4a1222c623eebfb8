"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces are placed longest first. Each goes to the open sequence it fills best;
if it fits none, a new sequence is opened. For each permitted length, the pieces
still to be placed show how well they could fill it up, and the length that costs
least per word is taken. At the end each sequence shrinks to the shortest permitted
length that holds its contents.

Documents are dealt by a hash into shards of bounded size that are packed
independently; each shard wastes a few sequences at most.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinerank.llm.columns import SPACE_CLASS, WORD, whole_text
from cinerank.session import materialize

CAPACITIES = (512, 1024, 2048, 4096)
#: What a sequence costs beyond its length, in words.
SEQUENCE_COST = 16
#: Pieces per shard, about.
SHARD_PIECES = 20_000


def best_fit(lengths: Sequence[int], capacities: Sequence[int], sequence_cost: float = SEQUENCE_COST
             ) -> tuple[list[int], list[int]]:
    """Pack lengths (longest first, none over the largest capacity).

    Returns the sequence number of each length and the final capacity of each
    sequence.
    """
    capacities, falling = sorted(capacities), [-length for length in lengths]
    room: list[tuple[int, int]] = []  # free words and number of each open sequence, sorted
    used, places = [], []

    def filled(capacity: int, place: int) -> int:
        """Words in a sequence that begins with a piece and takes the longest later ones that still fit."""
        words = lengths[place]
        while words < capacity:
            place = bisect_left(falling, words - capacity, place + 1)
            if place == len(lengths):
                break
            words += lengths[place]
        return words

    for place, length in enumerate(lengths):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free = min((c for c in capacities if c >= length),
                       key=lambda c: ((c + sequence_cost) / filled(c, place), c))
            number = len(used)
            used.append(0)
        used[number] += length
        places.append(number)
        if free > length:
            insort(room, (free - length, number))
    return places, [capacities[bisect_left(capacities, words)] for words in used]


def text_digest() -> Column:
    """A key that tells texts apart, also those of rows that share an id. The id spreads equal texts."""
    return F.concat(F.md5("text"), F.hex(F.xxhash64("id")))


def add_texts(pieces: DataFrame, texts: DataFrame, longest: int) -> DataFrame:
    """Add to each piece its stretch of the ``text`` with the same digest.

    White space goes with the word after it, or with the last word at the end.
    """
    # The possessive quantifiers keep the matcher from recursing once per word.
    stretch = rf"(?:{SPACE_CLASS}*+{WORD}+){{1,{longest}}}+(?:{SPACE_CLASS}++\z)?"
    texts = texts.select(text_digest().alias("digest"), "text").dropDuplicates(["digest"]).withColumn(
        "stretches", F.regexp_extract_all("text", F.lit(stretch), F.lit(0)))
    return pieces.join(texts, "digest").select(
        *pieces.columns, F.when(F.size("stretches") == 0, F.col("text")).otherwise(F.get("stretches", F.col("piece"))).alias("text"))


def pack_documents(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, id_col: str = "doc_id",
                   text_col: str = "text", shard_pieces: int = SHARD_PIECES, with_text: bool = False) -> DataFrame:
    """Assign every document to training sequences, measured in words.

    Documents longer than the largest capacity are cut into pieces of it.
    Returns one row per piece: the id, ``piece`` (from 0), ``start`` and
    ``length`` in words, ``sequence`` (an id), ``offset`` of the piece in it and
    ``capacity`` of the sequence. With ``with_text`` there is also ``text``, the
    stretch of the document that the piece covers; the pieces of a document
    joined in order give its whole text.

    A missing or empty text gets one row of length 0 without a sequence.
    Repeated rows are packed separately. Other columns are ignored. An empty
    table gives an empty one. The result does not depend on partitioning.
    """
    longest = max(capacities)
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    sized = texts.select("id", (text_digest() if with_text else F.lit("")).alias("digest"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    piece = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("words") / longest) - 1, F.lit(0)).cast("int")))
    cut = materialize(sized.select("id", "digest", "words", piece.alias("piece")).withColumn(
        "start", F.col("piece").cast("long") * longest).select(
        "id", "digest", "piece", "start", F.least(F.col("words") - F.col("start"), F.lit(longest)).alias("length")))
    filled = cut.where("length > 0")
    shards = max(1, round(filled.count() / shard_pieces))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "id", "piece", "digest"], ascending=[False, True, True, True], kind="stable")
        places, final = best_fit(shard["length"].tolist(), capacities)
        numbers = pd.Series(places, index=shard.index, dtype="int64")
        return shard.assign(
            offset=shard.groupby(numbers)["length"].cumsum() - shard["length"],
            sequence=shard["shard"].astype(str) + "-" + numbers.astype(str),
            capacity=numbers.map(dict(enumerate(final))).astype("int64"),
        )[["id", "digest", "piece", "start", "length", "sequence", "offset", "capacity"]]

    id_type = cut.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, digest string, piece int, start long, length long, sequence string, offset long, capacity long"
    packed = filled.withColumn("shard", F.pmod(F.xxhash64("id", "piece"), F.lit(shards))).groupBy("shard").applyInPandas(
        pack, columns)
    empty = cut.where("length = 0").selectExpr(
        "*", "cast(null as string) as sequence", "cast(null as long) as offset", "cast(null as long) as capacity")
    pieces = packed.unionByName(empty)
    if with_text:
        pieces = add_texts(pieces, texts, longest)
    return pieces.drop("digest").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences made of all documents of a folder."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
