"""Mixing sources to target weights by systematic sampling.

Each document has the same expected number of copies within its source: the
source's target over its size. Documents are laid out in order of length, the
expected copies are summed along that order, one random offset is added, and a
document is taken once per integer boundary that its share crosses. Sorting by
length makes the sample carry the right mix of short and long documents, so
the words taken come close to the target. In a source of few documents a single
long one can still tip the balance. So the words taken are summed for several
random offsets at once, in this order and in some random ones, and each source
gets the order and offset that come nearest.

The running sum is computed in two levels. Slices of a source (documents of
similar length, split further by a hash of the id) are counted first; the sums
over whole slices and the rank within a slice then add up. No task needs all
documents of a source.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cinerank.llm.columns import WORD, whole_text
from cinerank.session import materialize

#: Length classes per doubling of length, and the least number of hash slices within a class.
CLASSES_PER_DOUBLING = 8
SLICES = 32
#: Documents for each further slice, which bounds what one task ranks.
DOCUMENTS_PER_SLICE = 2_000_000
#: Orders tried for each source, and random offsets tried with each.
ORDERS = 4
OFFSETS = 8


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: float) -> DataFrame:
    """Words to take from each source, given its ``source_size``.

    Sources ordered by code point (null last) take the weights in turn. They
    share the total size by weight, but none takes more than ``max_copies``
    times its own size; the excess goes to the others by weight.

    With sources sorted by the share at which they hit their limit, the level
    (words per unit of weight) that fills the total is the largest over all
    prefixes of limited sources.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ).withColumn("limit", max_copies * F.col("source_size"))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(after))
    return weighted.withColumn("level", level).select(
        "source", "source_size",
        F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Choose how many copies of each document a mix with the given source weights takes.

    Returns one row per document: the id, ``size`` in words, ``source_size``,
    ``target`` (words wanted from its source), ``copies`` and ``taken``
    (copies times size). A document is taken at most ``max_copies`` times.

    Missing and empty texts have size 0 and are never taken. A missing source
    is a source of its own. Repeated rows count as separate documents. The
    same table and seed give the same mix, however the rows are partitioned.
    Other columns are ignored. An empty table gives an empty one.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("long").alias("size"),
    ))
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, float(max_copies))

    slice_keys = ["source", "length_class", "slice"]
    n_slices = max(SLICES, -(-sized.count() // DOCUMENTS_PER_SLICE))
    placed = sized.withColumns({
        "length_class": F.when(F.col("size") > 0, F.floor(F.log2("size") * CLASSES_PER_DOUBLING)).otherwise(-1),
        "slice": F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n_slices)),
    })
    orders = [[F.desc("length_class"), "slice"]] + [
        [F.xxhash64("length_class", "slice", F.lit(seed + order))] for order in range(1, ORDERS)]
    before = [Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1) for order in orders]
    slices = placed.groupBy(*slice_keys).count().withColumn(
        "ahead", F.array(*[F.coalesce(F.sum("count").over(order), F.lit(0)) for order in before]))

    same = lambda left, right, keys: [left[k].eqNullSafe(right[k]) for k in keys]
    slices = slices.join(targets, same(slices, targets, ["source"])).select(
        slices["source"], "length_class", "slice", "ahead", "source_size", "target")
    ranked = placed.withColumn("rank", F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy(F.desc("size"), F.xxhash64("id", F.lit(seed + 1)), "id")))

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = materialize(ranked.join(slices, same(ranked, slices, slice_keys)).select(
        "id", *[ranked[k] for k in slice_keys], "size", "source_size", "target",
        expected.alias("expected"), "ahead", "rank"))

    def copies(order: Column, offset: Column) -> Column:
        """How many integer boundaries a document's share crosses when shares are added up from ``offset``."""
        place = F.get("ahead", order) + F.col("rank")
        crossed = F.floor(F.col("expected") * place + offset) - F.floor(F.col("expected") * (place - 1) + offset)
        return F.when(F.col("size") > 0, F.least(crossed, F.lit(max_copies))).otherwise(0).cast("long")

    draw = random.Random(seed)
    trials = [(F.lit(order), F.lit(draw.random())) for order in range(ORDERS) for _ in range(OFFSETS)]
    # Partial sums per slice come first, so a source that holds most documents is no single task's work.
    sums = shares.groupBy(*slice_keys).agg(F.first("target").alias("target"), *[
        F.sum(copies(*trial) * F.col("size")).alias(f"taken_{i}") for i, trial in enumerate(trials)])
    misses = [F.struct(F.abs(F.sum(f"taken_{i}") - F.first("target")).alias("miss"), order.alias("order"),
                       offset.alias("offset")) for i, (order, offset) in enumerate(trials)]
    nearest = sums.groupBy("source").agg(F.array_min(F.array(*misses)).alias("trial"))
    nearest = nearest.withColumnRenamed("source", "owner")
    chosen = sums.join(nearest, F.col("source").eqNullSafe(F.col("owner"))).select(
        *[F.col(k).alias(f"chosen_{k}") for k in slice_keys], "trial")
    return shares.join(chosen, [F.col(k).eqNullSafe(F.col(f"chosen_{k}")) for k in slice_keys]).select(
        "id", "size", "source_size", "target", copies(F.col("trial.order"), F.col("trial.offset")).alias("copies"),
    ).select(F.col("id").alias(id_col), "size", "source_size", "target", "copies",
             (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over all documents of a folder."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
