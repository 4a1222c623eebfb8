"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Each document becomes a set of word shingles and a MinHash signature.
   Documents with equal sets are merged first, so exact copies cost nothing.
2. Signatures are cut into bands. Documents that agree on a band share a
   bucket and are candidates.
3. Each bucket compares its members with one random member. As every document
   lies in many buckets, a group of near copies is joined up after comparisons
   in proportion to its size, not to its square.
4. Members of a bucket that still belong to different groups are compared in
   full, so no link between groups is lost.

A comparison reads the signatures in batches. After each batch the posterior
probability that the pair reaches the threshold is bounded, and hopeless pairs
are dropped. The others are checked on their full shingle sets.

Large buckets, and groups with many members, are split over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import md5
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank.llm.columns import whole_text
from cinerank.llm.components import connected_components
from cinerank.llm.hashing import mix
from cinerank.llm.shingles import shingle_sets
from cinerank.operators.joins import ROWS, hot_key_join
from cinerank.session import materialize

THRESHOLD = 0.75
#: With 24 bands of 3 hashes, a pair at the threshold misses all buckets with probability 2e-6.
BANDS, BAND_HASHES = 24, 3
#: Hashes of a signature; those beyond the bands only sharpen the comparison.
HASHES = 144
#: Signature hashes compared at a time, and the probability at which a pair is given up. The test is
#: repeated after every batch; over all of them a pair at the threshold is lost with probability 1e-6.
BATCH = 12
MISS_PROBABILITY = 1e-7
#: Rows of a bucket, or documents of a group, that one task compares at once.
BLOCK_ROWS = 2000
#: Rows that one call handles, about.
SHARD_ROWS = 10_000


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest of each of HASHES hash functions over a set."""
    factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    low = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(low, (shingles[i:i + 1024, None] * factors).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band of a signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for part in signature[:BANDS * BAND_HASHES].reshape(BANDS, BAND_HASHES).T:
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + part)
    return keys.view(np.int64)


def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Set size, digest of the set, signature and band keys of each text."""
    for batch in batches:
        rows = []
        for shingles in shingle_sets(batch["text"].tolist()):
            signature = minhash(shingles)
            rows.append((len(shingles), md5(shingles.tobytes()).digest(), signature.tobytes(), band_keys(signature)))
        yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature", "bands"], index=batch.index).assign(
            id=batch["id"])


def least_matches(threshold: float, miss_probability: float) -> list[int]:
    """Matching hashes a pair needs after each batch.

    With k of m hashes equal and all similarities equally likely beforehand,
    the similarity exceeds t with the probability that m + 1 draws of chance t
    succeed at most k times.
    """
    out = []
    for m in range(BATCH, HASHES + 1, BATCH):
        chance, k = (1 - threshold) ** (m + 1), 0
        while chance < miss_probability:
            k += 1
            chance += comb(m + 1, k) * threshold ** k * (1 - threshold) ** (m + 1 - k)
        out.append(k)
    return out


def plausible(left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Indexes of the signature pairs that no batch rules out."""
    alive, matches = np.arange(len(right)), np.zeros(len(right), dtype=int)
    for batch, needed in enumerate(least):
        own = slice(batch * BATCH, (batch + 1) * BATCH)
        mine = left[own] if left.ndim == 1 else left[alive, own]
        matches = matches + (mine == right[alive, own]).sum(axis=1)
        alive, matches = alive[matches >= needed], matches[matches >= needed]
    return alive


def signatures(rows: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(rows["signature"]), dtype=np.uint32).reshape(-1, HASHES)


def with_one_member(least: list[int]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pairs of each bucket member with the member that comes first by hash."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bucket", "block", "turn"]).reset_index(drop=True)
        first = pd.Series(rows.index).groupby([rows["bucket"], rows["block"]]).transform("first").to_numpy()
        own = signatures(rows)
        at = plausible(own[first], own, least)
        pairs = pd.DataFrame({"probe": rows["id"].to_numpy()[at], "target": rows["id"].to_numpy()[first[at]]})
        return pairs[pairs["probe"] != pairs["target"]].drop_duplicates()
    return compare


def between_groups(least: list[int]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pairs of bucket members with other groups, each asked from the smaller group."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = set()
        for _, bucket in rows.groupby(["bucket", "block", "other_block"], sort=False):
            bucket = bucket.sort_values(["group_size", "component"], kind="stable")
            own, ids, groups = signatures(bucket), bucket["id"].to_numpy(), bucket["component"].to_numpy()
            ends = np.flatnonzero(np.append(groups[1:] != groups[:-1], True)) + 1
            for i, end in enumerate(ends[np.searchsorted(ends, np.arange(len(ids)), side="right")]):
                if end == len(ids):
                    break
                found.update((ids[i], groups[end + j]) for j in plausible(own[i], own[end:], least))
        return pd.DataFrame(sorted(found), columns=["probe", "target"])
    return compare


def in_shards(rows: DataFrame, keys: list[str], compare, columns: str) -> DataFrame:
    """Apply a comparison to shards of whole buckets."""
    shards = max(1, round(rows.count() / SHARD_ROWS))
    return rows.withColumn("shard", F.pmod(F.xxhash64(*keys), F.lit(shards))).groupBy("shard").applyInPandas(
        compare, columns).distinct()


def similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Whether two sorted sets reach the Jaccard threshold."""
    if min(len(left), len(right)) < threshold * max(len(left), len(right)):
        return False
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= round(100 * threshold) * (len(left) + len(right) - common)


def exact_links(probes: DataFrame, members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` between each probe and the members of its target, by their full sets.

    ``probes`` has ``probe`` and ``target``, ``members`` has ``member`` and
    ``target``. Targets with many probes or members are split into a grid.
    """
    sizes = probes.groupBy("target").agg(F.count("*").alias("n")).join(
        members.groupBy("target").agg(F.count("*").alias("m")), "target").select(
        "target", F.ceil(F.col("n") / BLOCK_ROWS).alias("rows"), F.ceil(F.col("m") / BLOCK_ROWS).alias("columns"))
    dealt = lambda key, parts: F.pmod(F.xxhash64(key), F.col(parts))
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    left = probes.join(sizes, "target").select(
        F.col("probe").alias("id"), "target", dealt("probe", "rows").alias("row"), each("columns").alias("column"),
        F.lit(True).alias("is_probe"))
    right = members.join(sizes, "target").select(
        F.col("member").alias("id"), "target", each("rows").alias("row"), dealt("member", "columns").alias("column"),
        F.lit(False).alias("is_probe"))
    shards = max(1, round(4 * probes.count() / SHARD_ROWS))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows.drop_duplicates("id")
        sets = dict(zip(texts["id"], shingle_sets(texts["text"].tolist())))
        cell = ["target", "row", "column"]
        members = rows[~rows["is_probe"]].groupby(cell)["id"].agg(list).to_dict()
        return pd.DataFrame([
            (probe, member) for probe, *at in rows.loc[rows["is_probe"], ["id", *cell]].itertuples(index=False)
            for member in members.get(tuple(at), []) if similar(sets[probe], sets[member], threshold)
        ], columns=["a", "b"])

    kind = texts.schema["id"].dataType.simpleString()
    return left.union(right).join(texts, "id").withColumn(
        "shard", F.pmod(F.xxhash64("target", "row", "column"), F.lit(shards))).groupBy("shard").applyInPandas(
        compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, miss_probability: float = MISS_PROBABILITY,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``threshold``.

    Sets hold the distinct runs of five words (ASCII letter case ignored);
    shorter texts count as one run. Returns one row per input row: the id,
    ``n_shingles``, ``component_id`` (the smallest id reachable by links) and
    ``kept`` (whether that is the row itself).

    Missing, empty and blank texts have no shingles and are linked with
    nothing. Repeated rows each get a row with the same result. Other columns
    are ignored. An empty table gives an empty one.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind, least = texts.schema["id"].dataType.simpleString(), least_matches(threshold, miss_probability)
    sketches = materialize(texts.mapInPandas(
        sketch, f"id {kind}, n_shingles long, digest binary, signature binary, bands array<long>"))

    firsts = materialize(sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias(ROWS)))
    distinct = sketches.select("id", "signature", "bands").join(firsts.select(F.col("first").alias("id")), "id", "semi")
    entries = distinct.select("id", F.explode("bands").alias("bucket"))
    shared = entries.join(entries.groupBy("bucket").count().where("count > 1"), "bucket")
    blocks = F.ceil(F.col("count") / BLOCK_ROWS)
    shared = materialize(shared.join(distinct.select("id", "signature"), "id").select(
        "id", "bucket", "signature", blocks.alias("blocks"), F.pmod(F.xxhash64("id", "bucket"), blocks).alias("block"),
        F.xxhash64("bucket", "id").alias("turn")))
    candidates = materialize(texts.join(shared.select("id").distinct(), "id", "semi"))

    pairs = materialize(in_shards(
        shared, ["bucket", "block"], with_one_member(least), f"probe {kind}, target {kind}"))
    itself = pairs.select("target", F.col("target").alias("member")).distinct()
    links = materialize(exact_links(pairs, itself, candidates, threshold))

    groups = candidates.select("id").distinct().join(connected_components(links), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))
    groups = materialize(groups.join(groups.groupBy("component").agg(F.count("*").alias("group_size")), "component"))
    split = shared.join(groups, "id")
    torn = split.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("bucket")
    with_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("with_block")
    split = materialize(split.join(torn, "bucket").select("*", with_block).select(
        "id", "bucket", "signature", "component", "group_size",
        F.least("block", "with_block").alias("block"), F.greatest("block", "with_block").alias("other_block")))
    probes = materialize(in_shards(
        split, ["bucket", "block", "other_block"], between_groups(least), f"probe {kind}, target {kind}"))
    members = groups.select(F.col("component").alias("target"), F.col("id").alias("member")).join(
        probes.select("target").distinct(), "target", "semi")
    links = links.union(exact_links(probes, members, candidates, threshold))

    components = connected_components(links).withColumnRenamed("id", "first")
    found = firsts.drop(ROWS).join(components, "first", "left")
    # A text with very many copies is dealt over several tasks; texts without shingles need no join.
    joined = hot_key_join(sketches.where("n_shingles > 0").select("id", "n_shingles", "digest"), found, ["digest"], "id",
                          counts=firsts.select("digest", ROWS))
    alone = sketches.where("n_shingles = 0").select(
        "id", "n_shingles", F.lit(None).cast(kind).alias("component"), F.lit(None).cast(kind).alias("first"))
    return joined.select(alone.columns).union(alone).select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce("component", "first", "id").alias("component_id"),
    ).withColumn("kept", F.col(id_col) == F.col("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents of a folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
