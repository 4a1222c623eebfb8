"""Removal of long passages that occur earlier in the corpus, by a distributed suffix sort.

A passage repeats if all of its LENGTH-byte strings do. Sorting every suffix of
the corpus would find them, but nearly all suffixes can be ruled out first:

1. In every LENGTH-byte string the run of GRAM bytes with the smallest hash is
   its anchor. Equal strings have equal anchors. Neighbouring strings mostly
   share theirs and form a run, so only one row per run is shuffled.
2. Runs are brought together by anchor. A run that equals an earlier one as a
   whole is a repeat. A run whose anchor stands in no other run is new.
3. What remains are runs that share an anchor but differ somewhere: the edges
   of repeated passages. Their suffixes are sorted. Two suffixes are compared
   by their longest common extension, found by binary search over prefix
   hashes. Suffixes that agree on LENGTH bytes are compared byte by byte.
   An anchor that stands in very many runs would make one task grow with the
   corpus. Its strings are dealt out one by one, by their own bytes.

All suffixes of a group are compared with one of them at once and split by the
result, which takes the same logarithmic comparisons as merging sorted halves
but works on whole arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import md5
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cinerank.llm.columns import whole_text
from cinerank.llm.hashing import mix, prefix_hashes, span_hashes
from cinerank.session import materialize

LENGTH = 100
GRAM = 32
#: Runs that one call sorts, about; anchors with more are split up.
SHARD_RUNS = 20_000
#: Strings of busy anchors that a task remembers at a time.
SEEN_STRINGS = 100_000


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` consecutive values."""
    out, span = values, 1
    while span < width:
        step = min(span, width - span)
        out = best(out[:-step], out[step:])
        span += step
    return out


def runs_of(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same anchor.

    Returns the start of each run, its number of strings, the anchor's hash,
    the hash of all its bytes, and whether a string may occur twice within it.
    """
    width = length - GRAM + 1
    prefixes = prefix_hashes(np.frombuffer(text, dtype=np.uint8))
    at = np.arange(len(text) - GRAM + 1)
    grams = mix(span_hashes(prefixes, at, at + GRAM))
    anchors = sliding(np.minimum, grams, width)
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    counts = np.diff(starts, append=len(anchors))
    own = anchors[starts]
    # A gram is an anchor if no string that holds it has a smaller one.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), anchors, np.zeros(width - 1, np.uint64)])
    places = grams[sliding(np.maximum, padded, width) == grams]
    loops = np.zeros(len(starts), dtype=bool)
    if len(places) > len(starts):
        values, uses = np.unique(places, return_counts=True)
        loops = uses[np.searchsorted(values, own)] > 1
    content = mix(span_hashes(prefixes, starts, starts + counts + length - 1) + counts.astype(np.uint64))
    return starts, counts, own, content, loops


def find_runs(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """One row per run. Runs seen earlier in the same batch are known repeats and dealt out by content alone."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("id", kind="stable")
            found, ids = [], []
            for id_, text in zip(batch["id"], batch["text"]):
                text = text.encode()
                if len(text) >= length:
                    found.append(runs_of(text, length))
                    ids.append(id_)
            if not found:
                continue
            starts, counts, anchors, content, loops = map(np.concatenate, zip(*found))
            order = np.lexsort((content, anchors))
            same = (np.diff(anchors[order]) == 0) & (np.diff(content[order]) == 0)
            repeat = np.zeros(len(order), dtype=bool)
            repeat[order[1:]] = same
            spread = mix(np.arange(len(order), dtype=np.uint64) + content)
            yield pd.DataFrame({
                "id": np.repeat(np.array(ids), [len(f[0]) for f in found]),
                "place": starts.astype(np.int64) << 32 | counts, "anchor": np.where(repeat, spread, anchors).view(np.int64),
                "content": content.view(np.int64), "kind": np.where(repeat, 2, loops).astype("int8"),
            })
    return run


def common_extension(prefixes: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """How many bytes the suffixes at ``left`` and ``right`` have in common, up to ``length``."""
    low, high = np.zeros(len(left), dtype=np.int64), np.full(len(left), length)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = span_hashes(prefixes, left, left + middle) == span_hashes(prefixes, right, right + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, suffixes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``length`` bytes, equal ones as given.

    Returns the order and, along it, whether each suffix equals the one before.
    """
    prefixes = prefix_hashes(data)
    order, equal = np.arange(len(suffixes)), np.zeros(len(suffixes), dtype=bool)
    # Places in the order that are not settled yet, and the group each belongs to.
    at, group = np.arange(len(suffixes)), np.zeros(len(suffixes), dtype=np.int64)
    while len(at):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        pivot = np.repeat(order[at[first]], np.diff(first, append=len(at)))
        mine, other = suffixes[order[at]], suffixes[pivot]
        common = common_extension(prefixes, mine, other, length)
        settled = common == length
        after = np.minimum(common, length - 1)
        byte = np.where(settled, 0, data[mine + after])
        side = np.where(settled, 0, np.where(byte > data[other + after], 1, -1))
        # Suffixes on either side lie the nearer to the pivot, the more they share with it.
        key = (group * (2 * length + 1) + side * (length - common) + length) * 256 + byte
        sort = np.argsort(key, kind="stable")
        key, settled, order[at] = key[sort], settled[sort], order[at][sort]
        new = np.diff(key, prepend=-1) != 0
        equal[at] = settled & ~new
        group = np.cumsum(new)
        more = ~settled & (np.bincount(group)[group] > 1)
        at, group = at[more], group[more]
    neighbours = np.flatnonzero(equal)
    for part in np.array_split(neighbours, len(neighbours) // 50_000 + 1):
        here, there = suffixes[order[part]], suffixes[order[part - 1]]
        view = np.lib.stride_tricks.sliding_window_view(data, length)
        equal[part] = (view[here] == view[there]).all(axis=1)
    return order, equal


def repeated_strings(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The strings of runs that occur in an earlier run or earlier in the same one, as places.

    A row without content is a single string that is known to be a repeat.
    """
    def find(runs: pd.DataFrame) -> pd.DataFrame:
        listed = runs["content"].str.len() == 0
        known = pd.DataFrame({"id": runs["id"], "place": runs["start"].to_numpy() << 32 | 1})[listed]
        if listed.all():
            return known
        runs = runs[~listed].sort_values(["id", "start"], kind="stable")
        sizes = runs["content"].str.len().to_numpy()
        counts, offsets = sizes - length + 1, np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(runs)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        data = np.frombuffer(b"".join(runs["content"]), dtype=np.uint8)
        order, equal = sort_suffixes(data, offsets[owner] + within, length)
        found = np.sort(order[equal])
        # Neighbouring strings of a run become one place.
        first = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(owner[found], prepend=-1) != 0))
        starts = runs["start"].to_numpy()[owner[found[first]]] + within[found[first]]
        repeats = pd.DataFrame({"id": runs["id"].to_numpy()[owner[found[first]]],
                                "place": starts << 32 | np.diff(first, append=len(found))})
        return pd.concat([known, repeats]) if len(known) else repeats
    return find


def single_strings(runs: list[tuple], length: int) -> Iterator[tuple]:
    """Each string of the runs as a run of its own, with a hash of its bytes as the anchor.

    Strings seen shortly before are known repeats. They need no content and
    are dealt out by number, so that a frequent string does not gather in one task.
    """
    seen: set[bytes] = set()
    number = 0
    for id_, _, start, content in sorted(runs, key=lambda run: (run[0], run[2])):
        for at in range(len(content) - length + 1):
            own, number = content[at:at + length], number + 1
            if own in seen:
                yield id_, number, start + at, b""
                continue
            if len(seen) == SEEN_STRINGS:
                seen.clear()
            seen.add(own)
            yield id_, int.from_bytes(md5(own).digest()[:8], "little", signed=True), start + at, own


def cut_runs(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The bytes of the runs listed beside each text, those of busy anchors string by string."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, busy = [], []
            for id_, text, runs in zip(batch["id"], batch["text"], batch["runs"]):
                if runs is not None:
                    text = text.encode()
                    for r in runs:
                        start = r["place"] >> 32
                        (busy if r["busy"] else rows).append((
                            id_, r["anchor"], start, text[start:start + (r["place"] & 0xFFFFFFFF) + length - 1]))
            columns = ["id", "anchor", "start", "content"]
            yield pd.DataFrame(rows, columns=columns)
            strings = single_strings(busy, length)
            while part := list(islice(strings, SEEN_STRINGS)):
                yield pd.DataFrame(part, columns=columns)
    return cut


def remove_places(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Each text without the bytes of its repeated strings."""
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for id_, text, places in zip(batch["id"], batch["text"], batch["places"]):
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                if places is not None:
                    starts, counts = places >> 32, places & 0xFFFFFFFF
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + counts + length - 1, -1)
                covered = np.cumsum(edges)[:-1] > 0
                bounds = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                rows.append((id_, len(data), int(covered.sum()), len(bounds), bounds, data[~covered].tobytes()))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "spans", "kept"]).assign(
                spans=[[list(map(int, span)) for span in row[4]] for row in rows])
    return remove


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string which also starts earlier.

    Earlier means in a document with a smaller id, or further to the front of
    the same document. Strings never cross documents and are judged on the
    input. Returns one row per document: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed stretches), ``spans`` (their start and end in
    bytes) and ``kept`` (the remaining UTF-8 bytes, joined; a cut may fall
    within a character).

    A missing text counts as empty; texts shorter than ``length`` stay whole.
    Ids must be unique: rows that repeat an id are treated as one document's.
    Other columns are ignored. An empty table gives an empty one.
    """
    if length <= GRAM:
        raise ValueError(f"length must exceed {GRAM} bytes")
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    runs = texts.mapInPandas(
        find_runs(length), f"id {kind}, place long, anchor long, content long, kind byte").repartition("anchor")
    same, near = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    repeat = (F.col("kind") == 2) | (F.col("id") > F.min("id").over(same))
    shared = (F.col("kind") == 1) | (F.min("content").over(near) != F.max("content").over(near))
    # True: the whole run is a repeat. False: some of its strings may be.
    judged = materialize(runs.withColumn("repeat", F.when(repeat, True).when(shared, False)).where(
        F.col("repeat").isNotNull()).select("id", "place", "anchor", "repeat"))

    unsure = judged.where(~F.col("repeat"))
    # At most one row for every SHARD_RUNS runs.
    busy = unsure.groupBy("anchor").count().where(F.col("count") > SHARD_RUNS).select("anchor", F.lit(True).alias("busy"))
    unsure = unsure.join(F.broadcast(busy), "anchor", "left").withColumn("busy", F.coalesce("busy", F.lit(False)))
    strings = F.col("place").bitwiseAND(F.lit(0xFFFFFFFF))
    pieces = unsure.agg(F.sum(F.when(F.col("busy"), strings).otherwise(1))).first()[0] or 0
    shards = max(1, round(pieces / SHARD_RUNS))
    listed = unsure.groupBy("id").agg(F.collect_list(F.struct("place", "anchor", "busy")).alias("runs"))
    edges = texts.join(listed, "id", "left").mapInPandas(
        cut_runs(length), f"id {kind}, anchor long, start long, content binary"
    ).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard").applyInPandas(
        repeated_strings(length), f"id {kind}, place long")
    places = judged.where("repeat").select("id", "place").union(edges).groupBy("id").agg(
        F.collect_list("place").alias("places"))
    return texts.join(places, "id", "left").mapInPandas(remove_places(length), (
        f"id {kind}, n_bytes long, n_removed long, n_spans long, spans array<array<long>>, kept binary"
    )).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Removed stretches and a digest of the bytes that stay, for all documents of a folder."""
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
