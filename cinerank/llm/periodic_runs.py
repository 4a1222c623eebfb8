"""Periodic runs: stretches of words that repeat themselves at a fixed distance.

Generated pages, broken scrapes and looping model output repeat a phrase over
and over. Such a stretch has a period q: every word equals the one q places on.

Each text's suffixes are sorted by prefix doubling. Classes of suffixes that share
a prefix then merge by falling length of that prefix, as Kruskal's algorithm
merges trees: union-find names the class, and each class keeps its positions in
order. Two positions that become neighbours in a class at a distance no greater
than their common prefix start a repetition, and the distance is its smallest
period: a smaller one would have put another position of the class between them.

Texts are independent, so the work is a column function: nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from cinerank.llm.columns import whole_text
from cinerank.llm.hashing import BASE, mix, powers

#: Bytes of text that are split into words at a time, which bounds a task's memory.
PORTION = 1 << 20
RUNS = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def prefix_classes(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are alike."""
    ranks = [np.unique(words, return_inverse=True)[1]]
    while ranks[-1].max() < len(words) - 1:
        last, width = ranks[-1], 1 << (len(ranks) - 1)
        after = np.zeros(len(words), dtype=np.int64)
        after[:-width] = last[width:] + 1
        ranks.append(np.unique(last * (len(words) + 1) + after, return_inverse=True)[1])
    return ranks


def common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and at ``b`` share at their beginning."""
    shared = np.zeros(len(a), dtype=np.int64)
    n = len(ranks[0])
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = np.maximum(x, y) + (1 << level) <= n
        alike = inside & (ranks[level][np.where(inside, x, 0)] == ranks[level][np.where(inside, y, 0)])
        shared += alike.astype(np.int64) << level
    return shared


def neighbours_by_class(edges: list[tuple[int, int, int]], repeats: int) -> Iterator[tuple[int, int]]:
    """Pairs of positions, the earlier one first, that become neighbours while suffix classes merge.

    ``edges`` hold the common prefix and the two positions of suffixes that are next
    to each other in sorted order, longest prefix first. Only pairs that are close
    enough for ``repeats`` repetitions are returned.
    """
    parent: dict[int, int] = {}
    # Positions are held negated: a repetition's later suffixes merge first, so new ones go to the end.
    members: dict[int, list[int]] = {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for shared, level in groupby(edges, key=lambda edge: edge[0]):
        moved: list[int] = []
        for _, a, b in level:
            for x in (a, b):
                if x not in parent:
                    parent[x], members[x] = x, [-x]
            small, large = sorted((root(a), root(b)), key=lambda x: len(members[x]))
            if small != large:
                parent[small] = large
                for position in members[small]:
                    insort(members[large], position)
                moved += members.pop(small)
        # Only a class that is complete for this prefix length shows who its neighbours are.
        for position in moved:
            own = members[root(-position)]
            place = bisect_left(own, position)
            for i in (place - 1, place):
                if 0 <= i < len(own) - 1 and (own[i + 1] - own[i]) * (repeats - 1) <= shared:
                    yield -own[i + 1], -own[i]


def runs_of(words: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """All maximal periodic runs of a text as rows of start, length and period, in that order."""
    none = np.empty((0, 3), dtype=np.int64)
    ranks = prefix_classes(words)
    order = np.argsort(ranks[-1])
    shared = common_prefixes(ranks, order[:-1], order[1:])
    long = np.flatnonzero(shared >= shortest_overlap(min_length, min_repeats))
    long = long[np.argsort(-shared[long], kind="stable")]
    edges = list(zip(shared[long].tolist(), order[long].tolist(), order[long + 1].tolist()))
    pairs = np.array(list(neighbours_by_class(edges, min_repeats)), dtype=np.int64)
    if not len(pairs):
        return none
    first, second = pairs.T
    ends, periods = second + common_prefixes(ranks, first, second), second - first
    # All pairs of a run agree on its end and period; the earliest stands at its start.
    by_run = np.lexsort((first, periods, ends))
    ends, periods, first = ends[by_run], periods[by_run], first[by_run]
    fresh = np.ones(len(ends), dtype=bool)
    fresh[1:] = (ends[1:] != ends[:-1]) | (periods[1:] != periods[:-1])
    runs = np.stack([first, ends - first, periods], axis=1)[fresh]
    runs = runs[runs[:, 1] >= np.maximum(min_length, min_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def shortest_overlap(min_length: int, min_repeats: int) -> int:
    """The fewest words that a run shares with itself when moved by its period."""
    return min(max(min_length, min_repeats * q) - q for q in range(1, min_length + 1))


def repeats_itself(words: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the texts in which some ``width`` words in a row occur twice.

    ``words`` are hashes, and ``text`` gives the number of the text that each belongs to.
    Equal words hash alike, so no such text is missed; a chance match costs time only.
    """
    starts = len(words) - width + 1
    if starts < 1:
        return np.empty(0, dtype=np.int64)
    weights = powers(BASE, width + 1)
    hashes = text[:starts].astype(np.uint64) * weights[width]
    mixed = mix(words.astype(np.uint64))
    for i in range(width):
        hashes += mixed[i:starts + i] * weights[i]
    within = text[:starts] == text[width - 1:]
    hashes, owners = hashes[within], text[:starts][within]
    order = np.argsort(hashes)
    again = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
    return np.unique(owners[again])


def portions(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Texts in turn, as many at a time as have ``PORTION`` bytes together; a longer text comes alone."""
    some, size = [], 0
    for text in texts:
        own = (text or "").encode()
        if some and size + len(own) > PORTION:
            yield some
            some, size = [], 0
        some.append(own)
        size += len(own)
    if some:
        yield some


def search(texts: list[bytes], width: int, min_length: int, min_repeats: int) -> Iterator[tuple]:
    """The runs of each text (starts, lengths and periods) and its collapsed text."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split], dtype=np.int64)
    hashes = np.fromiter(map(hash, chain.from_iterable(split)), np.int64, sizes.sum())
    repeating = set(repeats_itself(hashes, np.repeat(np.arange(len(sizes)), sizes), width).tolist())
    for i, words in enumerate(split):
        runs = np.empty((0, 3), dtype=np.int64)
        if i in repeating:
            codes: defaultdict[bytes, int] = defaultdict(count().__next__)
            runs = runs_of(np.fromiter(map(codes.__getitem__, words), np.int64), min_length, min_repeats)
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        yield *runs.T, b" ".join(words).decode()


def periodic_runs(text: Column, min_length: int = 6, min_repeats: int = 4) -> Column:
    """Periodic runs of a text, and the text with each of them collapsed to one period.

    Gives a struct of ``starts``, ``lengths`` and ``periods`` (in words, ordered by start,
    then period) and ``collapsed``, the remaining words joined by one space. A run is a
    stretch of at least ``min_length`` words and ``min_repeats`` periods that no
    neighbouring word extends. A word goes if any run holds it after that run's first period.

    Words are separated by ASCII white space. A missing or empty text has no runs and
    collapses to the empty text.
    """
    if min_length < 1 or min_repeats < 2:
        raise ValueError(f"min_length must be positive and min_repeats at least 2, got {min_length}, {min_repeats}")
    width = shortest_overlap(min_length, min_repeats)

    @F.pandas_udf(RUNS)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [row for some in portions(texts) for row in search(some, width, min_length, min_repeats)]
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    return find(text)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its number of periodic runs, the longest one, and digests.

    Of equally long runs the first counts, then the one with the smaller period. Its
    ``exponent_milli`` is the number of periods it holds, in thousandths. Without a run
    these columns are null. ``runs_sha256`` covers all runs and ``collapsed_sha256`` the
    collapsed text.

    Repeated rows each get a row. Other columns are ignored. An empty table gives an empty one.
    """
    found = docs.select(F.col(id_col).alias("id"), periodic_runs(whole_text(text_col)).alias("found")).select(
        "id", F.arrays_zip("found.starts", "found.lengths", "found.periods").alias("runs"), "found.collapsed")
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["starts"], run["lengths"], run["periods"]), F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["lengths"]).alias("shortness"), run["starts"].alias("start"), run["periods"].alias("period"))))
    return found.select(
        "id", "runs", "collapsed", longest.alias("longest")).select(
        F.col("id").alias(id_col),
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.shortness")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-longest.shortness * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
