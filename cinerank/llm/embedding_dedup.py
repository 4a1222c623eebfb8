"""Near-duplicate embeddings by a subspace pigeonhole join.

Vectors are scaled to length one and turned to the principal axes of the
table, so a cosine threshold becomes a limit on the squared distance. The axes
are dealt over a few blocks. Two vectors within the limit must, in at least one
block, lie within that block's equal share of it. Each block is range-joined
under its share, and the union of the candidates is checked exactly.

The join is laid out in tiles. Vectors of a label are cut into strips along the
leading axis, as wide as the distance limit, so only the same and adjacent
strips can hold a link; strips are split further into tiles of bounded size.
Each pair of tiles returns the links counted per vector and one path between
linked vectors, never the pairs themselves. Identical vectors are merged first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank.llm.components import connected_components
from cinerank.session import materialize

SUBSPACES = 8
#: Most vectors of a tile, about.
TILE_ROWS = 1500
#: Pairs compared at a time, about.
PAIRS = 100_000
#: Room for rounding in the distance filters; the cosine itself is compared exactly.
SLACK = 1e-9


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal size as rows of length one."""
    rows = np.stack(vectors.to_numpy()).astype(float)
    # Dividing by the largest part first keeps the squares of extreme values finite.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes of the table's second moments, the widest first, as columns."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            own = unit(batch["vector"])
            total += own.T @ own
        yield pd.DataFrame({"place": np.arange(size * size), "moment": total.ravel()})

    sums = vectors.select("vector").mapInPandas(moments, "place int, moment double").groupBy("place").agg(
        F.sum("moment").alias("moment")).collect()
    total = np.zeros(size * size)
    for row in sums:
        total[row["place"]] = row["moment"]
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def near_in_block(x: np.ndarray, y: np.ndarray, share: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of ``x`` and ``y`` whose squared distance is at most ``share``, some at a time.

    The rows of ``y`` are sorted by their first coordinate, so each row of ``x`` meets only
    those within reach there. Of these, each further coordinate rules out more.
    """
    order, reach = np.argsort(y[:, 0], kind="stable"), sqrt(share)
    y = y[order]
    first = np.searchsorted(y[:, 0], x[:, 0] - reach)
    met = np.searchsorted(y[:, 0], x[:, 0] + reach, side="right") - first
    for rows in np.split(np.arange(len(x)), np.flatnonzero(np.diff(np.cumsum(met) // PAIRS)) + 1):
        i = np.repeat(rows, met[rows])
        j = np.arange(len(i)) - np.repeat(np.cumsum(met[rows]) - met[rows], met[rows]) + first[i]
        apart = np.zeros(len(i))
        for axis in range(x.shape[1]):
            apart += (x[i, axis] - y[j, axis]) ** 2
            close = apart <= share
            i, j, apart = i[close], j[close], apart[close]
        yield i, order[j]


def links_between(left: np.ndarray, right: np.ndarray, axes: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of two tiles reach the cosine. Only pairs that are near in some block are compared in full."""
    share = (2 - 2 * cosine) / SUBSPACES + SLACK
    a, b = left @ axes, right @ axes
    candidate = np.zeros((len(left), len(right)), dtype=bool)
    for block in range(min(SUBSPACES, a.shape[1])):
        for i, j in near_in_block(a[:, block::SUBSPACES], b[:, block::SUBSPACES], share):
            candidate[i, j] = True
    linked = np.zeros_like(candidate)
    i, j = np.nonzero(candidate)
    for at in range(0, len(i), PAIRS):
        own = slice(at, at + PAIRS)
        linked[i[own], j[own]] = np.einsum("ij,ij->i", left[i[own]], right[j[own]]) >= cosine
    return linked


def lowest_reached(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest number reachable by links from each row and each column."""
    while True:
        new_left = np.minimum(left, np.where(linked, right, np.iinfo(np.int64).max).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], np.iinfo(np.int64).max).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def join_tiles(axes: np.ndarray, cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links of one pair of tiles: per vector their number, and a vector it is connected to."""
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable").reset_index(drop=True)
        vectors, weight, ids = unit(rows["vector"]), rows["weight"].to_numpy(), rows["id"].to_numpy()
        itself = (rows["strip"] == rows["other_strip"]).all() and (rows["tile"] == rows["other_tile"]).all()
        a = np.flatnonzero(~rows["is_other"])
        b = a if itself else np.flatnonzero(rows["is_other"])
        if not len(a) or not len(b):
            return pd.DataFrame({"id": ids[:0], "n": weight[:0], "near": ids[:0]})
        linked = links_between(vectors[a], vectors[b], axes, cosine)
        if itself:
            np.fill_diagonal(linked, False)
        low_a, low_b = lowest_reached(linked, a.astype(np.int64), b.astype(np.int64))
        at, low, n = a, low_a, linked @ weight[b]
        if not itself:
            at, low, n = np.append(a, b), np.append(low_a, low_b), np.append(n, weight[a] @ linked)
        return pd.DataFrame({"id": ids[at], "n": n, "near": ids[low]})[n > 0]
    return join


def similar_vectors(table: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``, and group them.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links) and
    ``kept`` (whether that is the row itself).

    Vectors that are missing, empty, zero or hold missing or non-finite parts
    are linked with nothing, as are rows without a label. Only vectors of the
    same dimension are compared. Repeated rows count as vectors of their own.
    Other columns are ignored. An empty table gives an empty one.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector, lambda x: x != 0) & F.col(label_col).isNotNull()
    rows = table.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"),
        F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = materialize(rows.where("usable").groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("weight")))

    found = None
    for size in sorted(r[0] for r in distinct.select(F.size("vector")).distinct().collect()):
        own = links_of_dimension(distinct.where(F.size("vector") == size), size, cosine)
        found = own if found is None else found.union(own)
    alone = rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                        F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if found is None:
        return alone
    found = materialize(found)

    groups = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    merged = (
        distinct.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(groups, "id", "left")
        .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    key = F.when(F.col("usable"), F.col("label"))
    return rows.withColumn("label", key).join(merged, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col(id_col) == F.col("component_id"))


def links_of_dimension(vectors: DataFrame, size: int, cosine: float) -> DataFrame:
    """``id``, ``n`` and ``near`` of ``join_tiles`` over all vectors of one dimension."""
    axes, width = principal_axes(vectors, size), sqrt(2 - 2 * cosine) + SLACK
    leading = axes[:, 0]

    @F.pandas_udf("int")
    def strip(vector: pd.Series) -> pd.Series:
        return pd.Series(np.floor(unit(vector) @ leading / width).astype("int32"))

    cut = materialize(vectors.withColumn("strip", strip("vector")))
    sizes = cut.groupBy("label", "strip").count().select(
        "label", "strip", F.ceil(F.col("count") / TILE_ROWS).alias("tiles"))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles"))
    dealt = cut.join(sizes, ["label", "strip"]).withColumn("tile", tile)
    after = sizes.select("label", (F.col("strip") - 1).alias("strip"), F.col("tiles").alias("tiles_after"))
    before = sizes.select("label", (F.col("strip") + 1).alias("strip"), F.col("tiles").alias("tiles_before"))
    dealt = dealt.join(after, ["label", "strip"], "left").join(before, ["label", "strip"], "left")

    numbers = lambda first, count: F.when(count > first, F.sequence(first, count - 1)).otherwise(
        F.array().cast("array<bigint>"))
    zero = F.lit(0).cast("long")
    # A pair of tiles is named by the strip and tile of its first and the strip and tile of its second member.
    first = lambda strip, tiles: F.transform(tiles, lambda t: F.struct(
        F.col("strip").alias("strip"), F.col("tile").alias("tile"), strip.alias("other_strip"), t.alias("other_tile"),
        F.lit(False).alias("is_other")))
    second = lambda strip, tiles: F.transform(tiles, lambda t: F.struct(
        strip.alias("strip"), t.alias("tile"), F.col("strip").alias("other_strip"), F.col("tile").alias("other_tile"),
        F.lit(True).alias("is_other")))
    pairs = F.concat(
        first(F.col("strip"), numbers(F.col("tile"), F.col("tiles"))),
        second(F.col("strip"), numbers(zero, F.col("tile"))),
        first(F.col("strip") + 1, numbers(zero, F.coalesce("tiles_after", zero))),
        second(F.col("strip") - 1, numbers(zero, F.coalesce("tiles_before", zero))),
    )
    kind = vectors.schema["id"].dataType.simpleString()
    return dealt.select("label", "id", "vector", "weight", F.inline(pairs)).groupBy(
        "label", "strip", "tile", "other_strip", "other_tile").applyInPandas(
        join_tiles(axes, cosine), f"id {kind}, n long, near {kind}")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors of a folder."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
