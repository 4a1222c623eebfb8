"""Exact k-nearest films by genre cosine, computed per signature.

The k films nearest a viewer depend only on the viewer's signature U (known
preferred labels), so the search runs once per distinct U and is then joined
to the viewers. The per-signature search is exact and never forms the
viewers x films product:

1. Film rows are grouped by film signature G. Within one G every row has the
   same similarity to any U, so only the first k rows of a G in the tie order
   (tconst, rating desc, votes desc) can ever be chosen; a partial top-k
   window keeps them before any shuffle.
2. An index of the subsets of each G tells how many rows share i of their b
   labels with U, without forming pairs of sets (see ``label_sets``). Similarity
   depends on i and b alone, so these counts are its tiers.
3. A tier is read only if fewer than k rows lie in strictly better ones. Its sets
   are looked up in the index, and only the first (k - rows ahead) rows of each
   are expanded. So the pairs formed grow with k, not with all overlapping sets.
4. Zero-similarity rows fill the pool when fewer than k rows overlap U. The
   first such rows in tie order are always among the first k catalog rows
   overall, because at most (number of overlapping rows) of those overlap
   U. Those k rows are a bounded scalar array, filtered per U, with no join.
5. The union is ranked per U and cut at k.

Ties: tconst ascending, then averageRating descending, then numVotes
descending, nulls last. Catalog rows are the unit, so a film repeated by its
ratings can take two places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.scoring import cosine_from_counts
from cinerank.operators.features import item_signature
from cinerank.operators.joins import DEFAULT_ROWS_PER_BUCKET, hot_key_join
from cinerank.operators.label_sets import overlap_counts, sets_in_tiers
from cinerank.session import materialize

DEFAULT_K = 200
# Largest k a pool may ask for: the zero-similarity fill inlines k rows.
MAX_K = 10_000

ITEM_COLUMNS = ["tconst", "primaryTitle", "genres", "runtimeMinutes", "averageRating", "numVotes"]


def tie_order():
    return [F.col("tconst").asc(), F.col("averageRating").desc_nulls_last(),
            F.col("numVotes").desc_nulls_last()]


def check_k(k: int) -> int:
    if not isinstance(k, int) or k < 1 or k > MAX_K:
        raise ValueError(f"k must be an integer in [1, {MAX_K}], got {k!r}")
    return k


def catalog_items(catalog: DataFrame) -> DataFrame:
    """Catalog rows with their film signature ``G``."""
    return catalog.select(*ITEM_COLUMNS, item_signature().alias("G"))


def nearest_sets(sigs: DataFrame, heads: DataFrame, k: int) -> DataFrame:
    """The film signatures that can hold a viewer signature's k nearest rows.

    ``heads`` has at most the first k rows of each ``G``. Returns U, G, similarity and
    ``ahead``, the rows that are strictly nearer.
    """
    sets = materialize(heads.groupBy("G").agg(F.count(F.lit(1)).alias("g_rows")))
    by_size = overlap_counts(sigs, sets, "g_rows").withColumn(
        "similarity", cosine_from_counts("shared", F.size("U"), F.col("labels")))
    through_tier = Window.partitionBy("U").orderBy(F.col("similarity").desc())
    same_tier = Window.partitionBy("U", "similarity")
    tiers = (by_size.withColumn("ahead", F.sum("g_rows").over(through_tier) - F.sum("g_rows").over(same_tier))
             .where(F.col("ahead") < k).select("U", "labels", "shared", "similarity", "ahead"))
    return sets_in_tiers(tiers, sets).select("U", "G", "similarity", "ahead")


def signature_pool(user_sigs: DataFrame, items: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k nearest catalog rows of every distinct viewer signature ``U``.

    ``user_sigs`` has a column ``U``; ``items`` comes from ``catalog_items``.
    Returns U, pool_rank, similarity and the item columns.
    """
    check_k(k)
    return _nearest_rows(user_sigs, items, k, tie_order())


def _nearest_rows(user_sigs: DataFrame, items: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The k nearest rows of each signature, rows of equal similarity taken in ``order``."""
    sigs = user_sigs.select("U").distinct()
    in_signature = Window.partitionBy("G").orderBy(*order)
    heads = items.withColumn("g_rank", F.row_number().over(in_signature)).where(F.col("g_rank") <= k)
    positive = (nearest_sets(sigs, heads, k).join(heads, "G")
                .where(F.col("g_rank") <= F.lit(k) - F.col("ahead"))
                .select("U", "similarity", *ITEM_COLUMNS))

    first_rows = items.orderBy(*order).limit(k)
    first_array = first_rows.agg(F.collect_list(F.struct(*ITEM_COLUMNS, "G")).alias("rows")).scalar()
    fill = (sigs.withColumn("first_rows", first_array)
            .select("U", F.explode(F.filter("first_rows",
                                            lambda r: ~F.arrays_overlap(r["G"], F.col("U"))))
                    .alias("r"))
            .select("U", F.lit(0.0).alias("similarity"), *[F.col(f"r.{c}").alias(c) for c in ITEM_COLUMNS]))

    in_pool = Window.partitionBy("U").orderBy(F.col("similarity").desc(), *order)
    return (positive.unionByName(fill)
            .withColumn("pool_rank", F.row_number().over(in_pool))
            .where(F.col("pool_rank") <= k))


def viewer_pool(viewers: DataFrame, pool: DataFrame,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Attach each viewer's signature pool: the viewers x k rows of the result.

    ``viewers`` has user_id and U. A signature shared by more than
    ``rows_per_bucket`` viewers is split over several tasks by user_id, so one
    very common signature does not land in one task.
    """
    return hot_key_join(viewers, pool, ["U"], "user_id", rows_per_bucket)


def knn_pool(viewers: DataFrame, items: DataFrame, k: int = DEFAULT_K,
             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each viewer's k nearest catalog rows, before favourites or ratings."""
    pool = signature_pool(viewers, items, k)
    return viewer_pool(viewers, pool, rows_per_bucket)


def approx_signature_pool(user_sigs: DataFrame, items: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """A cheaper pool: the same similarity tiers, without the exact tie order.

    Every returned row lies in a tier at least as good as the k-th nearest, so
    all rows are within the exact pool's similarity bound; within the last tier
    rows are taken in the order of a hash, which is shorter to compare than the
    full tie order.
    """
    check_k(k)
    chosen = _nearest_rows(user_sigs, items, k, [F.xxhash64("tconst", "averageRating", "numVotes")])
    shown_order = Window.partitionBy("U").orderBy(F.col("similarity").desc(), *tie_order())
    return chosen.withColumn("pool_rank", F.row_number().over(shown_order))
