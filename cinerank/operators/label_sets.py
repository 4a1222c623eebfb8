"""An index of label sets by the subsets they contain.

To find the sets most similar to a viewer's labels ``U`` without comparing ``U`` with
every set that shares a label, each set ``G`` is filed under all its non-empty subsets.
``U`` then looks up its own subsets. How many rows share exactly ``i`` labels with
``U`` follows from the counts filed under its subsets alone (inclusion and exclusion),
so the tiers that hold the nearest rows are known before any pair of sets is formed.

Sets of up to ``INDEXED_LABELS`` labels are indexed, which covers nearly every film.
Larger ones are compared with each ``U`` they share a label with.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest indexed set; a set of n labels is filed under 2**n - 1 subsets.
INDEXED_LABELS = 4


def label_subsets(labels: Column, most: int = INDEXED_LABELS) -> Column:
    """All non-empty subsets of up to ``most`` distinct labels, each in ascending order."""
    ordered = F.array_sort(labels)

    def grow(subset: Column) -> Column:
        later = F.filter(ordered, lambda label: label > F.element_at(subset, -1))
        return F.transform(later, lambda label: F.concat(subset, F.array(label)))

    sizes = [F.transform(ordered, lambda label: F.array(label))]
    for _ in range(most - 1):
        sizes.append(F.flatten(F.transform(sizes[-1], grow)))
    return F.concat(*sizes)


def set_index(sets: DataFrame) -> DataFrame:
    """The small sets ``G`` filed under their subsets ``S``, with their size ``labels``."""
    return sets.where(F.size("G") <= INDEXED_LABELS).select(
        "*", F.size("G").alias("labels"), F.explode(label_subsets(F.col("G"))).alias("S"))


def large_set_pairs(user_sets: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of ``U`` and a set too large for the index that share a label, with their overlap ``shared``."""
    large = sets.where(F.size("G") > INDEXED_LABELS)
    u_labels = user_sets.select("U", F.explode("U").alias("label"))
    g_labels = large.select("G", F.explode("G").alias("label"))
    pairs = u_labels.join(g_labels, "label").groupBy("U", "G").agg(F.count(F.lit(1)).cast("int").alias("shared"))
    return pairs.join(large, "G").withColumn("labels", F.size("G"))


def overlap_counts(user_sets: DataFrame, sets: DataFrame, *counts: str) -> DataFrame:
    """How many rows share exactly ``shared`` labels with each ``U``, by number of ``labels``.

    ``user_sets`` has distinct ``U``; ``sets`` has distinct ``G`` and the columns ``counts``,
    which are summed over the sets of each size and overlap. Only overlaps that occur are returned.
    """
    filed = set_index(sets).groupBy("S", "labels").agg(*[F.sum(c).alias(c) for c in counts])
    # A set that shares j labels with U is met comb(j, i) times through subsets of size i.
    met = (user_sets.select("U", F.explode(label_subsets(F.col("U"))).alias("S")).join(filed, "S")
           .groupBy("U", "labels").agg(*[
               F.sum(F.when(F.size("S") == i, F.col(c)).otherwise(0)).alias(f"{c}_{i}")
               for c in counts for i in range(1, INDEXED_LABELS + 1)]))

    def exactly(count: str, i: int) -> Column:
        return sum((F.col(f"{count}_{j}") * ((-1) ** (j - i) * comb(j, i))
                    for j in range(i + 1, INDEXED_LABELS + 1)), F.col(f"{count}_{i}"))

    small = met.select("U", "labels", F.inline(F.array(*[
        F.struct(F.lit(i).alias("shared"), *[exactly(c, i).alias(c) for c in counts])
        for i in range(1, INDEXED_LABELS + 1)])))
    large = large_set_pairs(user_sets, sets).groupBy("U", "labels", "shared").agg(*[F.sum(c).alias(c) for c in counts])
    return small.unionByName(large).groupBy("U", "labels", "shared").agg(
        *[F.sum(c).alias(c) for c in counts]).where(sum(F.col(c) for c in counts) > 0)


def sets_in_tiers(tiers: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of chosen tiers: those with the tier's number of ``labels`` that share exactly ``shared`` with ``U``.

    Each set is reached once, through its intersection with ``U``.
    """
    subsets = F.filter(label_subsets(F.col("U")), lambda subset: F.size(subset) == F.col("shared"))
    small = (tiers.where(F.col("labels") <= INDEXED_LABELS).withColumn("S", F.explode(subsets))
             .join(set_index(sets).select("G", "S", "labels"), ["S", "labels"])
             .where(F.size(F.array_intersect("G", "U")) == F.col("shared")).select(*tiers.columns, "G"))
    large_tiers = tiers.where(F.col("labels") > INDEXED_LABELS)
    pairs = large_set_pairs(large_tiers.select("U").distinct(), sets).select("U", "G", "labels", "shared")
    large = large_tiers.join(pairs, ["U", "labels", "shared"]).select(*tiers.columns, "G")
    return small.unionByName(large)
