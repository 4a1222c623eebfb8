"""Join helpers for skewed keys.

A single key may hold a large share of the rows (one genre set preferred by a
third of all viewers, one popular favourite film). ``hot_key_join`` splits only
such keys: it counts rows per key on the large side (a grouped count, reduced
map-side), marks keys above ``rows_per_bucket`` as hot, and spreads each hot
key over ``ceil(rows / rows_per_bucket)`` salt values. Rows of the large side
get a salt from a hash of a unique column; the small side's rows of a hot key
are copied once per salt value, all other rows once. Cold keys therefore join
exactly as in a plain equi-join, with no copies.

The hot-key table has at most ``total rows / rows_per_bucket`` entries, so its
size is bounded by construction; it is counted before it is broadcast, and
joined without a broadcast hint when the count exceeds ``MAX_HOT_KEYS``.
Adaptive execution's skew handling remains on as a second line of defence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
BUCKETS = "_buckets"
ROWS = "rows"
# Large-side rows per salt value of a hot key, and the most salt values a key gets.
DEFAULT_ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 4096
# Most hot keys broadcast to every task.
MAX_HOT_KEYS = 100_000
# Rows that one task gets of a table dealt by key.
ROWS_PER_TASK = 500_000


def deal(rows: DataFrame, count: int, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal rows over tasks by key, over more tasks for more rows.

    A task's memory then doesn't grow with the table, and steps that group by the keys and
    further columns need no other shuffle.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(tasks, -(-count // rows_per_task)), *keys)


def hot_keys(counts: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Keys whose row count exceeds ``rows_per_bucket``, with their salt count."""
    key_cols = [c for c in counts.columns if c != ROWS]
    buckets = F.least(F.ceil(F.col(ROWS) / F.lit(float(rows_per_bucket))), F.lit(MAX_BUCKETS))
    return (counts.where(F.col(ROWS) > F.lit(rows_per_bucket))
            .select(*key_cols, buckets.cast("long").alias(BUCKETS)))


def hot_key_join(large: DataFrame, small: DataFrame, keys: Sequence[str], salt_source: str,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, counts: DataFrame | None = None,
                 how: str = "inner") -> DataFrame:
    """Equi-join ``large`` to ``small`` on ``keys``, splitting hot keys only.

    ``counts`` may give rows per key of ``large`` (columns: a subset of
    ``keys`` and ``rows``) when the caller already has them; otherwise they
    are counted on ``keys``. ``salt_source`` is a column of ``large`` that
    spreads its rows evenly, such as a unique id.
    """
    keys = list(keys)
    if rows_per_bucket < 1:
        raise ValueError(f"rows_per_bucket must be positive, got {rows_per_bucket!r}")
    if counts is None:
        counts = large.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS))
    hot = hot_keys(counts, rows_per_bucket)
    n_hot = hot.count()
    if n_hot == 0:
        return large.join(small, keys, how)
    hot_keys_cols = [c for c in hot.columns if c != BUCKETS]
    hot_side = F.broadcast(hot) if n_hot <= MAX_HOT_KEYS else hot
    n_buckets = F.coalesce(F.col(BUCKETS), F.lit(1).cast("long"))
    salted_large = (large.join(hot_side, hot_keys_cols, "left")
                    .withColumn(SALT, F.pmod(F.xxhash64(F.col(salt_source)), n_buckets))
                    .drop(BUCKETS))
    copies = (small.join(hot_side, hot_keys_cols, "left")
              .withColumn(SALT, F.explode(F.sequence(F.lit(0).cast("long"), n_buckets - F.lit(1))))
              .drop(BUCKETS))
    return salted_large.join(copies, keys + [SALT], how).drop(SALT)
