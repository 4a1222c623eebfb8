"""Sampled viewer profiles, drawn from the film, person and genre tables.

For trying the recommender on a cohort of any size, each sampled profile
gets 3 to 6 favourite films drawn from the film table, 3 to 6 favourite
people drawn from the person table (both with replacement), a watch time of
60 to 180 minutes, and 2 to 4 distinct preferred genres drawn from the
catalog's genre vocabulary. Lists are written as text joined by ``", "``, as
in the profile table.

Every draw is a hash of (seed, profile number, field, slot), so the output
depends only on the inputs and the seed, never on partitioning or on which
task ran first. Ids are drawn by position: distinct ids are spread over hash
buckets, numbered inside each bucket by a per-bucket window, and offset by
the sizes of the buckets before them, so every id gets a dense position
without one task ever numbering the whole table. A draw is then an equi-join
on position; the bucket-size table has at most ``ID_BUCKETS`` rows and is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Inclusive ranges of the sampled fields: films, people, watch minutes, genres.
FAVORITE_FILMS = (3, 6)
FAVORITE_PEOPLE = (3, 6)
WATCH_MINUTES = (60, 180)
PREFERRED_GENRES = (2, 4)
ID_BUCKETS = 1024
USER_PREFIX = "sampled_"


def format_id_list(ids: Column, prefix: str = "") -> Column:
    """Join ids into list text, ``"a, b, c"``, each id prefixed with ``prefix``."""
    if prefix:
        ids = F.transform(ids, lambda x: F.concat(F.lit(prefix), x))
    return F.array_join(ids, ", ")


def _hash(seed: int, field: str, *cols) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(field), *cols)


def _uniform(seed: int, field: str, lo: int, hi: int, *cols) -> Column:
    """A draw in [lo, hi] from the hash of the given values."""
    return F.lit(lo) + F.pmod(_hash(seed, field, *cols), F.lit(hi - lo + 1))


def positioned_ids(ids: DataFrame, column: str, buckets: int = ID_BUCKETS) -> DataFrame:
    """Distinct non-null ids of ``column`` with a dense position 0..n-1."""
    distinct = ids.select(F.col(column).alias("id")).where(F.col("id").isNotNull()).distinct()
    bucketed = distinct.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    in_bucket = Window.partitionBy("bucket").orderBy("id")
    numbered = bucketed.withColumn("in_bucket", F.row_number().over(in_bucket) - F.lit(1))
    sizes = bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    # At most ``buckets`` rows: one window over them is bounded.
    offsets = sizes.select("bucket", (F.sum("size").over(Window.orderBy("bucket")) - F.col("size"))
                           .alias("offset"))
    return (numbered.join(F.broadcast(offsets), "bucket")
            .select("id", (F.col("offset") + F.col("in_bucket")).alias("position")))


def _drawn_lists(profiles: DataFrame, ids: DataFrame, seed: int, field: str,
                 bounds: tuple[int, int]) -> DataFrame:
    """(n, list text): for each profile, its sampled ids in slot order."""
    total = ids.agg(F.count(F.lit(1))).scalar()
    slots = profiles.select(
        "n", F.explode(F.sequence(F.lit(1).cast("long"),
                                  _uniform(seed, field + ":count", *bounds, F.col("n"))))
        .alias("slot"))
    draws = slots.withColumn("position", F.pmod(_hash(seed, field, F.col("n"), F.col("slot")), total))
    picked = draws.join(ids, "position")
    return (picked.groupBy("n").agg(F.sort_array(F.collect_list(F.struct("slot", "id"))).alias("s"))
            .select("n", format_id_list(F.transform("s", lambda x: x["id"])).alias(field)))


def sample_profiles(spark: SparkSession, films: DataFrame, people: DataFrame, labels: Column,
                    n: int, seed: int = 0, updated_at: Column | None = None) -> DataFrame:
    """``n`` sampled profiles with the profile table's columns.

    ``films`` has ``tconst``, ``people`` has ``nconst``; ``labels`` is an
    array of genre labels (such as the catalog vocabulary). Profiles with no
    film or person to draw from are left out of the join, so both tables
    must be non-empty. ``updated_at`` defaults to the current time.
    """
    if not isinstance(n, int) or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    profiles = spark.range(n).select(F.col("id").alias("n"))
    film_lists = _drawn_lists(profiles, positioned_ids(films, "tconst"), seed, "favorite_movies",
                              FAVORITE_FILMS)
    people_lists = _drawn_lists(profiles, positioned_ids(people, "nconst"), seed, "favorite_actors",
                                FAVORITE_PEOPLE)
    lo, hi = PREFERRED_GENRES
    genre_count = _uniform(seed, "genres:count", lo, hi, F.col("n"))
    # The labels become a column first: a subquery cannot sit inside a lambda.
    shuffled = F.array_sort(F.transform(
        F.col("labels"), lambda label: F.struct(_hash(seed, "genres", F.col("n"), label).alias("h"),
                                       label.alias("label"))))
    genres = F.transform(F.slice(shuffled, F.lit(1), genre_count.cast("int")), lambda x: x["label"])
    base = profiles.withColumn("labels", labels).select(
        "n",
        F.concat(F.lit(USER_PREFIX), (F.col("n") + F.lit(1)).cast("string")).alias("user_id"),
        _uniform(seed, "watch", *WATCH_MINUTES, F.col("n")).cast("int").alias("average_watch_time"),
        format_id_list(genres).alias("preferred_genres"))
    stamp = F.current_timestamp() if updated_at is None else updated_at
    return (base.join(film_lists, "n").join(people_lists, "n")
            .select("user_id", "favorite_movies", "favorite_actors", "average_watch_time",
                    "preferred_genres", stamp.cast("timestamp").alias("updated_at")))
