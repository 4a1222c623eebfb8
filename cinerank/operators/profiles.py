"""Viewer profiles: current snapshot, selection, validation, canonical lists, merge.

Profiles are versioned: a viewer may have several rows, stored in any order.
The current profile is the version with the greatest ``updated_at``; equal
timestamps are resolved by the greatest preferred_genres, then favorite_movies,
then average_watch_time, then favorite_actors (null lowest, code-point order).

The snapshot is a grouped ``max`` over a struct in that order. Spark orders
struct fields with null lowest, so the struct order is the tie-break, and a
viewer with very many versions is reduced by map-side partial aggregation
rather than sorted in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import canonical_list, is_blank, nonempty_token_set, token_set

PROFILE_COLUMNS = ["user_id", "favorite_movies", "favorite_actors", "average_watch_time",
                   "preferred_genres", "updated_at"]
# Fields compared, in order, to choose among a viewer's versions.
VERSION_ORDER = ["updated_at", "preferred_genres", "favorite_movies", "average_watch_time",
                 "favorite_actors"]
# Requested viewers of the selection jobs when none are given.
DEFAULT_REQUESTED_USERS = ("user_0", "user_7", "user_123456", "user_nobody")
WATCH_TIME_RANGE = (60, 180)


def version_key():
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def profile_latest(profiles: DataFrame) -> DataFrame:
    """One current profile per viewer; exact repeats and file order do not matter."""
    latest = profiles.groupBy("user_id").agg(F.max(version_key()).alias("v"))
    return latest.select("user_id", *[F.col(f"v.{c}").alias(c) for c in VERSION_ORDER]).select(
        *PROFILE_COLUMNS)


def scoring_profiles(profiles: DataFrame) -> DataFrame:
    """The current profiles without favourite people, which no recommendation depends on.

    Favourite people only decide between versions that are alike in all other fields.
    """
    fields = [c for c in VERSION_ORDER if c != "favorite_actors"]
    latest = profiles.groupBy("user_id").agg(F.max(F.struct(*fields)).alias("v"))
    return latest.select("user_id", *[F.col(f"v.{c}").alias(c) for c in fields])


def select_profiles(latest: DataFrame, user_ids) -> DataFrame:
    """Current profiles of the requested viewers, one row per distinct id found.

    ``user_ids`` is a list of ids or a DataFrame with a ``user_id`` column;
    unknown ids give no row. The request is joined as a left semi join, so a
    long request list is shuffled rather than inlined into the plan.
    """
    if isinstance(user_ids, DataFrame):
        wanted = user_ids.select("user_id")
    else:
        ids = list(user_ids)
        wanted = latest.sparkSession.createDataFrame([(i,) for i in ids], "user_id string")
    return latest.join(wanted.distinct(), "user_id", "left_semi")


def normalize_profile_lists(latest: DataFrame) -> DataFrame:
    """Rewrite the three comma lists in canonical form: ``a, b, c``."""
    return latest.select(
        "user_id",
        canonical_list("favorite_movies").alias("favorite_movies"),
        canonical_list("favorite_actors").alias("favorite_actors"),
        canonical_list("preferred_genres").alias("preferred_genres"),
        "average_watch_time", "updated_at")


def profile_quarantine(profiles: DataFrame) -> DataFrame:
    """Profile rows the recommender cannot score normally, with sorted issue names."""
    lo, hi = WATCH_TIME_RANGE
    w = F.col("average_watch_time")

    def blank_or_null(c):
        return F.col(c).isNull() | is_blank(c)

    issues = F.array_compact(F.array(
        F.when(blank_or_null("favorite_movies"), F.lit("no_favorites")),
        F.when(blank_or_null("preferred_genres"), F.lit("no_genres")),
        F.when(w.isNull(), F.lit("no_watch_time")),
        F.when((w < lo) | (w > hi), F.lit("odd_watch_time")),
    ))
    return (profiles.select("user_id", "updated_at", issues.alias("issues"))
            .where(F.size("issues") > 0))


def merge_profiles(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert newer profile versions into a snapshot keyed by ``user_id``.

    The updates are first reduced to one version per viewer; the snapshot and
    the reduced updates then meet in one full outer join on the key, and the
    greater version (by the snapshot's tie-break order) wins. Older or equal
    versions change nothing, so repeating a merge is a no-op.
    """
    incoming = profile_latest(updates)
    b = base.select("user_id", version_key().alias("b"))
    u = incoming.select("user_id", version_key().alias("u"))
    merged = b.join(u, "user_id", "full_outer").select(
        "user_id",
        F.when(F.col("b").isNull(), F.col("u"))
        .when(F.col("u").isNull(), F.col("b"))
        .when(F.col("u") > F.col("b"), F.col("u"))
        .otherwise(F.col("b")).alias("v"))
    return merged.select("user_id", *[F.col(f"v.{c}").alias(c) for c in VERSION_ORDER]).select(
        *PROFILE_COLUMNS)


def viewer_features(latest: DataFrame) -> DataFrame:
    """Parsed lists of the current profiles, as the recommender needs them.

    ``genre_tokens`` keeps empty parts (an empty label can match), favourites
    drop them; null text gives empty arrays.
    """
    return latest.select(
        "user_id",
        token_set("preferred_genres").alias("genre_tokens"),
        nonempty_token_set("favorite_movies").alias("favorites"),
        F.col("average_watch_time").alias("watch_time"))


def requested(ids: Iterable[str] | None) -> list[str]:
    return list(DEFAULT_REQUESTED_USERS if ids is None else ids)
