"""Blended recommendations for every viewer in one distributed job.

Per viewer, the first ``n - d`` rows of the tailored arm and the first ``d``
rows of the diverse arm, with ``d = int(n * ratio)``; a film reached by both
arms is kept once, in its first place, and places are not refilled, so a list
may be shorter than ``n``. ``position`` numbers the rows 1.. per viewer,
tailored rows first, each arm in rank order.

The catalog and the viewer snapshot feed both arms; callers that run the plan
more than once should materialise them first (``cinerank.session.materialize``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.scoring import rating_value, total_score
from cinerank.operators.features import with_user_signature
from cinerank.operators.neighbours import DEFAULT_K, catalog_items, check_k, signature_pool
from cinerank.operators.profiles import select_profiles, viewer_features
from cinerank.operators.ranking import (
    DIVERSE, TAILORED, diverse_lists, first_entries, pack_lists, tailored_lists, viewer_groups, watch_keys,
    watch_time_of_keys, with_lists,
)
from cinerank.operators.joins import DEFAULT_ROWS_PER_BUCKET, hot_key_join
from cinerank.session import materialize

RESULT_COLUMNS = ["user_id", "position", "arm", "tconst", "primaryTitle", "genres",
                  "runtimeMinutes", "averageRating", "total_score"]
LIST_TYPE = "array<struct<arm: string, tconst: string, rating: double, total_score: double>>"
FILM_SCHEMA = "tconst string, primaryTitle string, genres string, runtimeMinutes int"
# Most films whose titles are sent to every task; more of them are shuffled.
MAX_BROADCAST_FILMS = 500_000


@dataclass(frozen=True)
class Settings:
    """Parameters of a recommendation run (the defaults of the library)."""

    n: int = 10
    ratio: float = 0.5
    min_rating: float = 7.0
    k: int = DEFAULT_K
    # Viewers per task beyond which one (signature, watch time) group is split.
    hot_group_rows: int = DEFAULT_ROWS_PER_BUCKET


# The batch export scores with a stricter rating threshold.
BATCH_SETTINGS = Settings(n=10, ratio=0.5, min_rating=8.0, k=200)


def quotas(n: int, ratio: float) -> tuple[int, int]:
    """(tailored, diverse) places: ``d = int(n * ratio)`` as a double product."""
    if not isinstance(n, int) or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    if not 0.0 <= float(ratio) <= 1.0:
        raise ValueError(f"ratio must lie in [0, 1], got {ratio!r}")
    d = int(n * float(ratio))
    return n - d, d


def viewers_of(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current profiles as scoring inputs: signature, favourites, watch-time keys.

    ``n_favorites`` is the most places of a ranked list that a viewer's favourites can take:
    one each, and more for a film with several ratings rows.
    """
    feats = with_user_signature(viewer_features(latest), catalog)
    repeated = materialize(catalog.groupBy("tconst").agg((F.count(F.lit(1)) - 1).alias("more")).where("more > 0"))
    films = repeated.count()
    places = F.size("favorites")
    if films:
        named = feats.select("user_id", F.explode("favorites").alias("tconst"))
        few = films <= MAX_BROADCAST_FILMS
        taken = (named.join(F.broadcast(repeated), "tconst") if few else
                 hot_key_join(named, repeated, ["tconst"], "user_id")).groupBy("user_id").agg(F.sum("more").alias("more"))
        feats = feats.join(taken, "user_id", "left")
        places = places + F.coalesce("more", F.lit(0)).cast("int")
    return feats.select("user_id", F.col("signature").alias("U"), "favorites", places.alias("n_favorites"),
                        *watch_keys(F.col("watch_time")))


def viewers_with_lists(viewers: DataFrame, catalog: DataFrame, settings: Settings,
                       tailored_quota: int, diverse_quota: int) -> tuple[DataFrame, DataFrame]:
    """Each viewer with the ranked lists of its group, and the lists by group.

    ``viewers`` should be materialised: it feeds the groups and the join. The lists are
    materialised here; they are bounded by the distinct (signature, watch time) pairs, not
    by viewers. An arm without places has no list, and a group without films has null lists.
    """
    check_k(settings.k)
    items = catalog_items(catalog)
    groups = materialize(viewer_groups(viewers))
    arms = {}
    if tailored_quota > 0:
        pool = signature_pool(groups, items, settings.k)
        arms[TAILORED] = tailored_lists(groups, pool, settings.min_rating, tailored_quota)
    if diverse_quota > 0:
        arms[DIVERSE] = diverse_lists(groups, items, settings.min_rating, diverse_quota)
    packed = materialize(pack_lists(**arms))
    return with_lists(viewers, packed, groups, settings.hot_group_rows, "left"), packed


def film_details(packed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Titles, genres and running times of the films in the groups' lists, stored."""
    listed = reduce(DataFrame.unionByName, [
        packed.select(F.explode(F.array_distinct(f"{arm}.tconst")).alias("tconst"))
        for arm in (TAILORED, DIVERSE)]).distinct()
    return materialize(catalog.select("tconst", "primaryTitle", "genres", "runtimeMinutes")
                       .join(listed, "tconst", "left_semi").dropDuplicates(["tconst"]))


def blend(viewers: DataFrame, tailored_quota: int, diverse_quota: int, into: str = "list") -> DataFrame:
    """Add each viewer's list: tailored then diverse places, each film once in its first place."""
    chosen = viewers.withColumns({"near": first_entries(TAILORED, tailored_quota),
                                  "far": first_entries(DIVERSE, diverse_quota)})
    # A diverse place is given up only for a tailored one that the viewer's list reaches.
    reached = F.coalesce(F.get("near", F.size("near") - 1)["place"], F.lit(0))
    near = F.filter("near", lambda row: ~row["again"])
    far = F.filter("far", lambda row: ~row["again"] & F.coalesce(row["tailored_place"] > F.col("reached"), F.lit(True)))

    def places(rows: Column, arm: str) -> Column:
        return F.transform(rows, lambda row: F.struct(
            F.lit(arm).alias("arm"), row["tconst"].alias("tconst"), row["rating"].alias("rating"),
            row["total_score"].alias("total_score")))

    return (chosen.withColumn("reached", reached)
            .withColumn(into, F.concat(places(near, TAILORED), places(far, DIVERSE))).drop("near", "far", "reached"))


def viewer_lists(latest: DataFrame, catalog: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Each current profile with its blended ``list`` in one row, and the details of the films in the lists.

    The list of a viewer for whom no film is left is null or empty.
    """
    t_quota, d_quota = quotas(settings.n, settings.ratio)
    if t_quota + d_quota == 0:
        return (latest.select("user_id", F.lit(None).cast(LIST_TYPE).alias("list")),
                latest.sparkSession.createDataFrame([], FILM_SCHEMA))
    viewers = materialize(viewers_of(latest, catalog))
    lists, packed = viewers_with_lists(viewers, catalog, settings, t_quota, d_quota)
    return blend(lists, t_quota, d_quota).select("user_id", "list"), film_details(packed, catalog)


def list_rows(lists: DataFrame, films: DataFrame, ordered: bool = False, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per film of each list, with the film's details, found by its id and ``keys``.

    With ``ordered`` the rows come by viewer and position. The lists are put in order as one
    row per viewer, before details are added, so that few bytes are shuffled.
    """
    few = films.count() <= MAX_BROADCAST_FILMS
    if ordered and few:
        lists = lists.orderBy("user_id")
    rows = lists.select("user_id", *keys, F.posexplode("list").alias("at", "row")).select(
        "user_id", *keys, (F.col("at") + 1).alias("position"), "row.arm", "row.tconst",
        F.col("row.rating").alias("averageRating"), "row.total_score")
    rows = rows.join(F.broadcast(films) if few else films, [*keys, "tconst"]).select(*RESULT_COLUMNS)
    return rows.orderBy("user_id", "position") if ordered and not few else rows


def recommend(latest: DataFrame, catalog: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Blended, ranked recommendations for every current profile."""
    return list_rows(*viewer_lists(latest, catalog, settings))


def recommend_selected(latest: DataFrame, catalog: DataFrame, user_ids,
                       settings: Settings = BATCH_SETTINGS) -> DataFrame:
    """Recommendations for requested viewers only; unknown ids give no rows.

    The catalog and its vocabulary never depend on who is requested, so each
    viewer's rows equal those of the all-viewers run.
    """
    return recommend(select_profiles(latest, user_ids), catalog, settings)


def tailored_candidates(latest: DataFrame, catalog: DataFrame, min_rating: float = 7.0,
                        k: int = DEFAULT_K,
                        hot_group_rows: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each viewer's pool minus favourites and poorly rated rows, scored and ranked.

    The full per-viewer candidate table (at most k rows per viewer). Scoring
    happens on the signature pool, and viewers join it on (U, w), with hot groups split.
    """
    viewers = materialize(viewers_of(latest, catalog))
    pool = materialize(signature_pool(viewers, catalog_items(catalog), k))
    rated = (pool.withColumn("rating", rating_value(F.col("averageRating")))
             .where(F.col("rating") >= F.lit(float(min_rating))))
    groups = viewers.select(*["U", "w_missing", "w_value"]).distinct()
    w = watch_time_of_keys()
    scored = (groups.join(rated, "U")
              .withColumn("rating_score", F.col("rating") / F.lit(10.0))
              .withColumn("runtime_score",
                          F.lit(1.0) / (F.lit(1.0) + F.abs(F.col("runtimeMinutes") - w)))
              .withColumn("total_score", total_score(F.col("similarity"), F.col("rating"),
                                                     F.col("runtimeMinutes"), w)))
    per_viewer = hot_key_join(viewers.select("user_id", "U", "w_missing", "w_value", "favorites"),
                              scored, ["U", "w_missing", "w_value"], "user_id", hot_group_rows)
    kept = per_viewer.where(~F.array_contains(F.col("favorites"), F.col("tconst")))
    order = Window.partitionBy("user_id").orderBy(
        F.col("total_score").desc_nulls_last(), F.col("tconst").asc(), F.col("rating").desc(),
        F.col("pool_rank").asc())
    return kept.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "user_id", "rank", "tconst", "similarity", "rating_score", "runtime_score", "total_score")


def diverse_top_n(latest: DataFrame, catalog: DataFrame, d: int = 5,
                  min_rating: float = 7.0,
                  hot_group_rows: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each viewer's first ``d`` well-rated films from genres they do not prefer."""
    viewers = materialize(viewers_of(latest, catalog))
    groups = materialize(viewer_groups(viewers))
    lists = materialize(pack_lists(diverse=diverse_lists(groups, catalog_items(catalog), min_rating, d)))
    rows = with_lists(viewers, lists, groups, hot_group_rows).select(
        "user_id", F.posexplode(first_entries(DIVERSE, d)).alias("at", "row"))
    return rows.select("user_id", (F.col("at") + 1).alias("rank"), "row.tconst",
                       F.col("row.rating").alias("averageRating"), "row.total_score")
