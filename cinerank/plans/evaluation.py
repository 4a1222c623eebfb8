"""How well recommendations foresee what viewers watched afterwards.

Profiles from before a cutoff are recommended films, and the lists are compared
with the views from the cutoff on. Viewers without later views can't be judged,
so no lists are made for them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.profiles import scoring_profiles
from cinerank.plans.recommend import (
    BATCH_SETTINGS, DIVERSE, TAILORED, Settings, blend, quotas, recommend, viewers_of, viewers_with_lists,
)
from cinerank.session import materialize

CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
MIN_RATINGS = (7.0, 8.0)
RATIOS = (0.0, 0.25, 0.5)


def split_at(profiles: DataFrame, views: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Profiles as of the cutoff, of viewers with later views, and the films viewed later."""
    later = materialize(views.where((F.col("viewed_at") >= F.lit(cutoff)) & F.col("tconst").isNotNull())
                        .select("user_id", "tconst").distinct())
    known = scoring_profiles(profiles.where(F.col("updated_at") < F.lit(cutoff)))
    return materialize(known.join(later, "user_id", "left_semi")), later


def list_hits(lists: DataFrame, snapshot: DataFrame, later: DataFrame) -> DataFrame:
    """Per viewer of the snapshot, how many films of the list were viewed later, by arm."""
    viewed = later.groupBy("user_id").agg(F.count(F.lit(1)).alias("later_films"))
    marked = lists.join(later.withColumn("hit", F.lit(True)), ["user_id", "tconst"], "left")
    per_list = marked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("recommended"),
        F.count_if(F.col("hit") & (F.col("arm") == TAILORED)).alias("tailored_hits"),
        F.count_if(F.col("hit") & (F.col("arm") == DIVERSE)).alias("diverse_hits"),
        F.min(F.when(F.col("hit"), F.col("position"))).alias("first_hit"))
    return (snapshot.select("user_id").join(viewed, "user_id").join(per_list, "user_id", "left")
            .fillna(0, ["recommended", "tailored_hits", "diverse_hits"])
            .select("user_id", "recommended", "later_films", "tailored_hits", "diverse_hits", "first_hit"))


def heldout_hits(profiles: DataFrame, views: DataFrame, catalog: DataFrame,
                 settings: Settings = BATCH_SETTINGS, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Per viewer, how many recommended films were viewed after the cutoff."""
    snapshot, later = split_at(profiles, views, cutoff)
    return list_hits(recommend(snapshot, catalog, settings), snapshot, later)


def compare_settings(profiles: DataFrame, views: DataFrame, catalog: DataFrame, n: int = 10,
                     min_ratings: Sequence[float] = MIN_RATINGS, ratios: Sequence[float] = RATIOS,
                     cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """The hit rate of each minimum rating and share of diverse films.

    Both arms are ranked once per minimum rating, as far as any share reads them. The films
    viewed later travel in the viewer's row, so lists are compared with them where they are made.
    """
    later = (views.where((F.col("viewed_at") >= F.lit(cutoff)) & F.col("tconst").isNotNull())
             .groupBy("user_id").agg(F.collect_set("tconst").alias("later")))
    known = scoring_profiles(profiles.where(F.col("updated_at") < F.lit(cutoff)))
    viewers = materialize(viewers_of(known, catalog).join(later, "user_id"))
    places = [quotas(n, ratio) for ratio in ratios]
    longest = [max(arm) for arm in zip(*places)]
    counted = []
    for min_rating in min_ratings:
        lists, _ = viewers_with_lists(viewers, catalog, Settings(n=n, min_rating=min_rating), *longest)
        for share, quota in enumerate(places):
            lists = blend(lists, *quota, into=f"list_{share}")
        counted.append(lists.select(F.lit(float(min_rating)).alias("min_rating"), F.inline(F.array(*[
            F.struct(F.lit(float(ratio)).alias("ratio"),
                     F.size(F.array_intersect(F.col(f"list_{share}.tconst"), "later")).alias("hits"))
            for share, ratio in enumerate(ratios)]))))
    hits = reduce(DataFrame.unionByName, counted).groupBy("min_rating", "ratio").agg(
        F.count_if(F.col("hits") > 0).alias("users_hit"), F.sum(F.greatest("hits", F.lit(0))).alias("hits"))
    settings = viewers.sparkSession.createDataFrame(
        [(float(m), float(r)) for m in min_ratings for r in ratios], "min_rating double, ratio double")
    users = viewers.agg(F.count(F.lit(1)).alias("users"))
    return (settings.crossJoin(users).join(hits, ["min_rating", "ratio"], "left").fillna(0, ["users_hit", "hits"])
            .select("min_rating", "ratio", "users", "users_hit", "hits",
                    F.try_divide("users_hit", "users").alias("hit_rate")))
