"""Reports that compare recommendations, stated tastes and viewing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.text import nonempty_tokens, split_tokens
from cinerank.operators.joins import hot_key_join
from cinerank.session import materialize

MISSING_LABEL = "\\N"
# Films of one viewer that are paired by one task.
HISTORY_BLOCK = 1000


def recommendation_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Films that only one of two recommendation tables offers to a viewer.

    Each table is read and shuffled once, without the details of its films.
    """
    before, after = [table.select("user_id", "tconst", F.struct("arm", "position").alias(name))
                     for table, name in ((old, "before"), (new, "after"))]
    place = F.coalesce("after", "before")
    return (before.join(after, ["user_id", "tconst"], "full_outer").where("before IS NULL OR after IS NULL")
            .select("user_id", "tconst", F.when(F.col("before").isNull(), "entered").otherwise("left").alias("change"),
                    place["arm"].alias("arm"), place["position"].alias("position")))


def catalog_by_title_type(catalog: DataFrame, movies: DataFrame) -> DataFrame:
    """Films, rated share and exact median running time per title type of the catalog."""
    films = catalog.groupBy("tconst").agg(
        F.max(F.col("averageRating").isNotNull().cast("int")).alias("rated"),
        F.first("runtimeMinutes").alias("runtime"))
    return (films.join(movies.select("tconst", "titleType"), "tconst").groupBy("titleType")
            .agg(F.count(F.lit(1)).alias("films"), F.avg("rated").alias("rated_share"),
                 F.median("runtime").alias("median_runtime")))


def favorite_genre_agreement(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per viewer, how many catalog favourites carry a preferred genre label."""
    films = catalog.select("tconst", "genres_list").dropDuplicates(["tconst"])
    named = latest.select(
        "user_id", F.coalesce(nonempty_tokens("preferred_genres"), F.array().cast("array<string>")).alias("preferred"),
        F.explode(F.array_distinct(split_tokens("favorite_movies"))).alias("tconst"))
    agrees = F.arrays_overlap("genres_list", "preferred")
    return (hot_key_join(named, films, ["tconst"], "user_id").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("favorites_in_catalog"), F.count_if(agrees).alias("agreeing"))
            .withColumn("agreement", F.col("agreeing") / F.col("favorites_in_catalog")))


def profiles_from_views(views: DataFrame, movies: DataFrame, labels: int = 4) -> DataFrame:
    """Viewer profiles drawn from viewing history, in the form the recommender reads.

    Favourites are all films viewed, so none of them is recommended again;
    preferred genres are the labels most of them carry.
    """
    views = views.distinct()
    viewers = views.groupBy("user_id").agg(
        F.array_join(F.array_sort(F.collect_set("tconst")), ", ").alias("favorite_movies"),
        (F.sum("minutes") / F.count("minutes")).cast("int").alias("average_watch_time"),
        F.max("viewed_at").alias("updated_at"))
    films = movies.select("tconst", F.array_distinct(split_tokens("genres")).alias("labels"))
    uses = (hot_key_join(views.select("user_id", "tconst").distinct(), films, ["tconst"], "user_id")
            .select("user_id", F.explode("labels").alias("label"))
            .where((F.col("label") != "") & (F.col("label") != MISSING_LABEL)).groupBy("user_id", "label").count())
    # A viewer has few labels, so they are ranked within one row.
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("uses"), "label")))
    preferred = uses.groupBy("user_id").agg(
        F.array_join(F.slice(ranked, 1, labels)["label"], ", ").alias("preferred_genres"))
    return viewers.join(preferred, "user_id", "left").select(
        "user_id", "favorite_movies", F.lit(None).cast("string").alias("favorite_actors"),
        "average_watch_time", "preferred_genres", "updated_at")


def common_viewers(seen: DataFrame, block: int = HISTORY_BLOCK) -> DataFrame:
    """For each pair of different films, how many viewers saw both.

    Pairs are formed within each viewer's own history and counted before the shuffle, so a
    film that most viewers watched is never gathered in one task. A long history is dealt
    over blocks of about ``block`` films, and its pairs of blocks over tasks.
    """
    sizes = seen.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    own = F.pmod(F.xxhash64("tconst"), F.col("blocks"))
    dealt = seen.join(sizes, "user_id").select("user_id", "blocks", own.alias("block"), "tconst")
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    # A film meets the films of each block: once as the one asked for, once as one of those met.
    asked = dealt.select("user_id", "block", F.explode(others).alias("other"), "tconst", F.lit(True).alias("asks"))
    met = dealt.select("user_id", F.explode(others).alias("block"), F.col("block").alias("other"), "tconst",
                       F.lit(False).alias("asks"))
    films = lambda asks: F.collect_list(F.when(F.col("asks") == asks, F.col("tconst")))
    return (asked.union(met).groupBy("user_id", "block", "other").agg(films(True).alias("films"), films(False).alias("others"))
            .where((F.size("films") > 1) | (F.size("others") > 1) | (F.col("block") != F.col("other")))
            .select(F.explode("films").alias("tconst"), "others")
            .select("tconst", F.explode("others").alias("other_tconst"))
            .where("tconst <> other_tconst").groupBy("tconst", "other_tconst")
            .agg(F.count(F.lit(1)).alias("common_viewers")))


def also_viewed(catalog: DataFrame, views: DataFrame, keep: int = 10) -> DataFrame:
    """The films that most viewers of each catalog film also watched."""
    seen = materialize(hot_key_join(views.select("user_id", "tconst").distinct(),
                                    catalog.select("tconst").distinct(), ["tconst"], "user_id"))
    viewers = seen.groupBy("tconst").count()
    pairs = common_viewers(seen)
    sized = (pairs.join(viewers.withColumnRenamed("count", "own"), "tconst")
             .join(viewers.select(F.col("tconst").alias("other_tconst"), F.col("count").alias("others")),
                   "other_tconst"))
    # For equal numbers in common, the film with fewer viewers is the more similar one.
    order = Window.partitionBy("tconst").orderBy(F.desc("common_viewers"), "others", "other_tconst")
    return (sized.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
            .select("tconst", "rank", "other_tconst", "common_viewers",
                    (F.col("common_viewers") / F.sqrt(F.col("own") * F.col("others"))).alias("similarity")))
