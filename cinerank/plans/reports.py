"""Reports over the inputs, the catalog and the recommendations.

All reports are grouped aggregations. Token lists are made distinct per row
before exploding, so "distinct users" or "distinct films" counts become plain
counts after one grouping, and partial aggregation on the map side absorbs hot
keys (a very popular favourite film, a label most films carry).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.scoring import rating_value
from cinerank.functions.text import nonempty_token_set, nonempty_tokens, split_tokens, token_set
from cinerank.operators.features import item_genre_signatures, user_signature, vocabulary_array, vocabulary_labels
from cinerank.operators.joins import hot_key_join
from cinerank.operators.label_sets import overlap_counts
from cinerank.operators.neighbours import catalog_items, signature_pool

RATING_THRESHOLDS = [float(t) for t in range(0, 11)]


def _user_tokens(latest: DataFrame, col: str, name: str) -> DataFrame:
    """(user_id, token) for each distinct non-empty token of a profile list."""
    return latest.select("user_id", F.explode(nonempty_token_set(col)).alias(name))


def catalog_genre_counts(catalog: DataFrame) -> DataFrame:
    per_film = (catalog.select("tconst", F.explode(F.array_distinct("genres_list")).alias("label"),
                               F.col("averageRating").isNotNull().cast("int").alias("rated"))
                .groupBy("label", "tconst").agg(F.max("rated").alias("rated")))
    return per_film.groupBy("label").agg(F.count(F.lit(1)).alias("films"),
                                         F.sum("rated").cast("long").alias("rated_films"))


def genre_rating_summary(catalog: DataFrame) -> DataFrame:
    rows = catalog.select(F.explode(F.array_distinct("genres_list")).alias("label"),
                          "averageRating", "runtimeMinutes")
    return rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("catalog_rows"),
        F.avg("averageRating").alias("mean_rating"),
        F.median("runtimeMinutes").cast("double").alias("median_runtime"))


def ratings_conflicts(ratings: DataFrame) -> DataFrame:
    grouped = ratings.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("averageRating", "numVotes")).alias("versions"),
        F.min("averageRating").alias("min_rating"),
        F.max("averageRating").alias("max_rating"))
    return grouped.where(F.col("versions") >= 2)


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return (ratings.select("tconst").join(movies.select("tconst"), "tconst", "left_anti")
            .groupBy("tconst").agg(F.count(F.lit(1)).alias("rows")))


def favorite_tokens(latest: DataFrame) -> DataFrame:
    return _user_tokens(latest, "favorite_movies", "tconst")


def orphan_favorites(latest: DataFrame, movies: DataFrame) -> DataFrame:
    counts = favorite_tokens(latest).groupBy("tconst").agg(F.count(F.lit(1)).alias("users"))
    return counts.join(movies.select("tconst"), "tconst", "left_anti")


def favorite_popularity(latest: DataFrame, movies: DataFrame) -> DataFrame:
    counts = favorite_tokens(latest).groupBy("tconst").agg(F.count(F.lit(1)).alias("users"))
    return counts.join(movies.select("tconst", "primaryTitle"), "tconst").select(
        "tconst", "primaryTitle", "users")


def approx_top_favorites(latest: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` films most often named as favourites.

    Each current profile contributes each distinct token once, so the count
    per token is already the number of distinct viewers; partial aggregation
    and a bounded top-``top`` take keep the work linear and the result exact
    (well within the approximation the report allows).
    """
    counts = favorite_tokens(latest).groupBy("tconst").agg(F.count(F.lit(1)).alias("users"))
    return counts.orderBy(F.col("users").desc(), F.col("tconst").asc()).limit(top)


def actor_favorite_counts(latest: DataFrame, actors: DataFrame) -> DataFrame:
    counts = (_user_tokens(latest, "favorite_actors", "nconst")
              .groupBy("nconst").agg(F.count(F.lit(1)).alias("users")))
    names = actors.select("nconst", "primaryName").dropDuplicates(["nconst"])
    return counts.join(names, "nconst", "left").select("nconst", "primaryName", "users")


def genre_tokens_of_viewers(latest: DataFrame) -> DataFrame:
    return _user_tokens(latest, "preferred_genres", "label")


def unknown_genre_labels(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    counts = genre_tokens_of_viewers(latest).groupBy("label").agg(F.count(F.lit(1)).alias("users"))
    return counts.join(vocabulary_labels(catalog), "label", "left_anti")


def viewers_per_genre(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    counts = genre_tokens_of_viewers(latest).groupBy("label").agg(F.count(F.lit(1)).alias("users"))
    known = vocabulary_labels(catalog).withColumn("in_vocabulary", F.lit(True))
    return (counts.join(known, "label", "left")
            .select("label", "users", F.coalesce("in_vocabulary", F.lit(False)).alias("in_vocabulary")))


def approx_distinct_viewers_per_genre(latest: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct viewers per label from HyperLogLog++ sketches."""
    tokens = genre_tokens_of_viewers(latest)
    return tokens.groupBy("label").agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("users"))


def regional_coverage(akas: DataFrame, movies: DataFrame) -> DataFrame:
    per_title = (akas.where(F.col("region").isNotNull())
                 .groupBy("region", "titleId").agg(F.count(F.lit(1)).alias("rows")))
    known = movies.select(F.col("tconst").alias("titleId")).withColumn("known", F.lit(1))
    flagged = per_title.join(known, "titleId", "left")
    return flagged.groupBy("region").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("titles"),
        F.count("known").alias("known_titles"))


def genre_label_variants(movies: DataFrame) -> DataFrame:
    tokens = (movies.select("tconst", F.explode(F.array_distinct(nonempty_tokens("genres"))).alias("token"))
              .withColumn("folded", F.lower("token")))
    return (tokens.groupBy("folded").agg(F.sort_array(F.collect_set("token")).alias("spellings"),
                                         F.count_distinct("tconst").alias("films"))
            .where(F.size("spellings") >= 2))


def runtime_histogram(catalog: DataFrame) -> DataFrame:
    films = catalog.select("tconst", "runtimeMinutes").distinct()
    bins = films.select((F.floor(F.col("runtimeMinutes") / 10) * 10).cast("int").alias("bin_start"))
    return bins.groupBy("bin_start").agg(F.count(F.lit(1)).alias("films"))


def genre_cooccurrence(catalog: DataFrame) -> DataFrame:
    """Films per unordered label pair, computed once per distinct genre set."""
    sigs = item_genre_signatures(catalog)
    pairs = sigs.select(
        "films",
        F.explode(F.flatten(F.transform(
            "signature",
            lambda a: F.transform(F.filter("signature", lambda b: b > a),
                                  lambda b: F.struct(a.alias("label_a"), b.alias("label_b")))))).alias("p"))
    return pairs.groupBy(F.col("p.label_a").alias("label_a"), F.col("p.label_b").alias("label_b")).agg(
        F.sum("films").cast("long").alias("films"))


def rating_threshold_counts(catalog: DataFrame) -> DataFrame:
    """Films eligible under each whole-number minimum rating from 0 to 10."""
    spark = catalog.sparkSession
    films = catalog.groupBy("tconst").agg(
        F.max(rating_value(F.col("averageRating"))).alias("best"),
        F.max("averageRating").isNull().cast("int").alias("unrated"))
    top = len(RATING_THRESHOLDS) - 1
    buckets = films.groupBy(F.least(F.floor("best"), F.lit(top)).cast("int").alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("unrated").alias("u"))
    thresholds = spark.range(0, top + 1).select(F.col("id").cast("int").alias("b"))
    at_least = Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    joined = thresholds.join(buckets, "b", "left").fillna(0, ["n", "u"])
    return joined.select(
        F.col("b").cast("double").alias("threshold"),
        F.sum("n").over(at_least).cast("long").alias("films"),
        F.sum("u").over(at_least).cast("long").alias("unrated_films"))


def disjoint_item_counts(latest: DataFrame, catalog: DataFrame, min_rating: float = 8.0) -> DataFrame:
    """Per viewer, films sharing no genre with it, and how many of those qualify.

    Counted per genre signature: an index of genre sets tells how many films
    overlap a viewer's, and disjoint = all - overlapping.
    Favourites are subtracted per viewer through a join on the film id. Very
    common favourites and signatures are split over several tasks.
    """
    films = (catalog.groupBy("tconst").agg(
        F.first(F.sort_array(F.array_distinct("genres_list"))).alias("G"),
        (F.max(rating_value(F.col("averageRating"))) >= F.lit(float(min_rating))).cast("int").alias("ok")))
    per_sig = films.groupBy("G").agg(F.count(F.lit(1)).alias("films"), F.sum("ok").alias("ok_films"))
    all_films = per_sig.agg(F.sum("films")).scalar()
    all_ok = per_sig.agg(F.sum("ok_films")).scalar()

    viewers = latest.select("user_id", token_set("preferred_genres").alias("tokens"))
    known = viewers.select("tokens").distinct().withColumn(
        "U", user_signature(F.col("tokens"), vocabulary_array(catalog)))
    overlap = (overlap_counts(known.select("U").distinct(), per_sig, "films", "ok_films")
               .groupBy("U").agg(F.sum("films").alias("ov"), F.sum("ok_films").alias("ov_ok"))
               .join(known, "U").drop("U"))

    named = latest.select("user_id", token_set("preferred_genres").alias("tokens"),
                          F.explode(nonempty_token_set("favorite_movies")).alias("tconst"))
    fav = (hot_key_join(named, films.where(F.col("ok") == 1).select("tconst", "G"), ["tconst"], "user_id")
           .where(~F.arrays_overlap(F.col("G"), F.col("tokens")))
           .groupBy("user_id").agg(F.count(F.lit(1)).alias("fav_ok")))

    result = (hot_key_join(viewers, overlap, ["tokens"], "user_id", how="left")
              .join(fav, "user_id", "left"))
    return result.select(
        "user_id",
        (F.coalesce(all_films, F.lit(0)) - F.coalesce("ov", F.lit(0))).cast("long").alias("disjoint_films"),
        (F.coalesce(all_ok, F.lit(0)) - F.coalesce("ov_ok", F.lit(0)) - F.coalesce("fav_ok", F.lit(0)))
        .cast("long").alias("eligible_films"))


def favorite_recall_in_pool(latest: DataFrame, catalog: DataFrame, viewers: DataFrame,
                            k: int = 200) -> DataFrame:
    """Per viewer, catalog favourites found by its k-nearest pool, and the recall.

    Membership is checked against the per-signature pool on (signature, film),
    so the viewers x k pool is never expanded. Very common favourites are split
    over several tasks.
    """
    films = catalog.select("tconst").distinct()
    favs = hot_key_join(viewers.select("user_id", "U", F.explode("favorites").alias("tconst")),
                        films, ["tconst"], "user_id")
    pool = signature_pool(viewers, catalog_items(catalog), k).select("U", "tconst").distinct()
    found = hot_key_join(favs, pool.withColumn("in_pool", F.lit(1)), ["U", "tconst"], "user_id", how="left")
    per_user = found.groupBy("user_id").agg(F.count(F.lit(1)).alias("favorites_in_catalog"),
                                            F.count("in_pool").alias("favorites_in_pool"))
    return per_user.select("user_id", "favorites_in_catalog", "favorites_in_pool",
                           (F.col("favorites_in_pool") / F.col("favorites_in_catalog")).alias("recall"))


def item_exposure(recs: DataFrame) -> DataFrame:
    """How many viewers' lists hold each film. A list names a film once, so rows are viewers."""
    return recs.groupBy("tconst").agg(
        F.count_if(F.col("arm") == "tailored").alias("tailored_users"),
        F.count_if(F.col("arm") == "diverse").alias("diverse_users"),
        F.count(F.lit(1)).alias("users"))


def short_lists(recs: DataFrame, latest: DataFrame, n: int = 10) -> DataFrame:
    counts = recs.groupBy("user_id").agg(
        F.sum((F.col("arm") == "tailored").cast("long")).alias("tailored_rows"),
        F.sum((F.col("arm") == "diverse").cast("long")).alias("diverse_rows"))
    all_users = latest.select("user_id").join(counts, "user_id", "left").fillna(
        0, ["tailored_rows", "diverse_rows"])
    return (all_users.withColumn("total_rows", F.col("tailored_rows") + F.col("diverse_rows"))
            .where(F.col("total_rows") < n))


def list_genre_coverage(recs: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct genres of each viewer's list, and how many of them the viewer did not ask for."""
    lists = recs.groupBy("user_id").agg(F.collect_set("genres").alias("texts")).select(
        "user_id", F.array_distinct(F.flatten(F.transform("texts", nonempty_tokens))).alias("labels"))
    joined = lists.join(latest.select("user_id", token_set("preferred_genres").alias("prefs")), "user_id", "left")
    new = F.array_except("labels", F.coalesce("prefs", F.array().cast("array<string>")))
    return joined.select("user_id", F.size("labels").cast("long").alias("genres"), F.size(new).cast("long").alias("new_genres"))
