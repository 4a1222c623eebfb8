"""A 'more like this' list for every film, by branch and bound over shelves of films.

The score of film B for film A depends on A only through its genre set and running
time, so lists are searched once per distinct pair of these (a *query*).

Films stand on *shelves*: a shelf holds the films that have a given subset ``S`` of
labels and a given number of ``labels``. Whatever a query shares with a film, the film
is found on the shelf of the shared labels, where all films are at least as similar. So
the first films of each shelf are all that a list can need. They depend on the
similarity and the running time alone and serve every query that asks for these.

A shelf is skipped when its best film could not reach the score that the last place of
the query's list has at least. Equal scores are kept, since ties fall to the film id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.scoring import cosine_from_counts, rating_value, total_score
from cinerank.operators.features import item_signature
from cinerank.operators.joins import hot_key_join
from cinerank.operators.label_sets import INDEXED_LABELS, label_subsets, overlap_counts, sets_in_tiers
from cinerank.session import materialize

QUERY = ["U", "runtime"]
SHELF = ["S", "labels"]
REQUEST = [*SHELF, "similarity", "runtime"]
#: A film rated this much lower scores over a hundredth less at the same running time, so rounding can't tie the two.
RATING_STEP = 1.0


def films_of(catalog: DataFrame) -> DataFrame:
    """One row per film: its genre set ``G``, running time and best rating."""
    return catalog.groupBy("tconst").agg(
        F.first(item_signature()).alias("G"), F.first("runtimeMinutes").alias("runtimeMinutes"),
        F.max(rating_value("averageRating")).alias("rating"))


def first_films(films: DataFrame, places: int, *keys: str) -> DataFrame:
    """The first films by id of those with equal keys, running time and rating."""
    alike = Window.partitionBy(*keys, "runtimeMinutes", "rating").orderBy("tconst")
    return films.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= places).drop("place")


def no_labels() -> Column:
    return F.array().cast("array<string>")


def least_possible(similarity: Column | str, rating: Column | str) -> Column:
    """The score of a film whose running time is as far off as can be."""
    return total_score(similarity, rating, F.lit(math.inf), F.lit(0))


def score_of(rating: str) -> Column:
    """The score that a film of a shelf's row has for a request."""
    return total_score("similarity", rating, "runtimeMinutes", F.col("runtime"))


def shelves_of(films: DataFrame, sets: DataFrame, places: int) -> DataFrame:
    """The films of each shelf that a list of ``places`` can need, one row per running time.

    ``last`` is the rating in the last place at that running time and ``last_of_all`` the one on the
    whole shelf, null where there are fewer films. A set too large for the index has a shelf of its own.
    All films also stand on the shelf without labels.
    """
    own = F.when(F.size("G") <= INDEXED_LABELS, label_subsets(F.col("G"))).otherwise(F.array("G"))
    standing = sets.select("G", F.explode(F.concat(own, F.array(no_labels()))).alias("S")).select(
        "G", "S", F.when(F.size("S") > 0, F.size("G")).otherwise(0).alias("labels"))
    filed = first_films(films, places, "G").join(materialize(standing), "G").drop("G")
    ranked = first_films(filed, places, *SHELF).groupBy(*SHELF, "runtimeMinutes").agg(
        F.sort_array(F.collect_list(F.struct("rating", "tconst")), asc=False).alias("films"))
    last = F.get("films.rating", F.lit(places - 1))
    shelves = materialize(ranked.select(
        *SHELF, "runtimeMinutes", F.get("films.rating", F.lit(0)).alias("best"), last.alias("last"),
        F.filter("films", lambda film: last.isNull() | (film.rating >= last - RATING_STEP)).alias("films")))
    ratings = F.sort_array(F.flatten(F.collect_list(F.slice("films.rating", 1, places))), asc=False)
    whole = shelves.groupBy(*SHELF).agg(F.get(ratings, F.lit(places - 1)).alias("last_of_all"))
    return shelves.join(whole, SHELF)


def shelves_near(sets: DataFrame, places: int) -> DataFrame:
    """The shelves whose films may be in the lists of each genre set ``U``, and their similarity at least.

    Where nearer tiers hold enough films, those too far to score as much are left out.
    """
    users = sets.select(F.col("G").alias("U"))
    tiers = overlap_counts(users, sets, "films").select(
        "U", "labels", "shared", "films",
        cosine_from_counts("shared", F.size("U"), F.col("labels")).alias("similarity"))
    tiers = tiers.unionByName(users.select(
        "U", F.lit(0).alias("labels"), F.lit(0).alias("shared"), F.lit(0).cast("long").alias("films"),
        F.lit(0.0).alias("similarity")))
    through = F.sum("films").over(Window.partitionBy("U").orderBy(F.desc("similarity")))
    enough = F.max(F.when(F.col("through") >= places, F.col("similarity"))).over(Window.partitionBy("U"))
    best, worst = sets.agg(F.max("best")).scalar(), sets.agg(F.min("worst")).scalar()
    tiers = materialize(
        tiers.withColumn("through", through).withColumn("enough", F.coalesce(enough, F.lit(0.0)))
        .where(total_score("similarity", best, F.lit(0), F.lit(0)) >= least_possible("enough", worst))
        .select("U", "labels", "shared", "similarity"))
    subsets = F.filter(F.concat(label_subsets(F.col("U")), F.array(no_labels())),
                       lambda subset: F.size(subset) == F.col("shared"))
    small = tiers.where(F.col("labels") <= INDEXED_LABELS).select(
        "U", F.explode(subsets).alias("S"), "labels", "similarity")
    large = sets_in_tiers(tiers.where(F.col("labels") > INDEXED_LABELS), sets).select(
        "U", F.col("G").alias("S"), "labels", "similarity")
    return small.unionByName(large)


def similar_films(catalog: DataFrame, keep: int = 10) -> DataFrame:
    """The ``keep`` films most like each catalog film, scored as for a viewer with its genres and running time.

    Ties fall to the film id. A film is never in its own list; films without a common
    genre take the places that are left.
    """
    places = keep + 1
    films = materialize(films_of(catalog))
    asked = films.select("tconst", F.col("G").alias("U"), F.col("runtimeMinutes").alias("runtime"))
    sets = materialize(films.groupBy("G").agg(
        F.count("*").alias("films"), F.max("rating").alias("best"), F.min("rating").alias("worst")))
    shelves = materialize(shelves_of(films, sets, places))

    wanted = materialize(asked.select(*QUERY).distinct().join(shelves_near(sets, places), "U"))
    limits = wanted.select(*REQUEST).distinct().join(shelves.drop("films"), SHELF).groupBy(*REQUEST).agg(
        F.max(score_of("best")).alias("most"),
        F.max(F.greatest(score_of("last"), least_possible("similarity", "last_of_all"), F.lit(0.0))).alias("least"))
    chosen = materialize(
        wanted.join(limits, REQUEST).withColumn("least", F.max("least").over(Window.partitionBy(*QUERY)))
        .where(F.col("most") >= F.col("least")).drop("most"))

    in_request = Window.partitionBy(*REQUEST).orderBy(F.desc("total_score"), "other")
    firsts = (chosen.groupBy(*REQUEST).agg(F.min("least").alias("lowest")).join(shelves, SHELF)
              .where(score_of("best") >= F.col("lowest"))
              .select(*REQUEST, "lowest", "runtimeMinutes", F.inline("films"))
              .select(*REQUEST, "lowest", F.col("tconst").alias("other"), score_of("rating").alias("total_score"))
              .where(F.col("total_score") >= F.col("lowest")).drop("lowest")
              .withColumn("place", F.row_number().over(in_request)).where(F.col("place") <= places).drop("place"))
    # A film on several of the shelves counts by the one of all labels it shares.
    found = (chosen.join(firsts, REQUEST).where(F.col("total_score") >= F.col("least")).repartition(*QUERY)
             .groupBy(*QUERY, "other")
             .agg(F.max("total_score").alias("total_score"), F.max("similarity").alias("similarity")))
    in_order = F.sort_array(F.collect_list(F.struct(
        (-F.col("total_score")).alias("order"), F.col("other").alias("similar_tconst"), "similarity", "total_score")))
    lists = found.groupBy(*QUERY).agg(F.slice(in_order, 1, places).alias("list"))

    others = F.filter("list", lambda film: film.similar_tconst != F.col("tconst"))
    return (hot_key_join(asked, lists, QUERY, "tconst")
            .select("tconst", F.posexplode(F.slice(others, 1, keep)).alias("place", "film"))
            .select("tconst", (F.col("place") + 1).alias("rank"),
                    "film.similar_tconst", "film.similarity", "film.total_score"))
