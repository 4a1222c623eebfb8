"""Lists of films for readers: weekly charts, and the films of favourite people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.text import nonempty_token_set
from cinerank.operators.joins import hot_key_join
from cinerank.plans.history import utc_day


def weekly_charts(views: DataFrame, catalog: DataFrame, places: int = 10) -> DataFrame:
    """The catalog films with most viewers of each week, and their place in the week before.

    Weeks begin on Monday (UTC). Ties fall to the film id. ``previous_rank`` counts all films
    of the week before, charted or not; ``weeks_on_chart`` the weeks charted so far.
    """
    titles = catalog.groupBy("tconst").agg(F.first("primaryTitle").alias("primaryTitle"))
    # Distinct viewers become a plain count, so a film that most of them watched is reduced before the shuffle.
    viewers = (views.select(F.date_trunc("week", utc_day("viewed_at")).cast("date").alias("week"), "tconst", "user_id")
               .distinct().groupBy("week", "tconst").agg(F.count("*").alias("viewers")).join(titles, "tconst"))
    ranked = viewers.withColumn("rank", F.row_number().over(
        Window.partitionBy("week").orderBy(F.desc("viewers"), "tconst")))
    before = ranked.select(F.date_add("week", 7).alias("week"), "tconst", F.col("rank").alias("previous_rank"))
    charted = ranked.where(F.col("rank") <= places).join(before, ["week", "tconst"], "left")
    so_far = Window.partitionBy("tconst").orderBy("week")
    return charted.withColumn("weeks_on_chart", F.count("*").over(so_far)).select(
        "week", "rank", "tconst", "primaryTitle", "viewers", "previous_rank", "weeks_on_chart")


def favorite_people_films(latest: DataFrame, catalog: DataFrame, actors: DataFrame) -> DataFrame:
    """The catalog films that each viewer's favourite people are known for, best known first.

    Films the viewer already names as favourites are left out.
    """
    films = catalog.groupBy("tconst").agg(F.first("primaryTitle").alias("primaryTitle"),
                                          F.max("averageRating").alias("averageRating"))
    known = (actors.select("nconst", F.explode(nonempty_token_set("knownForTitles")).alias("tconst"))
             .join(films.select("tconst"), "tconst"))
    people = latest.select("user_id", nonempty_token_set("favorite_movies").alias("favorites"),
                           F.explode(nonempty_token_set("favorite_actors")).alias("nconst"))
    # A person may be the favourite of very many viewers.
    named = (hot_key_join(people, known, ["nconst"], "user_id")
             .where(~F.array_contains("favorites", F.col("tconst")))
             .groupBy("user_id", "tconst").agg(F.count("*").alias("people")))
    order = Window.partitionBy("user_id").orderBy(
        F.desc("people"), F.col("averageRating").desc_nulls_last(), "tconst")
    return hot_key_join(named, films, ["tconst"], "user_id").select(
        "user_id", F.row_number().over(order).alias("position"), "tconst", "primaryTitle", "people", "averageRating")
