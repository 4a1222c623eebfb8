"""Jobs on viewing history in time: tastes in force, sittings, totals and monthly viewers.

A few viewers and films may hold a large share of all views. Rows are therefore
counted or reduced before they are shuffled, and joins split films that very many
views name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.text import nonempty_token_set
from cinerank.operators.joins import ROWS, deal, hot_key_join
from cinerank.operators.profiles import version_key

MISSING_LABEL = "\\N"
# A pause of this many hours or more ends a sitting.
PAUSE_HOURS = 2


def utc_day(instant: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def film_labels(movies: DataFrame) -> DataFrame:
    """Each film's distinct genre labels, without empty parts and the missing marker."""
    return movies.select("tconst", "titleType", F.array_remove(
        nonempty_token_set("genres"), MISSING_LABEL).alias("labels"))


def taste_at_view(views: DataFrame, profiles: DataFrame, movies: DataFrame) -> DataFrame:
    """Each view with the profile version in force when it began, and whether the film fits it.

    The version in force is the greatest one recorded by then, so it is a running maximum.
    It is taken within each viewer's months, and the greatest version of the months before
    is carried in, so a viewer with very many views is spread over months.
    """
    versions = profiles.select("user_id", F.trunc(utc_day("updated_at"), "month").alias("month"),
                               F.col("updated_at").alias("at"), version_key().alias("version"))
    seen = views.select("user_id", "tconst", "viewed_at").distinct().select(
        "user_id", F.trunc(utc_day("viewed_at"), "month").alias("month"), F.col("viewed_at").alias("at"), "tconst")

    months = versions.groupBy("user_id", "month").agg(F.max("version").alias("version")).unionByName(
        seen.select("user_id", "month").distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.groupBy("user_id", "month").agg(F.max("version").alias("version")).select(
        "user_id", "month", F.max("version").over(earlier).alias("version")).where("version IS NOT NULL")

    events = seen.unionByName(versions.unionByName(carried, allowMissingColumns=True), allowMissingColumns=True)
    # Rows of the same moment count as well, and carried versions, which have no time here, come first.
    so_far = Window.partitionBy("user_id", "month").orderBy(F.asc_nulls_first("at")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    dated = events.withColumn("version", F.max("version").over(so_far)).where("tconst IS NOT NULL")

    preferred = nonempty_token_set("version.preferred_genres")
    joined = hot_key_join(dated, film_labels(movies), ["tconst"], "user_id", how="left")
    return joined.select(
        "user_id", "tconst", F.col("at").alias("viewed_at"), "version.updated_at", "version.preferred_genres",
        F.when(F.col("version").isNotNull() & F.col("labels").isNotNull(),
               F.arrays_overlap(preferred, "labels")).alias("fits"))


def viewing_sessions(views: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Each viewer's sittings: views with pauses of less than ``pause_hours`` between them.

    A view that begins ``pause_hours`` or more after the latest end of all views begun
    before it opens a new sitting; views that begin together share one. Missing and
    negative minutes count as 0.
    """
    minutes = F.greatest(F.coalesce("minutes", F.lit(0)), F.lit(0))
    timed = deal(views, views.count(), "user_id").distinct().select(
        "user_id", "tconst", minutes.alias("minutes"), F.unix_micros("viewed_at").alias("begin"),
    ).withColumn("end", F.col("begin") + F.col("minutes").cast("long") * 60_000_000)
    in_time = Window.partitionBy("user_id").orderBy("begin")
    ended = F.max("end").over(in_time.rangeBetween(Window.unboundedPreceding, -1))
    opens = ended.isNull() | (F.col("begin") >= ended + pause_hours * 3_600_000_000)
    opened = timed.withColumn("opened", F.when(opens, F.col("begin"))).withColumn("session", F.max("opened").over(
        in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    return opened.groupBy("user_id", "session").agg(
        F.max("end").alias("end"), F.count("*").alias("views"), F.count_distinct("tconst").alias("films"),
        F.sum("minutes").alias("minutes"),
    ).select("user_id", F.timestamp_micros("session").alias("session_start"),
             F.timestamp_micros("end").alias("session_end"), "views", "films", "minutes")


def viewing_totals(views: DataFrame, movies: DataFrame) -> DataFrame:
    """Views, films and viewers by title type, genre and month, with every subtotal.

    A column that a total does not use is null. A film counts under each of its labels, and
    once where genre is null: it brings a row for every label and one for all together.

    Views and films are added up per film, since a film has one title type. Viewers are counted
    from the title types and months that each of them has seen of a genre, which are few.
    """
    total, labels = views.count(), film_labels(movies)
    genre = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("labels"))).alias("genre")
    watched = deal(views, total, "user_id", "tconst").distinct().groupBy(
        "user_id", "tconst", F.trunc(utc_day("viewed_at"), "month").alias("month")).agg(F.count("*").alias("views"))

    per_film = watched.groupingSets([["tconst", "month"], ["tconst"]], "tconst", "month").agg(F.sum("views").alias("views"))
    films = per_film.join(labels, "tconst").select("titleType", genre, "month", "views").groupingSets(
        [["titleType", "genre", "month"], ["genre", "month"]], "titleType", "genre", "month",
    ).agg(F.sum("views").alias("views"), F.count("*").alias("films"))

    per_key = views.groupBy("tconst").agg(F.count("*").alias(ROWS))
    seen = hot_key_join(watched.select("user_id", "tconst", "month"), labels, ["tconst"], "user_id", counts=per_key)
    kinds = deal(seen.select("user_id", "titleType", "labels", "month"), total, "user_id").select(
        "user_id", "titleType", genre, "month").groupBy("user_id", "genre").agg(
        F.collect_set(F.struct("titleType", "month")).alias("kinds"))
    no_type, no_month = F.lit(None).cast("string").alias("titleType"), F.lit(None).cast("date").alias("month")
    subtotals = F.concat(
        "kinds", F.array(F.struct(no_type, no_month)),
        F.transform(F.array_distinct("kinds.month"), lambda month: F.struct(no_type, month.alias("month"))),
        F.transform(F.array_distinct("kinds.titleType"), lambda kind: F.struct(kind.alias("titleType"), no_month)))
    viewers = kinds.select("genre", F.inline(subtotals)).groupBy("titleType", "genre", "month").agg(
        F.count("*").alias("viewers"))
    return films.unionByName(viewers, allowMissingColumns=True).groupBy("titleType", "genre", "month").agg(
        *[F.sum(c).alias(c) for c in ("views", "films", "viewers")])
