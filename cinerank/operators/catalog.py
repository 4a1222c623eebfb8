"""Catalog preparation: localise titles, attach ratings, clean runtimes and genres.

The order of steps matters and is kept exactly:

1. keep alternative titles of one region (case-sensitive, nulls never match);
2. pick each film's first regional title by ``ordering`` as a number, then title;
3. inner-join films to their regional title (films without one are dropped);
4. left-join ratings (several ratings rows give several catalog rows);
5. parse running times; fill the rest with the exact median of the parsed
   values over these joined rows, then truncate to an integer;
6. drop films without genres, parse the genre list, drop excluded labels.

The median is taken after both joins and before the genre filters, so excluded
films count towards it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import is_blank, parse_number, split_tokens
from cinerank.operators.median import exact_median
from cinerank.session import materialize

DEFAULT_REGION = "ES"
# Genre labels whose films never enter the catalog.
DEFAULT_EXCLUDED_LABELS = ("Documentary", "Music")
NO_RUNTIME = "no running time parses as a number"
MISSING_GENRES_TEXT = "\\N"

CATALOG_COLUMNS = ["tconst", "primaryTitle", "genres", "genres_list", "runtimeMinutes",
                   "averageRating", "numVotes"]


def filter_region(akas: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Alternative titles of one region, compared exactly; null never matches."""
    return akas.where(F.col("region") == F.lit(region))


def first_title_per_item(regional: DataFrame) -> DataFrame:
    """One title per film: lowest ordering (numeric), then lowest title, nulls last.

    Expressed as a grouped ``min`` over an ordering struct rather than a
    ranking window, so a film with very many alternative titles is reduced by
    partial aggregation on the map side instead of being sorted in one task.
    """
    key = F.struct(
        F.col("ordering").isNull().alias("ordering_missing"),
        F.col("ordering").alias("ordering"),
        F.col("title").isNull().alias("title_missing"),
        F.col("title").alias("title"),
    )
    return (regional.groupBy("titleId").agg(F.min(key).alias("first"))
            .select("titleId", F.col("first.ordering").alias("ordering"),
                    F.col("first.title").alias("title")))


def regional_titles(akas: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    return first_title_per_item(filter_region(akas, region))


def localized_titles(movies: DataFrame, titles: DataFrame) -> DataFrame:
    """Films that have a regional title, with ``primaryTitle`` replaced by it."""
    t = titles.select(F.col("titleId"), F.col("title").alias("regional_title"))
    return (movies.join(t, movies["tconst"] == t["titleId"], "inner")
            .select("tconst", F.col("regional_title").alias("primaryTitle"), "originalTitle",
                    "runtimeMinutes", "genres"))


def join_ratings(localized: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left-join ratings: one row per matching ratings row, unrated films kept."""
    r = ratings.select("tconst", "averageRating", "numVotes")
    return localized.join(r, "tconst", "left")


def parse_runtime(movies: DataFrame) -> DataFrame:
    """Raw running-time text with the number it denotes (null for junk)."""
    return movies.select("tconst", F.col("runtimeMinutes").alias("runtime_text"),
                         parse_number("runtimeMinutes").alias("runtime_value"))


def runtime_median(joined: DataFrame) -> DataFrame:
    """Exact median of the parsed running times over the joined rows.

    One row with ``median_runtime`` and ``values``; fails when nothing parses.
    """
    median, values = exact_median(joined.select(parse_number("runtimeMinutes").alias("v")), "v")
    if median is None:
        raise ValueError(NO_RUNTIME)
    return joined.sparkSession.range(1).select(
        F.lit(float(median)).alias("median_runtime"), F.lit(values).cast("long").alias("values"))


def approx_runtime_median(joined: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median from a mergeable quantile sketch (no exact sort).

    ``percentile_approx`` returns one of the values, with rank error at most
    ``1/accuracy`` of the count.
    """
    values = joined.select(parse_number("runtimeMinutes").alias("v")).where(F.col("v").isNotNull())
    agg = values.agg(F.percentile_approx("v", 0.5, accuracy).alias("m"), F.count("v").alias("values"))
    return agg.select(
        F.when(F.col("values") > 0, F.col("m"))
        .otherwise(F.raise_error(F.lit(NO_RUNTIME))).cast("double")
        .alias("median_runtime"),
        F.col("values"))


def impute_runtime(joined: DataFrame) -> DataFrame:
    """Fill unparsable running times with the exact median and truncate to int.

    Fails when there are rows but nothing parses. ``joined`` is read several times, so it
    should be stored. ``runtime_text`` keeps the raw value.
    """
    value = parse_number("runtimeMinutes")
    median, _ = exact_median(joined.select(value.alias("v")), "v")
    if median is None and not joined.isEmpty():
        raise ValueError(NO_RUNTIME)
    return (joined.withColumn("runtime_text", F.col("runtimeMinutes"))
            .withColumn("runtimeMinutes", F.coalesce(value, F.lit(median)).try_cast("int")))


def split_genres(movies: DataFrame) -> DataFrame:
    """Each film's genre text parsed to a list of stripped labels."""
    return movies.select("tconst", split_tokens("genres").alias("genres_list"))


def has_genres(col: str = "genres"):
    """Genre text present: not null, not blank and not the missing marker."""
    return F.col(col).isNotNull() & ~is_blank(col) & (F.col(col) != F.lit(MISSING_GENRES_TEXT))


def exclude_labels(df: DataFrame, labels: Sequence[str] = DEFAULT_EXCLUDED_LABELS,
                   list_col: str = "genres_list") -> DataFrame:
    """Drop rows whose label list holds any excluded label (whole, case-sensitive)."""
    excluded = F.array(*[F.lit(x) for x in labels])
    return df.where(~F.arrays_overlap(F.col(list_col), excluded))


def exclude_genres(movies: DataFrame, labels: Sequence[str] = DEFAULT_EXCLUDED_LABELS) -> DataFrame:
    """Films with genre text whose labels include none of the excluded ones."""
    parsed = movies.where(F.col("genres").isNotNull()).withColumn("genres_list", split_tokens("genres"))
    return exclude_labels(parsed, labels).select("tconst", "genres")


def catalog_rows(movies: DataFrame, akas: DataFrame, ratings: DataFrame,
                 region: str = DEFAULT_REGION,
                 excluded_labels: Sequence[str] = DEFAULT_EXCLUDED_LABELS) -> DataFrame:
    """The catalog with the raw running-time text kept as ``runtime_text``."""
    # Stored, since the median and the catalog both read it: the inputs are joined once.
    joined = materialize(join_ratings(localized_titles(movies, regional_titles(akas, region)), ratings))
    imputed = impute_runtime(joined)
    with_genres = imputed.where(has_genres("genres")).withColumn("genres_list", split_tokens("genres"))
    return exclude_labels(with_genres, excluded_labels)


def build_catalog(movies: DataFrame, akas: DataFrame, ratings: DataFrame,
                  region: str = DEFAULT_REGION,
                  excluded_labels: Sequence[str] = DEFAULT_EXCLUDED_LABELS) -> DataFrame:
    """The localised, rated, cleaned film catalog every recommender scores against.

    Columns: tconst, primaryTitle, genres (raw text), genres_list, runtimeMinutes
    (int), averageRating, numVotes. A film with several ratings rows gives several
    rows; unrated films keep one row with null rating.
    """
    return catalog_rows(movies, akas, ratings, region, excluded_labels).select(*CATALOG_COLUMNS)


def require_films(catalog: DataFrame) -> DataFrame:
    """The catalog as it is; fails without films.

    Jobs call this before they replace an earlier catalog, which an empty or
    unreadable input would otherwise wipe out.
    """
    if catalog.isEmpty():
        raise ValueError("the catalog has no films")
    return catalog


def catalog_quarantine(movies: DataFrame, akas: DataFrame, region: str = DEFAULT_REGION,
                       excluded_labels: Sequence[str] = DEFAULT_EXCLUDED_LABELS) -> DataFrame:
    """Every film the catalog leaves out, with the first reason that applies.

    Reasons in order: ``no_regional_title``, ``missing_genres``, ``excluded_label``.
    Ratings never cause a film to be left out.
    """
    regional = filter_region(akas, region).select(F.col("titleId").alias("tconst")).distinct()
    flagged = (movies.select("tconst", "genres")
               .join(regional.withColumn("has_title", F.lit(True)), "tconst", "left"))
    excluded = F.array(*[F.lit(x) for x in excluded_labels])
    reason = (F.when(F.col("has_title").isNull(), F.lit("no_regional_title"))
              .when(~has_genres("genres"), F.lit("missing_genres"))
              .when(F.arrays_overlap(split_tokens("genres"), excluded), F.lit("excluded_label")))
    return flagged.select("tconst", reason.alias("reason")).where(F.col("reason").isNotNull())


def imputed_runtimes(catalog_with_text: DataFrame) -> DataFrame:
    """Catalog films whose running time was filled in, with the raw text."""
    return (catalog_with_text.where(parse_number("runtime_text").isNull())
            .select("tconst", "runtime_text", F.col("runtimeMinutes").alias("filled_runtime"))
            .dropDuplicates(["tconst"]))
