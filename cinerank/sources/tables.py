"""Readers for the input tables, bound by column name.

Each table is read from ``<folder>/<name>.parquet`` (a file or a folder of part
files) and projected onto the columns the jobs use, cast to the declared type.
Extra or reordered columns in the files do no harm, and column pruning reaches
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schema of each input table, in column order.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "movies": [("tconst", "string"), ("titleType", "string"), ("primaryTitle", "string"),
               ("originalTitle", "string"), ("startYear", "int"), ("runtimeMinutes", "string"),
               ("genres", "string")],
    "akas": [("titleId", "string"), ("ordering", "bigint"), ("title", "string"),
             ("region", "string"), ("language", "string"), ("isOriginalTitle", "int")],
    "ratings": [("tconst", "string"), ("averageRating", "double"), ("numVotes", "bigint")],
    "profiles": [("user_id", "string"), ("favorite_movies", "string"), ("favorite_actors", "string"),
                 ("average_watch_time", "int"), ("preferred_genres", "string"),
                 ("updated_at", "timestamp")],
    "actors": [("nconst", "string"), ("primaryName", "string"), ("birthYear", "int"),
               ("deathYear", "int"), ("primaryProfession", "string"), ("knownForTitles", "string")],
    "views": [("user_id", "string"), ("tconst", "string"), ("viewed_at", "timestamp"), ("minutes", "int")],
}

TABLE_NAMES = tuple(SCHEMAS)


def ddl(name: str) -> str:
    """The declared schema of a table as a DDL string."""
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


def bind_by_name(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a table's declared columns by name."""
    present = set(df.columns)
    cols = []
    for col_name, col_type in SCHEMAS[name]:
        if col_name in present:
            cols.append(F.col(f"`{col_name}`").cast(col_type).alias(col_name))
        else:
            cols.append(F.lit(None).cast(col_type).alias(col_name))
    return df.select(*cols)


def table_location(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from a folder of Parquet tables."""
    return bind_by_name(spark.read.parquet(table_location(folder, name)), name)
