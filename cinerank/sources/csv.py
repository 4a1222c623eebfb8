"""Comma-separated input and output, bound by header name.

Reading: every field is read as text, columns are bound by header name (so
extra or reordered columns do no harm) and cast to the declared types. A
whole field that is empty or one of the usual missing-value markers reads as
null; the text backslash-N stays text. Nothing is trimmed. Quoted fields may
hold commas, doubled quotes and, with ``multiline=True``, line breaks;
multi-line parsing stops Spark from splitting a file across tasks, so it is
opt-in for inputs that need it.

Writing: a folder of part files, each with one header line. Fields holding a
comma, double quote, carriage return or line feed are quoted with inner
quotes doubled; null and empty text both write as an empty field; outer
white space is kept. Writes replace earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.sources.tables import bind_by_name

# Whole-field texts read as missing values (in addition to the empty field).
NULL_MARKERS = ("NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
                "#N/A", "#NA", "<NA>")

_READ_OPTIONS = {
    "header": "true", "inferSchema": "false", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read comma-separated files as text columns named by their header."""
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", str(bool(multiline)).lower())
    df = reader.csv(path)
    markers = F.array(*[F.lit(m) for m in NULL_MARKERS])
    return df.select(*[
        F.when((F.col(f"`{c}`") == F.lit("")) | F.array_contains(markers, F.col(f"`{c}`")), F.lit(None))
        .otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns])


def read_csv_table(spark: SparkSession, path: str, name: str, multiline: bool = False) -> DataFrame:
    """Read one input table (movies, akas, ratings, profiles or actors) from CSV."""
    return bind_by_name(read_csv_text(spark, path, multiline), name)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of comma-separated files with a header, replacing old output."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The records of a written folder, each as its text in the file, header lines excluded.

    A field may hold line breaks, so the files are read record by record and
    each record is put together again by the writer's rules.
    """
    records = spark.read.options(**_READ_OPTIONS).option("multiLine", "true").csv(path)
    fields = []
    for name in records.columns:
        text = F.coalesce(F.col(f"`{name}`"), F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text))
    return records.select(F.concat_ws(",", *fields).alias("line"))


def write_table_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and return the data lines written."""
    write_csv(df, path)
    return csv_lines(df.sparkSession, path)
