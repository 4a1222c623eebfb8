"""Completeness figures for the input tables, run before the batch job.

Per (table, column): rows, nulls, blanks (text empty after stripping white
space), markers (text equal, after stripping, to backslash-N, NA or NaN) and
distinct non-null values.

Each table is unpivoted to (column, value) pairs and reduced in two grouped
aggregations — first per (column, value), then per column — so distinct
counts for every column come from one pass, and a hot value (a column that is
mostly null or mostly one text) is absorbed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinerank.functions.text import MISSING_MARKERS, strip_ws

REPORT_COLUMNS = ["table_name", "column_name", "rows", "nulls", "blanks", "markers",
                  "distinct_values"]


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Completeness figures of every column of one table."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    markers = F.array(*[F.lit(m) for m in MISSING_MARKERS])
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"),
                 F.lit(c in text_cols).alias("is_text"))
        for c in df.columns]))
    pairs = df.select(cells.alias("cell")).select("cell.*")
    per_value = pairs.groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    # One count of zero per column, so that an empty table has its rows too.
    none = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name")).select(
        "column_name", F.lit(False).alias("is_text"), F.lit(None).cast("string").alias("value"),
        F.lit(0).cast("long").alias("n"))
    per_value = per_value.unionByName(none)
    stripped = strip_ws(F.col("value"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("is_text") & (stripped == F.lit("")), F.col("n")).otherwise(0)).alias("blanks"),
        F.sum(F.when(F.col("is_text") & F.array_contains(markers, stripped), F.col("n")).otherwise(0))
        .alias("markers"),
        F.count("value").alias("distinct_values"))
    return per_column.select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[F.col(c).cast("long").alias(c) for c in REPORT_COLUMNS[2:]])


def input_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Completeness figures of all given tables, one row per (table, column)."""
    out = None
    for name, df in tables.items():
        part = column_profile(df, name)
        out = part if out is None else out.unionByName(part)
    return out
