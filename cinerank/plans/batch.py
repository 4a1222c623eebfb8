"""The batch export: raw inputs in, one recommendations table out for all viewers.

Steps: read the four inputs binding columns by name; build the catalog once
and cut its lineage so both arms reuse it; take the profile snapshot;
recommend with n=10, ratio=0.5, min_rating=8.0, k=200; write the table,
replacing earlier output; show the first 20 rows by user_id and position.

The inputs are Parquet tables or folders of comma-separated files.

The table is written with ``overwrite``, which removes the earlier output
first. A run stopped while writing leaves a folder without the ``_SUCCESS``
marker; rerunning on the same inputs yields the complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.catalog import build_catalog, require_films
from cinerank.operators.profiles import scoring_profiles
from cinerank.plans.recommend import BATCH_SETTINGS, Settings, list_rows, viewer_lists
from cinerank.session import materialize
from cinerank.sources.csv import read_csv_table, write_csv
from cinerank.sources.tables import read_table

PREVIEW_ROWS = 20
CSV_COLUMNS = ["user_id", "tconst", "primaryTitle", "genres", "runtimeMinutes", "averageRating", "total_score"]


def run_batch(spark: SparkSession, input_folder: str, output_path: str,
              settings: Settings = BATCH_SETTINGS, csv_path: str | None = None,
              show: bool = False, csv_input: bool = False) -> DataFrame:
    """Run the export and return the written recommendations table.

    With ``csv_input`` each table is read from comma-separated files in the
    subfolder of its name. ``csv_path`` also writes the recommendations as
    comma-separated files, without the place in the list and the arm.
    """
    def read(name: str) -> DataFrame:
        if csv_input:
            return read_csv_table(spark, f"{input_folder.rstrip('/')}/{name}", name, multiline=True)
        return read_table(spark, input_folder, name)

    movies, akas, ratings = read("movies"), read("akas"), read("ratings")
    profiles = read("profiles").where(F.col("user_id").isNotNull())
    catalog = materialize(require_films(build_catalog(movies, akas, ratings)))
    lists, films = viewer_lists(scoring_profiles(profiles), catalog, settings)
    if csv_path:
        lists = materialize(lists)
    recs = list_rows(lists, films)
    recs.write.mode("overwrite").parquet(output_path)
    written = spark.read.parquet(output_path)
    if csv_path:
        write_csv(list_rows(lists, films, ordered=True).select(*CSV_COLUMNS), csv_path)
    if show:
        written.orderBy("user_id", "position").show(PREVIEW_ROWS, truncate=False)
    return written


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m cinerank.plans.batch INPUT_FOLDER OUTPUT [CSV_OUTPUT]``."""
    import sys

    from cinerank.session import build_session

    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 2:
        raise SystemExit("usage: python -m cinerank.plans.batch INPUT_FOLDER OUTPUT [CSV_OUTPUT]")
    spark = build_session()
    run_batch(spark, args[0], args[1], csv_path=args[2] if len(args) > 2 else None, show=True)


if __name__ == "__main__":
    main()
