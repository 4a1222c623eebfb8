"""Refresh viewers' recommendations as new profile versions arrive.

The catalog is built once, outside the stream, and its lineage cut. For each
micro-batch, every viewer in it is recommended afresh from its greatest profile
version so far (a late older version changes nothing), and the new list replaces
the viewer's old one as a whole. Only these viewers' lists are written, each as one
row, with the details of a batch's films beside them; a viewer for whom no film is left
gets an empty list. The rows of the table are made when it is published. Viewer results
depend on the catalog only, never on which other viewers are present, so the
final table equals the all-viewers batch run.

All tables keep a partition per batch (see ``batches``), and progress is
checkpointed, so a restart resumes without loss and a replayed batch rewrites its
own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.profiles import PROFILE_COLUMNS, profile_latest, scoring_profiles
from cinerank.plans.recommend import BATCH_SETTINGS, FILM_SCHEMA, LIST_TYPE, Settings, list_rows, viewer_lists
from cinerank.streaming.batches import BATCH, BatchTable, newest_rows
from cinerank.streaming.profiles import _run, profile_stream, profile_table


def film_table(spark: SparkSession, root: str) -> BatchTable:
    """The details of the films in each batch's lists, as they were then."""
    return BatchTable(spark, f"{root.rstrip('/')}/films", FILM_SCHEMA, lambda rows: rows)


def recommendation_table(spark: SparkSession, root: str) -> BatchTable:
    """The lists that each batch renewed, and the newest list of each viewer, film by film."""
    newest, films = newest_rows("user_id"), film_table(spark, root)
    return BatchTable(spark, root, f"user_id string, list {LIST_TYPE}",
                      lambda rows: list_rows(newest(rows), films.rows(), keys=(BATCH,)))


def refresh_recommendations(spark: SparkSession, catalog: DataFrame, source: str,
                            profile_root: str, recs_root: str, checkpoint: str,
                            settings: Settings = BATCH_SETTINGS,
                            files_per_batch: int | None = None, available_now: bool = True):
    """Start the refresh stream against a fixed, already materialised catalog."""
    profiles = profile_table(spark, profile_root)
    lists, details = recommendation_table(spark, recs_root), film_table(spark, recs_root)
    details.prepare()

    def refresh(batch: DataFrame, batch_id: int) -> None:
        profiles.write(profile_latest(batch).select(*PROFILE_COLUMNS), batch_id)
        arrived = profiles.rows().where(F.col(BATCH) == batch_id)
        earlier = profiles.rows(before=batch_id).join(arrived.select("user_id"), "user_id", "left_semi")
        renewed, films = viewer_lists(scoring_profiles(earlier.unionByName(arrived)), catalog, settings)
        details.write(films, batch_id)
        lists.write(renewed, batch_id)

    writer = profile_stream(spark, source, files_per_batch).writeStream.foreachBatch(refresh)
    return _run(writer, checkpoint, available_now, profiles, lists)
