"""Named jobs: one function per job, each taking (spark, input folder).

The input folder holds the five raw tables as Parquet (``movies``, ``akas``,
``ratings``, ``profiles``, ``actors``). Each function returns a lazy DataFrame
with the job's documented columns; jobs that write tables write them under
``cinerank.session.output_root`` and return what they wrote.

Default parameters: region ES, excluded labels Documentary and Music, k=200,
n=10, ratio=0.5, minimum rating 7.0 (8.0 for the batch export and its
reports).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalog as cat
from cinerank.operators import features as feat
from cinerank.operators import profiles as prof
from cinerank.operators.neighbours import (
    DEFAULT_K, approx_signature_pool, catalog_items, signature_pool, viewer_pool,
)
from cinerank.plans import charts, evaluation, history, monthly, quality, reports, similar, viewing
from cinerank.plans import recommend as rec
from cinerank.plans.batch import run_batch
from cinerank.session import materialize, table_path
from cinerank.sources import csv as csv_io
from cinerank.sources.tables import read_table

POOL_COLUMNS = ["user_id", "pool_rank", "tconst", "averageRating", "similarity"]
LONG_LIST_SETTINGS = rec.Settings(n=100, ratio=0.29, min_rating=8.0, k=200)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return cat.build_catalog(_t(spark, folder, "movies"), _t(spark, folder, "akas"),
                             _t(spark, folder, "ratings"))


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return prof.profile_latest(_t(spark, folder, "profiles"))


def _joined(spark: SparkSession, folder: str) -> DataFrame:
    titles = cat.regional_titles(_t(spark, folder, "akas"))
    loc = cat.localized_titles(_t(spark, folder, "movies"), titles)
    return cat.join_ratings(loc, _t(spark, folder, "ratings"))


def _materialized(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Catalog and profile snapshot computed once, lineage cut, for reuse."""
    return materialize(_catalog(spark, folder)), materialize(_latest(spark, folder))


def _scoring_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The stored catalog, and the profile fields that recommendations depend on, for a single use."""
    return materialize(_catalog(spark, folder)), prof.scoring_profiles(_t(spark, folder, "profiles"))


# ---------------------------------------------------------------- catalog steps

def filter_region(spark, folder):
    return cat.filter_region(_t(spark, folder, "akas"))


def first_title_per_item(spark, folder):
    return cat.first_title_per_item(cat.filter_region(_t(spark, folder, "akas")))


def localized_titles(spark, folder):
    return cat.localized_titles(_t(spark, folder, "movies"),
                                cat.regional_titles(_t(spark, folder, "akas")))


def join_ratings(spark, folder):
    return _joined(spark, folder).select("tconst", "primaryTitle", "averageRating", "numVotes")


def parse_runtime(spark, folder):
    return cat.parse_runtime(_t(spark, folder, "movies"))


def runtime_median(spark, folder):
    return cat.runtime_median(_joined(spark, folder))


def approx_runtime_median(spark, folder):
    return cat.approx_runtime_median(_joined(spark, folder))


def split_genres(spark, folder):
    return cat.split_genres(_t(spark, folder, "movies"))


def exclude_genres(spark, folder):
    return cat.exclude_genres(_t(spark, folder, "movies"))


def build_catalog(spark, folder):
    """The catalog, written as a table (replacing earlier output) and returned."""
    path = table_path(spark, "catalog")
    cat.require_films(_catalog(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalog_quarantine(spark, folder):
    """Films left out of the catalog, written beside it, with the reason."""
    path = table_path(spark, "catalog_quarantine")
    cat.catalog_quarantine(_t(spark, folder, "movies"), _t(spark, folder, "akas")) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def imputed_runtimes(spark, folder):
    rows = cat.catalog_rows(_t(spark, folder, "movies"), _t(spark, folder, "akas"),
                            _t(spark, folder, "ratings"))
    return cat.imputed_runtimes(rows)


# ---------------------------------------------------------------- features

def genre_vocabulary(spark, folder):
    return feat.genre_vocabulary(_catalog(spark, folder))


def multi_hot_items(spark, folder):
    return feat.multi_hot_items(_catalog(spark, folder))


def multi_hot_profiles(spark, folder):
    return feat.multi_hot_profiles(_latest(spark, folder), _catalog(spark, folder))


def item_genre_signatures(spark, folder):
    return feat.item_genre_signatures(_catalog(spark, folder))


def user_genre_signatures(spark, folder):
    return feat.user_genre_signatures(_latest(spark, folder), _catalog(spark, folder))


def signature_similarity(spark, folder):
    catalog = _catalog(spark, folder)
    return feat.signature_similarity(feat.user_genre_signatures(_latest(spark, folder), catalog),
                                     feat.item_genre_signatures(catalog))


# ---------------------------------------------------------------- profiles

def profile_latest(spark, folder):
    """The current-profile snapshot, written as a table keyed by user_id."""
    path = table_path(spark, "profile_snapshot")
    _latest(spark, folder).repartition("user_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def select_profiles(spark, folder, user_ids=None):
    return prof.select_profiles(_latest(spark, folder), prof.requested(user_ids))


def normalize_profile_lists(spark, folder):
    return prof.normalize_profile_lists(_latest(spark, folder))


def profile_quarantine(spark, folder):
    """Profile rows with issues, written to a quarantine table and returned."""
    path = table_path(spark, "profile_quarantine")
    prof.profile_quarantine(_t(spark, folder, "profiles")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


PROFILE_MERGE_CUTOFF = "2025-01-01T00:00:00Z"


def profile_merge(spark, folder):
    """Write a snapshot of versions before the cutoff, merge the rest into it, twice.

    The second merge of the same update rows must leave the table unchanged;
    the returned table is the result of the repeated merge.
    """
    profiles = _t(spark, folder, "profiles")
    cutoff = F.lit(PROFILE_MERGE_CUTOFF).cast("timestamp")
    base_path = table_path(spark, "profile_base")
    prof.profile_latest(profiles.where(F.col("updated_at") < cutoff)) \
        .write.mode("overwrite").parquet(base_path)
    updates = profiles.where(F.col("updated_at") >= cutoff)
    merged_path = table_path(spark, "profile_merged")
    prof.merge_profiles(spark.read.parquet(base_path), updates) \
        .write.mode("overwrite").parquet(merged_path)
    again_path = table_path(spark, "profile_merged_again")
    prof.merge_profiles(spark.read.parquet(merged_path), updates) \
        .write.mode("overwrite").parquet(again_path)
    return spark.read.parquet(again_path)


# ---------------------------------------------------------------- neighbours

def _viewers(catalog, latest):
    """Viewers with their genre signature and favourites, computed once: the pool
    search, the hot-key count and the per-viewer join all read them."""
    return materialize(feat.with_user_signature(prof.viewer_features(latest), catalog)
                       .select("user_id", F.col("signature").alias("U"), "favorites"))


def knn_pool(spark, folder, k: int = DEFAULT_K):
    catalog, latest = _materialized(spark, folder)
    viewers = _viewers(catalog, latest)
    pool = signature_pool(viewers, catalog_items(catalog), k)
    return viewer_pool(viewers, pool).select(*POOL_COLUMNS)


def approx_knn_pool(spark, folder, k: int = DEFAULT_K):
    catalog, latest = _materialized(spark, folder)
    viewers = _viewers(catalog, latest)
    pool = approx_signature_pool(viewers, catalog_items(catalog), k)
    return viewer_pool(viewers, pool).select(*POOL_COLUMNS)


def exclude_favorites(spark, folder, k: int = DEFAULT_K):
    catalog, latest = _materialized(spark, folder)
    viewers = _viewers(catalog, latest)
    pool = signature_pool(viewers, catalog_items(catalog), k)
    rows = viewer_pool(viewers, pool)
    return rows.where(~F.array_contains(F.col("favorites"), F.col("tconst"))).select(*POOL_COLUMNS)


def tailored_candidates(spark, folder):
    catalog, latest = _materialized(spark, folder)
    return rec.tailored_candidates(latest, catalog, min_rating=7.0, k=DEFAULT_K)


def diverse_top_n(spark, folder):
    catalog, latest = _materialized(spark, folder)
    return rec.diverse_top_n(latest, catalog, d=5, min_rating=7.0)


def disjoint_item_counts(spark, folder):
    catalog, latest = _materialized(spark, folder)
    return reports.disjoint_item_counts(latest, catalog, 8.0)


def favorite_recall_in_pool(spark, folder):
    catalog, latest = _materialized(spark, folder)
    return reports.favorite_recall_in_pool(latest, catalog, _viewers(catalog, latest), DEFAULT_K)


# ---------------------------------------------------------------- recommendations

def recommend_all_users(spark, folder):
    catalog, latest = _scoring_inputs(spark, folder)
    return rec.recommend(latest, catalog, rec.Settings())


def recommend_long_lists(spark, folder):
    catalog, latest = _scoring_inputs(spark, folder)
    return rec.recommend(latest, catalog, LONG_LIST_SETTINGS)


def recommend_selected_users(spark, folder, user_ids=None):
    """Recommendations of the requested viewers, written (replacing old output)."""
    catalog, latest = _materialized(spark, folder)
    rows = rec.recommend_selected(latest, catalog, prof.requested(user_ids), rec.BATCH_SETTINGS)
    path = table_path(spark, "recommendations_selected")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def batch_recommend(spark, folder):
    return run_batch(spark, folder, table_path(spark, "recommendations"), show=True)


def _batch_rows(spark, folder):
    catalog, latest = _materialized(spark, folder)
    return materialize(rec.recommend(latest, catalog, rec.BATCH_SETTINGS)), latest


def preview_recommendations(spark, folder):
    recs, _ = _batch_rows(spark, folder)
    return recs.orderBy("user_id", "position").limit(20)


def item_exposure(spark, folder):
    recs, _ = _batch_rows(spark, folder)
    return reports.item_exposure(recs)


def short_lists(spark, folder):
    recs, latest = _batch_rows(spark, folder)
    return reports.short_lists(recs, latest, rec.BATCH_SETTINGS.n)


def list_genre_coverage(spark, folder):
    catalog, latest = _materialized(spark, folder)
    return reports.list_genre_coverage(rec.recommend(latest, catalog, rec.BATCH_SETTINGS), latest)


def recommendation_changes(spark, folder, old=rec.BATCH_SETTINGS, new=replace(rec.BATCH_SETTINGS, min_rating=7.0)):
    """What a lower rating threshold would change in every viewer's list; no table is written."""
    catalog, latest = _materialized(spark, folder)
    runs = [rec.recommend(latest, catalog, settings) for settings in (old, new)]
    return viewing.recommendation_changes(*runs)


def recommend_from_csv(spark, csv_folder):
    """The batch export from comma-separated inputs to comma-separated recommendations."""
    return run_batch(spark, csv_folder, table_path(spark, "recommendations_from_csv"),
                     csv_path=table_path(spark, "recommendations_csv"), csv_input=True)


def catalog_by_title_type(spark, folder):
    return viewing.catalog_by_title_type(_catalog(spark, folder), _t(spark, folder, "movies"))


def favorite_genre_agreement(spark, folder):
    return viewing.favorite_genre_agreement(_latest(spark, folder), _catalog(spark, folder))


def profiles_from_views(spark, folder):
    """Profiles drawn from viewing history, written as a table the recommender can read."""
    path = table_path(spark, "profiles_from_views")
    viewing.profiles_from_views(_t(spark, folder, "views"), _t(spark, folder, "movies")) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def also_viewed(spark, folder):
    return viewing.also_viewed(_catalog(spark, folder), _t(spark, folder, "views"))


def heldout_hits(spark, folder):
    """Per viewer, how many recommended films were viewed after the cutoff."""
    return evaluation.heldout_hits(_t(spark, folder, "profiles"), _t(spark, folder, "views"),
                                   materialize(_catalog(spark, folder)))


def compare_settings(spark, folder):
    """The hit rate of several minimum ratings and shares of diverse films."""
    return evaluation.compare_settings(_t(spark, folder, "profiles"), _t(spark, folder, "views"),
                                       materialize(_catalog(spark, folder)))


def similar_films(spark, folder):
    """The ten films most like each catalog film."""
    return similar.similar_films(materialize(_catalog(spark, folder)))


def taste_at_view(spark, folder):
    return history.taste_at_view(_t(spark, folder, "views"), _t(spark, folder, "profiles"),
                                 _t(spark, folder, "movies"))


def viewing_sessions(spark, folder):
    return history.viewing_sessions(_t(spark, folder, "views"))


def viewing_totals(spark, folder):
    return history.viewing_totals(_t(spark, folder, "views"), _t(spark, folder, "movies"))


def monthly_viewers(spark, folder):
    """Store the viewers of each day as a sketch, and merge the sketches over 28 days."""
    path, _ = _stream_paths(spark, folder, "daily_viewers")
    monthly.store_daily_viewers(_t(spark, folder, "views"), path)
    return monthly.monthly_viewers(spark, path)


def weekly_charts(spark, folder):
    """The ten films with most viewers of each week."""
    return charts.weekly_charts(_t(spark, folder, "views"), _catalog(spark, folder))


def favorite_people_films(spark, folder):
    """The films each viewer's favourite people are known for."""
    return charts.favorite_people_films(_latest(spark, folder), materialize(_catalog(spark, folder)),
                                        _t(spark, folder, "actors"))


# ---------------------------------------------------------------- reports

def catalog_genre_counts(spark, folder):
    return reports.catalog_genre_counts(_catalog(spark, folder))


def genre_rating_summary(spark, folder):
    return reports.genre_rating_summary(_catalog(spark, folder))


def ratings_conflicts(spark, folder):
    return reports.ratings_conflicts(_t(spark, folder, "ratings"))


def orphan_ratings(spark, folder):
    return reports.orphan_ratings(_t(spark, folder, "ratings"), _t(spark, folder, "movies"))


def orphan_favorites(spark, folder):
    return reports.orphan_favorites(_latest(spark, folder), _t(spark, folder, "movies"))


def favorite_popularity(spark, folder):
    return reports.favorite_popularity(_latest(spark, folder), _t(spark, folder, "movies"))


def approx_top_favorites(spark, folder):
    return reports.approx_top_favorites(_latest(spark, folder), 100)


def actor_favorite_counts(spark, folder):
    return reports.actor_favorite_counts(_latest(spark, folder), _t(spark, folder, "actors"))


def unknown_genre_labels(spark, folder):
    return reports.unknown_genre_labels(_latest(spark, folder), _catalog(spark, folder))


def viewers_per_genre(spark, folder):
    return reports.viewers_per_genre(_latest(spark, folder), _catalog(spark, folder))


def approx_distinct_viewers_per_genre(spark, folder):
    return reports.approx_distinct_viewers_per_genre(_latest(spark, folder))


def regional_coverage(spark, folder):
    return reports.regional_coverage(_t(spark, folder, "akas"), _t(spark, folder, "movies"))


def genre_label_variants(spark, folder):
    return reports.genre_label_variants(_t(spark, folder, "movies"))


def runtime_histogram(spark, folder):
    return reports.runtime_histogram(_catalog(spark, folder))


def genre_cooccurrence(spark, folder):
    return reports.genre_cooccurrence(_catalog(spark, folder))


def rating_threshold_counts(spark, folder):
    return reports.rating_threshold_counts(_catalog(spark, folder))


def input_quality_report(spark, folder):
    """Completeness figures of all five inputs, written as a table and returned."""
    tables = {n: _t(spark, folder, n) for n in ("movies", "akas", "ratings", "profiles", "actors")}
    path = table_path(spark, "input_quality_report")
    quality.input_quality_report(tables).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- sampled profiles

SAMPLE_SEED = 7


def sample_profiles(spark, folder, seed: int = SAMPLE_SEED):
    """As many sampled profiles as the profile table has viewers.

    Favourites are drawn from the film and person tables, genres from the
    catalog vocabulary; all carry the latest profile timestamp of the input.
    """
    from cinerank.sources.sampled_profiles import sample_profiles as sample

    profiles = _t(spark, folder, "profiles")
    n = profiles.select("user_id").distinct().count()
    stamp = profiles.agg(F.max("updated_at")).scalar()
    return sample(spark, _t(spark, folder, "movies"), _t(spark, folder, "actors"),
                  feat.vocabulary_array(_catalog(spark, folder)), n, seed, stamp)


# ---------------------------------------------------------------- files

def write_csv_output(spark, folder):
    """Write movies as comma-separated files and return the data lines written."""
    return csv_io.write_table_csv(_t(spark, folder, "movies"), table_path(spark, "movies_csv"))


def read_csv_inputs(spark, csv_folder):
    """Read the five inputs from ``<csv_folder>/<name>`` CSV folders; returns movies.

    The other tables are read the same way, binding by header name, and are
    available through ``read_csv_inputs_all``.
    """
    return read_csv_inputs_all(spark, csv_folder)["movies"]


def read_csv_inputs_all(spark, csv_folder, multiline: bool = True) -> dict[str, DataFrame]:
    names = ("movies", "akas", "ratings", "profiles", "actors")
    return {n: csv_io.read_csv_table(spark, f"{csv_folder.rstrip('/')}/{n}", n, multiline) for n in names}


# ---------------------------------------------------------------- streams

def _stream_source(folder: str, name: str) -> str:
    """A stream source for one input: its folder, or a glob matching its file."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _stream_paths(spark, folder: str, job: str) -> tuple[str, str]:
    """(table root, checkpoint folder) of a stream job over one input folder.

    Keyed by the input folder and the output folder together, so progress
    saved for one input never applies to another, and progress is never kept
    for a table that lives elsewhere; a rerun over the same input into the
    same output resumes from saved progress.
    """
    import hashlib

    from cinerank.session import output_root

    key = hashlib.sha1(f"{folder.rstrip('/')}|{output_root(spark)}".encode()).hexdigest()[:12]
    return (table_path(spark, f"{job}-{key}"),
            table_path(spark, f"progress/{job}-{key}"))


def stream_profile_upsert(spark, folder):
    from cinerank.streaming.profiles import profile_table, upsert_profiles

    root, ckpt = _stream_paths(spark, folder, "stream_profile_upsert")
    upsert_profiles(spark, _stream_source(folder, "profiles"), root, ckpt)
    return spark.read.parquet(profile_table(spark, root).path)


def stream_profile_updates_per_day(spark, folder):
    from cinerank.streaming.profiles import daily_profile_updates, daily_table

    root, ckpt = _stream_paths(spark, folder, "stream_profile_updates_per_day")
    daily_profile_updates(spark, _stream_source(folder, "profiles"), root, ckpt)
    return spark.read.parquet(daily_table(spark, root).path)


def stream_recommend_refresh(spark, folder):
    from cinerank.streaming.recommend import recommendation_table, refresh_recommendations

    root, ckpt = _stream_paths(spark, folder, "stream_recommend_refresh")
    refresh_recommendations(spark, materialize(_catalog(spark, folder)), _stream_source(folder, "profiles"),
                            f"{root}/profiles", f"{root}/recommendations", ckpt)
    return spark.read.parquet(recommendation_table(spark, f"{root}/recommendations").path)


def stream_catalog_refresh(spark, folder):
    from cinerank.streaming.catalog import refresh_catalog

    root, ckpt = _stream_paths(spark, folder, "stream_catalog_refresh")
    sources = {n: _stream_source(folder, n) for n in ("movies", "akas", "ratings")}
    landing, _ = refresh_catalog(spark, sources, root, ckpt)
    return spark.read.parquet(landing.path)


# How far behind the newest row of its stream a row may arrive; this covers several years of history at once.
VIEW_LATENESS = "2000 days"


def stream_views_after_update(spark, folder):
    """What viewers watch in the week after a profile update, joined from two streams."""
    from cinerank.streaming.responses import RESPONSES
    from cinerank.streaming.responses import stream_views_after_update as run

    root, ckpt = _stream_paths(spark, folder, "stream_views_after_update")
    run(spark, _stream_source(folder, "profiles"), _stream_source(folder, "views"), root, ckpt, VIEW_LATENESS)
    return spark.read.schema(RESPONSES).parquet(root)
