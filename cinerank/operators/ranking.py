"""Ranked candidate lists of the two recommendation arms.

Both arms rank by total score, and the score depends on the viewer only
through the signature U and the watch time w. So lists are ranked once per
distinct (U, w) *group*, and each viewer then reads the head of its group's
list: the first ``quota + f`` places suffice, where f is the number of places
the viewer's favourites can take, because removing them can push the cut back by
at most f places. A group's lists are packed into one row, so each viewer is
shuffled once, as one row, and its list is cut out of the group's within that row.
Only hot groups are split over several tasks by user_id. Lists name films by id;
titles are added last.

Tailored arm: the signature pool (k nearest rows), minus rows rated below
the threshold, scored with similarity.

Diverse arm: rows sharing no label with U, rated at least the threshold,
scored with similarity 0. Its order depends on w only, so each distinct w gets
one ranked list of eligible rows, and a group takes the rows of it that are
label-disjoint from U. Only a prefix of each w list is ranked: groups finding
enough disjoint rows in the first ``prefix_lengths(quota)[0]`` places are done; the rest
retry with the longer prefix, and any still short look for their own number of
places, so one viewer's long favourites list adds no work for other groups. Each
step is exact for the groups it settles.

Films never meet watch times. A diverse score depends on the rating and on how near
the running time is to w, so these two values alone (a *cell*) are scored for each w,
with the number of films behind them. The best cells that hold enough films are
known from that, and only their first rows are read.

Watch time is carried as two non-null key columns (missing flag and value) so
that viewers without one group and join like everyone else; their scores are
null, which ranks last, and ties fall to tconst.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.scoring import rating_value, total_score
from cinerank.operators.joins import DEFAULT_ROWS_PER_BUCKET, ROWS, hot_key_join
from cinerank.session import materialize

GROUP_KEYS = ["U", "w_missing", "w_value"]
WATCH_KEYS = ["w_missing", "w_value"]
# Films of one cell have the same diverse score for every watch time.
CELL = ["rating", "runtimeMinutes"]
LIST_COLUMNS = [*GROUP_KEYS, "place", "tconst", "rating", "total_score"]
TAILORED, DIVERSE = "tailored", "diverse"
# Prefix lengths of the diverse lists tried before reading a whole list, as
# multiples of (quota + PREFIX_SLACK): short enough that the first step reads
# few rows, long enough that most groups find their rows in it.
PREFIX_FACTORS = (2, 20)
PREFIX_SLACK = 12


# Spark keeps a partial top-k before the shuffle only up to this many places.
MAX_PARTIAL_TOP = 1000


def prefix_lengths(quota: int) -> tuple[int, ...]:
    return tuple(min(f * (quota + PREFIX_SLACK), MAX_PARTIAL_TOP) for f in PREFIX_FACTORS)


# Most distinct watch times sent to every task; more of them are shuffled.
MAX_WATCH_TIMES = 100_000
# Most ranked list rows (watch times x places) sent to every task.
MAX_BROADCAST_LIST_ROWS = 200_000


def watch_keys(watch_time: Column) -> list[Column]:
    return [watch_time.isNull().alias("w_missing"),
            F.coalesce(watch_time, F.lit(0)).alias("w_value")]


def watch_time_of_keys() -> Column:
    return F.when(~F.col("w_missing"), F.col("w_value"))


def viewer_groups(viewers: DataFrame) -> DataFrame:
    """Distinct (U, w) groups: the longest favourite list and the number of viewers."""
    return viewers.groupBy(*GROUP_KEYS).agg(F.max("n_favorites").alias("max_favorites"),
                                            F.count(F.lit(1)).alias("viewers"))


def group_sizes(groups: DataFrame) -> DataFrame:
    """Viewers per group, as row counts for splitting hot groups in joins."""
    return groups.select(*GROUP_KEYS, F.col("viewers").alias(ROWS))


def arm_order(score: str = "total_score") -> list[Column]:
    return [F.col(score).desc_nulls_last(), F.col("tconst").asc(), F.col("rating").desc()]


def tailored_lists(groups: DataFrame, pool: DataFrame, min_rating: float, quota: int) -> DataFrame:
    """Per group, the pool rows rated at least ``min_rating``, scored and ranked."""
    rated = (pool.withColumn("rating", rating_value(F.col("averageRating")))
             .where(F.col("rating") >= F.lit(float(min_rating))))
    joined = groups.join(rated, "U")
    w = watch_time_of_keys()
    scored = joined.withColumn("total_score",
                               total_score(F.col("similarity"), F.col("rating"),
                                           F.col("runtimeMinutes"), w))
    order = Window.partitionBy(*GROUP_KEYS).orderBy(*arm_order(), F.col("pool_rank").asc())
    return (scored.withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= F.lit(quota) + F.col("max_favorites"))
            .select(*LIST_COLUMNS))


def distinct_watch_times(groups: DataFrame) -> DataFrame:
    """The watch times in use, marked for broadcast where few enough."""
    watch = groups.select(*WATCH_KEYS).distinct()
    return F.broadcast(watch) if watch.count() <= MAX_WATCH_TIMES else watch


def best_cells(cells: DataFrame, keys: list[str], places: Column) -> DataFrame:
    """The cells that can hold the first ``places`` rows of each list.

    A cell is a pair of rating and running time with its number of ``rows``. Every row in
    it scores alike, so only cells with fewer than ``places`` rows in strictly better ones
    (``ahead``) can matter: per rating, those whose running times are nearest the watch time.
    """
    w = watch_time_of_keys()
    through = Window.partitionBy(*keys).orderBy(F.col("total_score").desc_nulls_last())
    tied = Window.partitionBy(*keys, "total_score")
    return (cells.withColumn("total_score", total_score(F.lit(0.0), F.col("rating"), F.col("runtimeMinutes"), w))
            .withColumn("ahead", F.sum("rows").over(through) - F.sum("rows").over(tied))
            .where(F.col("ahead") < places).drop("rows"))


def _rows_of_cells(cells: DataFrame, films: DataFrame) -> DataFrame:
    """Films joined to chosen cells; a missing running time is a cell of its own."""
    films = films.withColumnsRenamed({"rating": "film_rating", "runtimeMinutes": "film_runtime"})
    same = (F.col("rating") == F.col("film_rating")) & F.col("runtimeMinutes").eqNullSafe(F.col("film_runtime"))
    return cells.join(films, same).drop("film_rating", "film_runtime")


def first_places(heads: DataFrame, watch: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` places of each watch time's list.

    ``heads`` has the first rows of each cell, ``limit`` at least, numbered by ``cell_rank``.
    Watch times meet the distinct ratings and running times, never films; then only the
    rows of the best cells are read.
    """
    heads = heads.where(F.col("cell_rank") <= F.lit(limit))
    cells = heads.groupBy(*CELL).agg(F.count(F.lit(1)).alias("rows")).crossJoin(watch)
    rows = _rows_of_cells(best_cells(cells, WATCH_KEYS, F.lit(limit)), heads).where(
        F.col("cell_rank") <= F.lit(limit) - F.col("ahead"))
    order = Window.partitionBy(*WATCH_KEYS).orderBy(*arm_order(), F.col("numVotes").desc_nulls_last())
    return rows.withColumn("d_pos", F.row_number().over(order)).where(F.col("d_pos") <= limit)


def _disjoint_lists(groups: DataFrame, ranked: DataFrame, quota: int, ranked_rows: int) -> DataFrame:
    """Per group, the first places of its watch time's list that share no label.

    ``ranked_rows`` is an upper bound on the rows of ``ranked``; the lists are
    broadcast only when it is within ``MAX_BROADCAST_LIST_ROWS``, otherwise
    both sides are shuffled on the watch-time keys.
    """
    packed = ranked.groupBy(*WATCH_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("d_pos", "tconst", "rating", "total_score", "G"))).alias("list"))
    lists = F.broadcast(packed) if ranked_rows <= MAX_BROADCAST_LIST_ROWS else packed
    disjoint = F.filter("list", lambda row: ~F.arrays_overlap(row["G"], F.col("U")))
    found = groups.join(lists, WATCH_KEYS).select(
        *GROUP_KEYS, F.posexplode(F.slice(disjoint, 1, F.lit(quota) + F.col("max_favorites"))).alias("at", "row"))
    return found.select(*GROUP_KEYS, (F.col("at") + 1).alias("place"), "row.tconst", "row.rating", "row.total_score")


def _deep_lists(pending: DataFrame, eligible: DataFrame, quota: int) -> DataFrame:
    """Lists of the groups no prefix settled: very long favourites lists, or very many genres.

    Each group looks for its own number of places. Its label-disjoint films are counted per
    cell first, so only the rows of its best cells are read and ranked. The genre sets of
    these groups meet all film genre sets once, as sets.
    """
    most_places = quota + int(pending.agg(F.max("max_favorites")).first()[0] or 0)
    places = F.lit(quota) + F.col("max_favorites")
    films = materialize(class_heads(eligible, most_places))
    classes = films.groupBy("G", *CELL).agg(F.count(F.lit(1)).alias("rows"))
    disjoint = ~F.arrays_overlap("G", "U")
    open_sets = pending.select("U").distinct().crossJoin(films.select("G").distinct()).where(disjoint)
    cells = open_sets.join(classes, "G").groupBy("U", *CELL).agg(F.sum("rows").alias("rows"))
    rows = _rows_of_cells(best_cells(pending.join(cells, "U"), GROUP_KEYS, places), films).where(
        disjoint & (F.col("class_rank") <= places - F.col("ahead")))
    order = Window.partitionBy(*GROUP_KEYS).orderBy(*arm_order(), F.col("numVotes").desc_nulls_last())
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)


def first_rows(eligible: DataFrame, keys: list[str], most: int, rank: str) -> DataFrame:
    """The first ``most`` rows of each group of rows that score alike, numbered.

    They keep this order (tconst, then votes) in every list, and the literal bound lets
    Spark apply the cut per partition before the shuffle.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("tconst").asc(), F.col("numVotes").desc_nulls_last())
    return eligible.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= F.lit(most))


def class_heads(eligible: DataFrame, per_class: int) -> DataFrame:
    """The first ``per_class`` rows of each (rating, running time, genre set) class.

    Rows of one class tie for every watch time and are label-disjoint from the same
    viewers, so a viewer who takes that many rows never reaches those behind.
    """
    return first_rows(eligible, [*CELL, "G"], per_class, "class_rank")


def diverse_lists(groups: DataFrame, items: DataFrame, min_rating: float, quota: int,
                  prefixes: tuple[int, ...] | None = None) -> DataFrame:
    """Per group, the first ``quota + max_favorites`` label-disjoint eligible rows."""
    eligible = (items.withColumn("rating", rating_value(F.col("averageRating")))
                .where(F.col("rating") >= F.lit(float(min_rating))))
    prefixes = prefix_lengths(quota) if prefixes is None else prefixes
    settled, pending = [], groups
    if prefixes:
        heads = materialize(first_rows(eligible, CELL, max(prefixes), "cell_rank"))
        eligible_rows, n_watch = eligible.count(), groups.select(*WATCH_KEYS).distinct().count()
    for limit in prefixes:
        # At most (watch times x limit) rows, so it may be broadcast under that bound.
        ranked = first_places(heads, distinct_watch_times(pending), limit)
        # Cut each step's lineage: the next step reads only what is pending.
        lists = materialize(_disjoint_lists(pending, ranked, quota, n_watch * min(limit, eligible_rows)))
        found = lists.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("found"))
        done = (pending.join(found, GROUP_KEYS, "left")
                .where((F.coalesce(F.col("found"), F.lit(0)) >= F.lit(quota) + F.col("max_favorites"))
                       | F.lit(eligible_rows <= limit))
                .select(*GROUP_KEYS))
        settled.append(lists.join(done, GROUP_KEYS, "left_semi").select(*LIST_COLUMNS))
        pending = materialize(pending.join(done, GROUP_KEYS, "left_anti"))
        if pending.isEmpty():
            break
    else:
        settled.append(_deep_lists(pending, eligible, quota).select(*LIST_COLUMNS))
    return reduce(DataFrame.unionByName, settled)


def pack_lists(**arms: DataFrame) -> DataFrame:
    """One row per group with the list of each arm as an array, in order of place.

    ``again`` marks the later places of a film that has several. ``tailored_place`` is the
    film's first place in the tailored list, if it has one there. An arm that isn't given is empty.
    """
    rows = reduce(DataFrame.unionByName, [
        lists.select(*LIST_COLUMNS, F.lit(arm).alias("arm")) for arm, lists in arms.items()])
    film = Window.partitionBy(*GROUP_KEYS, "tconst")
    first = F.min("place").over(Window.partitionBy(*GROUP_KEYS, "tconst", "arm"))
    marked = (rows.repartition(*GROUP_KEYS).withColumn("again", F.col("place") > first)
              .withColumn("tailored_place", F.min(F.when(F.col("arm") == TAILORED, F.col("place"))).over(film)))
    entry = F.struct("place", "tconst", "rating", "total_score", "again", "tailored_place")
    return marked.groupBy(*GROUP_KEYS).agg(*[
        F.array_sort(F.collect_list(F.when(F.col("arm") == arm, entry))).alias(arm) for arm in (TAILORED, DIVERSE)])


def with_lists(viewers: DataFrame, packed: DataFrame, groups: DataFrame,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, how: str = "inner") -> DataFrame:
    """Each viewer with the lists of its group; groups of more than ``rows_per_bucket`` viewers are split."""
    return hot_key_join(viewers, packed, GROUP_KEYS, "user_id", rows_per_bucket, group_sizes(groups), how)


def first_entries(arm: str, quota: int) -> Column:
    """A viewer's first ``quota`` places of its group's list, favourites removed."""
    reached = F.slice(arm, 1, F.lit(quota) + F.col("n_favorites"))
    return F.slice(F.filter(reached, lambda row: ~F.array_contains("favorites", row["tconst"])), 1, quota)
