"""Comma-separated output read back by header name gives the same table."""

from __future__ import annotations

import csv
import os

from cinerank.plans.batch import run_batch
from cinerank.sources.csv import read_csv_table, write_table_csv
from cinerank.sources.tables import ddl, read_table

# Made-up film rows with the awkward text the writer must quote or keep.
ODD_MOVIES = [
    ("t1", "movie", 'a "quoted" b', " outer spaces ", 1999, "\\N", "Action,Drama"),
    ("t2", "short", "line\nbreak", None, None, "NA", "tab\there"),
    ("t3", "movie", "日本, 語", '"', 2001, "  ", "Comedy, "),
    ("t4", "video", "", "x", 2020, "95.5", None),
]


def test_round_trip_of_odd_text(spark, scratch):
    df = spark.createDataFrame(ODD_MOVIES, ddl("movies"))
    path = os.path.join(scratch, "movies")
    lines = write_table_csv(df.coalesce(1), path)
    assert sorted(r.line for r in lines.collect()) == [
        't1,movie,"a ""quoted"" b", outer spaces ,1999,\\N,"Action,Drama"',
        't2,short,"line\nbreak",,,NA,tab\there',
        't3,movie,"日本, 語","""",2001,  ,"Comedy, "',
        't4,video,,x,2020,95.5,',
    ]
    back = read_csv_table(spark, path, "movies", multiline=True)
    got = sorted(back.collect(), key=lambda r: r.tconst)
    # Empty text and the NA marker read back as missing; everything else, outer
    # spaces and the backslash-N text included, is kept as written.
    want = [
        ("t1", "movie", 'a "quoted" b', " outer spaces ", 1999, "\\N", "Action,Drama"),
        ("t2", "short", "line\nbreak", None, None, None, "tab\there"),
        ("t3", "movie", "日本, 語", '"', 2001, "  ", "Comedy, "),
        ("t4", "video", None, "x", 2020, "95.5", None),
    ]
    assert [tuple(r) for r in got] == want


def test_columns_bind_by_header_name(spark, scratch, data_root):
    folder = os.path.join(data_root, "sf0.001")
    ratings = read_table(spark, folder, "ratings")
    path = os.path.join(scratch, "ratings")
    write_table_csv(ratings.select(*reversed(ratings.columns)), path)
    back = read_csv_table(spark, path, "ratings")
    assert back.columns == ratings.columns
    assert back.exceptAll(ratings).count() == 0
    assert ratings.exceptAll(back).count() == 0


def test_export_is_in_order_of_viewer_and_place(spark, scratch, data_root):
    table, files = os.path.join(scratch, "table"), os.path.join(scratch, "files")
    written = run_batch(spark, os.path.join(data_root, "sf0.001"), table, csv_path=files)
    expected = [tuple(r) for r in written.orderBy("user_id", "position").select("user_id", "tconst").collect()]
    found = []
    for part in sorted(name for name in os.listdir(files) if name.endswith(".csv")):
        with open(os.path.join(files, part), newline="", encoding="utf-8") as lines:
            found += [(row["user_id"], row["tconst"]) for row in csv.DictReader(lines)]
    assert found == expected and found
