"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

INPUT_TABLES = ("movies", "akas", "ratings", "profiles", "actors", "views")


def norm(v):
    """One comparable Python value per cell: floats to 6 places, timestamps naive."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in pdf.itertuples(index=False)), key=repr)


def duckdb_over(folder: str):
    """A DuckDB connection with one view per input table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def assert_same_rows(spark_pdf: pd.DataFrame, expected_pdf: pd.DataFrame, label: str = "") -> None:
    assert list(spark_pdf.columns) == list(expected_pdf.columns), label
    got, want = rows(spark_pdf), rows(expected_pdf)
    if got != want:
        only_got = [r for r in got if r not in set(want)][:3]
        only_want = [r for r in want if r not in set(got)][:3]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected; "
                             f"only in result {only_got}; only expected {only_want}")
