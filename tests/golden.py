"""A twelve-film, four-viewer catalog with hand-worked expected results.

The rows are made up for the tests. They pin the order of the catalog steps
(numeric ``ordering``, median after the joins and before the genre filters),
the pool being cut before favourite and rating filters, unknown labels left
out of the cosine norm, rounding before ranking, and deduplication across the
two arms without refill.
"""

from __future__ import annotations

import datetime as dt

MOVIES = [
    # tconst, titleType, primaryTitle, originalTitle, startYear, runtimeMinutes, genres
    ("m01", "movie", "One", "One", 2000, "150", "Action,Adventure,Fantasy"),
    ("m02", "movie", "Two", "Two", 2000, "150", "Action, Adventure"),
    ("m03", "movie", "Three", "Three", 2000, "149", "Action"),
    ("m04", "movie", "Four", "Four", 2000, "120", "Drama,Romance"),
    ("m05", "movie", "Five", "Five", 2000, None, "Drama"),
    ("m06", "movie", "Six", "Six", 2000, "130", "Sci-Fi,Thriller"),
    ("m07", "movie", "Seven", "Seven", 2000, "90", "Comedy,Musical"),
    ("m08", "movie", "Eight", "Eight", 2000, "60", "Documentary,Drama"),
    ("m09", "movie", "Nine", "Nine", 2000, "70", "Music"),
    ("m10", "movie", "Ten", "Ten", 2000, "80", None),
    ("m11", "movie", "Eleven", "Eleven", 2000, "300", "Action"),
    ("m12", "movie", "Twelve", "Twelve", 2000, "103", "Action,Action,Thriller"),
]

AKAS = [
    # titleId, ordering, title, region, language, isOriginalTitle
    ("m01", 1, "One", "US", None, 1),
    ("m01", 10, "Uno bis", "ES", None, 0),
    ("m01", 2, "Uno", "ES", None, 0),
    ("m02", 1, 'Dos, "la" señal', "ES", None, 0),
    ("m03", 1, "Tres", "ES", None, 0),
    ("m04", 1, "Cuatro", "ES", None, 0),
    ("m05", 1, "Cinco", "ES", None, 0),
    ("m06", 1, "Seis", "ES", None, 0),
    ("m07", 1, "Siete", "ES", None, 0),
    ("m08", 1, "Ocho", "ES", None, 0),
    ("m09", 1, "Nueve", "ES", None, 0),
    ("m10", 1, "Diez", "ES", None, 0),
    ("m11", 1, "Eleven", "US", None, 1),
    ("m11", 2, "Once", None, None, 0),
    ("m12", 1, "Doce", "ES", None, 0),
]

RATINGS = [
    ("m01", 8.4, 900), ("m02", 8.0, 800), ("m03", 7.9, 700), ("m04", 8.5, 600),
    ("m05", 9.3, 5), ("m06", 8.7, 400), ("m07", 8.1, 300), ("m08", 9.9, 10),
    ("m09", 9.9, 10), ("m10", 9.9, 10), ("m11", 9.9, 10), ("m99", 9.9, 10),
]

_T = dt.datetime(2025, 1, 1, 12, 0, 0)
PROFILES = [
    # user_id, favorite_movies, favorite_actors, average_watch_time, preferred_genres, updated_at
    ("u_laughs", "m06", "n1", 97, "Comedy, Thriller", _T),
    ("u_stage", "m99", "n1", 135, "Musical, Romance, Drama", _T),
    ("u_oov", "m04, m05", "n1", 130, "Sci-Fi, Western", _T),
    ("u_zero", "m99", "n1", 90, "Documentary", _T),
]

EXPECTED_CATALOG = {"m01", "m02", "m03", "m04", "m05", "m06", "m07", "m12"}
EXPECTED_VOCABULARY = ["Action", "Adventure", "Comedy", "Drama", "Fantasy", "Musical",
                       "Romance", "Sci-Fi", "Thriller"]

# k=4, n=6, ratio=0.5, min_rating=8.0: (user_id, position, arm, tconst, total_score)
EXPECTED_RECOMMENDATIONS = [
    ("u_laughs", 1, "tailored", "m07", 0.49),
    ("u_laughs", 2, "tailored", "m01", 0.13),
    ("u_laughs", 3, "diverse", "m05", 0.15),
    ("u_laughs", 4, "diverse", "m04", 0.13),
    ("u_stage", 1, "tailored", "m04", 0.71),
    ("u_stage", 2, "tailored", "m05", 0.55),
    ("u_stage", 3, "tailored", "m07", 0.41),
    ("u_stage", 4, "diverse", "m06", 0.16),
    ("u_stage", 5, "diverse", "m01", 0.14),
    ("u_stage", 6, "diverse", "m02", 0.13),
    ("u_oov", 1, "tailored", "m06", 0.78),
    ("u_oov", 2, "tailored", "m01", 0.13),
    ("u_oov", 3, "tailored", "m02", 0.13),
    ("u_oov", 4, "diverse", "m07", 0.13),
    ("u_zero", 1, "tailored", "m01", 0.13),
    ("u_zero", 2, "tailored", "m04", 0.13),
    ("u_zero", 3, "tailored", "m02", 0.12),
    ("u_zero", 4, "diverse", "m07", 0.27),
    ("u_zero", 5, "diverse", "m05", 0.15),
]


def frames(spark):
    """The golden tables as DataFrames with the declared input schemas."""
    from cinerank.sources.tables import ddl

    return (spark.createDataFrame(MOVIES, ddl("movies")),
            spark.createDataFrame(AKAS, ddl("akas")),
            spark.createDataFrame(RATINGS, ddl("ratings")),
            spark.createDataFrame(PROFILES, ddl("profiles")))
