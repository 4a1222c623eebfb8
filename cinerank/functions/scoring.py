"""Similarity and score expressions of the recommender.

For a viewer genre set U, watch time w, and a film with genre set G, running
time r and rating (null taken as 0):

    similarity    = |U ∩ G| / sqrt(|U| * |G|), 0 when U is empty
    rating_score  = rating / 10
    runtime_score = 1 / (1 + |r - w|)
    total_score   = round_half_even(0.7 * similarity
                                    + 0.3 * ((rating_score + runtime_score) / 2), 2)

Cosine is computed as sqrt(i*i / (a*b)) so that equal ratios give bit-equal
doubles (one shared label of 1 and 3 equals three shared of 3 and 9), which
keeps tie-breaking deterministic. Rounding scales by 100 and rounds half to
even with ``rint``, matching NumPy's ``round``; it happens before ranking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights and scales of the blended score, as the recommender defines them.
SIMILARITY_WEIGHT = 0.7
QUALITY_WEIGHT = 0.3
RATING_SCALE = 10.0
SCORE_DECIMALS = 2


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cosine_from_counts(shared, user_size, item_size) -> Column:
    """Cosine of two binary vectors from their overlap and sizes."""
    shared, user_size, item_size = _col(shared), _col(user_size), _col(item_size)
    ratio = F.try_divide((shared * shared).cast("double"), (user_size * item_size).cast("double"))
    return F.coalesce(F.sqrt(ratio), F.lit(0.0))


def cosine_of_sets(u, g) -> Column:
    """Cosine of two label sets given as arrays of distinct labels."""
    u, g = _col(u), _col(g)
    return cosine_from_counts(F.size(F.array_intersect(u, g)), F.size(u), F.size(g))


def rating_value(avg_rating) -> Column:
    """The rating used for scoring and thresholds: null counts as 0."""
    return F.coalesce(_col(avg_rating), F.lit(0.0))


def rating_score(rating) -> Column:
    return _col(rating) / F.lit(RATING_SCALE)


def runtime_score(runtime, watch_time) -> Column:
    """Closeness of a running time to the viewer's preferred one, in (0, 1]."""
    return F.lit(1.0) / (F.lit(1.0) + F.abs(_col(runtime) - _col(watch_time)))


def round_half_even(x, decimals: int = SCORE_DECIMALS) -> Column:
    scale = float(10 ** decimals)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def total_score(similarity, rating, runtime, watch_time) -> Column:
    """The rounded blend of similarity, rating and running-time closeness."""
    quality = (rating_score(rating) + runtime_score(runtime, watch_time)) / F.lit(2.0)
    raw = F.lit(SIMILARITY_WEIGHT) * _col(similarity) + F.lit(QUALITY_WEIGHT) * quality
    return round_half_even(raw)
