"""Quality classifier that asks which labelled texts a document compresses like.

Two zstandard dictionaries are trained, one from good and one from bad texts.
A document is cut into pieces, each piece is compressed with either dictionary,
and the difference of the compressed sizes, relative to their sum, tells which
kind of text it resembles. A logistic curve fitted on labelled texts that the
dictionaries never saw turns that difference into a probability. The curve also
takes the share of the size that compression leaves, which is very low for
text that only repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinerank.llm.columns import whole_text

#: Most labelled rows a model is fitted on, and the longest text (in code points) among them.
SAMPLE_ROWS = 4000
SAMPLE_TEXT = 20_000
DICTIONARY_BYTES = 32_768
PIECE_BYTES = 1000


def pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def train_dictionary(texts: Sequence[bytes]) -> bytes:
    """A zstandard dictionary of the texts; their own start where they are too few to train on."""
    samples = [piece for text in texts for piece in pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=1).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def features(texts: Sequence[bytes], dictionaries: Sequence[bytes]) -> np.ndarray:
    """Per text: 1, the relative size difference, the share of the size that is left, and its square."""
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=1)
        compressors.append(zstandard.ZstdCompressor(
            level=1, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False))
    sizes = np.array([[len(text), *(sum(len(c.compress(piece)) for piece in pieces(text)) for c in compressors)]
                      for text in texts], dtype=float).reshape(-1, 3)
    length, good, bad = np.maximum(sizes, 1).T
    left = np.minimum((good + bad) / (2 * length), 1.5)
    return np.column_stack([np.ones_like(left), 10 * (bad - good) / (good + bad), left, left * left])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01, steps: int = 50) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the weights of the logistic curve."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(features(texts, self.dictionaries) @ np.array(self.weights), -30, 30)))


def fit_quality(texts: Sequence[str], labels: Sequence[int]) -> QualityModel | None:
    """Fit on labelled texts (1: good, 0: bad); None unless both kinds occur at least twice.

    Every second text of a kind trains its dictionary, the others the curve.
    """
    kinds = [[text.encode() for text, label in zip(texts, labels) if label == kind] for kind in (1, 0)]
    if min(map(len, kinds)) < 2:
        return None
    dictionaries = tuple(train_dictionary(kind[::2]) for kind in kinds)
    if not all(dictionaries):
        return None
    good, bad = (kind[1::2] for kind in kinds)
    y = np.array([1.0] * len(good) + [0.0] * len(bad))
    return QualityModel(dictionaries, tuple(fit_logistic(features(good + bad, dictionaries), y)))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents (``text``, ``quality``), chosen by a hash of the id.

    ``docs`` has ``id`` and ``text``, ``labels`` has ``id`` and ``quality``.
    Only the chosen labels are sent to the tasks that read the texts.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1)).groupBy("id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("id"), "id").limit(rows)
    )
    return docs.join(F.broadcast(chosen), "id").where(
        F.char_length("text").between(1, SAMPLE_TEXT)).select("id", "text", "quality")


def quality_score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> Column:
    """A column for ``docs``: the probability that a text is good, as ``labels`` marks it.

    The model is fitted when this is called. A missing text counts as empty;
    empty texts get the score of a text without evidence. Labels other than 0
    and 1 are ignored; a document with both counts as 0. Without labelled text
    of both kinds every score is 0.5.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    sample = labelled_sample(texts, labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("quality")))
    rows = sorted(sample.collect())
    model = fit_quality([row.text for row in rows], [row.quality for row in rows])
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score([text.encode() for text in batch]))

    return score(whole_text(text_col))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Score every document by ``quality_score``.

    Returns one row per input row: the id, ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.5). Other columns are ignored.
    """
    score = quality_score(docs, labels, id_col, text_col, label_col)
    return docs.select(id_col, score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all ids, kept from training to measure the classifier."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of a folder, trained on two thirds of its labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
