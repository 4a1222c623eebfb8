"""Hidden Markov language model, trained and applied on Spark.

Words become symbols: each of the most frequent words is one, and all others
are grouped by length. A few hidden states emit symbols. Baum-Welch training
counts transitions and emissions in each partition and adds the counts up; the
scaled forward recursion then gives the exact likelihood of every text. A rare
word also pays for its choice among the words of its symbol, by its own count
in the corpus, so the model gives a probability to every text.

Counts of all words stay distributed; the driver holds the bounded table of
symbols only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinerank.llm.columns import whole_text
from cinerank.llm.hashing import mix
from cinerank.llm.shingles import BUFFER_BYTES, word_hashes
from cinerank.session import materialize

#: Frequent words with a symbol of their own, and symbols for the others, by length in bytes.
FREQUENT_WORDS = 20_000
LENGTHS = 16
#: Symbols are stored in 16 bits.
MOST_SYMBOLS = 1 << 16
STATES = 6
ROUNDS = 4
#: Tokens whose state probabilities are held at once; a longer text comes alone.
BATCH_TOKENS = 400_000
#: Stands for the end of a text among the word hashes.
END = np.uint64(0x2545F4914F6CDD1D)


def tokens(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Number of each token's text, hash and length in bytes; each text ends with END, of length 0."""
    at = 0
    encoded = [text.encode() for text in texts]
    while at < len(encoded):
        first, size = at, 0
        while at < len(encoded) and (at == first or size + len(encoded[at]) <= BUFFER_BYTES):
            size += len(encoded[at])
            at += 1
        # The separator keeps words of different texts apart and is itself white space.
        ends = np.cumsum([len(text) + 1 for text in encoded[first:at]])
        hashes, starts, lengths = word_hashes(b"\n".join(encoded[first:at]))
        owner = np.concatenate([np.searchsorted(ends, starts, side="right"), np.arange(at - first)])
        order = np.argsort(owner, kind="stable")
        yield (owner[order] + first, np.concatenate([hashes, np.full(at - first, END)])[order],
               np.concatenate([lengths, np.zeros(at - first, dtype=np.int64)])[order])


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the frequent words; a word's symbol is its place, or follows from its length."""

    frequent: np.ndarray

    @property
    def symbols(self) -> int:
        return len(self.frequent) + LENGTHS

    def encode(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        rare = len(self.frequent) + np.clip(lengths, 1, LENGTHS) - 1
        if not len(self.frequent):
            return rare
        place = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[place] == hashes, place, rare)


@dataclass(frozen=True)
class HiddenMarkov:
    """Probabilities of the first state, of the next state and (by symbol) of emissions."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    def forward(self, by_time: TimeMajor, keep: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural log-likelihood of each sequence; with ``keep`` also all state probabilities and scales."""
        symbols, active = by_time.symbols, by_time.active
        likelihood = np.zeros(active[0])
        states = np.empty((len(symbols) if keep else 0, len(self.start)))
        scales = np.empty(len(symbols))
        at, now = 0, None
        for n in active:
            prior = self.start if now is None else now[:n] @ self.step
            now = prior * self.emit[symbols[at:at + n]]
            scale = now.sum(axis=1)
            now /= scale[:, None]
            scales[at:at + n] = scale
            if keep:
                states[at:at + n] = now
            at += n
        np.add.at(likelihood, by_time.sequence, np.log(scales))
        return likelihood, states, scales

    def expected_counts(self, by_time: TimeMajor) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected first states, transitions and emissions (by symbol) of the sequences."""
        _, states, scales = self.forward(by_time, keep=True)
        symbols, active = by_time.symbols, by_time.active
        steps, later, end = np.zeros_like(self.step), np.ones((0, len(self.start))), len(symbols)
        for t in range(len(active) - 1, -1, -1):
            n, at = active[t], end - active[t]
            # What follows is certain to follow for sequences that end here.
            ahead = np.ones((n, len(self.start)))
            if len(later):
                ahead[:len(later)] = later @ self.step.T
                steps += states[at:at + len(later)].T @ later
            later = self.emit[symbols[at:end]] * ahead / scales[at:end, None]
            states[at:end] *= ahead
            end = at
        emitted = np.column_stack([np.bincount(symbols, weights=column, minlength=len(self.emit))
                                   for column in states.T])
        return states[:active[0]].sum(axis=0), steps * self.step, emitted


@dataclass(frozen=True)
class TimeMajor:
    """Sequences side by side, longest first: all first symbols, then all second ones, and so on."""

    symbols: np.ndarray
    sequence: np.ndarray
    active: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, sequences: list[np.ndarray]) -> TimeMajor:
        lengths = np.array([len(s) for s in sequences])
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        time = np.concatenate([np.arange(n) for n in lengths])
        by_time = np.argsort(time, kind="stable")
        return cls(np.concatenate([sequences[i] for i in order])[by_time].astype(np.int64),
                   np.repeat(np.arange(len(lengths)), lengths)[by_time], np.bincount(time), order)


def batches_of(sequences: list[np.ndarray]) -> Iterator[list[int]]:
    """Sequence numbers in groups of similar length and bounded size."""
    group, size = [], 0
    for i in sorted(range(len(sequences)), key=lambda i: len(sequences[i])):
        if group and size + len(sequences[i]) > BATCH_TOKENS:
            yield group
            group, size = [], 0
        group.append(i)
        size += len(sequences[i])
    if group:
        yield group


def first_guess(totals: np.ndarray, states: int) -> HiddenMarkov:
    """States that stay as they are and prefer random symbols; texts of a kind then gather in one."""
    noise = mix(np.arange(1, len(totals) * states + 1, dtype=np.uint64)).reshape(-1, states) / 2.0 ** 64
    emit = (totals[:, None] + 1) * np.exp(2 * noise)
    step = np.full((states, states), 0.02 / states) + 0.98 * np.eye(states)
    return HiddenMarkov(np.full(states, 1 / states), step, emit / emit.sum(axis=0))


def train(encoded: DataFrame, totals: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkov:
    """Baum-Welch over a column ``symbols`` of byte strings, one round of counting per pass."""
    model, size = first_guess(totals, states), len(totals)

    def count(model: HiddenMarkov):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((size + states + 1, states))
            for batch in batches:
                texts = [np.frombuffer(symbols, dtype=np.uint16) for symbols in batch["symbols"]]
                for group in batches_of(texts):
                    first, steps, emitted = model.expected_counts(TimeMajor.of([texts[i] for i in group]))
                    total += np.vstack([emitted, steps, first])
            used = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame(total[used], columns=[f"s{i}" for i in range(states)]).assign(place=used)
        return run

    columns = [f"s{i}" for i in range(states)]
    for _ in range(rounds):
        counted = encoded.select("symbols").mapInPandas(
            count(model), ", ".join(f"{c} double" for c in columns) + ", place int"
        ).groupBy("place").agg(*[F.sum(c).alias(c) for c in columns])
        total = np.zeros((size + states + 1, states))
        for row in counted.collect():
            total[row["place"]] = [row[c] for c in columns]
        # Every state may emit every symbol: a little of the overall distribution is mixed in.
        emit = total[:size] + 10 * ((totals + 1) / (totals + 1).sum())[:, None]
        step, start = total[size:size + states] + 0.1, total[-1] + 0.1
        model = replace(model, start=start / start.sum(), step=step / step.sum(axis=1, keepdims=True),
                        emit=emit / emit.sum(axis=0))
    return model


def most_used(counts: DataFrame, most: int) -> list:
    """The most used words, ``most`` of them or all there are.

    Words are first counted by how often they are used, in steps of about one
    percent, to find the step at which the limit is reached. Words of that step are
    taken in the order of their hash. Sorting for the top would send ``most`` words
    from every task.
    """
    grade = F.floor(F.log2("uses") * 64)
    above, left, last, share = None, most, None, 0.0
    for row in sorted(counts.groupBy(grade.alias("grade")).count().collect(), reverse=True):
        if row["count"] > left:
            last = row["grade"]
            # Hashes are spread evenly, so a share of their range holds about that share of the words.
            share = min(1.0, (left + 6 * left ** 0.5 + 6) / row["count"])
            break
        above, left = row["grade"], left - row["count"]
    taken = [] if above is None else counts.where(grade >= above).collect()
    if last is not None and left:
        upper = F.lit(min(int(-2.0 ** 63 + share * 2.0 ** 64), (1 << 63) - 1))
        near = counts.where((grade == last) & (F.col("word") <= upper))
        taken += sorted(near.collect(), key=lambda row: row["word"])[:left]
    return taken


def score_texts(docs: DataFrame, training: Column, frequent_words: int = FREQUENT_WORDS,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, learnt from the rows where ``training`` is true.

    Tokens are the words (ASCII letter case ignored) and one end per text.
    Returns one row per input row: the id, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens`` (all training tokens), ``base_score``
    (a unigram model with one added to every count and one unseen word) and
    ``score`` (the hidden Markov model).

    Missing and empty texts hold the end only. Without training rows both
    models know no word. Ids must be unique; repeated rows share the counts of
    all rows with their id. Other columns are ignored. An empty table gives an
    empty one.
    """
    if not 0 <= frequent_words <= MOST_SYMBOLS - LENGTHS:
        raise ValueError(f"frequent_words must lie in [0, {MOST_SYMBOLS - LENGTHS}], got {frequent_words}")
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    kind = texts.schema["id"].dataType.simpleString()

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            _, hashes, lengths = map(np.concatenate, zip(*tokens(batch["text"].tolist())))
            words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "length": lengths[first], "uses": counts})

    counts = materialize(texts.where("training").select("text").mapInPandas(
        count_words, "word long, length int, uses long").groupBy("word").agg(
        F.min("length").alias("length"), F.sum("uses").alias("uses")))
    frequent = most_used(counts, frequent_words)
    vocabulary = Vocabulary(np.sort(np.array([row["word"] for row in frequent], dtype=np.int64).view(np.uint64)))
    uses = {row["word"]: row["uses"] for row in frequent}
    totals = np.zeros(vocabulary.symbols)
    totals[:len(frequent)] = [uses[word] for word in vocabulary.frequent.view(np.int64).tolist()]
    # Uses and number of the words behind each symbol of rare words.
    bucket = F.greatest(F.lit(1), F.least("length", F.lit(LENGTHS)))
    by_length = counts.groupBy(bucket.alias("length")).agg(F.sum("uses").alias("uses"), F.count("*").alias("words"))
    choices = np.ones(LENGTHS)
    for row in by_length.collect():
        own = [r for r in frequent if min(max(r["length"], 1), LENGTHS) == row["length"]]
        totals[len(frequent) + row["length"] - 1] = row["uses"] - sum(r["uses"] for r in own)
        choices[row["length"] - 1] += row["uses"] + row["words"] - sum(r["uses"] + 1 for r in own)
    everything = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    train_tokens, words = int(everything[0]), int(everything[1])
    log_uses = np.log10(totals[:len(frequent)] + 1)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Symbols of each text, what is known of it already, and its rare words with their counts."""
        for batch in batches:
            for owner, hashes, lengths in tokens(batch["text"].tolist()):
                symbols = vocabulary.encode(hashes, lengths)
                bounds = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
                rows = []
                for first, last in zip(bounds[:-1], bounds[1:]):
                    own = symbols[first:last]
                    known = own[own < len(frequent)]
                    rare, times = np.unique(hashes[first:last][own >= len(frequent)], return_counts=True)
                    rows.append((last - first, len(known), log_uses[known].sum(),
                                 own.astype(np.uint16).tobytes(), rare.view(np.int64), times))
                yield pd.DataFrame(rows, columns=[
                    "n_tokens", "n_frequent", "log_uses", "symbols", "rare", "times"]).assign(
                    id=batch["id"].to_numpy()[owner[bounds[:-1]]],
                    training=batch["training"].to_numpy()[owner[bounds[:-1]]])

    encoded = materialize(texts.mapInPandas(encode, (
        f"id {kind}, training boolean, n_tokens long, n_frequent long, log_uses double, symbols binary, "
        "rare array<long>, times array<int>")))
    rare = encoded.select("id", F.inline(F.arrays_zip("rare", "times"))).join(
        counts.select(F.col("word").alias("rare"), "uses"), "rare").groupBy("id").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("uses") + 1)).alias("log_rare"))
    model = train(encoded.where("training"), totals)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequences = [np.frombuffer(symbols, dtype=np.uint16) for symbols in batch["symbols"]]
            score = np.zeros(len(sequences))
            for group in batches_of(sequences):
                by_time = TimeMajor.of([sequences[i] for i in group])
                score[np.array(group)[by_time.order]] = model.forward(by_time)[0] / np.log(10)
            # The choice of a rare word among those of its length, but for the word's own count.
            cost = np.append(np.zeros(len(frequent)), np.log10(choices))
            score -= [cost[s].sum() for s in sequences]
            yield batch.drop(columns="symbols").assign(score=score)

    scored = encoded.select("id", "n_tokens", "n_frequent", "log_uses", "symbols").mapInPandas(
        apply, f"id {kind}, n_tokens long, n_frequent long, log_uses double, score double")
    log_rare, log_all = F.coalesce("log_rare", F.lit(0.0)), float(np.log10(train_tokens + words + 1))
    return scored.join(rare, "id", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_uses") + log_rare - F.col("n_tokens") * log_all).alias("base_score"),
        (F.col("score") + log_rare).alias("score"),
    )


def held_out(id_col: str = "doc_id") -> Column:
    """A seventh of all ids, kept from training to measure the model."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihoods of all documents of a folder, learnt from six sevenths of them."""
    scored = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
