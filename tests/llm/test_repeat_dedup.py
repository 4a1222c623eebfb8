"""Repeated passages against a dictionary of all strings seen so far."""

from __future__ import annotations

import random

import numpy as np
from corpus import by_id, documents
from hypothesis import given, strategies as st

from cinerank.llm import repeat_dedup
from cinerank.llm.repeat_dedup import remove_repeats, sort_suffixes


def expected(texts, length=100):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = np.zeros(len(data) + 1, dtype=bool)
        for at in range(len(data) - length + 1):
            own = data[at:at + length]
            if own in seen:
                covered[at:at + length] = True
            seen.add(own)
        bounds = np.flatnonzero(np.diff(covered.astype(int), prepend=0)).reshape(-1, 2).tolist()
        kept = bytes(b for b, c in zip(data, covered) if not c)
        out[i] = {"doc_id": i, "n_bytes": len(data), "n_removed": int(covered.sum()), "n_spans": len(bounds),
                  "spans": bounds, "kept": kept}
    return out


def made_up(n, seed=1):
    """Texts that share passages of many lengths, and repeat words with short periods."""
    draw = random.Random(seed)
    fresh = lambda size: "".join(draw.choice("abcdefé ") for _ in range(size))
    passages = [fresh(draw.choice([60, 98, 99, 100, 101, 130, 400])) for _ in range(12)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(draw.randrange(1, 6)):
            whole = draw.choice(passages)
            cut = whole[draw.choice([0, 0, 5]):len(whole) - draw.choice([0, 0, 7])]
            parts.append(draw.choice([cut, fresh(draw.randrange(1, 200)), fresh(draw.choice([1, 4, 69])) * draw.choice([1, 40])]))
        texts.append("".join(parts))
    return texts


def test_removed_bytes_equal_a_plain_search(spark, monkeypatch):
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "é" * 120, *made_up(120)]
    texts += [texts[9], "x" + texts[9], "word " * 20_000]
    docs = documents(spark, texts).withColumnsRenamed({"lang": "place", "n_chars": "anchor"})
    assert by_id(remove_repeats(docs)) == expected(texts)
    monkeypatch.setattr(repeat_dedup, "SHARD_RUNS", 10)
    assert by_id(remove_repeats(docs.repartition(9), 40)) == expected(texts, 40)
    assert remove_repeats(docs.limit(0)).collect() == []


def test_a_phrase_in_many_surroundings_is_split_over_tasks(spark, monkeypatch):
    draw = random.Random(5)
    fresh = lambda size: "".join(draw.choice("abcdefgh ") for _ in range(size))
    phrase, longer = fresh(90), fresh(30)
    texts = [fresh(60) + phrase + (longer if i % 3 else "") + fresh(60) for i in range(400)]
    plain = repeat_dedup.repeated_strings

    def bounded(length):
        find = plain(length)

        def check(runs):
            assert len(runs) < 200, "one task sorts too many runs"
            return find(runs)
        return check

    monkeypatch.setattr(repeat_dedup, "repeated_strings", bounded)
    monkeypatch.setattr(repeat_dedup, "SHARD_RUNS", 50)
    assert by_id(remove_repeats(documents(spark, texts))) == expected(texts)


@given(st.lists(st.binary(min_size=4, max_size=9).map(lambda b: bytes(x % 3 for x in b)), min_size=1, max_size=40))
def test_suffixes_are_sorted(texts):
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    suffixes = np.arange(len(data) - 3)
    order, equal = sort_suffixes(data, suffixes, 4)
    own = [bytes(data[i:i + 4]) for i in order]
    assert own == sorted(own) and sorted(order) == list(suffixes)
    assert equal.tolist() == [i > 0 and own[i] == own[i - 1] for i in range(len(own))]
    assert all(order[i] > order[i - 1] for i in np.flatnonzero(equal))
