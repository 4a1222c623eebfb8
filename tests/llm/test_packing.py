"""Packing: every word in exactly one place, no sequence over its capacity, little padding."""

from __future__ import annotations

import random
from collections import defaultdict

from corpus import documents
from hypothesis import given, strategies as st

from cinerank.llm.packing import best_fit, pack_documents


@given(st.lists(st.integers(1, 64), max_size=80))
def test_best_fit_holds_all_lengths_in_the_smallest_capacity(lengths):
    lengths.sort(reverse=True)
    places, capacities = best_fit(lengths, (16, 32, 64))
    used = defaultdict(int)
    for length, place in zip(lengths, places, strict=True):
        used[place] += length
    assert sorted(used) == list(range(len(capacities)))
    assert all(capacities[i] == min(c for c in (16, 32, 64) if c >= used[i]) for i in used)


def cheapest(lengths, capacities, cost):
    """The least cost of all ways to deal the lengths over sequences."""
    best = [0] + [None] * ((1 << len(lengths)) - 1)
    for chosen in range(1, len(best)):
        first, part = chosen & -chosen, chosen
        while part:
            words = sum(length for i, length in enumerate(lengths) if part >> i & 1)
            if part & first and words <= capacities[-1]:
                total = best[chosen ^ part] + cost + min(c for c in capacities if c >= words)
                best[chosen] = total if best[chosen] is None else min(best[chosen], total)
            part = (part - 1) & chosen
    return best[-1]


def test_lengths_are_chosen_by_what_is_left_to_fill_them():
    """On small inputs the cost is near that of the best packing, and no length is always preferred."""
    draw, ours, best, chosen = random.Random(4), 0, 0, set()
    for _ in range(150):
        lengths = sorted((draw.choice([7, 15, 16, 31, 33, 48]) for _ in range(draw.randint(1, 7))), reverse=True)
        _, capacities = best_fit(lengths, (16, 32, 64), 4)
        own, least = sum(capacities) + 4 * len(capacities), cheapest(lengths, (16, 32, 64), 4)
        assert least <= own <= 1.5 * least
        ours, best, chosen = ours + own, best + least, chosen | set(capacities)
    assert ours <= 1.05 * best and chosen == {16, 32, 64}


def test_documents_are_cut_packed_and_complete(spark):
    sizes = [i * 37 % 211 for i in range(600)] + [5000]
    docs = documents(spark, ["w " * n for n in sizes]).withColumnsRenamed({"lang": "words", "n_chars": "length"})
    rows = pack_documents(docs, (32, 64, 128), shard_pieces=200).collect()
    words, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        words[r.doc_id].append((r.start, r.length))
        if r.length:
            sequences[r.sequence, r.capacity].append((r.offset, r.length))
    for i, n in enumerate(sizes):
        end = 0
        for start, length in sorted(words[i]):
            assert start == end and length <= 128
            end += length
        assert end == n
    for (_, capacity), own in sequences.items():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    assert sum(sizes) >= 0.95 * sum(capacity for _, capacity in sequences)
    assert sorted(map(str, pack_documents(docs.repartition(5), (32, 64, 128), shard_pieces=200).collect())) == sorted(
        map(str, rows))


def test_pieces_carry_their_text(spark):
    texts = [None, "", " \n", "a", "\n a  b\tc d\ne \n", "é " * 9, "w" * 9, "x y\n" * 20_000]
    docs = documents(spark, texts)
    other = docs.where("doc_id = 4").selectExpr("doc_id", "'f g h i' as text", "lang", "source", "n_chars")
    nameless = docs.where("doc_id = 5").selectExpr("cast(null as long) as doc_id", "text", "lang", "source", "n_chars")
    rows = pack_documents(docs.union(other).union(nameless), (2, 4), with_text=True).collect()
    assert all(len(r.text.split()) == r.length for r in rows)
    joined = lambda i: "".join(r.text for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == i)
    assert {i: joined(i) for i in range(8) if i != 4} == {i: t or "" for i, t in enumerate(texts) if i != 4}
    assert sorted(r.text for r in rows if r.doc_id == 4) == ["\n a  b\tc d", "\ne \n", "f g h i"]
    assert joined(None) == texts[5]


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "a b"])
    rows = {r.doc_id: (r.length, r.capacity) for r in pack_documents(docs).collect()}
    assert rows == {0: (0, None), 1: (0, None), 2: (2, 512)}
    assert pack_documents(docs.limit(0)).collect() == []
    assert len(pack_documents(docs.union(docs)).collect()) == 6
