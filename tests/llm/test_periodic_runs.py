"""Periodic runs against a plain search of every distance. All texts are made up."""

from __future__ import annotations

import hashlib
import random

from corpus import by_id, documents

from cinerank.llm.periodic_runs import run_report

SPACE = " \t\n\x0b\f\r"


def words_of(text):
    for c in SPACE:
        text = text.replace(c, " ")
    return [word for word in text.split(" ") if word]


def plain_runs(words, min_length=6, min_repeats=4):
    """Every maximal stretch whose words equal those ``q`` places on, if ``q`` is its smallest period."""
    runs, n = [], len(words)
    for q in range(1, n // min_repeats + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            own = words[i:i + length]
            smaller = any(all(own[k] == own[k + r] for k in range(length - r)) for r in range(1, q))
            if length >= max(min_length, min_repeats * q) and not smaller:
                runs.append((i, length, q))
            i = j + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def expected(i, text):
    words = words_of(text or "")
    runs = plain_runs(words)
    gone = {k for start, length, q in runs for k in range(start + q, start + length)}
    start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
    return {
        "doc_id": i, "n_runs": len(runs), "start": start, "length": length, "period": period,
        "exponent_milli": 1000 * length // period if runs else None,
        "runs_sha256": hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest(),
        "collapsed_sha256": hashlib.sha256(
            " ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest(),
    }


def texts():
    chance = random.Random(5)
    out = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "a b " * 3, "a b a b a b a b", "x a b a b a b a b a y",
           "no break no break no break no break no break no break", "A a " * 9, "é è " * 4 + "é"]
    for size in (8, 20, 60, 150):
        for letters in ("ab", "abc", "abcdefgh"):
            for _ in range(12):
                out.append(" ".join(chance.choice(letters) for _ in range(size)))
    for _ in range(40):
        # Loops within loops, with surroundings and a broken last turn.
        loop = [chance.choice("abc") for _ in range(chance.randint(1, 9))] * chance.randint(1, 6)
        loop = (loop + [chance.choice("abcz")]) * chance.randint(2, 7)
        out.append(" ".join(["s"] * chance.randint(0, 2) + loop[:chance.randint(1, len(loop))] + ["a"] * chance.randint(0, 8)))
    return out


def test_runs_equal_a_plain_search(spark):
    rows = texts()
    assert by_id(run_report(documents(spark, rows))) == {i: expected(i, text) for i, text in enumerate(rows)}


def test_long_texts(spark):
    """A loop of one word, one of many words, and a text that never repeats."""
    many = [f"w{i}" for i in range(7_000)]
    found = by_id(run_report(documents(spark, ["a\n" * 200_000, " ".join(many * 5), " ".join(many)])))
    assert [(row["n_runs"], row["start"], row["length"], row["period"]) for row in found.values()] == [
        (1, 0, 200_000, 1), (1, 0, 35_000, 7_000), (0, None, None, None)]
    assert found[0]["collapsed_sha256"] == hashlib.sha256(b"a").hexdigest()
    assert found[1]["collapsed_sha256"] == found[2]["collapsed_sha256"]


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    docs = documents(spark, ["a b " * 5, None])
    clashing = docs.union(docs).withColumnsRenamed({"lang": "runs", "source": "found", "n_chars": "longest"})
    once = run_report(docs).collect()
    assert sorted(run_report(clashing).collect()) == sorted(once + once)
    assert run_report(docs.limit(0)).collect() == []
