"""License phrases and statements against plain word lists."""

from __future__ import annotations

import math
import re
import textwrap

from corpus import by_id, documents

from cinerank.llm.license_scan import PHRASES, STATEMENTS, scan_licenses, statement_matches

TEXTS = [
    "Text. All Rights Reserved! all rights-reserved", "CC BY cc by", "cc\nby", "xcc by", "cc byé", "cc 😀 by, cc/by",
    None, "", " . ", "GNU general public license 😀 and all rights reserved", "general public licenses",
    "intro\nReleased under the MIT License.\nend", "License MIT: released, under the same terms",
    "Released under the BSD License", "Licensed under CC BY-SA 4.0", "K ccby",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and documentation files",
    "word " * 60_000 + "cc by " + "word " * 10,
    "Released under the terms of the MIT License", "mit " * 30 + "x " * 70 + "released under the\n# mit\n# license",
]


def words_of(text):
    return re.findall("[0-9a-z]+", text.lower())


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), found


#: Words that make a notice one of another license.
VARIANTS = {"noncommercial", "noderivatives", "sharealike", "nc", "nd", "sa", "affero", "lesser"}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def contained(text, threshold=0.9, spread=1.5):
    out, words = set(), re.findall(r"[0-9a-z\u0080-\U0010ffff]+", lower(text))
    for label, statements in STATEMENTS.items():
        for every in (re.findall("[0-9a-z]+", s.lower()) for s in statements):
            own, run = set(every), math.ceil(spread * len(every))
            runs = [set(words[i:i + run]) for i in range(len(words))]
            if any(len(own & held) >= threshold * len(own) and held & VARIANTS == own & VARIANTS for held in runs):
                out.add(label)
    return out


def test_phrases_and_statements(spark):
    rows = by_id(scan_licenses(documents(spark, TEXTS)))
    for i, text in enumerate(TEXTS):
        n, found = places(text)
        at, base = [p for p, _ in found], {label for _, label in found}
        row = rows[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            n, len(found), min(at, default=None), max(at, default=None), ",".join(sorted(base))), text
        assert row["labels"] == ",".join(sorted(base | contained(text))), text
        assert (row["score"] == 1 if base else (row["score"] > 0) == bool(contained(text))) and row["score"] <= 1
    assert any(contained(text) - {label for _, label in places(text)[1]} for text in TEXTS)


def test_statements_match_however_they_are_wrapped(spark):
    statements = [(label, text) for label, texts in STATEMENTS.items() for text in texts]
    wrapped = [textwrap.fill(text, width, initial_indent=" * ", subsequent_indent=" * ")
               for _, text in statements for width in (20, 40, 72)]
    before = ["x " * n for n in range(len(wrapped))]
    rows = by_id(scan_licenses(documents(spark, [a + b for a, b in zip(before, wrapped)])))
    for i in range(len(wrapped)):
        label, statement = statements[i // 3]
        assert set(rows[i]["labels"].split(",")) == {label} | {found for _, found in places(wrapped[i])[1]}, wrapped[i]
        assert 0.9 * len(set(words_of(statement))) <= rows[i]["run_words"] <= len(words_of(statement))


def test_words_put_in_between(spark):
    """How many words may stand between those of a statement is the caller's choice."""
    docs = documents(spark, ["Released, " + "as agreed with all of its authors, " * 2 + "under the MIT license"])
    assert scan_licenses(docs).first().labels == ""
    row = scan_licenses(docs, spread=4).first()
    assert (row.labels, row.run_words) == ("mit", 19)


def test_other_alphabets_keep_their_case(spark):
    """Only A-Z are lower-cased: the Kelvin sign is no k."""
    docs = documents(spark, ["for WORK only", "for WOR\u212a only"]).withColumnRenamed("doc_id", "id")
    found = statement_matches(docs, statements={"own": ("For work only",)}).collect()
    assert [row.id for row in found] == [0]


def test_scattered_words_are_no_statement(spark):
    text = "The album was released in May. " + "It sold well. " * 9 + "Under a license, students of MIT played it."
    row = scan_licenses(documents(spark, [text])).first()
    assert (row.labels, row.score) == ("", 0)


def test_empty_table_and_clashing_columns(spark):
    docs = documents(spark, ["all rights reserved"])
    assert scan_licenses(docs.limit(0)).collect() == []
    clashing = docs.withColumnsRenamed({"lang": "label", "source": "word", "n_chars": "line"})
    assert scan_licenses(clashing).first().labels == "reserved"
