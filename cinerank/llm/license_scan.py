"""License scan: an exact set-similarity join of runs of words with license statements.

A text matches a statement when a run of its consecutive words, not much longer
than the statement, holds at least a given share of the statement's
distinct words. Line breaks and punctuation do not count, so it does not matter
how a license file is wrapped.

Texts are cut into overlapping blocks, so that every run lies whole in one of
them. Words are ordered by how many documents use them, rarest first. A block
with a match must hold one of the first few words of the statement in that
order (prefix filter), have enough words (length filter) and have enough of
them left after the first common word (positional filter), so the runs of only
a few blocks are compared in full.

The statements are a fixed short list, which bounds everything that is sent to
all tasks. License names that are plain phrases are also located word by word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinerank.llm.columns import ascii_lower, whole_text

#: License notices by label, as their publishers word them.
STATEMENTS: dict[str, tuple[str, ...]] = {
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
        "by the Free Software Foundation",
    ),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS basis, without warranties or conditions of any kind",
    ),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC 4.0",
    ),
    "cc-by-nc-nd": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "Licensed under CC BY-NC-ND 4.0",
    ),
    "cc-by-nc-sa": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Licensed under CC BY-NC-SA 4.0",
    ),
    "cc-by-nd": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Licensed under CC BY-ND 4.0",
    ),
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Licensed under CC BY-SA 4.0",
    ),
    "gpl": (
        "Licensed under the GNU General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work",
    ),
    "zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely",
    ),
}

#: Phrases that name a license wherever their words stand consecutively.
PHRASES: dict[str, str] = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Characters of a word: digits, letters A-Z and everything outside ASCII.
LETTERS = r"0-9A-Za-z\x{80}-\x{10FFFF}"


def words(text: Column) -> Column:
    """The distinct lower-case words of a text."""
    return F.array_distinct(F.split(ascii_lower(text), f"[^{LETTERS}]+"))


def phrase_pattern(phrases: Sequence[str]) -> str:
    """A pattern for whole words standing consecutively, in any letter case (A-Z)."""
    spaced = [f"[^{LETTERS}]+".join(map(re.escape, phrase.split())) for phrase in phrases]
    return f"(?i)(?<![{LETTERS}])(?:{'|'.join(spaced)})(?![{LETTERS}])"


def phrase_places(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Count the words of each ``text`` and find the places of the phrases in it.

    Returns ``id``, ``n_words``, ``n_base`` (places), ``first_word`` and
    ``last_word`` (where the first and the last place begin, in words from 0;
    null without a place) and ``base_labels`` (a sorted array).
    """
    word, anywhere = F.lit(f"[{LETTERS}]+"), phrase_pattern(list(phrases))
    found = F.col("text").rlike(anywhere)
    counts = {label: F.when(found, F.regexp_count("text", F.lit(phrase_pattern([phrase])))).otherwise(0)
              for phrase, label in phrases.items()}
    words_before = lambda head: F.when(found, F.regexp_count(
        F.regexp_extract("text", f"(?s)^({head}){anywhere}", 1), word)).cast("long")
    return docs.select("id", "text", F.array(*[
        F.struct(F.lit(label).alias("label"), count.alias("places")) for label, count in counts.items()
    ]).alias("phrases")).select(
        "id",
        F.regexp_count("text", word).cast("long").alias("n_words"),
        F.aggregate("phrases", F.lit(0).cast("long"), lambda total, x: total + x["places"]).alias("n_base"),
        words_before(".*?").alias("first_word"),
        words_before(".*").alias("last_word"),
        F.array_sort(F.array_distinct(F.transform(
            F.filter("phrases", lambda x: x["places"] > 0), lambda x: x["label"]))).alias("base_labels"),
    )


def told_apart(statements: list[tuple[str, set[str]]], threshold: float) -> list[tuple[set[str], list[list[str]]]]:
    """What tells each statement (a label and its distinct words) from those of other labels that read nearly alike.

    Gives the words that a run must hold, such as "noncommercial", and the word sets that
    make it a more specific license.
    """
    out = []
    for label, own in statements:
        alike = [other for name, other in statements
                 if name != label and len(own & other) >= threshold * min(len(own), len(other))]
        must = set().union(*(own - other for other in alike if len(own & other) >= threshold * len(other)))
        out.append((must, sorted({tuple(sorted(other - own)) for other in alike if other - own})))
    return out


def statement_matches(docs: DataFrame, threshold: float = 0.9, spread: float = 1.5,
                      statements: Mapping[str, Sequence[str]] = STATEMENTS) -> DataFrame:
    """The statements of which a run of words in ``text`` holds at least ``threshold`` of the distinct words.

    A run has up to ``spread`` words for each word of the statement, which leaves room for
    words put in between, as in "released under the terms of the MIT license". Where notices
    of several licenses read nearly alike, the run must hold the words that tell them apart,
    and the most specific license wins.

    Returns ``id``, ``label``, ``containment`` (the largest share of a statement's words that
    one run holds) and ``run_words`` (the length of the shortest run that is enough), one row
    per id and label.
    """
    spark = docs.sparkSession
    spelled = [(label, re.findall(r"[0-9a-z]+", text.lower())) for label, texts in statements.items() for text in texts]
    sets = [(label, sorted(set(every)), math.ceil(spread * len(every))) for label, every in spelled]
    marks = told_apart([(label, set(own)) for label, own, _ in sets], threshold)
    vocabulary = sorted({word for _, own, _ in sets for word in own})
    used = F.array_intersect(words(F.col("text")), F.lit(vocabulary))
    # At most one row for each word of the statements comes back.
    uses = {row["word"]: row["count"] for row in
            docs.select(F.explode(used).alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda word: (uses.get(word, 0), word))

    index = []
    for (label, own, run), (must, specific) in zip(sets, marks):
        ordered, required = sorted(own, key=order.index), math.ceil(threshold * len(own))
        index += [(word, label, ordered, required, len(own) - place, run, sorted(must), specific)
                  for place, word in enumerate(ordered[:len(own) - required + 1])]
    prefixes = spark.createDataFrame(
        index, "word string, label string, statement_words array<string>, required int, left int, run int, "
               "must array<string>, specific array<array<string>>")

    rare, longest = F.lit(sorted({row[0] for row in index})), max(run for _, _, run in sets)
    block = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(longest)),
        lambda start: F.slice("words", start, 2 * longest - 1))
    blocks = (
        docs.select("id", F.array_remove(F.split(ascii_lower(F.col("text")), f"[^{LETTERS}]+"), "").alias("words"))
        .where(F.arrays_overlap("words", rare))
        .select("id", F.explode(block).alias("block")).where(F.arrays_overlap("block", rare))
        .withColumn("own", F.array_intersect(F.lit(order), F.col("block")))
    )
    candidates = blocks.select("id", "block", "own", F.explode("own").alias("word")).join(
        F.broadcast(prefixes), "word")
    own_left = F.size("own") - F.array_position("own", F.col("word")) + 1
    long_enough = F.size("own") >= F.col("required")
    enough_left = F.least(own_left, F.col("left")) >= F.col("required")
    common = lambda held: F.size(F.array_intersect(held, F.col("statement_words")))
    holds = lambda run, wanted: F.size(F.array_except(wanted, run)) == 0
    fits = lambda run: ((common(run) >= F.col("required")) & holds(run, F.col("must"))
                        & ~F.exists("specific", lambda extra: holds(run, extra)))
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size("block") - F.col("run") + 1, F.lit(1))),
                      lambda start: fits(F.slice("block", start, F.col("run"))))
    most = F.array_max(F.transform("starts", lambda start: common(F.slice("block", start, F.col("run")))))
    around = lambda length: F.sequence(F.get("starts", F.lit(0)), F.array_max("starts") + F.col("run") - length)
    shortest = F.array_min(F.filter(F.sequence("required", "run"), lambda length: F.exists(
        around(length), lambda start: fits(F.slice("block", start, length)))))
    return (
        candidates.where(long_enough & enough_left).where(common(F.col("own")) >= F.col("required"))
        .withColumn("starts", starts).where(F.size("starts") > 0)
        .groupBy("id", "label")
        .agg(F.max(most / F.size("statement_words")).alias("containment"), F.min(shortest).alias("run_words"))
    )


def scan_licenses(docs: DataFrame, threshold: float = 0.9, spread: float = 1.5, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """License labels of every document, from phrases and from whole statements.

    Returns one row per input row: the id, the columns of ``phrase_places``
    (``base_labels`` comma-joined), ``labels`` (both kinds, sorted and
    comma-joined), ``score``: 1 where a phrase stands, else the largest share
    of a statement's words found in one run of words, 0 without a match, and
    ``run_words``, the longest run that it took to hold a statement.
    ``threshold`` and ``spread`` decide what counts (see ``statement_matches``).

    Missing and empty texts have no words and no labels (an empty string).
    Rows that repeat an id share the labels found under it. Other columns are
    ignored. An empty table gives an empty one.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    matches = statement_matches(texts, threshold, spread).groupBy("id").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("containment"), F.max("run_words").alias("run_words"))
    labels = F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>")))
    return phrase_places(texts).join(matches, "id", "left").select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
        "run_words",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all documents of a folder."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
