"""The pipeline on made-up documents: what each stage must drop and must keep."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from corpus import documents

import corpus_pipeline

WORDS = [a + b + c for a in ("ri", "mo", "ta", "le") for b in ("ver", "lin", "dor") for c in ("s", "en", "a", "")]


def prose(seed, size=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The result of every stage. Junk has ids from 200, copies from 300."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [f"{prose(i)}\nShared menu" for i in range(200)]
    texts += [" ".join(w.upper() + "!!" for w in prose(i).split()) for i in range(200, 300)]
    texts += ["more " + texts[i] for i in range(20)] + [None, ""]
    docs = documents(spark, texts, [f"s{i % 3}" if i % 7 else None for i in range(len(texts))])
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    out = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        path = str(Path(folder) / name)
        stage(spark, out[-1], folder).write.parquet(path)
        out.append(spark.read.parquet(path))
    return folder, out


def test_each_stage_takes_effect(stages):
    _, (docs, good, cut, unique, mixed, packed) = stages
    assert all(df.columns == docs.columns for df in (good, cut, unique, mixed))
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    assert {*range(200), *range(300, 320)} <= ids(good) and not ids(good) & set(range(200, 300))
    assert ids(cut) == ids(good)
    assert cut.where("text like '%Shared menu%'").count() == 0
    assert set(range(200)) <= ids(unique) and not ids(unique) & set(range(300, 320))
    assert ids(mixed) <= ids(unique) and mixed.groupBy("doc_id").count().where("count > 3").count() == 0
    words = sum(len(r.text.split()) for r in mixed.select("text").collect())
    assert packed.groupBy().sum("length").first()[0] == words
    assert sorted(r.text for r in packed.collect()) == sorted(r.text for r in mixed.collect())
    assert all(len(r.text.split()) == r.length for r in packed.collect())


def test_run_and_empty_table(spark, stages):
    folder, out = stages
    assert corpus_pipeline.run(spark, folder).count() == out[-1].count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, out[0].limit(0), folder).collect() == []


def test_extra_columns_and_missing_ids_pass_through(spark, stages):
    """Columns may have any name, those used within the stages included."""
    folder, out = stages
    names = ["n_lines", "n_dropped", "copies", "row", "kept", "size", "id", "rest", "lines"]
    docs = out[0].where("doc_id < 40").selectExpr(
        "if(doc_id = 7, null, doc_id) doc_id", "text", "lang", "source", "n_chars", *[f"doc_id {name}" for name in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        rows = after.collect()
        assert all(row[name] == row["id"] for row in rows for name in names)
        if stage is not corpus_pipeline.mix:
            assert len(rows) == 40 and sum(row.doc_id is None for row in rows) == 1
