"""Vector links against all cosines."""

from __future__ import annotations

import numpy as np
from corpus import by_id

from cinerank.llm import embedding_dedup
from cinerank.llm.embedding_dedup import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, tile int"


def expected(rows, cosine=0.98):
    links = {i: set() for i, *_ in rows}
    usable = lambda v: v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    own = [(i, np.array(v, dtype=float), label) for i, v, label, _ in rows if usable(v) and label is not None]
    for i, v, label in own:
        for j, w, other in own:
            if i < j and label == other and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= cosine:
                links[i].add(j)
                links[j].add(i)
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = {"vec_id": i, "n_links": len(links[i]), "component_id": min(seen), "kept": min(seen) == i}
    return out


def made_up(n, size=16, seed=0):
    """Vectors around a few centres, at distances on both sides of the threshold."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(8, size))
    rows = []
    for i in range(n):
        v = centres[draw.integers(8)] * draw.choice([1, 3]) + draw.normal(size=size) * draw.choice([0, 0.05, 0.15, 0.25])
        rows.append((i, [float(np.float32(x)) for x in v], int(draw.integers(2)), 0))
    return rows


def test_links_equal_all_cosines(spark, monkeypatch):
    rows = made_up(300)
    n = len(rows)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.0]]
    rows += [(n + k, v, 0, 0) for k, v in enumerate(odd)]
    rows += [(1000 + k, rows[0][1], label, 0) for k, label in enumerate([None, None, rows[0][2], rows[0][2]])]
    table = spark.createDataFrame(rows, SCHEMA)
    assert by_id(similar_vectors(table), "vec_id") == expected(rows)
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 20)
    assert by_id(similar_vectors(table), "vec_id") == expected(rows)


def test_blocks_compare_few_pairs_of_clustered_vectors():
    """Every pair within the limit is near in some block, and most other pairs are near in none."""
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(60, 64))[draw.integers(60, size=900)] + 0.05 * draw.normal(size=(900, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    axes, share = np.linalg.eigh(rows.T @ rows)[1][:, ::-1], (2 - 2 * 0.98) / embedding_dedup.SUBSPACES
    near = {(i, j) for block in range(embedding_dedup.SUBSPACES)
            for own in embedding_dedup.near_in_block(*[(rows @ axes)[:, block::embedding_dedup.SUBSPACES]] * 2, share)
            for i, j in zip(*map(np.ndarray.tolist, own))}
    linked = set(zip(*map(np.ndarray.tolist, np.nonzero(rows @ rows.T >= 0.98))))
    assert len(linked) > 900 and linked <= near and len(near) < 0.05 * 900 * 900


def test_repeated_rows(spark):
    rows = made_up(20)
    table = spark.createDataFrame(rows, SCHEMA)
    found = similar_vectors(table.union(table)).collect()
    assert len(found) == 40 and all(row.n_links % 2 == 1 for row in found)


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, None, 0, 0)], SCHEMA)
    assert [tuple(r) for r in similar_vectors(table).collect()] == [(1, 0, 1, True)]
    assert similar_vectors(table.limit(0)).collect() == []
