"""Connected components against a plain search."""

from __future__ import annotations

import random

from cinerank.llm.components import connected_components


def test_components_equal_a_plain_search(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    links += [(draw.randrange(1000, 1200), draw.randrange(1000, 1200)) for _ in range(90)]
    label = {x: x for link in links if link[0] != link[1] for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in (link for link in links if link[0] != link[1]):
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(label) and {r.id: r.component for r in found} == label
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
