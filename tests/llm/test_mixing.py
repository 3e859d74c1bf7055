from __future__ import annotations

import random

import pytest

from salesmart.llm.mixing import mix_sources


def slow_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), share * sum(sizes.values())
    while open_:
        even = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if even[s] > most * sizes[s]}
        if not full:
            return target | even
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix_meets_targets_and_bounds(spark):
    rng = random.Random(0)
    rows = [(i, "w " * int(rng.paretovariate(1) * 5 % 3000), rng.choices(["b", "é", "a", "Z", None], [50, 5, 5, 9, 9])[0]) for i in range(3000)]
    rows += [(9000 + i, "copy of a text here", "b") for i in range(1500)] + [(1, None, "b"), (None, "x y", "a"), (2, "", "empty")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(documents).collect()
    assert len(found) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").encode().split())
    targets = slow_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert all(r.source_size == size and 0 <= r.copies <= 2 for r in own)
        assert own[0].target == pytest.approx(targets[source])
        assert sum(r.rate * r.size for r in own) == pytest.approx(targets[source], rel=1e-5)
        assert sum(r.copies * r.size for r in own) == pytest.approx(targets[source], rel=0.005, abs=3)
    again = mix_sources(documents.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix_sources(documents.limit(0)).count() == 0
