from __future__ import annotations

import random
import re

import pytest

from salesmart.llm.shingle_join import similar_documents
from tests.llm.odd_rows import SCHEMA, documents, sentence


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def slow_components(texts, size, percent):
    """Compares all pairs of rows."""
    sets = [shingles(text, size) for _, text in texts]
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and group[i] != group[j] and 100 * len(one & other) >= percent * len(one | other):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(texts, group):
        least[g] = min(least.get(g, doc_id), doc_id)
    return sorted((doc_id, len(own), least[g]) for (doc_id, _), own, g in zip(texts, sets, group))


def edited(rng, words, edits):
    """Made-up near copies of a text: some of its words replaced."""
    words = list(words)
    for place in rng.sample(range(len(words)), edits):
        words[place] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def near_copies():
    """Rings of near copies at, above and below the threshold, and texts that share a passage."""
    rng = random.Random(5)
    texts = [text for _, text, *_ in documents() if len(text or "") < 50_000]
    for length in (9, 11, 12, 40, 120):
        base = sentence(rng, length).split(" ")
        texts += [" ".join(base), " ".join(base[1:]), " ".join(base[:-1]), " ".join([*base, "more"])]
        texts += [edited(rng, base, rng.randint(0, max(1, length // 25))) for _ in range(25)]
    passage = sentence(rng, 60)
    texts += [f"{sentence(rng, rng.randint(1, 9))} {passage} {sentence(rng, rng.randint(1, 60))}" for _ in range(40)]
    rng.shuffle(texts)
    return [(i * 7 % 1009, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("size, percent, tree", [(3, 90, 1 << 20), (3, 90, 300), (2, 75, 500), (1, 100, 1 << 20)])
def test_components_match_comparing_all_pairs(spark, near_copies, size, percent, tree):
    docs = spark.createDataFrame(near_copies, "doc_id long, text string").repartition(3)
    found = similar_documents(docs, percent, size, tree_shingles=tree).collect()
    expected = slow_components(near_copies, size, percent)
    assert sorted(tuple(row) for row in found) == expected
    assert 20 < sum(doc_id != component for doc_id, _, component in expected) < len(expected)


def test_null_ids_and_clashing_columns(spark):
    text = sentence(random.Random(1), 30)
    rows = [(None, text, None, None, None, "x", None), (4, text + " end", None, None, None, None, "y")]
    rows += [(None, None, None, None, None, None, None), (3, "", None, None, None, None, None), (3, text, None, None, None, None, None)]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.n_shingles > 0, r.component_id) for r in found} == {
        (None, True, 3), (4, True, 3), (None, False, None), (3, False, 3), (3, True, 3)
    }


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
