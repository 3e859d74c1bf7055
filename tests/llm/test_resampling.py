from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from salesmart.llm.resampling import resample_to_target, run_crcs
from tests.llm.odd_rows import SCHEMA, documents


def features(text, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def slow_draw(texts, target, percent, most, buckets, least):
    def counts(rows):
        return Counter(zlib.crc32(run.encode()) % buckets for _, text in rows for run in features(text, most)[1])

    s, t = counts(texts), counts(target)
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets)))) for b in range(buckets)
    ]
    rows, eligible = {}, []
    for doc_id, text in texts:
        words, runs = features(text, most)
        weight = sum(gain[zlib.crc32(run.encode()) % buckets] for run in runs)
        uniform = (int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows[doc_id] = [len(words), len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
        if len(words) >= least:
            eligible.append(doc_id)
    eligible.sort(key=lambda doc_id: (-rows[doc_id][3], doc_id))
    for rank, doc_id in enumerate(eligible[: len(eligible) * percent // 100]):
        rows[doc_id][4] = rank + 1
    return {doc_id: tuple(row) for doc_id, row in rows.items()}


def test_crc_of_every_run_of_words():
    texts = [[b"a", b"bc", b"\xc3\xa9" * 300], [], [b"one"], [b"x" * 70_000, b"y"]]
    crcs, owner = run_crcs(texts, 3)
    expected = [
        (i, zlib.crc32(b" ".join(words[j : j + n]))) for i, words in enumerate(texts) for n in (1, 2, 3) for j in range(len(words) - n + 1)
    ]
    assert list(zip(owner.tolist(), crcs.tolist())) == expected


@pytest.mark.parametrize("percent, most, buckets, least", [(10, 1, 10_000, 20), (50, 3, 97, 2), (100, 2, 1000, 0)])
def test_draw_matches_its_definition(spark, percent, most, buckets, least):
    rows = documents()
    target = [(1, rows[13][1]), (2, None), (2, rows[12][1]), (None, "One, two")]
    found = resample_to_target(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(target, "item_id long, text string"), percent, most, buckets, least
    )
    expected = slow_draw([row[:2] for row in rows], target, percent, most, buckets, least)
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == expected
    assert any(row[4] for row in expected.values())


def test_documents_like_the_target_are_drawn(spark):
    docs = [(i, ("sun sea sand " if i % 4 == 0 else "tax law court ") * 10) for i in range(400)]
    target = spark.createDataFrame([("the sun and the sea",)], "text string")
    drawn = resample_to_target(spark.createDataFrame(docs, "doc_id long, text string"), target).where("rank is not null")
    assert {r.doc_id % 4 for r in drawn.collect()} == {0} and drawn.count() == 40


def test_ties_null_ids_and_empty_tables(spark):
    text = "a b c d e f g h i j k l m n o p q r s t"
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text), (None, None)], "doc_id long, text string")
    nothing = docs.limit(0)
    ranks = [r["rank"] for r in resample_to_target(docs, nothing, percent=100).collect()]
    assert sorted(ranks, key=lambda rank: (rank is None, rank)) == [1, 2, 3, 4, None]
    assert resample_to_target(nothing, docs).count() == 0
