"""Stages of the corpus pipeline over rows that share an id or have none."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from salesmart.llm.mixing import mix_sources
from tests.llm.odd_rows import sentence

SCHEMA = "doc_id long, text string, source string"


def test_each_row_is_judged_alone(spark, tmp_path):
    rng = random.Random(5)
    item, *texts = (sentence(rng, 60) for _ in range(7))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, texts[0], "a"), (None, texts[1], "a"), (4, texts[2], "a")]
    docs = spark.createDataFrame([*clean, (None, item, "a"), (4, item, "a")], SCHEMA)
    assert Counter(map(tuple, corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect())) == Counter(clean)

    copies = [(None, texts[3], "a")] * 3 + [(7, texts[4], "a")] * 2 + [(None, texts[5], "a"), (9, texts[5], "a"), (8, texts[5], "a")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(clean + copies, SCHEMA), str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([*clean, copies[0], copies[3], copies[7]])


def test_mix_meets_its_targets_without_ids(spark, tmp_path):
    rng = random.Random(6)
    rows = [(None if i % 3 else i % 30, sentence(rng, rng.randint(5, 60)), "abc"[i % 3 - 1]) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    words = Counter()
    for row in corpus_pipeline.mix(spark, docs, str(tmp_path)).collect():
        words[row.source] += len(row.text.split())
    targets = {r.source: r.target for r in mix_sources(docs).select("source", "target").distinct().collect()}
    assert all(abs(words[source] - target) < 100 for source, target in targets.items())
