from __future__ import annotations

import re

import pytest

from salesmart.llm.decontamination import WindowSearch, find_benchmark_passages
from tests.llm.odd_rows import SCHEMA, documents


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_search(texts, items, size):
    out = {}
    for doc_id, text in texts:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            theirs = words(passage)
            for i in range(max(1, len(theirs) - size + 1) if theirs else 0):
                window = theirs[i : i + size]
                for j in range(len(own) - len(window) + 1):
                    if own[j : j + len(window)] == window:
                        hit.update(range(j, j + len(window)))
                        if item is not None:
                            found.add(str(item))
        out[doc_id] = (len(own), hit, sorted(found))
    return out


@pytest.mark.parametrize("per_pass", [1, 500_000])
def test_passages_match_comparing_every_position(spark, per_pass):
    rows = [row for row in documents() if len(row[1] or "") < 50_000]
    texts = [row[:2] for row in rows]
    long_text = texts[13][1].split(" ")
    items = [
        (1, " ".join(long_text[5:30])),
        (20, " ".join(long_text[25:60]).upper()),
        (3, texts[12][1].replace(" ", ", ")),
        (3, "one"),
        (4, "É"),
        (5, None),
        (6, "..."),
        (None, " ".join(long_text[100:111])),
        (7, "ko ri ko ri ko ri ko ri ko ri ko ri"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(spark.createDataFrame(rows, SCHEMA), benchmark, windows_per_pass=per_pass).collect()
    spans = {r.doc_id: {w for s in r.spans for w in range(s.start, s.end)} for r in found}
    expected = slow_search(texts, items, 10)
    assert {r.doc_id: (r.n_words, spans[r.doc_id], r["items"]) for r in found} == expected
    assert sum(bool(hit) for _, hit, _ in expected.values()) > 4


def test_nothing_to_find(spark):
    rows = spark.createDataFrame([(1, "a b c"), (None, None)], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert {(r.n_words, len(r.spans)) for r in find_benchmark_passages(rows, empty).collect()} == {(3, 0), (0, 0)}
    assert find_benchmark_passages(rows.limit(0), empty).count() == 0


def test_search_skips_and_overlaps():
    window = tuple(b"a b a b a".split())
    text = b"x a b a b a b a b a y".split()
    assert [start for start, _ in WindowSearch([window], 5, block=2).occurrences(text)] == [1, 3, 5]
