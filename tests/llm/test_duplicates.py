from __future__ import annotations

import collections
import itertools
import re

import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from salesmart.llm import repeated_passages
from salesmart.llm.components import connected_components
from salesmart.llm.exact_dedup import exact_duplicates
from salesmart.llm.repeated_passages import remove_repeated_passages
from salesmart.llm.simhash_dedup import fingerprint, near_duplicates
from tests.llm.odd_rows import SCHEMA, documents


def test_exact_duplicates_match_grouping_whole_texts(spark):
    rows = documents()
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    assert {tuple(r) for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


def test_exact_duplicates_keep_one_row_of_a_repeated_id(spark):
    rows = spark.createDataFrame([(7, "a"), (7, "A"), (3, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = exact_duplicates(rows).collect()
    assert sum(r.kept for r in found) == 2
    assert {r.keep_id for r in found if r.group_size == 4} == {7}
    assert exact_duplicates(rows.limit(0)).count() == 0
    lengths = exact_duplicates(rows, carry={"n": F.length("text")}).collect()
    assert [r.n for r in lengths] == [1] * 5


def slow_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram.encode(), seed=42) for gram in grams]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def slow_components(nodes, linked):
    component = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(component[a], component[b])
            changed |= component[a] != least or component[b] != least
            component[a] = component[b] = least
    return component


def test_near_duplicates_match_comparing_all_pairs(spark):
    rows = documents()
    prints = {doc_id: slow_fingerprint(text or "") for doc_id, text, *_ in rows}
    linked = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = slow_components(prints, linked)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected


def test_every_pair_within_three_bits_is_found(spark, monkeypatch):
    import random

    from salesmart.llm import simhash_dedup

    # Fingerprints in chains and clusters; the texts stand for them.
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            value ^= 1 << bit
        values.append(value)
    values += [0, 2**64 - 1, 2**63, 1]
    monkeypatch.setattr(simhash_dedup, "_fingerprints", lambda words: lambda text: F.conv(text, 10, -10).cast("long"))
    signed = [value - 2**64 if value >= 2**63 else value for value in values]
    rows = spark.createDataFrame([(i, str(value)) for i, value in enumerate(signed)], "doc_id long, text string")
    close = [(a, b) for a, b in itertools.combinations(range(len(values)), 2) if (values[a] ^ values[b]).bit_count() <= 3]
    assert len(close) > 200
    expected = slow_components(range(len(values)), close)
    assert {r.doc_id: r.component_id for r in near_duplicates(rows).collect()} == expected


def test_fingerprint_of_many_shingles():
    text = " ".join(str(i % 997) for i in range(3000))
    assert fingerprint(text.encode()) == slow_fingerprint(text)


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(5, i) for i in range(6, 20)] + [(50, 51), (51, 52), (52, 50), (9, 9), (60, 60)]
    found = {r.node: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 131)}, **{i: 5 for i in range(5, 20)}, 50: 50, 51: 50, 52: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_removal(texts: dict, length: int) -> dict:
    starts = collections.Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for key, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        spans = [(m.start(), m.end()) for m in re.finditer(rb"\x01+", bytes(gone))]
        out[key] = (len(text), spans, bytes(b for b, g in zip(text, gone) if not g))
    return out


def removed(spark, rows, length):
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length).collect()
    return {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in found}


def test_repeated_passages_match_comparing_all_strings(spark):
    rows = documents()
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    for length in (400, 61):
        expected = slow_removal(texts, length)
        assert sum(len(spans) for _, spans, _ in expected.values()) > 10
        assert removed(spark, rows, length) == expected


def test_repeated_passages_across_parts_of_a_long_text(spark, monkeypatch):
    from salesmart.llm import repeated_passages

    monkeypatch.setattr(repeated_passages, "_PART", 1000)
    rows = documents(3)
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    assert removed(spark, rows, 400) == slow_removal(texts, 400)


def test_repeated_passages_of_rows_that_share_an_id_or_have_none(spark):
    copy, other = "".join(map(str, range(300))), "".join(map(str, range(900, 600, -1)))
    rows = [(None, copy), (None, copy), (7, other), (7, other), (None, "alone" + copy[:500]), (7, "q"), (None, None)]
    expected = slow_removal({i: (text or "").encode() for i, (_, text) in enumerate(rows)}, 400)
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    wanted = [(rows[i][0], size, spans, kept) for i, (size, spans, kept) in expected.items()]
    assert sorted(map(repr, wanted)) == sorted(
        repr((r.doc_id, r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept))) for r in found
    )
    assert sum(kept == b"" for *_, kept in wanted) == 5


def test_repeated_passages_of_many_texts_are_found_a_few_texts_at_a_time():
    texts = [f"{i} " * 50_000 for i in range(30)]  # made up for the test
    batch = pa.RecordBatch.from_pydict({"row": list(range(len(texts))), "text": texts})
    found = list(repeated_passages._runs(400)(iter([batch])))
    assert len(found) > 1 and sorted({row for part in found for row in part.column(0).to_pylist()}) == list(range(len(texts)))
