"""The corpus queries, run on stored tables, against their definitions."""

from __future__ import annotations

import base64
import hashlib
import itertools
import zlib

import pytest

from salesmart.llm import jobs
from tests.llm.odd_rows import SCHEMA, documents
from tests.llm.test_benchmark_passages import slow_search
from tests.llm.test_duplicates import slow_components, slow_fingerprint, slow_removal
from tests.llm.test_resampling import slow_draw
from tests.llm.test_similar_documents import slow_components as slow_similar
from tests.llm.test_token_alignment import slow_alignment

ROWS = [row for row in documents(2) if len(row[1] or "") < 50_000]
TEXTS = [row[:2] for row in ROWS]
ITEMS = [(1, " ".join(ROWS[13][1].split(" ")[5:30])), (20, "one"), (3, None), (None, "ta el ko ri ta el ko ri ta el ko ri")]
PAGES = [(i, f"https://example.org/{i}", html) for i, html in enumerate(["<p>a</p>", "é" * 50, None, "", "<p>a</p>", "<p>b</p>"])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    # Made-up labels: every third document is poor and every seventh toxic.
    labels = [(row[0], int(i % 3 > 0), int(i % 7 == 0)) for i, row in enumerate(ROWS)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def rows_of(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_exact_duplicates(spark, folder):
    folded = {doc_id: (text or "").encode().lower() for doc_id, text in TEXTS}
    expected = []
    for doc_id, text in folded.items():
        group = [other for other, same in folded.items() if same == text]
        expected.append((doc_id, max(group), len(group), doc_id == max(group), sha256(text)))
    found = jobs.exact_duplicates_job(spark, folder)
    assert rows_of(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(expected)


def test_near_duplicates(spark, folder):
    prints = {doc_id: slow_fingerprint(text or "") for doc_id, text in TEXTS}
    near = slow_components(prints, [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3])
    found = jobs.near_duplicates_job(spark, folder)
    assert rows_of(found, "doc_id", "fingerprint", "component_id") == sorted((i, f"{p:016x}", near[i]) for i, p in prints.items())


def test_repeated_passages(spark, folder):
    expected = slow_removal({doc_id: (text or "").encode() for doc_id, text in TEXTS}, 400)
    found = jobs.repeated_passages_job(spark, folder)
    assert rows_of(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(
        (doc_id, size, size - len(kept), len(spans), sha256(kept)) for doc_id, (size, spans, kept) in expected.items()
    )


def test_benchmark_passages(spark, folder):
    found = jobs.benchmark_passages_job(spark, folder)
    expected = slow_search(TEXTS, ITEMS, 10)
    assert rows_of(found, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(
        (doc_id, n, len(hit), len(items), sha256(",".join(items).encode()), bool(hit)) for doc_id, (n, hit, items) in expected.items()
    )


def test_similar_documents(spark, folder):
    found = jobs.similar_documents_job(spark, folder)
    assert rows_of(found, "doc_id", "n_shingles", "component_id") == slow_similar(TEXTS, 3, 90)


def test_token_alignment(spark, folder):
    found = jobs.token_alignment_job(spark, folder)
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    assert rows_of(found, *columns) == slow_alignment(TEXTS)


def test_resampled_documents(spark, folder):
    expected = slow_draw(TEXTS, ITEMS, 10, 1, 10_000, 20)
    found = jobs.resampled_documents_job(spark, folder).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == {i: row[1:] for i, row in expected.items()}


def test_web_archive(spark, folder):
    payloads = {page: (html or "").encode() for page, _, html in PAGES}
    expected = []
    for page, payload in payloads.items():
        last = max(other for other, same in payloads.items() if same == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, len(payload), digest, *(("response", -1) if page == last else ("revisit", last))))
    found = jobs.web_archive_job(spark, folder).fillna(-1, ["refers_to"])
    assert rows_of(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == sorted(expected)


@pytest.mark.parametrize("job, parts, held, cut", [(jobs.quality_scores_job, 5, 0, 0.3), (jobs.toxicity_scores_job, 3, 1, 0.7)])
def test_scores(spark, folder, job, parts, held, cut):
    found = job(spark, folder).collect()
    assert len(found) == len(ROWS)
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % parts == held)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= cut)


def test_every_document_gets_a_known_shard(spark, folder):
    found = jobs.document_shards_job(spark, folder).collect()
    assert sorted(row.doc_id for row in found) == sorted(doc_id for doc_id, _ in TEXTS)
    assert {row.shard for row in found} <= set(range(len(jobs.SHARDS)))
