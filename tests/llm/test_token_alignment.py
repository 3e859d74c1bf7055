from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesmart.llm import token_alignment
from salesmart.llm.token_alignment import WordAligner, align_tokens, merged_counts
from tests.llm.odd_rows import SCHEMA, documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

#: Made-up texts that are hard to cut into words, look like special tokens or do not survive one of the tokenizers.
HARD = [
    "a  b", "a b ", " a", " ", "   ", "a\nb", "a \n b\t c \n\n \n d", "\r\n  \r\n x", "a▁b", "\x00x", "<s> <|endoftext|> </s>", "<0x41>",
    "ﬁ Å é́ 　 y", "a​b \x1c c \x85 d", "中文字符没有空格" * 40, "don't I'll we've 's  's", "x" * 5000,
]


def slow_alignment(texts):
    """Encodes whole texts and compares the byte ranges of all tokens."""
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=FILES[1])
    out, holders = [], Counter()
    for doc_id, text in texts:
        whole = (" " + (text or "")).encode()
        encoded = first.encode(" " + (text or ""), add_special_tokens=False)
        pieces = second.encode(text or "")
        spans = ([], [])
        # Offsets of a byte-level token may share a character, so its bytes are counted from its text.
        lengths = [len(token) for token in encoded.tokens]
        as_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in pieces)]
        for side, sizes in zip(spans, (lengths, map(len, as_bytes))):
            end = 0
            for size in sizes:
                side.append((end, end + size))
                end += size
        if not text or b"".join(as_bytes) != whole:
            out.append((doc_id, 0, 0, 0, "", []))
            continue
        links = [
            (encoded.ids[i], pieces[j]) for i, (a, b) in enumerate(spans[0]) for j, (c, d) in enumerate(spans[1]) if a < d and c < b
        ]
        both = sorted({b for _, b in spans[0]} & {d for _, d in spans[1]})
        groups = []
        for start, end in zip([0, *both], both):
            own = ([str(i) for i, (a, b) in zip(ids, side) if a >= start and b <= end] for ids, side in zip((encoded.ids, pieces), spans))
            groups.append("|".join(",".join(ids) for ids in own))
        out.append((doc_id, len(encoded.ids), len(pieces), len(both), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
        holders.update(set(links))
    most = defaultdict(int)
    for (a, _), count in holders.items():
        most[a] = max(most[a], count)
    return sorted(
        (doc_id, n_a, n_b, n_groups, len(links), digest, sum(holders[link] == most[link[0]] for link in links), sum(holders[link] for link in links))
        for doc_id, n_a, n_b, n_groups, digest, links in out
    )


@pytest.mark.parametrize("small", [False, True])
def test_alignment_matches_comparing_all_tokens(spark, monkeypatch, small):
    if small:  # many runs and parts, and words forgotten again and again
        for name, value in {"RUN_RECORDS": 100, "RUN_DOCUMENTS": 3, "LEAST_PARTS": 5, "_CHUNK_WORDS": 10, "_KNOWN_LINKS": 50}.items():
            monkeypatch.setattr(token_alignment, name, value)
    rows = [row for row in documents() if len(row[1] or "") < 10_000]
    rows += [(1000 + i, text, None, None, None, None, None) for i, text in enumerate(HARD)]
    found = align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), *FILES).collect()
    assert sorted(tuple(row) for row in found) == slow_alignment([row[:2] for row in rows])


def test_merge_counts_every_pair():
    def run(*counts):
        pairs = b"".join((a << 24 | b).to_bytes(8, "little") for a, b, _ in counts)
        return pairs, b"".join(count.to_bytes(4, "little") for *_, count in counts)

    runs = [run((1, 1, 2), (1, 2, 5), (3, 0, 1)), run((1, 1, 3)), run(), run((2, 9, 1), (3, 1, 4))]
    assert merged_counts(runs) == [[11, 11, 2], [11], [], [3, 9]]


def test_repeated_and_null_ids_and_an_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a"), (1, None)], "doc_id long, text string")
    found = align_tokens(rows, *FILES).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in found) == [(0, 2, 5), (0, 2, 5), (1, 0, 0), (1, 1, 3)]
    assert align_tokens(rows.limit(0), *FILES).count() == 0


def test_new_words_are_encoded_a_few_at_a_time(monkeypatch):
    with open(FILES[0], encoding="utf-8") as first, open(FILES[1], "rb") as second:
        aligner = WordAligner(first.read(), second.read())
    words = [f"word{i}" for i in range(50)]
    aligner.numbers([words])
    whole, sizes = aligner.groups, []
    aligner.forget()

    class Watched:
        def encode_batch_fast(self, some, **options):
            sizes.append(len(some))
            return first_side.encode_batch_fast(some, **options)

    first_side, aligner.first = aligner.first, Watched()
    monkeypatch.setattr(token_alignment, "_NEW_WORDS", 7)
    aligner.numbers([words])
    assert aligner.groups == whole and sizes == [7] * 7 + [1]


def test_tasks_of_one_process_share_the_vocabularies(monkeypatch):
    loaded = []

    class Counted(WordAligner):
        def __init__(self, *files):
            loaded.append(files)
            super().__init__(*files)

    monkeypatch.setattr(token_alignment, "WordAligner", Counted)
    with open(FILES[0], encoding="utf-8") as first, open(FILES[1], "rb") as second:
        # The space sets these vocabularies apart from those that other tests have loaded.
        files = first.read() + " ", second.read()
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["one two", "two three"]})
    names = ["documents", "pairs", "holders", "places", "repeats", "n_pairs"]
    runs = [list(token_alignment._runs(*files, names)(iter([batch]))) for _ in range(3)]
    assert len(loaded) == 1 and runs[0] == runs[1] == runs[2]
