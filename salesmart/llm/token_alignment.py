"""How the tokens of two tokenizers lie over each other, and how common each overlap is.

Two tokenizers cut the same bytes at different places. Tokens that share a byte are
linked. A pair of token ids counts the documents in which it is linked, and a link is a
best one if no other partner of its first id has a higher count.

Pairs are counted by external merging. Each task keeps the pair-document records of the
texts it reads as runs: sorted by first id, then second id, and packed with zstd. The
distinct pairs of all runs are dealt out by first id, and a heap merges the sorted runs
and adds up each pair. As all partners of a first id come one after the other, its highest
count is known when the next id begins; each run then gets its pairs' counts back and
adds them up for its own documents. Only distinct pairs of runs travel, so a pair that
nearly every document holds is no burden for one task.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesmart.llm.tables import stored

#: Pair-document records in a run, about, and the most documents.
RUN_RECORDS = 1 << 21
RUN_DOCUMENTS = 1 << 15
#: Distinct pairs of runs in a part that one heap merges, about, and the fewest parts.
PART_PAIRS = 1 << 18
LEAST_PARTS = 1024
_CHUNK_WORDS = 1 << 17
# A pair of ids is one number, below the place of its document; ids are below 16 million.
_ID_BITS = 24
_KNOWN_LINKS = 1 << 21
#: New words that are encoded at a time: the tokenizers keep far more of each than its ids.
_NEW_WORDS = 1 << 12

# A space after white space, or at the end: words cannot simply be split at spaces.
_UNEVEN = re.compile(r"\s | \Z")
_WORD_START = re.compile(r"(?<=\S)(?= \S)")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies show printable bytes as themselves, the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class _Numbering(dict[str, int]):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordAligner:
    """Aligns the tokens of single words and remembers the words it has seen.

    Both tokenizers cut a text at every space that follows another character, so the
    tokens of a text are those of its words. Numbers of a word: ``sizes`` (first tokens,
    second tokens, groups, links), ``groups`` as text, and the links ``pairs[start:end]``.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        self.first = Tokenizer.from_str(byte_level_json)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=piece_model)
        byte_of = _byte_of_character()
        special = self.first.get_added_tokens_decoder()
        self.first_bytes = {
            i: token.encode() if i in special else bytes(byte_of[c] for c in token)
            for token, i in self.first.get_vocab().items()
        }
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.byte_lengths = (
            np.array([len(self.first_bytes.get(i, b"")) for i in range(max(self.first_bytes) + 1)]),
            np.array([len(piece) for piece in self.second_bytes]),
        )
        # A piece that goes on past a space would tie words together.
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.forget()

    def forget(self) -> None:
        self.known = _Numbering()
        self.groups: list[str] = []
        # Arrays grow in place and numpy reads them without a copy.
        self.sizes, self.ends, self.pairs = array("q"), array("q", [0]), array("Q")

    def words(self, text: str) -> list[str]:
        """The words of a text that starts with a further space, each without its first space."""
        if not self.by_word:
            return [text]
        if _UNEVEN.search(" " + text) is None:
            return text.split(" ")
        return [word[1:] for word in _WORD_START.split(" " + text)]

    def numbers(self, texts: list[list[str]]) -> list[list[int]]:
        """The number of each word of each text; words not seen before are aligned first."""
        before = len(self.known)
        found = [list(map(self.known.__getitem__, words)) for words in texts]
        new = list(islice(self.known, before, None))
        if new:
            self._learn(new)
        return found

    def _learn(self, new: list[str]) -> None:
        first, second = [], []
        for start in range(0, len(new), _NEW_WORDS):
            some = new[start : start + _NEW_WORDS]
            encoded = self.first.encode_batch_fast([" " + word for word in some], add_special_tokens=False)
            first += [encoding.ids for encoding in encoded]
            second += self.second.encode(some, num_threads=1)
        lengths = [len(word.encode()) + 1 for word in new]
        start = 0
        for wrong in [*self._changed(new, lengths, first, second), len(new)]:
            if start < wrong:
                self._align(lengths[start:wrong], first[start:wrong], second[start:wrong])
            if wrong < len(new):
                self.groups.append("")
                self.sizes.extend((-1, 0, 0, 0))
                self.ends.append(len(self.pairs))
            start = wrong + 1

    def _changed(self, new: list[str], lengths: list[int], *sides: list[list[int]]) -> list[int]:
        """The words whose tokens do not give back their bytes."""
        tables = self.first_bytes, self.second_bytes
        whole = b"".join([b" " + word.encode() for word in new])
        ends = np.cumsum(lengths)
        if all(
            b"".join([table[token] for ids in side for token in ids]) == whole
            and np.array_equal(np.cumsum(sizes[[token for ids in side for token in ids]])[np.cumsum([len(ids) for ids in side]) - 1], ends)
            for table, sizes, side in zip(tables, self.byte_lengths, sides)
        ):
            return []
        return [
            i
            for i, word in enumerate(new)
            if any(b"".join([table[token] for token in side[i]]) != b" " + word.encode() for table, side in zip(tables, sides))
        ]

    def _align(self, lengths: list[int], first: list[list[int]], second: list[list[int]]) -> None:
        """Aligns words as one text, each token by the place of its last byte in it."""
        word_ends = np.cumsum(lengths)
        ids = [np.array([token for word in side for token in word], np.int64) for side in (first, second)]
        ends = [np.cumsum(sizes[tokens]) for sizes, tokens in zip(self.byte_lengths, ids)]
        # Between two neighbouring ends, of whichever side, lies the overlap of one pair of tokens.
        both = np.sort(np.concatenate(ends), kind="stable")
        twice = np.diff(both, append=-1) == 0
        cuts, group_ends = both[~twice], both[twice]
        a, b = (tokens[np.searchsorted(own, cuts)] for tokens, own in zip(ids, ends))
        counts = [np.diff(np.searchsorted(own, word_ends, "right"), prepend=0) for own in (*ends, group_ends, cuts)]
        self.sizes.extend(np.stack(counts, axis=1).ravel().tolist())
        self.ends.extend((len(self.pairs) + np.cumsum(counts[3])).tolist())
        self.pairs.frombytes((a << _ID_BITS | b).astype(np.uint64).tobytes())
        # The groups as text: the first side's ids, then the second's, then the next group.
        group = np.concatenate([2 * np.searchsorted(group_ends, own) + side for side, own in enumerate(ends)])
        order = np.argsort(group, kind="stable")
        group, tokens = group[order], np.concatenate(ids)[order]
        after = np.zeros(len(group), np.int64)
        last = np.nonzero(np.diff(group, append=-1))[0]
        after[last] = np.where(group[last] % 2 == 0, 1, np.where(np.isin(group_ends[group[last] // 2], word_ends), 3, 2))
        text = "".join([f"{token}{',|;\n'[mark]}" for token, mark in zip(tokens.tolist(), after.tolist())])
        self.groups += text.split("\n")[:-1]


@functools.lru_cache(maxsize=1)
def _aligner(byte_level_json: str, piece_model: bytes) -> WordAligner:
    """The aligner of this process. A worker runs many tasks one after the other, and its
    memory grew with each one that loaded the vocabularies anew."""
    return WordAligner(byte_level_json, piece_model)


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes())


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


_DOCUMENT = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}
_RUN = "pairs binary, holders binary, places binary, repeats binary, n_pairs long"


class _Run:
    """The documents of a run and its records so far: pair, place of the document, repeats."""

    def __init__(self) -> None:
        self.documents: list[tuple] = []
        self.records: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, aligner: WordAligner, ids: list, texts: list[list[str]]) -> None:
        numbers, groups = aligner.numbers(texts), aligner.groups
        sizes, ends = np.frombuffer(aligner.sizes, np.int64).reshape(-1, 4), np.frombuffer(aligner.ends, np.int64)
        good = []
        for doc_id, own in zip(ids, numbers):
            of_words = sizes[own] if own else sizes[:0]
            if own and (of_words[:, 0] >= 0).all():
                good.append((len(self.documents), own))
                digest = hashlib.sha256(";".join([groups[i] for i in own]).encode()).hexdigest()
                self.documents.append((doc_id, *of_words.sum(axis=0).tolist(), digest))
            else:
                self.documents.append((doc_id, 0, 0, 0, 0, ""))
        if not good:
            return
        word = np.concatenate([own for _, own in good])
        place = np.repeat([place for place, _ in good], [len(own) for _, own in good])
        links = ends[word + 1] - ends[word]
        before = np.cumsum(links) - links
        link = np.arange(links.sum()) + np.repeat(ends[word] - before, links)
        first = place[0]
        owner = np.repeat(place - first, links).astype(np.uint64) << np.uint64(2 * _ID_BITS)
        held, repeats = np.unique(owner | np.frombuffer(aligner.pairs, np.uint64)[link], return_counts=True)
        pair = held & np.uint64((1 << 2 * _ID_BITS) - 1)
        place = (held >> np.uint64(2 * _ID_BITS)).astype(np.int32) + np.int32(first)
        self.records.append((pair, place, repeats.astype(np.uint32)))
        self.size += len(held)

    def batch(self, names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
        empty = (np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.uint32))
        pair, place, repeats = (np.concatenate(columns) for columns in zip(empty, *self.records))
        order = np.argsort(pair, kind="stable")
        pairs, start, holders = np.unique(pair[order], return_index=True, return_counts=True)
        # Places rise within a pair, so their steps are small numbers that pack well.
        place = place[order]
        steps = np.diff(place, prepend=0)
        steps[start] = place[start]
        packed = [
            _pack(pairs), _pack(holders.astype(np.uint32)), _pack(steps.astype(np.uint16)), _pack(repeats[order])
        ]
        columns = [pa.array(column, id_type if i == 0 else None) for i, column in enumerate(zip(*self.documents))]
        documents = pa.StructArray.from_arrays(columns, ["doc_id", *_DOCUMENT])
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays([0, len(documents)], documents), *([blob] for blob in packed), [len(pairs)]], names=names
        )


def _runs(byte_level_json: str, piece_model: bytes, names: list[str]):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, run = _aligner(byte_level_json, piece_model), _Run()
        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            ids, texts, waiting = [], [], 0
            for i, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                ids.append(doc_id)
                texts.append(aligner.words(value) if (value := text.as_py()) else [])
                waiting += len(texts[-1])
                full = len(run.documents) + len(ids) >= RUN_DOCUMENTS
                if waiting >= _CHUNK_WORDS or full or i + 1 == batch.num_rows:
                    run.add(aligner, ids, texts)
                    ids, texts, waiting = [], [], 0
                    if len(aligner.pairs) > _KNOWN_LINKS:
                        aligner.forget()
                if full or run.size >= RUN_RECORDS:
                    yield run.batch(names, id_type)
                    run = _Run()
        if run.documents:
            yield run.batch(names, id_type)

    return runs


def _part_of(pairs: np.ndarray, parts: int) -> np.ndarray:
    return (pairs >> np.uint64(_ID_BITS)).astype(np.int64) % parts


def _deal(parts: int):
    """Cuts the distinct pairs of each run into parts by their first id."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, *packed in zip(*(column.to_pylist() for column in batch.columns)):
                pairs, holders = _unpack(packed[0], np.uint64), _unpack(packed[1], np.uint32)
                part = _part_of(pairs, parts)
                order = np.argsort(part, kind="stable")
                found, start = np.unique(part[order], return_index=True)
                cuts = np.split(order, start[1:]) if len(found) else []
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found, pa.int64()),
                        pa.array([run] * len(found), pa.int64()),
                        pa.array([pairs[cut].tobytes() for cut in cuts], pa.binary()),
                        pa.array([holders[cut].tobytes() for cut in cuts], pa.binary()),
                    ],
                    names=["part", "run", "pairs", "holders"],
                )

    return deal


def _stream(number: int, pairs: bytes, holders: bytes) -> Iterator[tuple[int, int, int]]:
    pair, count = np.frombuffer(pairs, np.uint64), np.frombuffer(holders, np.uint32)
    for start in range(0, len(pair), 4096):
        part = slice(start, start + 4096)
        yield from zip(pair[part].tolist(), repeat(number), count[part].tolist())


def merged_counts(runs: list[tuple[bytes, bytes]]) -> list[list[int]]:
    """For each sorted run of pairs and counts, twice the total of each of its pairs, plus 1
    if no pair with the same first id has a higher total."""
    back: list[list[int]] = [[] for _ in runs]
    merged = heapq.merge(*(_stream(number, *run) for number, run in enumerate(runs)))
    for _, partners in groupby(merged, key=lambda item: item[0] >> _ID_BITS):
        totals = []
        for _, same in groupby(partners, key=itemgetter(0)):
            holders = [(number, count) for _, number, count in same]
            totals.append((sum(count for _, count in holders), holders))
        best = max(total for total, _ in totals)
        for total, holders in totals:
            for number, _ in holders:
                back[number].append(2 * total + (total == best))
    return back


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges each part's runs. Rows are sorted by part; a part may go on in the next batch."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for part, held in groupby(rows, key=itemgetter(0)):
        runs = [row[1:] for row in held]
        totals = merged_counts([run[1:] for run in runs])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([run[0] for run in runs], pa.int64()),
                pa.array([part] * len(runs), pa.int64()),
                pa.array([_pack(np.array(total, np.int64)) for total in totals], pa.binary()),
            ],
            names=["run", "part", "totals"],
        )


def _contributions(parts: int):
    """Adds up the totals of the pairs that each document of a run holds."""

    def contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                documents = batch.column(0)[row].values
                packed = [batch.column(i)[row].as_py() for i in range(1, 5)]
                pairs, holders, steps, repeats = map(_unpack, packed, (np.uint64, np.uint32, np.uint16, np.uint32))
                back = sorted((part["part"], part["totals"]) for part in batch.column(5)[row].as_py() or ())
                total = np.empty(len(pairs), np.int64)
                if back:
                    order = np.argsort(_part_of(pairs, parts), kind="stable")
                    total[order] = np.concatenate([_unpack(totals, np.int64) for _, totals in back])
                start = np.cumsum(holders, dtype=np.int64) - holders
                along = np.cumsum(steps, dtype=np.int64)
                place = along - np.repeat(along[start] - steps[start], holders) if len(pairs) else along
                each = np.repeat(total, holders)
                count_sum, n_best = np.zeros((2, len(documents)), np.int64)
                np.add.at(count_sum, place, (each >> 1) * repeats)
                np.add.at(n_best, place, (each & 1) * repeats)
                columns = [*documents.flatten(), pa.array(n_best), pa.array(count_sum)]
                names = [*(field.name for field in documents.type), "n_best", "count_sum"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return contributions


def align_tokens(
    documents: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How a byte-level BPE vocabulary (A) and a SentencePiece model (B) cut each text.

    Both encode a space and the text, without special tokens. ``byte_level_file`` is a
    tokenizers JSON file and ``piece_file`` a SentencePiece model; the calling process reads
    them and tasks get their content. Returns one row per input row: ``doc_id``, ``n_a`` and
    ``n_b`` (tokens), ``n_groups`` (stretches between places where tokens of both end),
    ``n_links`` (pairs of tokens that share a byte), ``groups_sha256`` (the digest of all
    groups' ids, as in ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links to the first id's most common
    partner, ties included) and ``count_sum`` (the documents that hold each link's pair of
    ids, summed over links).

    Null and empty texts, and texts that a tokenizer does not give back byte for byte, have
    no tokens: all numbers are 0 and the digest is an empty text. Every row counts as a
    document, also where ids repeat or are null.
    """
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level_json = file.read()
    with open(piece_file, "rb") as file:
        piece_model = file.read()
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    described = ", ".join(f"{name} {kind}" for name, kind in _DOCUMENT.items())
    document = T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType), *T.StructType.fromDDL(described)])
    run = T.StructType([T.StructField("documents", T.ArrayType(document)), *T.StructType.fromDDL(_RUN)])
    spilled = stored(
        rows.mapInArrow(_runs(byte_level_json, piece_model, run.names), run).select(
            F.monotonically_increasing_id().alias("run"), "*"
        )
    )
    pairs = spilled.agg(F.sum("n_pairs")).first()[0] or 0
    parts = max(LEAST_PARTS, pairs // PART_PAIRS)
    totals = (
        spilled.select("run", "pairs", "holders")
        .mapInArrow(_deal(parts), "part long, run long, pairs binary, holders binary")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_count, "run long, part long, totals binary")
        .groupBy("run")
        .agg(F.collect_list(F.struct("part", "totals")).alias("back"))
    )
    found = spilled.join(totals, "run", "left").select("documents", "pairs", "holders", "places", "repeats", "back")
    schema = T.StructType([*document, *T.StructType.fromDDL("n_best long, count_sum long")])
    return found.mapInArrow(_contributions(parts), schema)
