"""Near duplicates by SimHash fingerprints, found through the anchors of a covering code.

Fingerprints that differ in at most 3 of 64 bits differ in at most one bit of their
lower or of their upper half. Within a half, the codewords of the (31, 26) Hamming code
serve as anchors: every 31-bit word lies within 1 bit (the covering radius) of exactly
one codeword, its home. Each fingerprint is sent to every anchor within covering radius
plus threshold, 2 bits, so it meets any partner at the partner's home. Only fingerprints
at the same anchor are compared, on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.components import connected_components
from salesmart.llm.tables import stored, utf8_values

MAX_DISTANCE = 3
_HASH_SEED = 42
_EACH_BYTE = np.uint64(0x0101010101010101)
_CODE_BITS = 31


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, from the lowest bit up."""
    # Eight byte-wide counters fit in one word; 255 hashes cannot overflow them.
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    counts = np.empty((8, 8), np.int64)  # [byte, bit]
    for bit in range(8):
        lanes = ((padded >> np.uint64(bit)) & _EACH_BYTE).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(64)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text: a bit is set if over half of its shingles' hashes set it.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Repeated
    shingles count each time; a text of fewer words is one shingle, and one without
    words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    last = len(words) - size + 1
    digest, seed = xxhash.xxh64_intdigest, _HASH_SEED
    hashes = np.array(
        [digest(joined[a:b], seed) for a, b in zip(starts[:last].tolist(), ends[size - 1 :].tolist())], np.uint64
    )
    bits = _bit_counts(hashes) * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    @F.arrow_udf(T.LongType())
    def simhash(text: pa.Array) -> pa.Array:
        values = np.array([fingerprint(value, shingle_words) for value in utf8_values(text)], np.uint64)
        return pa.array(values.view(np.int64))

    return simhash


def _syndromes(words: np.ndarray) -> np.ndarray:
    """The exclusive-or of the positions (1 to 31) of each word's set bits: 0 for a
    codeword, else the one position whose flip gives the nearest codeword."""
    out = np.zeros(len(words), np.int64)
    for position in range(1, _CODE_BITS + 1):
        out ^= ((words >> (position - 1)) & 1) * position
    return out


def _flip(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return words ^ np.where(positions > 0, np.int64(1) << np.maximum(positions - 1, 0), 0)


def anchors(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """The anchors within 2 bits of each 31-bit word, as (row numbers, codewords, home).

    The home anchor comes first. A codeword has no other codeword within 2 bits; any
    other word reaches 15 more by flipping two bits whose positions combine to its syndrome.
    """
    syndrome = _syndromes(words)
    rows = np.arange(len(words))
    yield rows, _flip(words, syndrome), True
    for first in range(1, _CODE_BITS + 1):
        second = syndrome ^ first
        pick = rows[(syndrome > 0) & (second > first)]
        yield pick, _flip(_flip(words[pick], np.full(len(pick), first)), second[pick]), False


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for half in (0, 1):
            words = (prints >> (32 * half)) & ((1 << _CODE_BITS) - 1)
            for rows, codewords, home in anchors(words):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codewords + (half << 32)), pa.array(prints[rows]), pa.array(np.full(len(rows), home))],
                    names=["anchor", "print", "home"],
                )


def _forest(anchor: np.ndarray, prints: np.ndarray, home: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share an anchor and differ in at most ``most`` bits,
    as row numbers, without those that only join what other links join already.

    Rows are sorted by anchor; each is compared with the row 1, 2, 3, ... places further
    on for as long as any two so far apart share an anchor.
    """
    root = np.arange(len(anchor))
    found: list[np.ndarray] = []
    left = np.arange(len(anchor))
    step = 1
    while True:
        left = left[left + step < len(anchor)]
        left = left[anchor[left] == anchor[left + step]]
        if not len(left):
            break
        a, b = left, left + step
        near = (home[a] | home[b]) & (np.bitwise_count(prints[a] ^ prints[b]) <= most) & (root[a] != root[b])
        for x, y in zip(a[near].tolist(), b[near].tolist()):
            p, q = x, y
            while root[p] != p:
                p = root[p]
            while root[q] != q:
                q = root[q]
            if p != q:
                root[max(p, q)] = min(p, q)
                found.append((x, y))
        while len(found) and (root[root] != root).any():
            root = root[root]
        step += 1
    links = np.array(found, np.int64).reshape(-1, 2)
    return links[:, 0], links[:, 1]


def _compare(most: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each anchor. Batches are sorted by anchor; an anchor's rows may
        run on into the next batches, so the last anchor waits for them."""
        held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)]

        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            anchor, prints, home = columns
            a, b = _forest(anchor, prints.view(np.uint64), home, most)
            return pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], names=["a", "b"])

        for batch in batches:
            new = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            held = [np.concatenate(pair) for pair in zip(held, new)]
            if len(held[0]):
                cut = np.searchsorted(held[0], held[0][-1])
                yield links([column[:cut] for column in held])
                held = [column[cut:] for column in held]
        yield links(held)

    return compare


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` of every input row.

    Two rows are linked when their fingerprints differ in at most ``max_distance`` bits
    (0 to 3); a component is all that links reach, named by its smallest id. Null and
    empty texts have fingerprint 0 and link like any other. Rows that repeat an id keep
    their own fingerprint. Rows with a null id belong to the component of their
    fingerprint, named by its smallest id that is not null, or null if there is none.

    Equal fingerprints are reduced to one row before any comparison, so a large group
    of copies costs no more than one document.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    rows = stored(
        documents.select(
            F.col(id_column).alias("doc_id"), _fingerprints(shingle_words)(F.col(text_column)).alias("fingerprint")
        )
    )
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    links = (
        prints.select("fingerprint")
        .mapInArrow(_to_anchors, "anchor long, print long, home boolean")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare(max_distance), "a long, b long")
    )
    reached = connected_components(links)
    # Components come back named by fingerprint; their name becomes the smallest id inside.
    grouped = prints.join(reached, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("component_id", "fingerprint").alias("group")
    )
    names = grouped.groupBy("group").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(names, "group").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
