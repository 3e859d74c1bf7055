"""Benchmark passages in training documents, by Wu-Manber search over words.

The passages to find are windows of consecutive words. The search looks at the last
words of the stretch of a document where a window could lie. A shift table says how far
the stretch can move on before those words can end where they end in some window; most
blocks occur in no window and let it jump almost a window's length. Where no shift is
possible, the windows that end in the block are looked up and compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import stored, utf8_values

# Digits, ASCII letters and everything beyond ASCII, over UTF-8 bytes.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Windows searched in one pass over the documents; a larger set takes several passes.
WINDOWS_PER_PASS = 500_000

Window = tuple[bytes, ...]


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text with A-Z lower-cased."""
    return _WORD.findall(text.lower())


def windows_of(words: list[bytes], size: int) -> list[Window]:
    """All runs of ``size`` words; fewer words, if any, are one window."""
    if not words:
        return []
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]


class WindowSearch:
    """Finds windows of one length in lists of words."""

    def __init__(self, windows: Iterable[Window], size: int, block: int = 3):
        self.size, self.block = size, min(block, size)
        self.furthest = size - self.block + 1
        self.shift: dict[Window, int] = {}
        self.ending: dict[Window, set[Window]] = defaultdict(set)
        for window in windows:
            for end in range(self.block, size + 1):
                part = window[end - self.block : end]
                self.shift[part] = min(self.shift.get(part, self.furthest), size - end)
            self.ending[window[-self.block :]].add(window)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, Window]]:
        """Every (start, window) that occurs, in order."""
        size, block, furthest, shift = self.size, self.block, self.furthest, self.shift.get
        end, last = size, len(words)
        while end <= last:
            part = tuple(words[end - block : end])
            ahead = shift(part, furthest)
            if ahead:
                end += ahead
                continue
            here = tuple(words[end - size : end])
            if here in self.ending[part]:
                yield end - size, here
            end += 1


_SPANS = "array<struct<start: long, end: long>>"


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _search(items_of: dict[Window, set[str]]):
    """Adds what these windows hit, and the items that hold them, to rows of
    (doc_id, text, n_words, spans, items)."""
    by_size: dict[int, list[Window]] = defaultdict(list)
    for window in items_of:
        by_size[len(window)].append(window)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [WindowSearch(windows, size) for size, windows in by_size.items()]
        for batch in batches:
            counts, spans, items = [], batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for i, value in enumerate(utf8_values(batch.column(1))):
                words = words_of(value)
                counts.append(len(words))
                hits = [(start, window) for search in searches for start, window in search.occurrences(words)]
                if hits:
                    before = [(span["start"], span["end"]) for span in spans[i]]
                    spans[i] = _merged(before + [(start, start + len(window)) for start, window in hits])
                    items[i] = sorted(set(items[i]).union(*(items_of[window] for _, window in hits)))
            columns = [pa.array(counts, pa.int64()), pa.array(spans, batch.column(3).type), pa.array(items, batch.column(4).type)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], schema=batch.schema)

    return scan


def _passes(items: DataFrame, size: int, most: int) -> Iterator[dict[Window, set[str]]]:
    """The windows of all items with the items that hold them, at most ``most`` new ones at
    a time (or those of one item)."""
    found: dict[Window, set[str]] = {}
    for item, text in items.toLocalIterator():
        for window in windows_of(words_of(text.encode()), size):
            holders = found.setdefault(window, set())
            if item is not None:
                holders.add(item)
        if len(found) >= most:
            yield found
            found = {}
    yield found


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    windows_per_pass: int = WINDOWS_PER_PASS,
) -> DataFrame:
    """Where each document repeats ``window_words`` consecutive words of a benchmark item.

    An item of fewer words is looked for as a whole; one without words never occurs.
    Returns one row per input row: ``doc_id``, ``n_words``, ``spans`` (runs of words that
    lie in some occurrence, as word offsets) and ``items`` (the ids found, as sorted
    text). Null texts have no words. An item without an id marks words but is not
    listed, and items that share an id count as one. Each text is searched whole; the
    search takes a bounded number of windows at a time, however large the benchmark is.
    """
    rows = documents.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(_SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    items = benchmark.select(F.col(item_column).cast("string"), F.coalesce(F.col(text_column), F.lit("")))
    first = True
    for windows in _passes(items, window_words, windows_per_pass):
        # A further pass starts from stored rows, so only one set of windows is held.
        rows = (rows if first else stored(rows)).mapInArrow(_search(windows), rows.schema)
        first = False
    return rows.select("doc_id", "n_words", "spans", "items")
