"""Passages that occur more than once in a corpus, by hashes at chosen byte positions.

A passage counts from a threshold of 400 bytes on. Ranks of strings are hashes, equal
exactly when the strings are, so a rank means the same in every task. Two steps find
the repeated strings without exchanging every position:

- The first looks at strings of half the threshold, at chosen positions only: of each
  stretch of the threshold's length, the one whose half-length string has the least
  rank. Equal stretches choose the same place, so if that string is unique, so are they.
- Neighbouring stretches with the same choice form a run. Where a whole run repeats with
  its surroundings, its stretches need no ranks of their own. Only the others, at the
  edges of repeated passages, are compared one by one over the whole threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from salesmart.llm.tables import stored, text_parts, utf8_values

#: Stretches ranked at a time; longer texts are taken in parts that overlap.
_PART = 1 << 20
#: Neighbouring stretches that are exchanged together in the last round.
_BLOCK = 16
_PLACE_BITS = np.uint64((1 << 24) - 1)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Ranks:
    """Ranks of all strings of one text: polynomial hashes modulo 2^64, from running sums."""

    _tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def __init__(self, text: np.ndarray, seed: int):
        if seed not in self._tables:
            rng = np.random.default_rng(seed)
            base = int(rng.integers(1 << 62)) * 4 + 3
            values = rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            most = _PART + 100_000
            self._tables[seed] = values, _powers(base, most), _powers(pow(base, -1, 1 << 64), most)
        values, self.up, down = self._tables[seed]
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values[text] * down[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        rank = (self.sums[end] - self.sums[start]) * self.up[start]
        rank ^= rank >> np.uint64(32)
        return rank * _MIX


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, ~np.uint64(0))
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def runs_of(text: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of stretches that choose the same position: first and last start, the position,
    the rank of the half-length string there, and the rank of the run with all bytes it covers."""
    half = length // 2
    for part in range(0, len(text) - length + 1, _PART):
        own = text[part : part + _PART + length - 1]
        near, far = Ranks(own, 1), Ranks(own, 2)
        start = np.arange(len(own) - half + 1)
        seeds = near.of(start, start + half)
        least = _window_minima((seeds & ~_PLACE_BITS) | start.astype(np.uint64), length - half + 1)
        chosen = (least & _PLACE_BITS).astype(np.int64)
        first = np.concatenate(([0], np.nonzero(np.diff(chosen))[0] + 1))
        last = np.concatenate((first[1:] - 1, [len(chosen) - 1]))
        chosen = chosen[first]
        # The same bytes around another choice are another run.
        shape = ((chosen - first) << 32 | (last - chosen + length)).astype(np.uint64) * _MIX
        yield part + first, part + last, part + chosen, seeds[chosen], far.of(first, last + length) ^ shape


def _runs(length: int):
    names = ["row", "first", "last", "chosen", "seed", "run"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 1):
            rows, parts = [], []
            for i, value in enumerate(utf8_values(batch.column(1))):
                for found in runs_of(np.frombuffer(value, np.uint8), length):
                    parts.append(found)
                    rows.append(np.full(len(found[0]), i))
            if parts:
                *places, seed, run = (np.concatenate(column) for column in zip(*parts))
                columns = [*(place.astype(np.int32) for place in places), seed.view(np.int64), run.view(np.int64)]
                row = batch.column(0).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([row, *map(pa.array, columns)], names=names)

    return runs


def _stretches(length: int):
    """The last round: every stretch of the runs that need it, with the rank of the pair
    of its halves' ranks. ``seed`` and ``block`` keep near stretches of a run together."""
    half = length // 2

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 1):
            for i, (value, runs) in enumerate(zip(utf8_values(batch.column(1)), batch.column(2).to_pylist())):
                text = np.frombuffer(value, np.uint8)
                for part in range(0, len(text), _PART):
                    inside = [run for run in runs if part <= run["first"] < part + _PART]
                    if not inside:
                        continue
                    near = Ranks(text[part : part + _PART + length - 1], 3)
                    start = np.concatenate([np.arange(run["first"], run["last"] + 1) for run in inside]) - part
                    pair = near.of(start, start + half) * _MIX + near.of(start + half, start + length)
                    sizes = [run["last"] - run["first"] + 1 for run in inside]
                    seed = np.repeat([run["seed"] for run in inside], sizes)
                    block = (np.repeat([run["chosen"] for run in inside], sizes) - start - part) // _BLOCK
                    row = batch.column(0).take(pa.array(np.full(len(start), i)))
                    columns = [seed, block.astype(np.int32), pair.view(np.int64), (start + part).astype(np.int32)]
                    yield pa.RecordBatch.from_arrays(
                        [row, *map(pa.array, columns)], names=["row", "seed", "block", "pair", "start"]
                    )

    return stretches


def _remove(length: int):
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 1):
            spans, kept, sizes = [], [], []
            runs, edges = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for value, whole, single in zip(utf8_values(batch.column(1)), runs, edges):
                starts = [(run["first"], run["last"] + length) for run in whole or ()]
                starts += [(start, start + length) for start in single or ()]
                merged: list[list[int]] = []
                for start, end in sorted(starts):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                bounds = [0, *(place for pair in merged for place in pair), len(value)]
                kept.append(b"".join(value[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
                spans.append([{"start": a, "end": b} for a, b in merged])
                sizes.append(len(value))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    return remove


def remove_repeated_passages(
    documents: DataFrame,
    length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    row_column: str | None = None,
) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes found anywhere else too.

    "Anywhere else" is another start, in the same text or in another one; strings may
    overlap and never cross texts, and all are judged on the input. Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal runs removed, as byte
    offsets) and ``kept``, the bytes left. These need not be valid UTF-8, as a repeated
    string may begin inside a character. A null text is empty. Every input row is a text
    of its own, whatever its id: where rows have the same text, it is repeated.

    ``row_column`` names a column of longs that differ between all rows and stay the same
    when the documents are read again. Without one, the texts are stored with numbers first.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    texts = documents.select(
        (F.monotonically_increasing_id() if row_column is None else F.col(row_column)).alias("row"),
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    if row_column is None:
        texts = stored(texts)  # so that a row keeps its number
    row = texts.schema["row"]
    integer, long = T.IntegerType(), T.LongType()

    def schema(**fields: T.DataType) -> T.StructType:
        return T.StructType([row, *(T.StructField(name, kind) for name, kind in fields.items())])

    runs = texts.select("row", "text").mapInArrow(
        _runs(length), schema(first=integer, last=integer, chosen=integer, seed=long, run=long)
    )
    # Different places of the same string are told by the least and the greatest hash of a
    # place, so none are gathered. Places are hashed where needed and never exchanged.
    place = F.xxhash64("row", "first")
    places = (F.min(place).alias("one"), F.max(place).alias("other"))
    # Stored sides are broadcast where they are small; in a larger join, adaptive execution
    # splits the rows of a very common passage over several tasks.
    shared = stored(runs.groupBy("seed").agg(*places).where("one <> other").select("seed"))
    left = stored(runs.join(shared, "seed", "left_semi"))
    kinds = left.groupBy("seed", "run").agg(*places)
    contested = kinds.groupBy("seed").count().where("count > 1").select("seed", F.lit(True).alias("contested"))
    kinds = stored(kinds.join(contested, "seed", "left"))
    # One run of each kind stands for all its copies in the last round.
    settled = F.col("one") != F.col("other")
    open_run = F.col("contested") & (place == F.col("one"))
    marks = stored(
        left.join(kinds, ["seed", "run"])
        .where(settled | open_run)
        .groupBy("row")
        .agg(
            F.collect_set(F.when(settled, F.struct("first", "last"))).alias("whole"),
            F.collect_set(F.when(open_run, F.struct("first", "last", "chosen", "seed"))).alias("edges"),
        )
    )
    same = Window.partitionBy("seed", "block", "pair")
    start = F.xxhash64("row", "start")
    singles = (
        texts.join(marks.where(F.size("edges") > 0), "row")
        .select("row", "text", "edges")
        .mapInArrow(_stretches(length), schema(seed=long, block=integer, pair=long, start=integer))
        .repartition("seed", "block")
        .select("row", "start", F.min(start).over(same).alias("one"), F.max(start).over(same).alias("other"))
        .where("one <> other")
        .groupBy("row")
        .agg(F.collect_set("start").alias("starts"))
    )
    found = marks.select("row", "whole").join(singles, "row", "left")
    kinds_out = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return (
        texts.join(found, "row", "left")
        .select("doc_id", "text", "whole", "starts")
        .mapInArrow(_remove(length), T.StructType([texts.schema["doc_id"], *T.StructType.fromDDL(kinds_out)]))
    )
