"""Documents with nearly the same word shingles, by a join of prefix trees.

A document is the set of hashes of its shingles. All sets are held in one order, rarest
shingles first, so two sets that are alike share one of their first few shingles. Sets
that meet there are gathered around the one with the smallest key among them: many first
shingles of near copies have the same such centre, so a set goes to a few places only.

Sets around a centre whose shingles are spread too differently over the range of hashes to
be alike drop out before any set is moved as a whole. The others form a prefix tree, this time with common shingles first, so
that near copies share long paths. The tree is walked once for many sets at a time: what
they overlap with a path counts for every set below it, and those that the shingles left
can no longer bring to the threshold drop out of the branch. A centre with very many sets
is split: sets that link to the centre itself are dealt out, and only the others are
compared with every part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.components import connected_components
from salesmart.llm.tables import stored, text_parts, utf8_values
from salesmart.operators.joins import fits_broadcast

#: Shingles in the sets of one tree, about, and the most sets; larger gatherings are split.
TREE_SHINGLES = 1 << 20
MOST_SETS = 1 << 12
#: Shingle frequencies are counted in this many slots, whatever the size of the corpus.
_SLOT_BITS = 20
_BLOCK_BITS = 12
_CLASS_SHIFT = np.uint64(53)
_MOST_CELLS = 1 << 26
_PROFILE_BITS = 6
_MIX = np.uint64(0x9FB21C651E98DF25)


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """The distinct hashes of all runs of ``words`` words, in order; fewer words are one run."""
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(word) for word in text.lower().split()], np.uint64)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    last = len(hashes) - size + 1
    mixed = np.full(last, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ mixed >> np.uint64(29)) * _MIX + hashes[i : i + last]
    mixed = (mixed ^ mixed >> np.uint64(32)) * _MIX
    return np.unique(mixed ^ mixed >> np.uint64(29))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _count_slots(words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _SLOT_BITS, np.uint32)
        for batch in text_parts(batches, 0):
            hashes = [shingle_hashes(value, words) for value in utf8_values(batch.column(0))]
            if hashes:
                counts += np.bincount(_slots(np.concatenate(hashes)), minlength=len(counts)).astype(np.uint32)
        blocks = counts.reshape(-1, 1 << _BLOCK_BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(blocks)), pa.int32()), pa.array([block.tobytes() for block in blocks])], names=["block", "counts"]
        )

    return count


def _add_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of each block, however many tasks they come from."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
    # 32 classes for each doubling: a shingle in more documents than others stands out from
    # the chance differences between slots.
    sizes = [np.rint(32 * np.log2(total + 1.0)).astype(np.uint16).tobytes() for total in totals.values()]
    yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(sizes, pa.binary())], names=["block", "classes"])


def _frequency_classes(texts: DataFrame, words: int) -> np.ndarray:
    """How often the shingles of each slot occur in all documents, as classes that rise with it."""
    counts = texts.mapInArrow(_count_slots(words), "block int, counts binary").repartition("block")
    blocks = dict(counts.mapInArrow(_add_slots, "block int, classes binary").collect())
    if not blocks:
        return np.zeros(1 << _SLOT_BITS, np.uint16)
    return np.concatenate([np.frombuffer(blocks[i], np.uint16) for i in range(len(blocks))])


def _ordered(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The shingles as numbers that put rare ones first."""
    return np.sort(classes[_slots(hashes)].astype(np.uint64) << _CLASS_SHIFT | hashes & (np.uint64(1) << _CLASS_SHIFT) - np.uint64(1))


def meeting_points(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Where a set meets any other that it may link to: numbers made of one of its first
    shingles and a band of sizes.

    Two sets that link share one of the first shingles of each; the smaller one needs to look
    at fewer of them. Their sizes lie in the same band or in neighbouring ones, so a set
    goes to its own band and, in case it is the smaller one, to the next.
    """
    size = len(shingles)
    if 100 * size < percent * (size + 1):
        return np.empty(0, np.int64)  # one shingle more or less is too many already
    as_larger = size - -(-percent * size // 100) + 1
    as_smaller = size - -(-2 * percent * size // (100 + percent)) + 1
    # Bands are a little wider than the largest step between sizes, so rounding does no harm.
    band = np.uint64(np.log(size) / (np.log(100 / percent) * (1 + 1e-9)))
    points = np.concatenate((shingles[:as_larger] ^ band * _MIX, shingles[:as_smaller] ^ (band + np.uint64(1)) * _MIX))
    return ((points ^ points >> np.uint64(32)) * _MIX).view(np.int64)


def _key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _profile(hashes: np.ndarray) -> bytes:
    """How many hashes lie in each part of their range, 255 at most. Larger sets have more parts."""
    bits = _PROFILE_BITS + 2 * max(0, (len(hashes).bit_length() - 10) // 2)
    parts = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    return np.minimum(np.bincount(parts, minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _describe(words: int, percent: int, classes: np.ndarray):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 2):
            hashes = [shingle_hashes(value, words) for value in utf8_values(batch.column(2))]
            sets = [_ordered(each, classes) for each in hashes]
            first = [meeting_points(shingles, percent) for shingles in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([len(shingles) for shingles in sets], pa.int64()),
                    # Empty sets are equal but link with nothing.
                    pa.array([_key(shingles) if len(shingles) else None for shingles in sets], pa.binary()),
                    pa.array(first, pa.list_(pa.int64())),
                    pa.array(map(_profile, hashes), pa.binary()),
                ],
                names=["doc_id", "text_hash", "n_shingles", "set", "first", "profile"],
            )

    return describe


def _whole_sets(words: int, classes: np.ndarray):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 0):
            sets = [_ordered(shingle_hashes(value, words), classes) for value in utf8_values(batch.column(0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_key, sets), pa.binary()), pa.array([each.tobytes() for each in sets], pa.binary())],
                names=["set", "shingles"],
            )

    return whole


def _alike(overlap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether the overlap reaches the threshold, given the summed sizes of both sets."""
    return (100 + percent) * overlap >= percent * sizes


def may_link(profiles: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets can have a partner among the others. Two sets differ in at least as many
    shingles as their profiles do, so no set that has a partner is left out."""
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    counts = [np.frombuffer(profiles[row], np.uint8).astype(np.int32) for row in order]
    found = np.zeros(len(sizes), np.bool_)
    ends = np.searchsorted(sizes, 100 * sizes // percent, "right")
    start = 0
    while start < len(sizes):
        # Rows of one resolution at a time, with all larger sets brought down to it.
        parts = len(counts[start])
        stop = next((row for row in range(start, len(sizes)) if len(counts[row]) != parts), len(sizes))
        table = np.stack([row.reshape(parts, -1).sum(axis=1) for row in counts[start : max(stop, ends[stop - 1])]])
        for row in range(start, stop):
            later = slice(row + 1 - start, ends[row] - start)
            apart = np.abs(table[later] - table[row - start]).sum(axis=1)
            near = row + 1 + np.nonzero((100 + percent) * apart <= (100 - percent) * (sizes[row + 1 : ends[row]] + sizes[row]))[0]
            found[near] = True
            found[row] |= len(near) > 0
        start = stop
    out = np.empty(len(found), np.bool_)
    out[order] = found
    return out


def _likely(percent: int):
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows that may link to another row of their centre. A centre may go on in the next batch."""
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple] = []
        for _, held in groupby(rows, key=itemgetter(0)):
            held = list(held)
            keep = may_link([row[4] for row in held], np.array([row[2] for row in held]), percent)
            found += [row[:4] for row, wanted in zip(held, keep) if wanted]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], names=["centre", "number", "n_shingles", "text_hash"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], names=["centre", "number", "n_shingles", "text_hash"])

    return likely


def _with_centre(percent: int):
    @F.arrow_udf(T.BooleanType())
    def linked(one: pa.Array, other: pa.Array) -> pa.Array:
        sets = ([np.frombuffer(value, np.uint64) for value in column.to_pylist()] for column in (one, other))
        return pa.array(
            [bool(_alike(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b), percent)) for a, b in zip(*sets)], pa.bool_()
        )

    return linked


class _Groups:
    """Which sets are joined by the links found so far."""

    def __init__(self, count: int):
        self.group = np.arange(count)
        self.links: list[tuple[int, int]] = []

    def join(self, one: int, others: np.ndarray) -> None:
        """Link one set to others; only links that join two groups are kept."""
        for group in np.unique(self.group[others]):
            if group != self.group[one]:
                self.links.append((one, int(others[self.group[others] == group][0])))
                self.group[self.group == group] = self.group[one]


def tree_links(sets: list[np.ndarray], stored_rows: np.ndarray, asking: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets ``stored_rows`` of a prefix tree and the sets ``asking``, without
    those that only join what others join already."""
    sizes = np.array([len(each) for each in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(holders), np.int64)
    rank[np.argsort(-holders, kind="stable")] = np.arange(len(holders))
    # A shingle that one set alone holds counts for its size but is on no path.
    common = int((holders > 1).sum())
    place = rank[shingle]
    owner, place = owner[place < common], place[place < common]
    order = np.lexsort((place, owner))
    paths = np.split(place[order], np.searchsorted(owner[order], np.arange(1, len(sets))))
    lengths = np.array([len(path) for path in paths], np.int64)
    rows = sorted(stored_rows.tolist(), key=lambda row: paths[row].astype(">u4").tobytes())
    groups = _Groups(len(sets))
    block = max(1, _MOST_CELLS // max(common, 1))
    for start in range(0, len(asking), block):
        part = asking[start : start + block]
        holds = np.zeros((len(part), common), np.bool_)
        for i, row in enumerate(part):
            holds[i, paths[row]] = True
        _walk(paths, lengths, sizes, np.array(rows), part, holds, percent, groups)
    return groups.links


def _walk(
    paths: list[np.ndarray], lengths: np.ndarray, sizes: np.ndarray, rows: np.ndarray, asking: np.ndarray, holds: np.ndarray,
    percent: int, groups: _Groups,
) -> None:
    """One walk through the tree of the sorted ``rows`` for all sets that ask."""
    waiting = [(0, len(rows), 0, np.arange(len(asking)), np.zeros(len(asking), np.int64))]
    while waiting:
        low, high, depth, left, overlap = waiting.pop()
        first, last = paths[rows[low]], paths[rows[high - 1]]
        shortest = min(len(first), len(last))
        apart = np.nonzero(first[depth:shortest] != last[depth:shortest])[0]
        end = depth + int(apart[0]) if len(apart) else shortest
        below = rows[low:high]
        overlap = overlap + holds[np.ix_(left, first[depth:end])].sum(axis=1)
        to_come = np.minimum(lengths[below].max() - end, lengths[asking[left]] - overlap)
        alive = _alike(overlap + to_come, sizes[asking[left]] + sizes[below].min(), percent)
        left, overlap = left[alive], overlap[alive]
        if not len(left):
            continue
        while low < high and lengths[rows[low]] == end:
            row = rows[low]
            found = asking[left[_alike(overlap, sizes[asking[left]] + sizes[row], percent)]]
            groups.join(int(row), found)
            low += 1
        if low < high:
            steps = np.array([paths[row][end] for row in rows[low:high]])
            cuts = [low, *(low + 1 + np.nonzero(np.diff(steps))[0]).tolist(), high]
            waiting += [(a, b, end, left, overlap) for a, b in zip(cuts, cuts[1:])]


def _join_trees(percent: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One tree for each (centre, part). Rows are sorted by both; a tree may go on in the next batch."""
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple[bytes, bytes]] = []
        for _, held in groupby(rows, key=itemgetter(0, 1)):
            _, _, keys, shingles, stays, asks = zip(*held)
            if len(keys) > 1 and any(stays):
                sets = [np.frombuffer(value, np.uint64) for value in shingles]
                links = tree_links(sets, np.nonzero(stays)[0], np.nonzero(asks)[0], percent)
                found += [(keys[a], keys[b]) for a, b in links]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in zip(*found)], names=["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in zip(*found)], names=["a", "b"])

    return join


def _links(rows: DataFrame, texts: DataFrame, words: int, percent: int, classes: np.ndarray, tree_shingles: int) -> DataFrame:
    """Links between different sets, enough of them to join all that are linked."""
    number = F.xxhash64("set").alias("number")
    entries = rows.select(F.explode("first").alias("shingle"), number)
    centres = entries.groupBy("shingle").agg(F.min("number").alias("centre"), F.max("number").alias("_last")).where("centre <> _last")
    places = entries.join(centres, "shingle").select("centre", "number").distinct()
    described = rows.select(number, "n_shingles", "text_hash", "profile").dropDuplicates(["number"])
    gathered = stored(places.join(described, "number").select("centre", "number", "n_shingles", "text_hash", "profile"))
    weight = F.sum(F.greatest("n_shingles", F.lit(tree_shingles // MOST_SETS)))
    parts = stored(gathered.groupBy("centre").agg(F.ceil(weight / tree_shingles).alias("parts")).where("parts > 1"))
    near = (
        gathered.join(parts, "centre", "left_anti")
        .repartition("centre")
        .sortWithinPartitions("centre")
        .mapInArrow(_likely(percent), "centre long, number long, n_shingles long, text_hash long")
        .select("centre", F.lit(1).cast("long").alias("parts"), "number", "text_hash")
    )
    near = stored(near.unionByName(gathered.join(parts, "centre").select("centre", "parts", "number", "text_hash")))
    wanted = near.select("text_hash").distinct()
    sets = stored(
        texts.join(F.broadcast(wanted) if fits_broadcast(wanted) else wanted, "text_hash", "left_semi")
        .select("text")
        .mapInArrow(_whole_sets(words, classes), "set binary, shingles binary")
        .select(number, "set", "shingles")
        .dropDuplicates(["number"])
    )
    placed = near.join(sets, "number").select("centre", "parts", "set", "shingles")
    yes = F.lit(True)
    small = placed.where("parts = 1").select("centre", F.lit(0).cast("long").alias("part"), "set", "shingles", yes.alias("stays"), yes.alias("asks"))
    middle = sets.select(F.col("number").alias("centre"), F.col("set").alias("centre_set"), F.col("shingles").alias("of_centre"))
    large = stored(
        placed.where("parts > 1").join(middle, "centre").withColumn("linked", _with_centre(percent)("shingles", "of_centre")).drop("of_centre")
    )
    own = F.pmod(F.xxhash64("set"), "parts")
    dealt = large.withColumn("part", F.explode(F.when(F.col("linked"), F.array(own)).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    dealt = dealt.select("centre", "part", "set", "shingles", (F.col("part") == own).alias("stays"), (~F.col("linked")).alias("asks"))
    compared = (
        small.unionByName(dealt)
        .repartition("centre", "part")
        .sortWithinPartitions("centre", "part")
        .mapInArrow(_join_trees(percent), "a binary, b binary")
    )
    return compared.unionByName(large.where("linked").select(F.col("set").alias("a"), F.col("centre_set").alias("b")))


def similar_documents(
    documents: DataFrame,
    percent: int = 90,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    tree_shingles: int = TREE_SHINGLES,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every input row.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A document's
    set holds each run of ``shingle_words`` words once; one of fewer words holds all of
    them as one. Two rows are linked when their sets have at least ``percent`` percent of
    their union in common; a component is all that links reach, named by its smallest id.

    Null and empty texts, and those of white space only, have no shingles and link with
    nothing: each is its own component. Rows that repeat an id are compared like any
    others. Rows with a null id belong to the component of their set, named by its
    smallest id that is not null, or null if there is none. Equal sets are reduced to one
    before any comparison, so a large group of copies costs no more than one document.
    """
    texts = documents.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text")
    )
    classes = _frequency_classes(texts.select("text"), shingle_words)
    described = "text_hash long, n_shingles long, set binary, first array<long>, profile binary"
    schema = T.StructType([T.StructField("doc_id", texts.schema["doc_id"].dataType), *T.StructType.fromDDL(described)])
    rows = stored(texts.mapInArrow(_describe(shingle_words, percent, classes), schema))
    reached = connected_components(_links(rows, texts, shingle_words, percent, classes, tree_shingles))
    sets = rows.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("least_id"))
    grouped = sets.join(reached, F.col("set") == F.col("node"), "left").select(
        "set", "least_id", F.coalesce("component_id", "set").alias("group")
    )
    names = grouped.groupBy("group").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(names, "group").select("set", "component_id")
    # Without shingles there is no set to join by, and the row keeps its own id.
    return rows.join(named, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
