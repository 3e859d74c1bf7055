"""Toxicity of documents from subword embeddings.

A word is the bag of its character n-grams, so a misspelling shares most vectors with
the word it stands for. The n-gram vectors of a few neighbouring words are averaged and
go through a linear softmax; vectors and softmax are trained jointly. A document is as
toxic as its most toxic passage, which keeps a few insults visible in a long text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.labels import labelled_sample
from salesmart.llm.tables import utf8_values

#: The score given to the cut between clean and toxic documents.
CUT_SCORE = 0.7

_BUCKET_BITS = 17
BUCKETS = 1 << _BUCKET_BITS
GRAM_LENGTHS = (3, 4, 5, 6)
PASSAGE_WORDS = 2
#: Words whose n-grams are in memory at a time, however long a text is.
_BLOCK_WORDS = 20_000
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of lower-cased words with their ends marked, and
    the number of n-grams that start in each word; words in turn, one after another."""
    chars = np.frombuffer(f"<{b'><'.join(words).decode('utf-8', 'replace')}>".encode("utf-32-le"), np.uint32)
    starts = np.nonzero(chars == ord("<"))[0]
    word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(starts, append=len(chars)))
    hashed = chars.astype(np.uint64)
    buckets = np.full((len(chars), len(GRAM_LENGTHS)), -1, np.int32)
    for length in range(2, max(GRAM_LENGTHS) + 1):
        if length > len(chars):
            break
        hashed = hashed[:-1] * _HASH_FACTOR + chars[length - 1 :]
        if length in GRAM_LENGTHS:
            inside = word[: len(hashed)] == word[length - 1 :]
            mixed = ((hashed ^ (hashed >> np.uint64(29))) * _HASH_FACTOR) >> np.uint64(64 - _BUCKET_BITS)
            buckets[: len(hashed), GRAM_LENGTHS.index(length)] = np.where(inside, mixed.astype(np.int32), -1)
    whole = buckets >= 0
    return buckets[whole], np.add.reduceat(whole.sum(axis=1), starts)


def words_of(text: bytes) -> list[bytes]:
    return _WORD.findall(text.lower())


def passage_odds(sums: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The mean of each passage of neighbouring words, from their n-grams' sums and counts.

    ``lengths`` says how many words each text has. A passage starts at every word that has
    enough words after it; a shorter text is one passage. Also returned: the first word of
    each passage, and where each text's passages begin.
    """
    stop = np.cumsum(lengths)
    start = stop - lengths
    passages = np.maximum(lengths - PASSAGE_WORDS + 1, 1)
    first = np.cumsum(passages) - passages
    word = np.arange(passages.sum()) + np.repeat(start - first, passages)
    total, size = sums[word], counts[word]
    for further in range(1, PASSAGE_WORDS):
        inside = np.nonzero(word + further < np.repeat(stop, passages))[0]
        total[inside] += sums[word[inside] + further]
        size[inside] += counts[word[inside] + further]
    return total / size, word, first


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. As the softmax is linear in the averaged vectors, each n-gram's
    vector is kept as its contribution to the log-odds."""

    weights: np.ndarray
    cut: float

    def log_odds(self, texts: Iterable[bytes]) -> np.ndarray:
        """Of each text's most toxic passage, less the cut; 0 stands in for a text without words."""
        best: list[float] = []
        words: list[bytes] = []
        parts: list[tuple[int, int]] = []  # a text's number and how many of the words are its

        def settle() -> None:
            if words:
                buckets, counts = subwords(words)
                sums = np.add.reduceat(self.weights[buckets], np.cumsum(counts) - counts)
                lengths = np.array([length for _, length in parts])
                odds, _, first = passage_odds(sums, counts, lengths)
                for (owner, _), value in zip(parts, np.maximum.reduceat(odds, first).tolist()):
                    best[owner] = max(best[owner], value)
            words.clear(), parts.clear()

        for number, text in enumerate(texts):
            own = words_of(text)
            best.append(-np.inf if own else 0.0)
            for block in range(0, len(own), _BLOCK_WORDS):
                # Blocks overlap by all but one word of a passage.
                part = own[max(0, block - PASSAGE_WORDS + 1) : block + _BLOCK_WORDS]
                parts.append((number, len(part)))
                words.extend(part)
                if len(words) >= _BLOCK_WORDS:
                    settle()
        settle()
        return np.array(best, float) - self.cut

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        odds = self.log_odds(texts) + np.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


class _Corpus:
    """Training texts as word numbers, with each word's n-grams side by side."""

    def __init__(self, texts: list[bytes]):
        numbers: dict[bytes, int] = {}
        self.texts = [
            np.array([numbers.setdefault(word, len(numbers)) for word in words_of(text)], np.int64) for text in texts
        ]
        words = list(numbers)
        blocks = [subwords(words[i : i + _BLOCK_WORDS]) for i in range(0, len(words), _BLOCK_WORDS)]
        self.grams = np.concatenate([np.empty(0, np.int32), *(grams for grams, _ in blocks)])
        self.counts = np.concatenate([np.empty(0, np.int64), *(counts for _, counts in blocks)])
        self.starts = np.concatenate(([0], np.cumsum(self.counts)))

    def grams_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of the words one after another, and where each word's begin."""
        counts = self.counts[words]
        begin = np.concatenate(([0], np.cumsum(counts)[:-1]))
        place = np.arange(counts.sum()) - np.repeat(begin, counts) + np.repeat(self.starts[words], counts)
        return self.grams[place], begin


def _frequent(corpus: _Corpus, least: int) -> np.ndarray:
    """Which buckets occur in at least so many texts; rarer n-grams only fit noise."""
    seen = np.zeros(BUCKETS, np.int64)
    for words in corpus.texts:
        if len(words):
            seen[np.unique(corpus.grams_of(np.unique(words))[0])] += 1
    return seen >= least


def fit_toxicity(
    texts: list[bytes],
    labels: np.ndarray,
    clean_weight: float = 1.0,
    dimensions: int = 8,
    epochs: int = 8,
    least_steps: int = 400,
    batch: int = 64,
    rate: float = 0.3,
    least_texts: int = 8,
) -> ToxicityModel:
    """Train on texts labelled 1 (toxic) or 0.

    A fifth of the texts is held back to place the cut where the balance of toxic texts
    found and clean texts spared (the F1 measure) is best; a clean text counts
    ``clean_weight`` times there, which makes up for a sample with too few of them.
    """
    if not len(texts) or labels.min() == labels.max():
        # One class or none: nothing to learn, so every text gets that class.
        return ToxicityModel(np.zeros(BUCKETS), -1.0 if len(texts) and labels[0] == 1 else 1.0)
    rng = np.random.default_rng(0)
    order = rng.permutation(len(texts))
    back, used = order[: len(order) // 5], order[len(order) // 5 :]
    corpus = _Corpus([texts[i] for i in used])
    target = labels[used].astype(float)
    live = _frequent(corpus, min(least_texts, max(2, len(used) // 100)))
    vectors = rng.normal(0, 0.1, (BUCKETS, dimensions)) * live[:, None]
    softmax, bias = rng.normal(0, 0.3, dimensions), -1.0
    vector_squares, softmax_squares = np.full(BUCKETS, 1e-8), 1e-8
    # Small samples are gone through more often, for about as many steps as they need.
    for _ in range(max(epochs, least_steps * batch // len(used))):
        turn = rng.permutation([i for i, words in enumerate(corpus.texts) if len(words)])
        for rows in np.split(turn, range(batch, len(turn), batch)):
            parts = [corpus.texts[i] for i in rows]
            lengths = np.array([len(part) for part in parts])
            words, where = np.unique(np.concatenate(parts), return_inverse=True)
            grams, begin = corpus.grams_of(words)
            sums = np.add.reduceat((vectors @ softmax)[grams], begin)[where]
            counts = corpus.counts[words][where]
            odds, passages, first = passage_odds(sums, counts, lengths)
            gradient = np.zeros(len(words))
            shift = 0.0
            for row, start, stop, end in zip(rows, first, [*first[1:], len(odds)], np.cumsum(lengths)):
                best = start + int(odds[start:stop].argmax())
                passage = slice(passages[best], min(end, passages[best] + PASSAGE_WORDS))
                error = 1 / (1 + np.exp(-np.clip(odds[best] + bias, -30, 30))) - target[row]
                np.add.at(gradient, where[passage], error / counts[passage].sum())
                shift += error
            by_bucket = np.bincount(grams, np.repeat(gradient, corpus.counts[words]), BUCKETS) * live
            moved = np.nonzero(by_bucket)[0]
            softmax_step = by_bucket[moved] @ vectors[moved]
            vector_squares[moved] += by_bucket[moved] ** 2 * (softmax @ softmax)
            softmax_squares += softmax_step @ softmax_step
            vectors[moved] -= rate * np.outer(by_bucket[moved] / np.sqrt(vector_squares[moved]), softmax)
            softmax -= rate * softmax_step / np.sqrt(softmax_squares)
            bias -= 0.05 * shift / len(rows)
    model = ToxicityModel(vectors @ softmax, 0.0)
    return ToxicityModel(model.weights, _best_cut(model.log_odds([texts[i] for i in back]), labels[back], clean_weight, -bias))


def _best_cut(odds: np.ndarray, labels: np.ndarray, clean_weight: float, default: float) -> float:
    """The cut with the best F1 measure, in the middle of the gap it lies in."""
    if not (labels == 1).any():
        return default
    order = np.argsort(-odds, kind="stable")
    toxic = labels[order] == 1
    found = np.cumsum(toxic)
    f1 = 2 * found / (found + np.cumsum(~toxic) * clean_weight + toxic.sum())
    f1[:-1][odds[order][:-1] == odds[order][1:]] = -1  # equal odds fall on one side
    best = int(f1.argmax())
    below = odds[order][best + 1] if best + 1 < len(odds) else odds[order][best] - 2
    return float((odds[order][best] + below) / 2)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    per_class: int = 4000,
    most_bytes: int = 100_000_000,
    **columns: str,
) -> ToxicityModel:
    """Fit on labelled documents (column ``toxic``): at most ``per_class`` of each class,
    and no more of them than ``most_bytes`` of text in all."""
    sample = labelled_sample(documents, labels, "toxic", per_class, **columns)
    totals = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    texts, marks, size = [], [], 0
    for row in sample.orderBy(F.xxhash64("text"), "text").toLocalIterator():
        text = row.text.encode()
        if size + len(text) > most_bytes:
            continue
        size += len(text)
        texts.append(text)
        marks.append(row.label)
    marked = np.array(marks, np.int64)
    taken = [max(1, int((marked == k).sum())) for k in (0, 1)]
    clean_weight = (totals.get(0, 0) / taken[0]) / max(1.0, totals.get(1, 0) / taken[1])
    return fit_toxicity(texts, marked, max(1.0, clean_weight))


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """The toxicity of each whole text, from 0 to 1; toxic documents reach ``CUT_SCORE``.
    A null text counts as empty."""

    @F.arrow_udf(T.DoubleType())
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(utf8_values(column)))

    return score(text)
