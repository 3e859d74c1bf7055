"""Document quality by Bradley-Terry ranking.

Every pair of a good and a poor document is a match that the good one wins. The model
gives each document a strength, linear in features of its text, such that the difference
of two strengths is the log-odds of the outcome. Fitting is logistic regression on
feature differences, over matches in which every labelled document takes part. The cut
between good and poor is a quantile of the strengths of all labelled documents: the share
of poor ones among them.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.tables import utf8_values
from salesmart.operators.numbering import dense_number

#: The score given to the cut between poor and good documents.
CUT_SCORE = 0.3
#: Matches that a ranking is fitted on, at least; few documents meet more than once.
LEAST_MATCHES = 50_000

_KINDS = np.zeros(256, np.int64)  # 0: letters beyond ASCII
_KINDS[0:33] = 1  # white space and control characters
_KINDS[33:128] = 2  # symbols, unless named below
_KINDS[[ord(c) for c in ".,;:'\"-()?!"]] = 3
_KINDS[ord("0") : ord("9") + 1] = 4
_KINDS[ord("A") : ord("Z") + 1] = 5
_KINDS[ord("a") : ord("z") + 1] = 6

FEATURES = (
    "symbols", "punctuation", "digits", "capitals", "exclamations", "lines", "word_length", "long_words",
    "repeated_words", "distinct_words", "repeated_lines", "common_word", "n_words",
)


def text_features(text: bytes) -> list[float]:
    """The features, in the order of ``FEATURES``, of one UTF-8 text.

    Rates are taken over a few more letters and words than there are, so that a text of
    two or three words does not look extreme.
    """
    words = text.split()
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    kinds = np.bincount(_KINDS, weights=counts, minlength=7)
    letters = kinds[0] / 2 + kinds[5] + kinds[6] + 50
    n_words = len(words) + 10
    seen = Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    return [
        kinds[2] / letters,
        kinds[3] / letters,
        kinds[4] / letters,
        kinds[5] / letters,
        counts[ord("!")] / n_words,
        len(lines) / n_words,
        (len(text) - kinds[1]) / n_words,
        sum(len(word) > 20 for word in words) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        len(seen) / n_words**0.85,
        1 - len(set(lines)) / max(1, len(lines)),
        max(seen.values(), default=0) / n_words,
        math.log(n_words),
    ]


def _feature_rows(column: pa.Array) -> np.ndarray:
    return np.array([text_features(value) for value in utf8_values(column)]).reshape(-1, len(FEATURES))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _features_udf(text: pa.Array) -> pa.Array:
    return pa.array(_feature_rows(text).tolist(), pa.list_(pa.float64()))


@dataclass(frozen=True)
class QualityModel:
    """A fitted ranking: strengths are linear in each feature and its excess over some knots."""

    knots: np.ndarray
    weights: np.ndarray
    cut: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return _hinges(features, self.knots) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Strengths on a scale from 0 to 1 on which the cut lies at ``CUT_SCORE``."""
        odds = self.strengths(features) - self.cut + math.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _hinges(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.concatenate([features, *(np.maximum(features - knot, 0) for knot in knots)], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))


def _labelled_features(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id``, ``label`` and ``features`` of every labelled document. Null labels and labels
    without a document are left out, and a repeated label counts once."""
    marked = labels.select(F.col(id_column).cast("string").alias("id"), F.col("quality").cast("int").alias("label"))
    # Features are far smaller than texts, so they are what the join exchanges.
    described = documents.select(F.col(id_column).cast("string").alias("id"), _features_udf(text_column).alias("features"))
    return described.join(marked.where("label in (0, 1)").distinct(), "id")


def _matches(rows: DataFrame, sizes: dict[int, int], knots: np.ndarray) -> DataFrame:
    """Matches between good and poor documents in which each document takes part.

    ``rows`` has each document's ``place`` in its class, from 0 on. The documents of the
    larger class go round those of the smaller one, more than once if there are few.
    Half of the matches are seen from the loser's side.
    """
    more = max(sizes, key=sizes.__getitem__)
    fewer = sizes[1 - more]
    rounds = max(1, -(-LEAST_MATCHES // sizes[more]))
    ours = rows.where(F.col("label") == more).withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
    ours = ours.select(
        F.col("features").alias("ours"),
        ((F.col("place") + F.col("round")) % 2 == 0).alias("first"),
        ((F.col("place") + F.floor(F.col("round") * F.lit(fewer) / rounds)) % fewer).alias("rival"),
    )
    theirs = rows.where(F.col("label") == 1 - more).select(F.col("features").alias("theirs"), F.col("place").alias("rival"))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def ahead(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array((_hinges(_matrix(one), knots) - _hinges(_matrix(other), knots)).tolist(), pa.list_(pa.float64()))

    one, other = F.when(F.col("first"), F.col("ours")), F.when(F.col("first"), F.col("theirs"))
    difference = ahead(one.otherwise(F.col("theirs")), other.otherwise(F.col("ours")))
    won = F.col("first") == F.lit(more == 1)
    return ours.join(theirs, "rival").select(array_to_vector(difference).alias("features"), won.cast("double").alias("label"))


def train_quality(documents: DataFrame, labels: DataFrame, per_class: int | None = None, **columns: str) -> QualityModel:
    """Fit on all labelled documents (column ``quality``: 1 good, 0 poor).

    With ``per_class``, at most so many of each class take part in matches; the cut is that
    of all labelled documents all the same. With only one class there is nothing to rank:
    all strengths are 0 and the cut lets that class through or not. Documents are matched
    in the order of a hash of their id, so the same tables give the same matches.
    """
    order = [F.col("label"), F.xxhash64("id"), F.col("id"), F.col("features")]
    rows = dense_number(_labelled_features(documents, labels, **columns), order, "place")
    totals = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    poor, good = totals.get(0, 0), totals.get(1, 0)
    if not poor or not good:
        return QualityModel(np.zeros((0, len(FEATURES))), np.zeros(len(FEATURES)), 1.0 if poor else -1.0)
    rows = rows.withColumn("place", F.col("place") - 1 - F.when(F.col("label") == 1, poor).otherwise(0))
    quantiles = (F.percentile_approx(F.col("features")[i], [0.25, 0.5, 0.75, 0.9, 0.97], 10_000) for i in range(len(FEATURES)))
    knots = np.array(rows.agg(*quantiles).first()).T
    most = per_class or max(poor, good)
    matches = _matches(rows.where(F.col("place") < most), {0: min(poor, most), 1: min(good, most)}, knots)
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-3).fit(matches)
    model = QualityModel(knots, fitted.coefficients.toArray(), 0.0)

    @F.arrow_udf(T.DoubleType())
    def strength(features: pa.Array) -> pa.Array:
        return pa.array(model.strengths(_matrix(features)))

    # The quantile lies between two documents; the cut goes half-way.
    strengths = rows.select(strength("features").alias("strength"))
    below = strengths.agg(F.percentile_approx("strength", (poor - 0.5) / (poor + good), 100_000)).first()[0]
    above = strengths.where(F.col("strength") > below).agg(F.min("strength")).first()[0]
    return replace(model, cut=below if above is None else (below + above) / 2)


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """The quality of each whole text, from 0 to 1; good documents reach ``CUT_SCORE``.
    A null text counts as empty."""

    @F.arrow_udf(T.DoubleType())
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(_feature_rows(column)))

    return score(text)
