"""Secrets in documents: candidates by pattern, false positives removed by a random forest.

A candidate is a long run of key-like characters, or a value of any kind that a name like
``password`` or ``api_key`` is set to. The forest, trained on labelled findings, judges it by its length, its changes between kinds of characters, how much of
it dictionary words cover, whether it is part of a path, and the words around it.

Everything here is DataFrame operations and Spark's own machine-learning stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Where a value starts that is set by "=" or ":"; the name before it is only looked at there.
_NAMED = (
    r"""(?<=[=:]>?\s{0,4}["']?)"""
    r"""(?<=(?i:pass|pwd|secret|token|key|credential|auth)[\w.-]{0,20}["']?\s{0,4}[=:]{1,2}>?\s{0,4}["']?)"""
)
_VALUE = r"""(?:(?<=["'])[^\s"']{4,}(?=["'])|[^\s"'`,;&<>(){}\[\]]{4,}(?<!\.))"""
# At least 20 characters with the "=" that may end a key; a full stop after it is not part of it.
_RUN = r"(?<![\w+/.-])(?:[\w+/.-]{20,}(?<!\.)={0,2}|[\w+/.-]{18,19}={1,2}(?<=[\w+/.=-]{20}))"
#: What may be a secret: a value of at least 4 characters after a key-like name, or a run of
#: at least 20 key-like characters that is not part of a longer one.
CANDIDATE = f"{_NAMED}{_VALUE}|{_RUN}"
#: Characters before and after a candidate that its features look at.
NEARBY = 60

_NUMBERS = ["n_chars", "change_rate", "digit_rate", "capital_rate", "variety", "covered", "slashes", "assigned"]


def common_words(documents: DataFrame, text_column: str = "text", most: int = 300) -> list[str]:
    """The ``most`` words of 4 to 20 letters a-z that occur most often in all documents."""
    words = documents.select(F.explode(F.split(F.lower(F.col(text_column)), r"[^a-z]+")).alias("word"))
    top = words.where("length(word) between 4 and 20").groupBy("word").count().orderBy(F.desc("count"), "word")
    return [row.word for row in top.limit(most).collect()]


def find_candidates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``start`` (0-based character offset), ``candidate`` and the text ``before``
    and ``after`` it, one row per candidate; null texts have none."""
    pieces = (
        documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
        .where(F.col("text").rlike(CANDIDATE))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"),
            F.split("text", CANDIDATE, -1).alias("between"),
        )
    )
    # Each candidate takes along only its own surroundings, however many a text has.
    count, nearby = F.size("found"), F.lit(NEARBY)
    places = F.arrays_zip(
        F.col("found").alias("candidate"),
        F.transform(F.slice("between", F.lit(1), count), F.length).alias("gap"),
        F.transform(F.slice("between", F.lit(1), count), lambda text: F.right(text, nearby)).alias("before"),
        F.transform(F.slice("between", F.lit(2), count), lambda text: F.left(text, nearby)).alias("after"),
    )
    each = pieces.select("row", "doc_id", F.posexplode(places).alias("place", "found")).select("row", "doc_id", "place", "found.*")
    size = F.length("candidate")
    passed = F.sum(F.col("gap") + size).over(Window.partitionBy("row").orderBy("place"))
    return each.select("doc_id", (passed - size).cast("int").alias("start"), "candidate", "before", "after")


def with_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """The candidates with the columns that the forest reads. A null counts as empty text."""
    candidate, before, after = (F.coalesce(F.col(c), F.lit("")) for c in ("candidate", "before", "after"))
    size = F.greatest(F.length(candidate), F.lit(1))

    def rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / size

    words = "|".join(sorted(filter(str.isalpha, dictionary), key=lambda word: (-len(word), word))) or "(?!)"
    left = F.regexp_replace(F.lower(candidate), words, "")
    around = F.concat(F.regexp_extract(before, r"(\S*)$", 1), candidate, F.regexp_extract(after, r"^(\S*)", 1))
    near = F.concat(
        F.slice(F.reverse(F.split(F.lower(before), r"[^\p{L}]+")), 1, 3), F.slice(F.split(F.lower(after), r"[^\p{L}]+"), 1, 3)
    )
    return candidates.withColumns(
        {
            "n_chars": F.length(candidate).cast("double"),
            "change_rate": rate(r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Za-z])|(?<=[0-9])(?=[^0-9])"),
            "digit_rate": rate("[0-9]"),
            "capital_rate": rate("[A-Z]"),
            "variety": F.size(F.array_distinct(F.split(candidate, ""))) / size,
            "covered": 1 - F.length(left) / size,
            "slashes": F.regexp_count(around, F.lit(r"[/\\]")).cast("double"),
            "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"),
            "near_words": F.filter(near, lambda word: word != ""),
        }
    )


def train_forest(findings: DataFrame, dictionary: list[str], trees: int = 30, depth: int = 6) -> PipelineModel | None:
    """Fit on findings with the columns of ``find_candidates`` and a ``label``: 1 for a secret,
    0 for a false positive. Findings without a label are left out. None if not both labels occur,
    since nothing then tells false positives apart."""
    stages = [
        HashingTF(inputCol="near_words", outputCol="near_hashes", numFeatures=256, binary=True),
        VectorAssembler(inputCols=[*_NUMBERS, "near_hashes"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="onethird"),
    ]
    if findings.where("label in (0, 1)").select("label").distinct().count() < 2:
        return None
    labelled = with_features(findings.where("label in (0, 1)"), dictionary)
    return Pipeline(stages=stages).fit(labelled.withColumn("label", F.col("label").cast("double")))


def scan_secrets(
    documents: DataFrame,
    forest: PipelineModel | None,
    dictionary: list[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Every candidate in the documents with the forest's verdict.

    Returns ``doc_id``, ``start``, ``candidate``, ``probability`` and ``is_secret``, one row
    per candidate: a repeated document or candidate counts each time. Without a forest no
    candidate is removed, and all have probability 1.
    """
    candidates = find_candidates(documents, id_column, text_column)
    if forest is None:
        return candidates.select("doc_id", "start", "candidate", F.lit(1.0).alias("probability"), F.lit(True).alias("is_secret"))
    judged = forest.transform(with_features(candidates, dictionary))
    probability = F.get(vector_to_array("probability"), F.lit(1))
    return judged.select(
        "doc_id", "start", "candidate", probability.alias("probability"), (probability >= threshold).alias("is_secret")
    )
