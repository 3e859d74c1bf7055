"""From raw documents to training shards.

Five stages, each a function of (spark, docs, data_dir): poor documents go, one document
of each group of near duplicates stays, documents that repeat benchmark passages go, the
sources are mixed to their target weights (a document may then occur more than once or
not at all), and every document gets its shard. The first four keep the columns of
``documents``. Every row is a document of its own, also where rows share a ``doc_id`` or have none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.llm.decontamination import find_benchmark_passages
from salesmart.llm.jobs import SHARDS
from salesmart.llm.mixing import mix_sources
from salesmart.llm.quality import CUT_SCORE, quality_score, train_quality
from salesmart.llm.sharding import assign_shards
from salesmart.llm.simhash_dedup import near_duplicates
from salesmart.llm.tables import read_table, stored
from salesmart.session import require_checkpoint_dir


#: The column that tells rows apart within a stage.
_ROW = "_row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row; stored, so that a row keeps its number."""
    return stored(docs.withColumn(_ROW, F.monotonically_increasing_id()))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality ranking, fitted on the labelled ones, does not reject."""
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(model, "text") >= CUT_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; one without an id
    stays only if the whole group has none."""
    rows = _numbered(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(_ROW).alias("row"))
    groups = near_duplicates(rows.select(rank.alias("rank"), "text"), id_column="rank", shingle_words=3, max_distance=3)
    first = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias(_ROW))
    return rows.join(first, _ROW, "left_semi").drop(_ROW)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without ten words in a row of any benchmark item."""
    rows = _numbered(docs)
    found = find_benchmark_passages(rows, read_table(spark, data_dir, "benchmark"), id_column=_ROW)
    return rows.join(found.where(F.size("spans") > 0).select(F.col("doc_id").alias(_ROW)), _ROW, "left_anti").drop(_ROW)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    # Numbers from the content, so that the mix does not depend on the order of the rows.
    content = F.xxhash64("doc_id", "source", "text")
    place = F.row_number().over(Window.partitionBy(content).orderBy("doc_id", "source", "text"))
    rows = stored(docs.withColumn(_ROW, F.struct(content.alias("content"), place.alias("place"))))
    taken = mix_sources(rows, id_column=_ROW).where("copies > 0")
    # The documents may have columns of any name, so none is added under a plain one.
    copies = taken.select(F.col("doc_id").alias(_ROW), F.sequence(F.lit(1), F.col("copies")).alias("_copies"))
    repeated = rows.join(copies, _ROW).withColumn("_copy", F.explode("_copies"))
    return repeated.select(*(F.col(f"`{column}`") for column in docs.columns))


def place(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", place),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; what each one returns is stored before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{require_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
