"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import require_checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_numbered(spark: SparkSession, data_dir: str, name: str, column: str) -> DataFrame:
    """A table with a number for each row in ``column``: its file's and its place there.

    The number is the same whenever and wherever the row is read, so operators that have to
    tell rows apart need no copy of the table.
    """
    table = read_table(spark, data_dir, name)
    path = F.col("_metadata.file_path").alias("_path")
    files = stored(table.select(path).distinct().coalesce(1).withColumn("_file", F.monotonically_increasing_id()))
    placed = table.select("*", path, F.col("_metadata.row_index").alias("_index"))
    # One row for each file of the table.
    numbered = placed.join(F.broadcast(files), "_path")
    return numbered.withColumn(column, F.shiftleft("_file", 36) + F.col("_index")).drop("_path", "_index", "_file")


def stored(df: DataFrame) -> DataFrame:
    """The rows written as a table in the session's shared checkpoint folder and read from
    there: computed once, of fixed content, and safe from lost executors."""
    folder = f"{require_checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def utf8_values(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def text_parts(batches: Iterator[pa.RecordBatch], column: int, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of about ``most`` bytes of text, or one longer text, so that
    what a task derives from its texts stays small."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.nonzero(np.diff(part))[0] + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)
