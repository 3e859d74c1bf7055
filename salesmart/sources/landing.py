"""Readers for landed order lines and CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import ALL_TEXT_SCHEMA, LANDED_FIELDS


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed order lines (18 text fields, source_file, ingested_at) from Parquet."""
    df = spark.read.parquet(path)
    missing = [c for c in LANDED_FIELDS if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing landed columns {missing}")
    return df.select(*LANDED_FIELDS)


def read_order_line_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headed 18-column order-line CSV files, every field as text, with the place of each line.

    Folders are read with all their subfolders. The schema is declared, not inferred, so
    postal codes keep leading zeros; ``enforceSchema=False`` makes Spark check each file's
    header against it, and FAILFAST stops the job on a malformed line. A doubled quote
    inside a quoted field is one quote.

    ``line_no`` orders the lines of a file from top to bottom, also where Spark splits a
    large file over several tasks: it holds the byte at which a task's share begins and a
    number that rises within the task.
    """
    rows = (
        spark.read.schema(ALL_TEXT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("recursiveFileLookup", True)
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    return rows.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.struct(
            F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")
        ).alias("line_no"),
        *ALL_TEXT_SCHEMA.names,
    )


def read_table_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named Parquet table of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
