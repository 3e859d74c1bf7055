"""Runnable corpus jobs: each takes a session and the folder holding the input tables
(``documents.parquet``, ``labels.parquet``, ``pages.parquet``, ``benchmark.parquet``)
and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontamination import find_benchmark_passages
from salesmart.llm.exact_dedup import exact_duplicates, folded_sha256
from salesmart.llm.mixing import mix_sources
from salesmart.llm.quality import CUT_SCORE as QUALITY_CUT
from salesmart.llm.quality import quality_score, train_quality
from salesmart.llm.repeated_passages import remove_repeated_passages
from salesmart.llm.resampling import resample_to_target
from salesmart.llm.sharding import assign_shards
from salesmart.llm.shingle_join import similar_documents
from salesmart.llm.simhash_dedup import near_duplicates
from salesmart.llm.tables import read_numbered, read_table
from salesmart.llm.token_alignment import align_tokens
from salesmart.llm.toxicity import CUT_SCORE as TOXICITY_CUT
from salesmart.llm.toxicity import toxicity_score, train_toxicity
from salesmart.llm.warc import page_number, read_archives, write_archives
from salesmart.session import require_checkpoint_dir

SHARDS = [f"shard-{i:03d}" for i in range(64)]
ARCHIVE_DATE = "2024-01-01T00:00:00Z"


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, and the digest of its text with A-Z lower-cased."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), carry={"text_sha256": folded_sha256(F.col("text"))})


def _remainder(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of the fit."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = _remainder(5) == 0
    model = train_quality(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUT).cast("int"))


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of the fit."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = _remainder(3) == 1
    model = train_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXICITY_CUT).cast("int"))


def web_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives, as the archives have them."""
    files = write_archives(read_table(spark, data_dir, "pages"), require_checkpoint_dir(spark), ARCHIVE_DATE)
    return read_archives(spark, files, payloads=False).select(
        page_number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_number("refers_to").alias("refers_to"),
    )


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard that holds each document."""
    return assign_shards(read_table(spark, data_dir, "documents").select("doc_id"), SHARDS)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere."""
    documents = read_numbered(spark, data_dir, "documents", "_row")
    found = remove_repeated_passages(documents, row_column="_row")
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, repeats counted."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).cast("long")
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "copies")


def benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten words in a row of a benchmark item."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of three-word shingles and its group of documents that share 90% of theirs."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def token_alignment_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers lie over each other in each document. Their
    files are in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(
        read_table(spark, data_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )


def resampled_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words look like those of the benchmark."""
    drawn = resample_to_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
