"""Runnable jobs: each operator over the whole table it is meant for.

Every job takes ``(spark, source_dir)`` and reads ``documents`` or
``embeddings`` from ``<source_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import encode_and_decode, read_tokenizer
from strata.llm.context_mixing import score_texts
from strata.llm.cover_tree import link_close_vectors
from strata.llm.length_buckets import pack_by_length
from strata.llm.license_scan import scan_licenses
from strata.llm.line_dedup import drop_shared_lines
from strata.llm.neighbour_graph import nearest_neighbours
from strata.llm.quality_cascade import STATISTICS, judge_texts
from strata.llm.sharding import shard_rows
from strata.llm.simhash_golay import group_near_duplicates
from strata.llm.token_cache import count_tokens
from strata.llm.walsh_clusters import cluster_vectors
from strata.sources.storage import shared_root


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Id and text of every document."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet").select(
        "doc_id", "text"
    )


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards of equal row counts.

    ``size`` counts the text's UTF-8 bytes and 16 bytes of framing; a missing
    text has no bytes.
    """
    shards = shard_rows(read_documents(spark, source_dir), 40)
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def count_document_tokens(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, cache: str | None = None
) -> DataFrame:
    """Size and token count of every document, and whether it exceeds 1,024 tokens.

    ``cache`` keeps counts between runs; without it this run starts a new one.
    """
    documents = read_documents(spark, source_dir).withColumn(
        "n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    )
    tokenizer = read_tokenizer("byte_bpe_50k.json", tokenizer_dir)
    counted = count_tokens(
        documents, "text", tokenizer, cache or shared_root(spark, "token_counts")
    )
    over = (F.col("n_tokens") > 1024).alias("over_limit")
    return counted.select("doc_id", "n_bytes", "n_tokens", over)


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training batches of all documents for a byte-level model.

    Such a model reads one token for each UTF-8 byte and one that ends the text.
    """
    length = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    documents = read_documents(spark, source_dir).select("doc_id", length.alias("length"))
    return pack_by_length(documents, F.col("length")).drop("length")


def encode_documents(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary."""
    ranks = read_tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return encode_and_decode(read_documents(spark, source_dir), "text", ranks).drop("text")


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality statistics of every document and whether it is fit for training."""
    judged = judge_texts(read_documents(spark, source_dir), "text")
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept")


def scan_document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(read_documents(spark, source_dir), "text").drop("text")


def drop_shared_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    return drop_shared_lines(read_documents(spark, source_dir), "doc_id", "text")


def group_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return group_near_duplicates(read_documents(spark, source_dir), "doc_id", "text")


def read_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Id and vector of every embedding."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def link_similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding, whatever its label."""
    return link_close_vectors(read_embeddings(spark, source_dir), "vec_id", "embedding")


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = read_embeddings(spark, source_dir)
    return nearest_neighbours(embeddings, "vec_id", "embedding", F.col("vec_id") % 100 == 0)


def cluster_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components, around 40 centroids."""
    return cluster_vectors(read_embeddings(spark, source_dir), "vec_id", "embedding")


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of every document by models learned from six sevenths of them.

    Documents whose id has a CRC-32 with remainder 2 by 7 are held out.
    """
    documents = read_documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(documents.withColumn("held_out", held_out), "text", ~held_out)
    return scored.drop("text")
