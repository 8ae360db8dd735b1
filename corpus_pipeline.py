"""From raw documents to training batches, in four stages.

Every stage takes ``(spark, docs, source_dir)`` and works on all documents that the
one before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.length_buckets import pack_by_length
from strata.llm.line_dedup import drop_shared_lines
from strata.llm.quality_cascade import judge_texts
from strata.llm.simhash_golay import group_near_duplicates
from strata.sources.storage import write_once


def set_aside(docs: DataFrame) -> list[Column]:
    """The text, and all other columns in ``row``, where no operator overwrites them."""
    return [F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), F.col("text")]


def restored(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` as they were before :func:`set_aside`, but for ``changed``."""
    kept = {c: F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns}
    return [column.alias(c) for c, column in (kept | changed).items()]


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those without a text never do."""
    judged = judge_texts(docs.select(*set_aside(docs)), "text")
    return judged.where("kept").select(*restored(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without passages that an earlier document holds.

    Documents of which nothing is left go; ``n_chars`` follows the text.  Texts that
    were NULL or empty before stay as they are.
    """
    cleaned = drop_shared_lines(docs.select(*set_aside(docs), "doc_id"), "doc_id", "text")
    left = cleaned.where("removed_lines = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
    return left.select(*restored(docs, n_chars=length.cast("long")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    A document without an id stays if no other of its group has one; of several, one stays.
    NULL and empty texts are one group.
    """
    numbered = docs.select(*set_aside(docs), F.monotonically_increasing_id().alias("row_id"))
    rows = write_once(numbered, "numbered_texts")
    texts = rows.select("row_id", "text")
    groups = group_near_duplicates(texts, "row_id", "text", shingle=3, distance=3)
    doc_id = F.col("row.doc_id").alias("doc_id")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
    first = (
        groups.join(rows.select("row_id", doc_id), "row_id")
        .groupBy("component_id")
        .agg(F.min(rank).alias("first"))
        .select("first.row_id")
    )
    return rows.join(first, "row_id", "left_semi").select(*restored(docs))


def pack_batches(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with their places in batches of similar length.

    Lengths are those of a byte-level model: UTF-8 bytes and one end mark.
    """
    length = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    return pack_by_length(docs, length)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_passages),
    ("simhash near-dedup", keep_one_of_similar),
    ("packing", pack_batches),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``<source_dir>/documents.parquet``; each result is written and reread."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
