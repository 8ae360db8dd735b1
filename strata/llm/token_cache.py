"""Token counts kept in a cache keyed by content and tokenizer version.

Counting tokens is the dear part of preparing a corpus, and corpora repeat:
within one load (copies) and between loads (documents seen last time).  Each
text is reduced to a digest; digests already in the cache for this tokenizer
need no work, and of the rest each distinct text is encoded once and its
count appended to the cache.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.byte_bpe import PATTERN

CACHE_SCHEMA = "digest BINARY, tokenizer STRING, n_tokens BIGINT"


def byte_characters() -> dict[str, int]:
    """The printable stand-in of every byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_library(tokenizer_file: bytes) -> Callable[[str], int]:
    """A function that counts a text's tokens with the tokenizers library."""
    tokenizer = Tokenizer.from_str(tokenizer_file.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@lru_cache(maxsize=2)
def load_counter(tokenizer_file: bytes) -> Callable[[str], int]:
    """A function that counts a text's tokens as the tokenizer file defines them.

    A plain byte-level BPE whose merges stand in id order is run by tiktoken,
    which gives the same tokens several times faster.  Any other file is run
    by the tokenizers library, and so is a text that tiktoken can't split: it
    gives up on about a million white-space characters in a row.
    """
    spec = json.loads(tokenizer_file)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE"
        and not spec.get("normalizer")
        and split.get("type") == "ByteLevel"
        and split.get("use_regex")
        and not split.get("add_prefix_space")
        and not model.get("ignore_merges")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    )
    if plain:
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = [model["vocab"][a + b] for a, b in pairs]
        plain = ids == sorted(ids)
    if not plain:
        return load_library(tokenizer_file)
    to_byte = byte_characters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(to_byte[c] for c in token): i
        for token, i in model["vocab"].items()
        if token not in special
    }
    encoding = tiktoken.Encoding(
        "byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special
    )

    def count(text: str) -> int:
        try:
            return len(encoding.encode(text, allowed_special="all"))
        except ValueError:
            return load_library(tokenizer_file)(text)

    return count


def read_cache(df: DataFrame, cache: str, version: str) -> DataFrame | None:
    """Counts stored for this tokenizer version, one per digest; None without a cache."""
    try:
        stored = df.sparkSession.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    stored = stored.where(F.col("tokenizer") == version)
    # Two loads running at once may both have stored a text: the counts agree.
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(df: DataFrame, text: str, tokenizer_file: bytes, cache: str) -> DataFrame:
    """Add ``n_tokens`` (long), the token count of column ``text``, to every row.

    ``cache`` is a folder on shared storage that keeps counts between calls;
    it is made on first use and only ever appended to.  Texts are told apart
    by the SHA-256 of their UTF-8 bytes, which is all the normalising that a
    byte-level vocabulary allows without changing counts.  A NULL text counts
    as empty (no tokens).  An input column ``n_tokens`` is replaced.
    """
    version = hashlib.sha256(tokenizer_file).hexdigest()
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_file)
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content.cast("binary"), 256))
    known = read_cache(df, cache, version)

    texts = df.select(digest.alias("digest"), content.alias("content"))
    if known is not None:
        texts = texts.join(known, "digest", "left_anti")
    misses = texts.groupBy("digest").agg(F.first("content").alias("content"))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = load_counter(shared.value)
        for batch in batches:
            yield pd.Series([count(x) for x in batch], dtype="int64")

    misses.select(
        "digest", F.lit(version).alias("tokenizer"), counted("content").alias("n_tokens")
    ).write.mode("append").parquet(cache)

    counts = read_cache(df, cache, version)
    rows = df.drop("n_tokens").select(F.struct("*").alias("row"), digest.alias("digest"))
    return rows.join(counts, "digest", "left").select("row.*", "n_tokens")
