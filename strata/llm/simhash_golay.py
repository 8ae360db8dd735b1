"""Near-duplicate texts by SimHash fingerprints, found through a Golay code.

Fingerprints of 64 bits that differ in at most three must meet under a common
key without comparing all pairs.  Each fingerprint is cut into three segments
of at most 23 bits.  Three errors can't give two of the segments more than one
error each, so some two segments have at most one error in either.

The binary Golay code covers the 23-bit words perfectly: every word lies
within three bits of exactly one code word.  A segment's own key is that code
word.  Its near keys are the code words of all words one bit away; there are
six of them or just one.  If two segments differ in at most one bit, the own
key of either is among the near keys of the other.  So two fingerprints are
compared when, for some two segments, the own key of the first segment and the
near key of the second meet the near and the own key of the other fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.sources.storage import write_once

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, reversed
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
SEED = 42


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where((rest >> bit) & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


@lru_cache(maxsize=1)
def error_patterns() -> np.ndarray:
    """The error of at most three bits that gives each syndrome."""
    errors = [0] + [
        sum(1 << b for b in bits) for n in (1, 2, 3) for bits in combinations(range(23), n)
    ]
    table = np.full(2048, -1, dtype=np.int64)
    table[syndromes(np.array(errors))] = errors
    return table


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the code word within three bits of each 23-bit word."""
    return (words ^ error_patterns()[syndromes(words)]) >> 11


def fingerprint_keys(prints: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each fingerprint, the keys under which it looks and those under which it is found."""
    own, near = [], []
    for first, length in SEGMENTS:
        part = ((prints >> np.uint64(first)) & np.uint64((1 << length) - 1)).astype(np.int64)
        flips = np.concatenate([[0], 1 << np.arange(length)])
        around = np.sort(codeword_index(part[:, None] ^ flips), axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        own.append(codeword_index(part))
        near.append(around)
    looks, found = [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        base = pair << 24
        looks.append(np.where(near[j] < 0, -1, base | (own[i][:, None] << 12) | near[j]))
        found.append(np.where(near[i] < 0, -1, base | (near[i] << 12) | own[j][:, None]))
    return tuple([row[row >= 0] for row in np.concatenate(x, axis=1)] for x in (looks, found))


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text: each bit is set if it is in over half of the shingle hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=">u8")
    bits = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        rows = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def group_near_duplicates(
    df: DataFrame, key: str, text: str, shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Link texts whose fingerprints differ in at most ``distance`` (0 to 3) bits.

    Returns one row per input row: ``key`` (long), ``fingerprint`` (16
    lowercase hex digits) and ``component_id``, the smallest ``key`` that
    links lead to, itself included.  Words are runs of anything but ASCII
    white space, with A-Z in lower case; shingles are ``shingle`` words long.
    A NULL text and one without words have fingerprint zero and are linked
    like any other.  Rows may repeat a key.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the keys find fingerprints that differ in 0 to 3 bits")

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.array([simhash(t, shingle) for t in texts], dtype=np.uint64)
            yield pd.Series(prints.view(np.int64))

    @F.pandas_udf("looks array<int>, found array<int>")
    def keys(prints: pd.Series) -> pd.DataFrame:
        looks, found = fingerprint_keys(prints.to_numpy().view(np.uint64))
        return pd.DataFrame({"looks": looks, "found": found})

    rows = df.select(F.col(key).alias("key"), fingerprint(F.col(text)).alias("print"))
    rows = write_once(rows, "fingerprints")
    # Copies, however many, are one fingerprint from here on.
    prints = rows.groupBy("print").agg(F.min("key").alias("first"))
    keyed = write_once(prints.withColumn("keys", keys("print")), "fingerprint_keys")
    looks = keyed.select("print", "first", F.explode("keys.looks").alias("at"))
    found = keyed.select(
        F.col("print").alias("other"), F.col("first").alias("b"), F.explode("keys.found").alias("at")
    )
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= distance
    links = looks.join(found, "at").where((F.col("print") < F.col("other")) & close)
    groups = connected_components(links.select(F.col("first").alias("a"), "b"))
    named = keyed.join(groups, keyed["first"] == groups["node"], "left").select(
        "print", F.coalesce("component", "first").alias("component_id")
    )
    named = write_once(named, "fingerprint_groups")
    return rows.join(named, "print").select(
        F.col("key").alias(key),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
