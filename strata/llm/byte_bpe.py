"""Byte-level BPE encoding and decoding with numpy matrices.

A text is split by a pattern and each piece is encoded on its own.  Pieces
repeat a lot, so only those that a worker has not met are encoded: pieces of
similar length form one padded matrix of token ids, and in every round each
row merges its leftmost pair of lowest rank.  Pair ranks come from an
open-addressing hash table held in arrays.  A merge shortens its row by one,
so the matrix loses a column each round, and finished rows leave it.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that the rank files were trained with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int64(2**62)
LONGEST_ROW = 256  # bytes; longer pieces merge one by one with a heap
KNOWN_PIECES = 400_000  # pieces a worker remembers before it starts anew
BATCH_CHARS = 2_000_000  # text split at a time


class PairTable:
    """Ranks of token pairs, looked up for whole arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray) -> None:
        bits = max(4, int(4 * len(rank)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << bits, NO_PAIR, dtype=np.int64)
        self.probes = 0
        key = self._key(left, right)
        slot = self._slot(key)
        while len(key):
            free = self.keys[slot] == -1
            _, first = np.unique(slot, return_index=True)
            put = np.zeros(len(key), dtype=bool)
            put[first] = True
            put &= free
            self.keys[slot[put]] = key[put]
            self.ranks[slot[put]] = rank[put]
            key, rank = key[~put], rank[~put]
            slot = (slot[~put] + 1) & self.mask
            self.probes += 1

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 31) | right.astype(np.int64)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(
            np.int64
        )

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``NO_PAIR`` where it cannot merge (or is padding)."""
        key = self._key(left, right)
        slot = self._slot(key)
        out = np.where(self.keys[slot] == key, self.ranks[slot], NO_PAIR)
        for step in range(1, self.probes):
            at = (slot + step) & self.mask
            hit = self.keys[at] == key
            if hit.any():
                out[hit] = self.ranks[at[hit]]
        out[(left < 0) | (right < 0)] = NO_PAIR
        return out


class ByteBpe:
    """Encoder and decoder for one rank file (``base64(token) rank`` lines)."""

    def __init__(self, ranks_file: bytes, pattern: str = PATTERN) -> None:
        pairs = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        merges = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        self.pair_rank = PairTable(*np.array(merges, dtype=np.int64).reshape(-1, 3).T)
        self.known: dict[str, bytes] = {}

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """Merge the rows of a matrix padded with -1 until no pair is left."""
        done = np.full(ids.shape, -1, dtype=np.int64)
        rows = np.arange(len(ids))
        rank = self.pair_rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(rows), dtype=np.int64)
            best = rank[np.arange(len(rows)), at] if rank.shape[1] else np.full(len(rows), NO_PAIR)
            more = best != NO_PAIR
            if not more.all():
                done[rows[~more], : ids.shape[1]] = ids[~more]
                rows, ids, rank, at, best = (x[more] for x in (rows, ids, rank, at, best))
                if not len(rows):
                    break
            every = np.arange(len(rows))
            ids[every, at] = best
            ids = np.where(np.arange(ids.shape[1] - 1) > at[:, None], ids[:, 1:], ids[:, :-1])
            rank = np.where(np.arange(rank.shape[1] - 1) >= at[:, None], rank[:, 1:], rank[:, :-1])
            has = at < rank.shape[1]
            e, a = every[has], at[has]
            rank[e, a] = self.pair_rank(ids[e, a], ids[e, a + 1])
            has = at > 0
            e, a = every[has], at[has]
            rank[e, a - 1] = self.pair_rank(ids[e, a - 1], ids[e, a])
        return done

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, in time proportional to n log n."""
        ids = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
        tokens, ranks = self.tokens, self.ranks
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))

        def pair(i: int) -> int | None:
            j = after[i]
            return ranks.get(tokens[ids[i]] + tokens[ids[j]]) if j < len(ids) else None

        heap = [(r, i) for i in range(len(ids)) if (r := pair(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] < 0 or pair(i) != rank:
                continue
            j = after[i]
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (r := pair(k)) is not None:
                    heapq.heappush(heap, (r, k))
        return [t for t in ids if t >= 0]

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces not met before and remember their ids."""
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            whole = self.ranks.get(data)
            if whole is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(data) > LONGEST_ROW:
                self.known[piece] = np.array(self._merge_long(data), dtype="<u4").tobytes()
            else:
                width = len(data) if len(data) <= 8 else 1 << (len(data) - 1).bit_length()
                buckets.setdefault(width, []).append((piece, data))
        for width, found in buckets.items():
            joined = b"".join(data.ljust(width, b"\0") for _, data in found)
            ids = self.byte_ids[np.frombuffer(joined, dtype=np.uint8)].reshape(-1, width)
            lengths = np.array([len(data) for _, data in found])
            ids[np.arange(width) >= lengths[:, None]] = -1
            merged = self._merge_matrix(ids)
            kept = merged >= 0
            flat = merged[kept].astype("<u4").tobytes()
            ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
            start = 0
            for (piece, _), end in zip(found, ends, strict=True):
                self.known[piece] = flat[start:end]
                start = end

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            waiting.append(self.split(text or ""))
            size += len(text or "")
            if size > BATCH_CHARS:
                yield from self._flush(waiting)
                waiting, size = [], 0
        yield from self._flush(waiting)

    def _flush(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        self._learn(set().union(*texts).difference(self.known))
        for pieces in texts:
            yield b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that encoded ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def load_bpe(ranks_file: bytes) -> ByteBpe:
    """The encoder of a rank file; a Python worker builds it once."""
    return ByteBpe(ranks_file)


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's bytes, from ``folder`` or else the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_and_decode(df: DataFrame, text: str, ranks_file: bytes) -> DataFrame:
    """Encode column ``text`` of every row, decode the ids, and add digests of both.

    Adds ``n_tokens`` (long), ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes),
    in lowercase hex; input columns of these names are replaced.  A NULL text
    counts as empty: no tokens, and digests of nothing.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = load_bpe(shared.value)
        for texts in batches:
            rows = [
                (
                    len(ids) // 4,
                    hashlib.sha256(ids).hexdigest(),
                    hashlib.sha256(bpe.decode(ids)).hexdigest(),
                )
                for ids in bpe.encode_all(texts)
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    coded = df.select(F.struct("*").alias("row"), digests(F.col(text)).alias("coded"))
    added = ("n_tokens", "ids_sha256", "decoded_sha256")
    kept = [F.col(f"row.`{c}`") for c in df.columns if c.lower() not in added]
    return coded.select(*kept, "coded.*")
