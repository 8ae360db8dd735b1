"""Text probabilities by logistic mixing of context models.

A text is read as bits.  For each bit, models of several context lengths look
up how often that bit was 0 and 1 after the same bytes.  Their predictions are
added up in the logistic domain with weights; a gate (the bit's place in its
byte, and how many contexts are known) picks which set of weights to use.  A
last table corrects the mixed prediction by what really followed such
predictions.

Spark gathers the counts from all training texts, as counts of byte windows
that it adds up over the whole input.  Every context has its own counts,
however many there are: windows are dealt out by their last three context
bytes, so a task holds all windows that share a longer context, and the counts
of shorter contexts, of which there are few, are sent to every task.  Weights
and corrections are learned online from these windows: while learning, a
window's own occurrence is taken out of the counts, so a bit is always
predicted from other evidence.  Because a bit's probability depends on its
window only, scoring works it out once for each distinct window of the input.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log10

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import write_once

ORDERS = (0, 1, 2, 3, 4, 5)  # bytes of context of each model
SHORT_ORDERS = 3  # models whose counts every task holds
GATES = 8 * len(ORDERS)
STEPS = 33  # of the table that corrects predictions
HEAD_WORDS = 100_000  # most frequent words that every task holds; others are joined
HEAD_WINDOWS = 2_000_000  # the same for the scores of windows
CHUNK_BYTES = 4_000_000
PART_WINDOWS = 100_000  # windows that are worked on at once


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The last six bytes at every place of every text, and the texts' lengths.

    A zero byte ends each text, and five zero bytes stand before it.
    """
    joined = np.frombuffer(b"".join(b"\0" * 5 + t + b"\0" for t in texts), dtype=np.uint8)
    packed = np.zeros(len(joined), dtype=np.int64)
    for back in range(6):
        packed[back:] |= joined[: len(joined) - back].astype(np.int64) << (8 * back)
    lengths = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(lengths + 5)
    real = np.ones(len(joined), dtype=bool)
    for lead in range(5):
        real[ends - lengths - 5 + lead] = False
    return packed[real], lengths


def bit_counts(grams: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often each bit of a gram's last byte was 0 and 1 after the same bits.

    ``grams`` are distinct and sorted, with their context above the last byte;
    the result has the shape ``(8, 2, len(grams))``.
    """
    out = np.zeros((8, 2, len(grams)), dtype=np.float32)
    for place in range(8 if len(grams) else 0):
        start = np.flatnonzero(np.diff(grams >> (8 - place), prepend=-1))
        run = np.diff(start, append=len(grams))
        bit = (grams >> (7 - place)) & 1
        for value in (0, 1):
            out[place, value] = np.repeat(np.add.reduceat(np.where(bit == value, n, 0), start), run)
    return out


def sum_grams(windows: np.ndarray, n: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams of ``order`` context bytes, each window's gram, and the grams' bit counts."""
    grams, at = np.unique(windows & ((1 << (8 * order + 8)) - 1), return_inverse=True)
    return grams, at, bit_counts(grams, np.bincount(at, n, len(grams)))


class Evidence:
    """Every model's counts for windows that come with all others of their longer contexts."""

    def __init__(self, short: list[tuple[np.ndarray, np.ndarray]], windows: np.ndarray, n: np.ndarray) -> None:
        self.windows = windows
        self.found = []
        for order in ORDERS:
            if order < len(short):
                grams, counts = short[order]
                at = np.searchsorted(grams, windows & ((1 << (8 * order + 8)) - 1))
            else:
                _, at, counts = sum_grams(windows, n, order)
            self.found.append((at, counts))

    def bits(self, rows: np.ndarray, own: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each of the eight bits: its place, its value, each model's log odds for a 1,
        and how many models know the context.

        If ``own``, one occurrence of the window itself is taken out.
        """
        for place in range(8):
            bit = (self.windows[rows] >> (7 - place)) & 1
            zeros, ones = (
                np.stack([counts[place, value][at[rows]] for at, counts in self.found]) for value in (0, 1)
            )
            if own:
                zeros, ones = zeros - (bit == 0), ones - (bit == 1)
            known = (zeros + ones > 0).sum(axis=0)
            yield place, bit, np.log((ones + 0.05) / (zeros + 0.05)), known


class Mixer:
    """Weights and corrections, and the predictions that they give."""

    def __init__(self) -> None:
        self.weights = np.full((GATES, len(ORDERS)), 1.0 / len(ORDERS))
        self.corrections = np.zeros((8, STEPS, 2))

    def mix(self, place: int, odds: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gate = place * len(ORDERS) + np.maximum(known - 1, 0)
        return np.clip((self.weights[gate].T * odds).sum(axis=0), -12, 12), gate

    def learn(self, evidence: Evidence, rows: np.ndarray, counts: np.ndarray, rate: float = 0.02) -> None:
        """One online pass over ``rows`` of the evidence with their counts."""
        for start in range(0, len(rows), 4_096):
            part, weight = rows[start : start + 4_096], counts[start : start + 4_096]
            for place, bit, odds, known in evidence.bits(part, own=True):
                mixed, gate = self.mix(place, odds, known)
                error = (bit - 1 / (1 + np.exp(-mixed))) * weight
                total = np.bincount(gate, weight, GATES)
                for model in range(len(ORDERS)):
                    step = np.bincount(gate, error * odds[model], GATES)
                    self.weights[:, model] += rate * step / np.maximum(total, 1)

    def correct(self, evidence: Evidence, rows: np.ndarray, counts: np.ndarray) -> None:
        """Count what followed each range of mixed predictions."""
        for place, bit, odds, known in evidence.bits(rows, own=True):
            mixed, _ = self.mix(place, odds, known)
            np.add.at(self.corrections[place], (self.step(mixed), bit), counts)

    @staticmethod
    def step(mixed: np.ndarray) -> np.ndarray:
        return np.rint((mixed + 12) * (STEPS - 1) / 24).astype(np.int64)

    def log10(self, evidence: Evidence) -> np.ndarray:
        """The log10 probability of each window's last byte after the others."""
        out = np.zeros(len(evidence.windows))
        for place, bit, odds, known in evidence.bits(np.arange(len(out)), own=False):
            mixed, _ = self.mix(place, odds, known)
            plain = 1 / (1 + np.exp(-mixed))
            seen = self.corrections[place][self.step(mixed)]
            # As much weight as four observations for the mixed prediction itself.
            one = (seen[:, 1] + 4 * plain) / (seen.sum(axis=1) + 4)
            one = np.clip((one + plain) / 2, 1e-7, 1 - 1e-7)
            out += np.log10(np.where(bit == 1, one, 1 - one))
        return out


def lowered(texts: pd.Series) -> list[bytes]:
    """UTF-8 texts with A-Z in lower case; NULL is empty."""
    return [(t or "").encode().lower() for t in texts]


def chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size > CHUNK_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def count_texts(df: DataFrame) -> DataFrame:
    """Counts over all texts: rows ``(word, n)`` for words and ``(window, n, uses)`` for windows.

    ``n`` counts in texts where ``training`` holds, ``uses`` in all.  The empty
    word counts the ends of texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for training, part in batch.groupby("training"):
                for texts in chunks(lowered(part["content"])):
                    if training:
                        words: Counter[bytes] = Counter({b"": len(texts)})
                        for text in texts:
                            words.update(text.split())
                        n = list(words.values())
                        yield pd.DataFrame({"word": list(words), "window": None, "n": n, "uses": n})
                    codes, found = pd.factorize(windows_of(texts)[0])
                    uses = np.bincount(codes)
                    yield pd.DataFrame({"word": None, "window": found, "n": uses * int(training), "uses": uses})

    rows = df.mapInPandas(count, "word binary, window long, n long, uses long")
    sums = rows.groupBy("word", "window").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    return write_once(sums, "text_counts")


def whole_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(window, n, uses)`` of rows sorted by ``near``, in parts that split no value of it."""
    held, size, enough = [], 0, PART_WINDOWS
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= enough:
            rows = pd.concat(held)
            near = rows["near"].to_numpy()
            cut = int(np.searchsorted(near, near[-1]))
            if cut:
                yield tuple(rows[c].to_numpy()[:cut] for c in ("window", "n", "uses"))
            held, size = [rows[cut:]], len(rows) - cut
            enough = max(PART_WINDOWS, 2 * size)
    if size:
        rows = pd.concat(held)
        yield tuple(rows[c].to_numpy() for c in ("window", "n", "uses"))


def score_windows(counts: DataFrame) -> DataFrame:
    """Learn weights and corrections from counted windows; ``(window, uses, score)`` of each.

    ``score`` is the log10 probability of the window's last byte after the others.
    """
    windows = counts.where("window IS NOT NULL").select("window", "n", "uses")
    # The context bytes that all windows of a longer context share.
    near = F.shiftright("window", 8).bitwiseAND(F.lit((1 << (8 * SHORT_ORDERS)) - 1))
    windows = windows.withColumn("near", near)
    spread = windows.repartition(F.xxhash64("near")).sortWithinPartitions("near")
    # At most as many rows as there are strings of three bytes in UTF-8.
    gram = F.col("window").bitwiseAND(F.lit((1 << (8 * SHORT_ORDERS)) - 1)).alias("gram")
    grams = windows.groupBy(gram).agg(F.sum("n").alias("n")).toArrow()
    gram, n = grams["gram"].to_numpy(), grams["n"].to_numpy()
    short = [sum_grams(gram, n, order)[::2] for order in range(SHORT_ORDERS)]
    shared = counts.sparkSession.sparkContext.broadcast(short)

    def refine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, total, order = Mixer(), 0, np.random.default_rng(0)
        for found, n, _ in whole_contexts(batches):
            evidence = Evidence(shared.value, found, n)
            # Neighbours share their contexts: online learning needs them mixed.
            rows = order.permutation(np.flatnonzero(n))
            own.learn(evidence, rows, n[rows])
            own.correct(evidence, rows, n[rows])
            total += int(n.sum())
        if total:
            yield pd.DataFrame(
                {"n": [total], "weights": [own.weights.ravel()], "seen": [own.corrections.ravel()]}
            )

    learned = spread.mapInPandas(refine, "n long, weights array<double>, seen array<double>")
    learned = write_once(learned, "mixer_parts")

    def total_of(column: str, weight: Column) -> np.ndarray:
        one = learned.select("n", F.posexplode(column)).groupBy("pos")
        rows = one.agg((F.sum(F.col("col") * weight) / F.sum(weight)).alias("x"), F.sum("col").alias("s"))
        return np.array([(r["x"], r["s"]) for r in rows.orderBy("pos").collect()]).reshape(-1, 2)

    mixer = Mixer()
    weights, seen = total_of("weights", F.col("n")), total_of("seen", F.lit(1))
    if len(weights):
        mixer.weights = weights[:, 0].reshape(GATES, len(ORDERS))
        mixer.corrections = seen[:, 1].reshape(8, STEPS, 2)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found, n, uses in whole_contexts(batches):
            logs = mixer.log10(Evidence(shared.value, found, n))
            yield pd.DataFrame({"window": found, "uses": uses, "score": logs})

    return write_once(spread.mapInPandas(score, "window long, uses long, score double"), "window_scores")


def frequent_windows(scores: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most used windows, sorted, and their scores: at most ``HEAD_WINDOWS``."""
    level = F.floor(4 * F.log2("uses"))
    least, total = None, 0
    for row in scores.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > HEAD_WINDOWS:
            break
        least = row["level"]
    head = scores.where(level >= F.lit(least)).select("window", "score").toArrow()
    windows, logs = head["window"].to_numpy(), head["score"].to_numpy()
    order = np.argsort(windows)
    return windows[order], logs[order]


def score_texts(df: DataFrame, text: str, training: Column) -> DataFrame:
    """Score every text with models learned from the rows where ``training`` holds.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens found in
    training), ``train_tokens`` (long), ``base_score`` (log10 probability by
    word counts with one added to each), ``score`` (log10 probability of the
    text and its end by the mixed model) and ``bits_per_byte`` (double).
    A-Z are read in lower case; words are runs of anything but ASCII white
    space; a NULL text is empty.  Without training rows every context is
    unknown and both scores still exist.  Input columns of these names are
    replaced.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
    counts = count_texts(
        df.select(F.col(text).alias("content"), F.coalesce(training, F.lit(False)).alias("training"))
    )
    words = counts.where("word IS NOT NULL").select("word", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    scores = score_windows(counts)
    head = {
        bytes(r["word"]): log10(r["n"] + 1)
        for r in words.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).collect()
    }
    shared = df.sparkSession.sparkContext.broadcast((head, *frequent_windows(scores)))

    @F.pandas_udf(
        "n_tokens long, known long, logs double, rare array<binary>, n_bytes long, score double, "
        "rare_windows array<long>"
    )
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        head, windows, window_logs = shared.value
        for batch in batches:
            rows = []
            for texts in chunks(lowered(batch)):
                found, lengths = windows_of(texts)
                codes, distinct = pd.factorize(found)
                at = np.minimum(np.searchsorted(windows, distinct), max(len(windows) - 1, 0))
                held = windows[at] == distinct if len(windows) else np.zeros(len(distinct), dtype=bool)
                own = np.zeros(len(distinct))
                own[held] = window_logs[at[held]]
                ends = np.cumsum(lengths)
                sums = np.add.reduceat(own[codes], ends - lengths)
                others = np.flatnonzero(~held[codes])
                others = np.split(found[others], np.searchsorted(others, ends[:-1]))
                for one, score, unheld in zip(texts, sums.tolist(), others, strict=True):
                    parts = one.split()
                    parts.append(b"")
                    logs = [head.get(w) for w in parts]
                    rare = [w for w, x in zip(parts, logs, strict=True) if x is None]
                    common = [x for x in logs if x is not None]
                    rows.append((len(parts), len(common), sum(common), rare, len(one), score, unheld))
            yield pd.DataFrame(
                rows,
                columns=["n_tokens", "known", "logs", "rare", "n_bytes", "score", "rare_windows"],
            )

    rows = df.select(F.struct("*").alias("row"), scored(F.col(text)).alias("found"))
    kept = [F.col(f"row.`{c}`").alias(c) for c in df.columns if c.lower() not in added]
    rows = rows.select(F.struct(*kept).alias("row"), "found.*")
    rows = write_once(rows.withColumn("id", F.monotonically_increasing_id()), "scored_texts")
    rare = (
        rows.select("id", F.explode("rare").alias("word"))
        .join(words, "word")
        .groupBy("id")
        .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"))
    )
    unheld = (
        rows.select("id", F.explode("rare_windows").alias("window"))
        .join(scores.select("window", F.col("score").alias("rare_score")), "window")
        .groupBy("id")
        .agg(F.sum("rare_score").alias("rare_score"))
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    rows = rows.join(rare, "id", "left").join(unheld, "id", "left")
    rows = rows.withColumn("score", F.col("score") + F.coalesce("rare_score", F.lit(0.0)))
    return rows.select(
        "row.*",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * log10(total + distinct + 1)).alias("base_score"),
        "score",
        (-F.col("score") / log10(2) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
