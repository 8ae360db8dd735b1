"""Text quality statistics and a cascade of rejection rules.

Statistics are worked out for every text.  The rules that decide on a text
are tried one after the other until one rejects it, so their order does not
change the verdict but does change the cost: on a sample, each rule's running
time and share of rejected texts are measured, and the rules that reject most
for their cost go first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import GAP, any_of, bind, pieces

PLACE_BITS = 20  # low bits of a packed window that hold its place in the text
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SAMPLE_ROWS = 2_000
TIMINGS = 3  # runs of each rule on the sample
# Scripts written without spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"


def covered_words(
    windows: Column, same: Callable[[Column, Column], Column], place: Callable[[Column], Column]
) -> Column:
    """Words covered by the windows of a sorted array that equal a neighbour.

    ``same(a, b)`` compares two windows and ``place(a)`` is where one starts.
    """

    def repeated(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: F.coalesce(same(x, F.get(ordered, i + 1)), F.lit(False))
            | F.coalesce((i > 0) & same(x, F.get(ordered, F.greatest(i - 1, F.lit(0)))), F.lit(False)),
        )

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda p, i: F.coalesce(F.least(F.get(starts, i + 1) - p, F.lit(3)), F.lit(3))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s)

    found = bind(windows, repeated)
    return bind(F.sort_array(F.transform(found, place)), covered)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    Windows are packed into one long each, a hash above and the place below,
    because arrays of longs sort fast.  Different windows can share the
    packed hash, and a text can have more words than places fit: such texts
    sort the windows themselves.
    """
    mask = (1 << PLACE_BITS) - 1

    def window(w: Column, i: Column) -> Column:
        return F.struct(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))

    def count(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - 3)
        packed = F.sort_array(
            F.transform(
                places,
                lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
                .bitwiseAND(F.lit(~mask).cast("long"))
                .bitwiseOR(i.cast("long")),
            )
        )

        def high(x: Column) -> Column:
            return F.shiftright(x, PLACE_BITS)

        def low(x: Column) -> Column:
            return x.bitwiseAND(F.lit(mask).cast("long")).cast("int")

        def fast_or_whole(p: Column) -> Column:
            some = F.filter(p, lambda x, i: high(x) == high(F.get(p, i + 1)))
            clash = F.exists(
                F.transform(p, lambda x, i: F.struct(x.alias("a"), F.get(p, i + 1).alias("b"))),
                lambda pair: (high(pair["a"]) == high(pair["b"]))
                & (window(w, low(pair["a"])) != window(w, low(pair["b"]))),
            )
            return (
                F.when(F.size(some) == 0, F.lit(0).cast("long"))
                .when(F.coalesce(clash, F.lit(False)), whole)
                .otherwise(covered_words(p, lambda a, b: high(a) == high(b), low))
            )

        whole = covered_words(
            F.sort_array(
                F.transform(places, lambda i: F.struct(window(w, i).alias("w"), i.alias("i")))
            ),
            lambda a, b: a["w"] == b["w"],
            lambda a: a["i"],
        )
        return (
            F.when(F.size(w) < 3, F.lit(0).cast("long"))
            .when(F.size(w) > mask, whole)
            .otherwise(bind(packed, fast_or_whole))
        )

    return bind(words, count)


def text_statistics(df: DataFrame, text: str) -> DataFrame:
    """Add the five counts of ``STATISTICS`` (long) for column ``text``.

    Words are runs of anything but ASCII white space.  ``word_chars`` counts
    their characters, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in a window of three that the text holds twice or
    more, first ones included.  A NULL text has no words.  Input columns of
    these names are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(F.struct("*").alias("row"), pieces(content, GAP).alias("words"))
    inner = F.coalesce(F.col("row")[text], F.lit(""))
    lines = F.filter(F.split(inner, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    kept = [F.col(f"row.`{c}`") for c in df.columns if c.lower() not in STATISTICS]
    return rows.select(
        *kept,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(inner, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("long")
        .alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def document_rules(text: str) -> dict[str, Column]:
    """Rules that reject a text for what it looks like, over ``text`` and its statistics.

    They hold for every script: where words are written without spaces between
    them, two characters count as a word, and vowel signs count as letters.
    """
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    spaced = F.greatest(F.col("n_words"), F.lit(1))
    unspaced = F.length(F.regexp_replace(text, f"[^{UNSPACED}]+", ""))
    words = spaced + unspaced / 2

    def lines(pattern: str) -> Column:
        return F.regexp_count(F.col(text), F.lit(f"(?m){pattern}"))

    filled = lines(r"^.*[^\x20\x09-\x0D].*$")
    return {
        "symbols": F.col("n_symbols") > 0.1 * words,
        "short_words": chars < 2 * spaced,
        "long_words": (chars > 15 * spaced) & (chars - unspaced > 15 * spaced),
        "repeated_lines": 2 * F.col("n_dup_lines") > filled,
        "bullets": (filled > 1) & (lines(r"^[ \t]*[-*•‣▪●·][ \t]") > 0.9 * filled),
        "ellipses": (filled > 1) & (lines(r"(?:…|\.\.\.)[ \t\r]*$") > 0.3 * filled),
        "shouting": F.length(F.regexp_replace(text, r"\P{Lu}+", "")) > 0.4 * chars,
        "exclamations": F.regexp_count(F.col(text), F.lit("[!！]")) > 0.5 * words,
        "few_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")) < 0.5 * chars,
    }


def cascade_order(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Rule names by measured rejections for each second of running time, best first.

    A rule's time is the shortest of ``TIMINGS`` runs, less that of a rule that does nothing.
    """

    def run(rule: Column) -> tuple[float, int]:
        seconds = []
        for _ in range(TIMINGS):
            start = time.perf_counter()
            hits = sample.agg(F.count_if(F.coalesce(rule, F.lit(False)))).first()[0]
            seconds.append(time.perf_counter() - start)
        return min(seconds), hits

    idle, _ = run(F.lit(False))
    worth = {}
    for name, rule in rules.items():
        seconds, hits = run(rule)
        worth[name] = hits / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def judge_texts(
    df: DataFrame, text: str, rules: Mapping[str, Column] | None = None, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` for every row of ``df``.

    ``base_failed`` holds for texts under 50 words and for those with more
    than half of their words in repeated windows.  The others are kept unless
    one of ``rules`` rejects them; a rule that gives NULL does not reject.
    ``sample_rows`` bounds the rows used to order the rules, nothing else.
    """
    rules = document_rules(text) if rules is None else dict(rules)
    judged = text_statistics(df.drop("base_failed", "kept"), text)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # Some thousand rows are enough to compare running times; only texts that get as far as the
    # rules count.
    sample = text_statistics(df.select(text).limit(sample_rows), text).where(~failed).cache()
    order = cascade_order(sample, rules)
    sample.unpersist()
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~(F.col("base_failed") | any_of([rules[name] for name in order]))
    )
