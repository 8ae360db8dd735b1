"""Removal of passages that documents share, in runs of whole lines.

Each text is cut into chunks of lines.  A rolling hash over the hashes of
neighbouring lines chooses where, so a passage is cut alike wherever it stands.
Chunks of several lines that stand earlier in the input, byte by byte, are
found as wholes.  From there matches grow line by line: short runs of lines are
compared wherever no repeated chunk holds them, so that a passage goes from its
first line to its last, however the cuts fall.  What chunks and runs cover goes
only if it is long enough to be a passage, or is all of the text, so a few
ordinary lines that two texts happen to share stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.expressions import WORD, bind
from strata.sources.storage import write_once

PASSAGE = 25  # words from which repeated lines are a passage
FEWEST_WORDS = 5  # of a chunk or run of lines that is compared, or of a whole text
CHUNK_LINES = 4  # mean number of lines in a chunk
BLANK = " \t\n\v\f\r"
# A line feed before a line with words: blank lines stay with the line above them.
NEXT_LINE = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\x20\x09-\x0D])"


def line_chunks(text: Column, content: bool) -> Column:
    """The content-defined chunks of ``text``: ``(start, hash, check, lines)``.

    ``start`` counts lines and ``lines`` holds ``(hash, check, words)`` for each
    line.  The hashes, of 128 bits together, stand for the lines without white
    space at their ends; those of a chunk too small to be compared are NULL.
    With ``content`` there is also ``bare``, the text that the hashes stand for.
    """

    def fact(line: Column) -> Column:
        bare = F.btrim(line, F.lit(BLANK))
        return F.struct(
            F.xxhash64(bare).alias("hash"),
            F.xxhash64(F.lit(1), bare).alias("check"),
            F.regexp_count(line, F.lit(WORD)).alias("words"),
            *([bare.alias("bare")] if content else []),
        )

    def cut(lines: Column) -> Column:
        def begins(i: Column) -> Column:
            rolling = F.xxhash64(F.get(lines, i - 1)["hash"], F.get(lines, i)["hash"])
            return (i == 0) | (F.pmod(rolling, F.lit(CHUNK_LINES)) == 0)

        def chunk(start: Column, part: Column) -> Column:
            words = F.aggregate(part, F.lit(0), lambda total, x: total + x["words"])
            large = (F.size(part) > 1) & (words >= FEWEST_WORDS)
            return F.struct(
                start.alias("start"),
                F.when(large, F.xxhash64(part["hash"])).alias("hash"),
                F.when(large, F.xxhash64(part["check"])).alias("check"),
                (F.array_join(part["bare"], "\n") if content else part).alias("bare" if content else "lines"),
            )

        def chunks(starts: Column) -> Column:
            def one(start: Column, k: Column) -> Column:
                end = F.coalesce(F.get(starts, k + 1), F.size(lines))
                return bind(F.slice(lines, start + 1, end - start), lambda part: chunk(start, part))

            return F.transform(starts, one)

        return bind(F.filter(F.sequence(F.lit(0), F.size(lines) - 1), begins), chunks)

    return bind(F.transform(F.split(text, NEXT_LINE), fact), cut)


def mark_repeated_chunks(texts: DataFrame) -> DataFrame:
    """``(key, facts, lines)`` for each text of ``(key, content)``.

    ``facts`` holds ``(hash, check, words, chunk)`` for each line, where ``chunk``
    is the start of its chunk if that stands earlier in the input, else NULL.
    ``lines`` is the number of lines with words.
    """
    place = F.struct("key", "start")
    # All texts of a chunk's hash are one text if the smallest equals the largest.  Should they
    # differ, the chunk counts as new, and shorter runs find what it repeats.
    first = (
        texts.select("key", F.inline(line_chunks(F.col("content"), content=True)))
        .where("hash IS NOT NULL")
        .groupBy("hash", "check")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(place).alias("first"),
            F.min("bare").alias("least"),
            F.max("bare").alias("most"),
        )
        .where("n > 1 AND least = most")
        .select("hash", "check", "first")
    )
    first = write_once(first, "first_chunks")
    chunks = texts.select("key", F.inline(line_chunks(F.col("content"), content=False)))
    repeated = F.when(place > F.col("first"), F.col("start"))
    whole = (
        chunks.join(first.hint("merge"), ["hash", "check"], "left")
        .select("key", F.struct("start", repeated.alias("chunk"), "lines").alias("part"))
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("part")).alias("parts"))
    )
    facts = F.flatten(
        F.transform(
            "parts",
            lambda part: F.transform(part["lines"], lambda x: x.withField("chunk", part["chunk"])),
        )
    )
    return whole.select("key", facts.alias("facts")).withColumn(
        "lines", F.size(F.filter("facts", lambda x: x["words"] > 0))
    )


def shortest_runs(facts: Column, lines: Column) -> Column:
    """The runs of lines that are compared: ``(place, length, words, hash, check)``.

    ``facts`` and ``lines`` are those of :func:`mark_repeated_chunks`.  ``place``
    and ``length`` count lines, and ``words`` holds the number of words of each.
    Runs inside a repeated chunk are left out: the chunk's first place has them.
    """

    def run(i: Column, length: int) -> Column:
        part = [F.get(facts, i + k) for k in range(length)]
        words = sum((x["words"] for x in part[1:]), part[0]["words"])
        found = F.struct(
            i.alias("place"),
            F.lit(length).alias("length"),
            F.array(*[x["words"] for x in part]).alias("words"),
            F.xxhash64(*[x["hash"] for x in part]).alias("hash"),
            F.xxhash64(*[x["check"] for x in part]).alias("check"),
        )
        new = F.coalesce(part[0]["chunk"] != part[-1]["chunk"], F.lit(True))
        if length == 1:
            # A short text of one line is only compared with others of its kind.
            whole = found.withField("hash", F.xxhash64(F.lit("whole"), part[0]["hash"]))
            return F.when(new & (words >= PASSAGE), found).when(
                (lines == 1) & (words >= FEWEST_WORDS), whole
            )
        enough = new & (words >= FEWEST_WORDS) & (part[0]["words"] > 0)
        if length > 2:
            ends = F.greatest(part[0]["words"], part[-1]["words"])
            enough = enough & (words - ends < FEWEST_WORDS)
        return F.when(enough, found)

    # Each line has a word, so a run of FEWEST_WORDS lines is always long enough.
    every = F.transform(
        F.sequence(F.lit(0), F.size(facts) - 1),
        lambda i: F.array(*[run(i, length) for length in range(1, FEWEST_WORDS + 1)]),
    )
    return F.filter(F.flatten(every), lambda x: x.isNotNull())


def drop_shared_lines(df: DataFrame, order: str, text: str) -> DataFrame:
    """Remove from column ``text`` every passage that stands earlier in the input.

    "Earlier" is by column ``order``, then by the text's hash and the place in
    the text.  A passage is a run of lines with ``PASSAGE`` words; blank lines
    don't count and go with the line above them.  The first place of every
    passage stays.  All rows
    and columns are kept and ``removed_lines`` (long) is added; a text of
    ``FEWEST_WORDS`` words that stood earlier as a whole becomes empty.  NULL
    texts stay NULL.  Rows equal in both ``order`` and ``text`` count as one
    and get the same result.  An input column ``removed_lines`` is replaced.
    """
    rows = df.drop("removed_lines").select(
        F.struct("*").alias("row"),
        F.struct(F.col(order).alias("order"), F.xxhash64(text).alias("hash")).alias("key"),
    )
    content = F.col(f"row.`{text}`")
    texts = rows.where(content.isNotNull()).select("key", content.alias("content"))
    marked = write_once(mark_repeated_chunks(texts), "marked_lines")
    runs = marked.select("key", "lines", F.inline(shortest_runs(F.col("facts"), F.col("lines"))))
    often = runs.groupBy("hash").count().where("count > 1").select("hash")
    # Written, so that a run in very many documents can be joined by many tasks.
    often = write_once(often, "shared_hashes")
    # Sort-merge joins at every size: what they need then grows with the input and no faster.
    found = write_once(runs.join(often.hint("merge"), "hash", "left_semi"), "shared_runs")
    first = (
        found.groupBy("hash", "check")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "place")).alias("first"))
        .where("n > 1")
        .drop("n")
    )
    first = write_once(first, "first_runs")
    # In the text of its first place, a run counts again only where it doesn't overlap itself.
    end = F.struct("first.key", (F.col("first.place") + F.col("length") - 1).alias("place"))
    repeated = found.join(first, ["hash", "check"]).where(F.struct("key", "place") > end)
    in_runs = repeated.select(
        "key", "lines", F.posexplode("words").alias("next", "words"), "place"
    ).select("key", "lines", (F.col("place") + F.col("next")).alias("place"), "words")
    in_chunks = (
        marked.select("key", "lines", F.posexplode("facts").alias("place", "fact"))
        .where("fact.chunk IS NOT NULL AND fact.words > 0")
        .select("key", "lines", "place", "fact.words")
    )
    lines = (
        in_runs.unionByName(in_chunks)
        .groupBy("key", "place")
        .agg(F.first("lines").alias("lines"), F.first("words").alias("words"))
    )
    # Neighbouring lines are as far from their numbers as from each other.
    number = F.row_number().over(Window.partitionBy("key").orderBy("place"))
    surplus = (
        lines.withColumn("run", F.col("place") - number)
        .groupBy("key", "run")
        .agg(
            F.sum("words").alias("words"),
            F.first("lines").alias("lines"),
            F.collect_list("place").alias("places"),
        )
        .where((F.col("words") >= PASSAGE) | (F.size("places") == F.col("lines")))
        .groupBy("key")
        .agg(F.collect_list("places").alias("places"))
    )

    def count(part: Column) -> Column:
        return F.regexp_count(part, F.lit("\n")) + 1

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.flatten("places"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    def facts(left: Column) -> Column:
        empty = F.btrim(left, F.lit(BLANK)) == ""
        return F.struct(
            F.when(empty, "").otherwise(left).alias("text"),
            (count(content) - F.when(empty, 0).otherwise(count(left))).cast("long").alias("lines"),
        )

    cleaned = F.when(
        F.col("places").isNotNull(), bind(bind(F.split(content, NEXT_LINE), rest), facts)
    )
    joined = rows.join(surplus.hint("merge"), "key", "left").withColumn("cleaned", cleaned)
    return joined.select(
        *[
            F.coalesce(F.col("cleaned.text"), content).alias(c)
            if c.lower() == text.lower()
            else F.col(f"row.`{c}`")
            for c in df.columns
            if c.lower() != "removed_lines"
        ],
        F.coalesce("cleaned.lines", F.lit(0).cast("long")).alias("removed_lines"),
    )
