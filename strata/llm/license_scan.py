"""Licence notices found in documents, word for word and by similarity.

Fixed phrases are located exactly.  Notices that were reworded, reordered or
partly cut are found by a set-similarity join between text blocks and licence
templates.  A block is any run of words a quarter longer than the template, so
a short notice can't be put together from words that stand far apart.  It
contains the template if nearly all distinct words of the template stand there,
among them its version numbers and the words that tell it from its relatives,
and if it isn't the notice of a more specific licence.

Blocks are compared in groups: overlapping windows that hold every block of a
width.  Words are ordered by how many windows hold them, rarest first, over the
whole input.  If a window holds ``need`` of a template's ``m`` words, the two
must already share a word among the first ``m - need + 1`` words of the template
and the first ``b - need + 1`` of the window's ``b`` words, so only such pairs are
joined.  Lengths and positions rule out most of them before the words are
compared, and only then are the blocks in the window looked at one by one.  No
pair above the threshold is lost.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import bind, pieces
from strata.sources.storage import write_once

# Characters between words once A-Z are in lower case.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that mark a licence, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Conditions of Creative Commons licences, by their part of the licence's code.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Public licences of the GNU project, by the first part of their identifier.
GNU_LICENSES = {
    "GPL": "GNU General Public License",
    "LGPL": "GNU Lesser General Public License",
    "AGPL": "GNU Affero General Public License",
}

# Notices that common licences ask for, by SPDX identifier or family.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the '
        "Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *(
        (f"CC-{code}-{version}", f"Licensed under {name} {version}{end}")
        for code, conditions in CC_CONDITIONS.items()
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
        for name, end in (
            (f"CC {code}", ""),
            (f"a Creative Commons {conditions}", f" {scope} License"),
            # Also written with a hyphen in every condition, as in Share-Alike.
            (f"a Creative Commons {re.sub('(?<=[a-z])(?=[A-Z])', '-', conditions)}", f" {scope} License"),
        )
    ),
    *(
        (
            family,
            f"free software: you can redistribute it and/or modify it under the terms of the {name} "
            "as published by the Free Software Foundation",
        )
        for family, name in GNU_LICENSES.items()
    ),
    *(
        (f"{family}-{version}.0", f"Licensed under the {name}, version {version}")
        for family, name in GNU_LICENSES.items()
        for version in ("2", "3")
        if (family, version) not in (("LGPL", "2"), ("AGPL", "2"))
    ),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2"),
)


@dataclass(frozen=True)
class Template:
    """What a block of ``width`` words must hold to count as the notice of ``label``.

    That is ``need`` of the distinct ``words``, all ``required`` ones among them,
    and no whole set of ``barred`` words.
    """

    label: str
    words: frozenset[str]
    width: int
    need: int
    required: frozenset[str]
    barred: tuple[frozenset[str], ...]

    @property
    def span(self) -> int:
        """Half the length of the windows that hold every block of this width."""
        return max(16, 1 << (self.width - 1).bit_length())


def prepared(notices: Sequence[tuple[str, Sequence[str]]], threshold: float) -> list[Template]:
    """Templates from the words of their notices.

    Where another licence's notice would hold enough words of this one, the words
    missing from it are required; if none are missing it is the more specific one,
    and its further words are barred.
    """
    out = []
    for label, sequence in notices:
        words = frozenset(sequence)
        need = max(1, math.ceil(threshold * len(words) - 1e-9))
        required = {w for w in words if w.isdigit()}
        barred = set()
        for other, theirs in notices:
            if other == label or len(words.intersection(theirs)) < need:
                continue
            required |= words.difference(theirs)
            if words < set(theirs):
                barred.add(frozenset(theirs) - words)
        width = len(sequence) + max(1, len(sequence) // 4)
        out.append(Template(label, words, width, need, frozenset(required), tuple(barred)))
    return out


def lower_words(text: Column) -> Column:
    """Words of ``text`` with A-Z in lower case; other letters stay as they are."""
    return pieces(F.translate(text, UPPER, LOWER), NO_WORD)


def phrase_places(text: Column, phrases: list[str]) -> Column:
    """For each phrase, the word positions (from 0) at which it starts."""
    gap = NO_WORD.replace(r"\x60", r"\x40\x5B-\x60")
    some = "|".join(gap.join(p.split(" ")) for p in phrases)

    def starts(words: Column, phrase: list[str]) -> Column:
        def here(i: Column) -> Column:
            match = F.get(words, i) == phrase[0]
            for k, word in enumerate(phrase[1:], 1):
                match = match & (F.get(words, i + k) == word)
            return match

        return F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)

    found = bind(
        lower_words(text), lambda w: F.array(*[starts(w, p.split(" ")) for p in phrases])
    )
    none = F.array(*[F.array().cast("array<int>") for _ in phrases])
    # Most texts hold no phrase: one pass of a pattern spares them the word list.
    return F.when(text.rlike(f"(?i){some}"), found).otherwise(none)


def contained_templates(
    df: DataFrame, text: str, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Templates contained in a block of a text: ``(text_key, label, containment)``.

    ``text_key`` is the text's hash from :func:`text_key`.
    """
    spark = df.sparkSession
    notices = spark.createDataFrame(list(templates), "label string, notice string").select(
        "label", lower_words(F.col("notice")).alias("words")
    )
    # The templates' words are few: they come from the parameter, not from the data.
    known = prepared([(r["label"], r["words"]) for r in notices.collect() if r["words"]], threshold)
    if not known:
        nothing = (F.lit("").alias("label"), F.lit(0.0).alias("containment"))
        return df.select(text_key(text).alias("text_key"), *nothing).limit(0)

    vocabulary = sorted(frozenset().union(*(t.words for t in known)))
    least = {span: min(t.need for t in known if t.span == span) for span in {t.span for t in known}}

    def windows_of(words: Column, span: int) -> Column:
        """Windows of ``2 * span`` words at every ``span``-th word that may hold a template."""
        # A word outside all templates of this width can't count towards any overlap.
        own = F.array(
            *[F.lit(w) for w in sorted(frozenset().union(*(t.words for t in known if t.span == span)))]
        )

        def part(i: Column) -> Column:
            return F.slice(words, i, 2 * span)

        def window(i: Column) -> Column:
            return F.struct(
                F.lit(span).alias("span"),
                F.lit(least[span]).alias("least"),
                F.array_intersect(part(i), own).alias("words"),
                part(i).alias("sequence"),
            )

        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - span, F.lit(1)), F.lit(span))
        # Chosen before they are built: all windows of a long text would take much memory.
        chosen = F.filter(starts, lambda i: F.size(F.array_intersect(part(i), own)) >= least[span])
        return F.transform(chosen, window)

    # lower() is faster than translate() and, the Kelvin sign apart, gives the same words in
    # ASCII letters.
    lowered = F.lower(F.replace("content", F.lit("\u212a"), F.lit("\xe9")))
    every = bind(pieces(lowered, NO_WORD), lambda w: F.concat(*[windows_of(w, s) for s in least]))
    windows = df.select(F.coalesce(F.col(text), F.lit("")).alias("content")).select(
        text_key("content").alias("text_key"), F.inline(every)
    )
    windows = write_once(windows, "license_windows")
    counts = windows.select(F.explode("words").alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in counts.collect()}
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    place = {w: i for i, w in enumerate(order)}
    prefixes = []
    for t in known:
        words = sorted(t.words, key=place.get)
        rest = (words, t.need, t.width, sorted(t.required), [sorted(b) for b in t.barred], t.span)
        prefixes += [(t.label, i, w, *rest) for i, w in enumerate(words[: len(words) - t.need + 1])]
    wanted = spark.createDataFrame(
        prefixes,
        "label string, i int, word string, template array<string>, need int, width int, "
        "required array<string>, barred array<array<string>>, span int",
    )
    ordered = windows.withColumn(
        "words", F.array_intersect(F.array(*[F.lit(w) for w in order]), "words")
    )
    prefix = F.slice("words", F.lit(1), F.size("words") - F.col("least") + 1)
    heads = ordered.select(
        "text_key", "span", "words", "sequence", F.posexplode(prefix).alias("j", "word")
    )
    size, rest = F.size("words"), F.least(F.size("template") - F.col("i"), F.size("words") - F.col("j"))
    shared = F.array_intersect("words", "template")
    pairs = (
        heads.join(F.broadcast(wanted), ["span", "word"])
        .where((size >= F.col("need")) & (rest >= F.col("need")))
        # A pair that shares several words of its prefixes is compared at the first.
        .where((F.size(shared) >= F.col("need")) & (F.get(shared, F.lit(0)) == F.col("word")))
    )
    overlap = pairs.select("text_key", "label", "template", "need", largest_overlap().alias("overlap"))
    return overlap.where(F.col("overlap") >= F.col("need")).select(
        "text_key", "label", (F.col("overlap") / F.size("template")).alias("containment")
    )


def largest_overlap() -> Column:
    """Most words of ``template`` in one block of ``sequence`` that may be its notice, or 0."""

    def holds(block: Column, words: Column) -> Column:
        return F.size(F.array_except(words, block)) == 0

    def overlap(block: Column) -> Column:
        own = holds(block, F.col("required")) & ~F.exists("barred", lambda b: holds(block, b))
        return F.when(own, F.size(F.array_intersect(block, F.col("template")))).otherwise(0)

    last = F.greatest(F.size("sequence") - F.col("width") + 1, F.lit(1))
    blocks = F.transform(
        F.sequence(F.lit(1), last), lambda i: F.slice("sequence", i, F.col("width"))
    )
    return F.array_max(F.transform(blocks, overlap))


def text_key(text: str) -> Column:
    """128 bits that tell texts apart."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def scan_licenses(
    df: DataFrame,
    text: str,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Add the licence findings of column ``text`` to every row.

    ``n_words``, ``n_base`` (places of all phrases), ``first_word`` and
    ``last_word`` (smallest and largest of those places, NULL without any) are
    long; ``base_labels`` holds the labels of the phrases and ``labels`` also
    those of contained templates, distinct, sorted and comma-joined.
    ``score`` is 1 where a phrase stands, else the largest share of a
    template's words found in one block, if it reaches ``threshold``, else 0.
    A NULL text counts as empty.  Input columns of these names are replaced.
    """
    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    content = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(
        F.struct("*").alias("row"),
        F.regexp_count(content, F.lit(ANY_CASE_WORD)).cast("long").alias("n_words"),
        phrase_places(content, list(phrases)).alias("places"),
        content.alias("content"),
    ).withColumn("text_key", text_key("content"))
    similar = (
        contained_templates(df, text, templates, threshold)
        .groupBy("text_key")
        .agg(F.collect_set("label").alias("similar"), F.max("containment").alias("containment"))
    )
    starts = F.flatten("places")
    base = F.filter(
        F.array(
            *[F.when(F.size(F.get("places", i)) > 0, v) for i, v in enumerate(phrases.values())]
        ),
        lambda x: x.isNotNull(),
    )
    every = F.array_union(base, F.coalesce("similar", F.array().cast("array<string>")))
    kept = [F.col(f"row.`{c}`") for c in df.columns if c.lower() not in added]
    return rows.drop("content").join(similar, "text_key", "left").select(
        *kept,
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size(starts) > 0, F.lit(1.0))
        .otherwise(F.coalesce("containment", F.lit(0.0)))
        .alias("score"),
    )
