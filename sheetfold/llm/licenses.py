"""License notices in text, by an exact set-similarity join.

A notice is found where a block of text holds a set share of a template's
words.  Words are ordered from rare to frequent over the whole corpus.  A block that reaches the share must
hold one of the template's few rarest words (its prefix), so only blocks around
such words are joined with the templates.  If the word is the rarest that both share, their whole
overlap lies at its place in the order or behind it: blocks with too few words there are
dropped, as are those that are too short.  What remains is counted exactly.  All of it runs
as DataFrame functions, and the number of templates hardly changes the work for each text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A phrase must stand word by word; of a notice, ``share`` of the
    distinct words within a block of one and a half times its length."""

    label: str
    text: str
    share: float = 1.0

    @property
    def is_phrase(self) -> bool:
        return self.share == 1.0


# Phrases that name a license, and notices that public licenses ask to be shown.
TEMPLATES = [
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
    Template("gpl-3", "licensed under the gnu general public license version 3", 0.8),
    Template("gnu", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", 0.8),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", 0.8),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at", 0.8),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", 0.8),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", 0.8),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", 0.8),
    Template("unlicense", "this is free and unencumbered software released into the public domain", 0.8),
    Template("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", 0.8),
    Template("creative-commons", "this work is licensed under a creative commons attribution international license", 0.8),
]


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, a space before and after each.

    Words are runs of letters, digits and characters beyond ASCII."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), r"[\x00-/:-`{-\x7F]+", " ")


def _words(plain: Column) -> Column:
    return F.split(F.btrim(plain), " ")


def word_frequencies(docs: DataFrame, words: Sequence[str], text_column: str = "text") -> dict[str, int]:
    """Number of documents of the whole corpus that hold each given word."""
    held = F.array_intersect(_words(plain_words(F.col(text_column))), F.array(*map(F.lit, words)))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count()
    return dict.fromkeys(words, 0) | {r.word: r["count"] for r in counts.collect()}


def _probes(templates: Sequence[Template], frequencies: dict[str, int]) -> list[tuple]:
    """Prefix words of every template: the word, the template with its words from rare to
    frequent, those from the prefix word on, places of the word in the text, and the overlap a block must reach."""
    probes = []
    for number, template in enumerate(templates):
        text = template.text.split()
        ordered = sorted(set(text), key=lambda w: (frequencies[w], w))
        least = math.ceil(template.share * len(ordered))
        for place, word in enumerate(ordered[: len(ordered) - least + 1]):
            starts = [i for i, w in enumerate(text) if w == word]
            probes.append((word, number, template.label, template.is_phrase, text, ordered, ordered[place:], starts, least))
    return probes


def scan(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License labels of every whole text.

    Returns per input row ``doc_id``, ``n_words``, ``n_base`` (places of
    phrases), ``first_word`` and ``last_word`` (smallest and largest start of a
    phrase, words from 0; else null), ``base_labels`` (of phrases), ``labels`` (of
    notices too; both distinct, sorted, comma-joined) and ``score``, the
    largest share of a template found.  A null text counts as empty."""
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    probes = _probes(templates, word_frequencies(docs, vocabulary, text_column))
    # As many rows as the templates have prefix words.
    table = docs.sparkSession.createDataFrame(
        probes,
        "word string, template int, label string, is_phrase boolean, phrase array<string>, tokens array<string>,"
        " later array<string>, starts array<int>, least int",
    )
    rare = sorted({p[0] for p in probes})
    reach = max(math.ceil(1.5 * len(t.text.split())) for t in templates)
    plain = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), plain_words(F.col(text_column)).alias("plain")
    )
    counted = plain.select(
        "row",
        "doc_id",
        (F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) - 1).cast("long").alias("n_words"),
        _words(F.col("plain")).alias("words"),
    )
    at = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    blocks = F.transform(
        at,
        lambda i: F.struct(
            i.alias("at"),
            F.greatest(i - reach, F.lit(0)).alias("from"),
            F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("words"),
        ),
    )
    found = counted.select("row", "doc_id", "n_words", F.explode_outer(blocks).alias("block"))
    inside = F.col("block.at") - F.col("block.from")
    joined = (
        found.withColumn("word", F.element_at("block.words", (inside + 1).cast("int")))
        .join(F.broadcast(table), "word", "left")
        .withColumn(
            "places",
            # Where the phrase would start, if all its words stand there.
            F.when(
                F.col("is_phrase"),
                F.filter(
                    F.transform("starts", lambda s: inside - s),
                    lambda s: (s >= 0) & (F.slice("block.words", F.greatest(s, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase")),
                ),
            ),
        )
        .withColumn(
            "share",
            F.when(
                ~F.col("is_phrase") & (F.size("block.words") >= F.col("least")) & (_possible(inside) >= F.col("least")),
                _best_share(inside),
            ).when(F.size("places") > 0, 1.0),
        )
    )
    hit = F.col("share").isNotNull()
    base = hit & F.col("is_phrase")
    start = F.when(base, F.col("block.from") + F.element_at("places", 1)).cast("long")
    listed = lambda where: F.array_join(F.array_sort(F.collect_set(F.when(where, F.col("label")))), ",")
    return (
        joined.groupBy("row", "doc_id", "n_words")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(start).alias("first_word"),
            F.max(start).alias("last_word"),
            listed(base).alias("base_labels"),
            listed(hit).alias("labels"),
            F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def _block_length() -> Column:
    return F.ceil(F.size("phrase") * 1.5).cast("int")


def _possible(inside: Column) -> Column:
    """Overlap that blocks around the probed word can reach at most, if it is
    the rarest word they share with the template."""
    first = F.greatest(inside - _block_length() + 1, F.lit(0))
    return F.size(F.array_intersect(F.slice("block.words", first + 1, 2 * _block_length()), "later"))


def _best_share(inside: Column) -> Column:
    """Largest share of the template's words in a block of one and a half times
    its length that holds the probed word; null below the required share."""
    length = _block_length()
    shares = F.transform(
        F.sequence(F.greatest(inside - length + 1, F.lit(0)), inside),
        lambda s: F.size(F.array_intersect(F.slice("block.words", s + 1, length), "tokens")),
    )
    best = F.array_max(shares)
    return F.when(best >= F.col("least"), best / F.size("tokens"))
