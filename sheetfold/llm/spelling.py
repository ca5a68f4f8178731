"""Spelling variants: words that differ by one character, grouped.

Pivotal grams find all pairs at edit distance one.  Two bigrams of a word that
share no character cannot both be hit by one edit, so one of them stands in
the other word as well, at most one place further.  Each word's bigrams are
ranked from rare to frequent over all words; its prefix is the first three,
and its pivots are the two disjoint ones of the prefix that the fewest words
hold.  Pivots are looked up in the prefixes of other words of fitting length
and place, and an exact distance check decides.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_folder
from .components import checkpointed

# Runs of basic and accented Latin letters.
LATIN_WORD = r"[A-Za-zÀ-ÿ]+"

# How one edit changes a word's length and the place of a bigram it does not
# hit: an edit behind the bigram, then a deletion or an insertion before it.
SHIFTS = [(0, 0), (-1, 0), (1, 0), (-1, -1), (1, 1)]


def words_of(docs: DataFrame, pattern: str = LATIN_WORD, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` of every occurrence in whole texts, A to Z in
    lower case.  Null texts have none."""
    lower = F.translate(text_column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(id_column).alias("doc_id"), F.explode(F.regexp_extract_all(lower, F.lit(pattern), 0)).alias("word"))


def frequent_words(occurrences: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words long and frequent enough."""
    long_enough = occurrences.where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def cheapest_disjoint(places: list[int], counts: list[int]) -> list[int]:
    """Indices of the two bigrams without a common character whose counts add
    up to least; ``places`` increase.  The cheapest partner among the bigrams
    that end before each place is carried along, so one pass is enough."""
    best, partner, passed = None, None, 0
    for i, place in enumerate(places):
        while places[passed] <= place - 2:
            if partner is None or counts[passed] < counts[partner]:
                partner = passed
            passed += 1
        if partner is not None and (best is None or counts[i] + counts[partner] < counts[best[0]] + counts[best[1]]):
            best = [partner, i]
    return best or []


def _with_prefix(words: DataFrame) -> DataFrame:
    """``prefix`` of each word: its three rarest bigrams, with all those that tie
    with the third, as structs ``place``, ``gram``, ``count``, ordered by place."""
    places = F.sequence(F.lit(1), F.char_length("word") - 1)
    grams = F.transform(places, lambda p: F.struct(p.alias("place"), F.substring("word", p, 2).alias("gram")))
    placed = words.select("word", F.inline(grams))
    counts = placed.groupBy("gram").agg(F.count_distinct("word").alias("count"))
    ranked = placed.join(counts, "gram").groupBy("word").agg(F.sort_array(F.collect_list(F.struct("count", "gram", "place"))).alias("grams"))
    last = F.struct(F.col("grams")[2]["count"].alias("count"), F.col("grams")[2]["gram"].alias("gram"))
    kept = F.filter("grams", lambda g: F.struct(g["count"].alias("count"), g["gram"].alias("gram")) <= last)
    by_place = F.array_sort(F.transform(kept, lambda g: F.struct(g["place"].alias("place"), g["gram"].alias("gram"), g["count"].alias("count"))))
    return ranked.select("word", by_place.alias("prefix"), last.alias("last"))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of distinct words of the column ``word`` that differ by exactly
    one inserted, deleted or replaced character: ``word`` and ``near``, in both
    directions.  Words have at least four characters, so that two of their
    bigrams are disjoint; shorter ones are left out."""

    @F.pandas_udf("array<int>")
    def pivots(places: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([cheapest_disjoint(p.tolist(), c.tolist()) for p, c in zip(places, counts)], dtype=object)

    spark, path = words.sparkSession, f"{shared_folder(words.sparkSession)}/grams-{uuid.uuid4().hex}"
    usable = words.where(F.char_length("word") >= 4).select("word").distinct()
    chosen = _with_prefix(usable).withColumn("pivots", pivots("prefix.place", "prefix.count"))
    chosen.withColumn("length", F.char_length("word")).write.parquet(path)
    chosen = spark.read.parquet(path)
    held = chosen.select(F.col("word").alias("near"), F.col("last").alias("near_last"), "length", F.inline("prefix")).drop("count")
    shifts = F.array(*(F.struct(F.lit(a).alias("longer"), F.lit(b).alias("later")) for a, b in SHIFTS))
    asked = (
        chosen.select("word", "last", "length", F.explode(F.transform("pivots", lambda i: F.get("prefix", i))).alias("pivot"))
        .select("word", "last", "length", "pivot", F.inline(shifts))
        .select("word", "last", (F.col("length") + F.col("longer")).alias("length"), (F.col("pivot.place") + F.col("later")).alias("place"), "pivot.gram")
    )
    # The word whose prefix ends earlier in the ranking is sure to find the other.
    candidates = asked.join(held, ["gram", "place", "length"]).where("last <= near_last and word <> near")
    found = candidates.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")
    return found.union(found.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Lead every spelling variant to the word it most likely stands for.

    ``words`` holds words and their counts, ``word`` and ``n``; the counts of a
    repeated word are added up, extra columns ignored, null words left out.  Returns per word ``form`` (its most
    frequent near word, if at least ``times`` as frequent; of equally frequent ones
    the first in code-point order), ``root`` (the last word reached by following
    forms, the word itself if it has none), ``n``, ``n_near`` (number of near
    words) and ``form_n`` (the count of the form)."""
    words = checkpointed(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    near = near_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    leads = F.col("best.near").isNotNull() & (-F.col("best.col1") >= times * F.col("n"))
    formed = checkpointed(
        words.join(best, "word", "left").select(
            "word", F.when(leads, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, -F.col("best.col1")).alias("form_n"),
        )
    )
    return formed.join(_roots(formed), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(formed: DataFrame) -> DataFrame:
    """``root`` of every word with a form.  Each round doubles the steps taken,
    and a form is always more frequent than its word, so few rounds are needed."""
    steps = checkpointed(formed.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = checkpointed(steps.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps
