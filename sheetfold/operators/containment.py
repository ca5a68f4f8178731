"""Which of many terms stand in which of many texts.

Testing each text for each term costs texts times terms.  Here a term is looked
up by one short gram of it, the one that fewest texts hold, and only texts
with that gram are tested.  Both sides may be large tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longest gram.  Shorter terms are looked up whole.
GRAM = 3


def _grams(text: Column, sizes: Column) -> Column:
    """Distinct grams of the given sizes; each size is at most the text's length."""
    of_size = lambda n: F.transform(F.sequence(F.lit(1), F.char_length(text) - n + 1), lambda i: F.substring(text, i, n))
    return F.array_distinct(F.flatten(F.transform(sizes, of_size)))


def contained_terms(texts: DataFrame, terms: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """All pairs of a ``text`` and a ``term`` that it contains.

    ``texts`` and ``terms`` have these columns and those of ``within``, which must
    be equal on both sides, such as a month.  Empty and null terms are in no text;
    repeated rows count once."""
    longest = F.least(F.lit(GRAM), F.char_length("text"))
    texts = texts.select(*within, "text").where("text <> ''").distinct()
    held = texts.select(*within, "text", F.explode(_grams(F.col("text"), F.sequence(F.lit(1), longest))).alias("gram"))
    counts = held.groupBy(*within, "gram").count()
    terms = terms.select(*within, "term").where("term <> ''").distinct()
    own = F.array(F.least(F.lit(GRAM), F.char_length("term")))
    keyed = (
        terms.select(*within, "term", F.explode(_grams(F.col("term"), own)).alias("gram"))
        .join(counts, [*within, "gram"])
        .groupBy(*within, "term")
        .agg(F.min(F.struct("count", "gram"))["gram"].alias("gram"))
    )
    return held.join(keyed, [*within, "gram"]).where(F.contains("text", "term")).select(*within, "text", "term")
