"""Rule-based product categories.

Small vocabularies compile into one
``CASE WHEN`` expression evaluated inside whole-stage code generation.
That classifies every row where it sits, with no shuffle on the keyword
(one keyword can fill a tenth of all rows) and no join back.  Keyword terms
beyond ``sources.tables.LISTED_TERMS`` stay a table, and an index finds those in each distinct key.

* Keyword rules (jd): categories in rank order, terms in rank order; the
  first term contained in the keyword's match key wins at 0.9.  A category
  is skipped when the key contains its veto term.  An empty key is other at
  0.0; no hit is other at 0.4.
* Dictionary rules (douyin): an empty or unknown fine category is other at
  0.2.  A term equal to the fine category wins at 0.95; else the first term
  found in fine category + title, or containing the fine category, wins at
  0.85; else other at 0.4.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import key_value, match_key
from ..sources.tables import Rules
from .containment import contained_terms

# The five categories of the taxonomy, in report order, and the rest.
CATEGORIES = ("牙刷", "牙膏", "医疗器械", "药物", "漱口水/护理用品")
OTHER = "其他"


def _verdict(category, confidence, term) -> Column:
    return F.struct(
        F.lit(category).alias("category"),
        F.lit(confidence).cast("double").alias("confidence"),
        F.lit(term).cast("string").alias("matched_term"),
    )


def classify_keyword(key: Column, rules: Rules, rule_set: str = "jd") -> Column:
    """struct(category, confidence, matched_term) of a keyword match key."""
    expr = F.when(key == "", _verdict(OTHER, 0.0, None))
    for t in rules.terms_of(rule_set):
        if t.key == "":
            continue
        hit = key.contains(t.key)
        if t.veto_key:
            hit = hit & ~key.contains(t.veto_key)
        expr = expr.when(hit, _verdict(t.category, 0.9, t.term))
    return expr.otherwise(_verdict(OTHER, 0.4, None))


def classify_keys(keys: DataFrame, terms: DataFrame) -> DataFrame:
    """``rule`` of every distinct ``keyword_key``, as ``classify_keyword`` gives it,
    for a table of keyword terms of any size (the columns of ``category_terms``)."""
    keys = keys.select("keyword_key").distinct()
    veto = F.when(match_key(F.col("veto_term")) != "", match_key(F.col("veto_term")))
    ranked = terms.select("category", "term", match_key(F.col("term")).alias("key"), veto.alias("veto"), F.struct("category_rank", "term_rank", "term_id").alias("rank"))
    needles = ranked.select(F.explode(F.array("key", "veto")).alias("term"))
    found = contained_terms(keys.select(F.col("keyword_key").alias("text")), needles).withColumnRenamed("text", "keyword_key")
    hits = found.withColumnRenamed("term", "key").join(ranked, "key")
    allowed = hits.join(found.withColumnRenamed("term", "veto"), ["keyword_key", "veto"], "left_anti")
    first = allowed.groupBy("keyword_key").agg(F.min_by(F.struct("category", "term"), "rank").alias("first"))
    verdict = (
        F.when(F.col("first").isNotNull(), F.struct(F.col("first.category").alias("category"), F.lit(0.9).alias("confidence"), F.col("first.term").alias("matched_term")))
        .when(F.col("keyword_key") == "", _verdict(OTHER, 0.0, None))
        .otherwise(_verdict(OTHER, 0.4, None))
    )
    return keys.join(first, "keyword_key", "left").select("keyword_key", verdict.alias("rule"))


def classify_product(fine_key: Column, title_key: Column, rules: Rules, rule_set: str = "douyin") -> Column:
    """struct(category, confidence, matched_term) of a product's fine
    category key and title key."""
    unknown_key = key_value("未知")
    terms = [t for t in rules.terms_of(rule_set) if t.key != ""]
    expr = F.when((fine_key == "") | (fine_key == unknown_key), _verdict(OTHER, 0.2, None))
    for t in terms:
        expr = expr.when(fine_key == t.key, _verdict(t.category, 0.95, t.term))
    joined = F.concat(fine_key, title_key)
    for t in terms:
        expr = expr.when(joined.contains(t.key) | F.lit(t.key).contains(fine_key), _verdict(t.category, 0.85, t.term))
    return expr.otherwise(_verdict(OTHER, 0.4, None))
