"""Terms found by their grams, against a search of every text for every term.
All texts are made up for the test."""

import random

from pyspark.sql import functions as F

from sheetfold.operators.classify import classify_keys, classify_keyword
from sheetfold.operators.containment import contained_terms
from sheetfold.sources import tables

TERM = "rule_set string, category string, category_rank int, term string, term_rank int, veto_term string, term_id long"


def words(rng, count, longest):
    return ["".join(rng.choices("牙刷膏ab", k=rng.randint(1, longest))) for _ in range(count)]


def test_all_contained_terms_are_found(spark):
    rng = random.Random(6)
    texts = [(i % 2, t) for i, t in enumerate([*words(rng, 80, 12), "", None, "牙牙牙牙", "🎉牙"])]
    terms = [(i % 2, t) for i, t in enumerate([*words(rng, 80, 5), "", None, "🎉", "牙牙牙", "牙牙牙"])]
    got = contained_terms(
        spark.createDataFrame(texts, "month int, text string"), spark.createDataFrame(terms, "month int, term string"), ("month",)
    ).collect()
    expected = {(m, x, t) for m, x in texts for n, t in terms if m == n and x and t and t in x}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_a_large_term_table_gives_the_same_categories(spark, small, monkeypatch):
    rng = random.Random(8)
    terms = [("jd", f"c{i % 7}", i % 7, t, i, rng.choice([None, None, "ab", "膏"]), i) for i, t in enumerate(words(rng, 60, 4))]
    keys = spark.createDataFrame([(k,) for k in ["", *words(rng, 200, 8)]], "keyword_key string")
    table = spark.createDataFrame(terms, TERM)
    others = [spark.read.parquet(f"{small}/{name}.parquet") for name in ("field_aliases", "platform_markers")]
    listed = tables.Rules.from_tables(others[0], table, others[1])
    expected = {(r.keyword_key, *r.rule) for r in keys.select("keyword_key", classify_keyword(F.col("keyword_key"), listed).alias("rule")).collect()}
    # 100,000 terms that no key holds change nothing.
    many = table.union(spark.range(100_000).select(F.lit("jd"), F.lit("x"), F.lit(0), F.concat(F.lit("q"), "id"), F.lit(0), F.lit(None), F.col("id") + 100))
    assert {(r.keyword_key, *r.rule) for r in classify_keys(keys, many).collect()} == expected
    assert listed.keyword_terms is None and len(listed.terms) == 60
    monkeypatch.setattr(tables, "LISTED_TERMS", 59)
    kept = tables.Rules.from_tables(others[0], table, others[1])
    assert kept.keyword_terms.count() == 60 and not kept.terms
