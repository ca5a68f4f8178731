"""Measure-cell parsing: ranges, bounds, units, rates, empties and errors."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sheetfold.functions.measures import outcome, read_measures
from sheetfold.functions.numbers import with_parsed

CASES = [
    # raw, kind, status, value (rounded), estimate (unrounded)
    ("8,000~1万", "absolute", "success", None, 9000.0),
    ("5000~1万", "absolute", "success", None, 7500.0),
    ("2万~3万", "absolute", "success", None, 25000.0),
    ("<1000", "absolute", "success", None, 500.0),
    ("1000以上", "absolute", "success", None, 1000.0),
    ("", "absolute", "empty", None, None),
    ("3%~5%", "rate", "success", Decimal("4"), 4.0),
    ("<1%", "rate", "success", Decimal("0.5"), 0.5),
    ("0.05", "rate", "success", Decimal("0.05"), 0.05),
    ("%", "rate", "error", None, None),
    ("￥1,200.50元", "amount", "success", Decimal("1200.50"), 1200.5),
    ("１２ｋ", "count", "success", Decimal("12000"), 12000.0),
    ("1千至2千", "count", "success", Decimal("1500"), 1500.0),
    ("5000-1万", "count", "success", Decimal("7500"), 7500.0),
    ("小于等于1万", "count", "success", Decimal("5000"), 5000.0),
    ("2~3", "count", "success", Decimal("2"), 2.5),
    ("3~4", "count", "success", Decimal("4"), 3.5),
    ("-5~5", "count", "success", Decimal("0"), 0.0),
    ("1~2万", "amount", "success", Decimal("10000.50"), 10000.5),
    ("2.665", "amount", "success", Decimal("2.66"), 2.665),
    ("2.675", "amount", "success", Decimal("2.68"), 2.675),
    ("2.66500000001", "amount", "success", Decimal("2.67"), 2.66500000001),
    ("0.12345678", "absolute", "success", None, 0.12345678),
    ("1" + "0" * 24, "absolute", "success", None, 1e24),
    ("0.1234567890123", "absolute", "success", None, 0.1234567890123),
    ("2.3k", "absolute", "success", None, 2300.0),
    ("1234567890123456789012345", "amount", "success", Decimal("1234567890123456789012345"), 1234567890123456789012345.0),
    ("1234567890123456789012345~1234567890123456789012347", "amount", "success", Decimal("1234567890123456789012346"), 1234567890123456789012346.0),
    ("12345678901234567890123万", "absolute", "success", None, 1.2345678901234567890123e26),
    ("1" * 30 + "~" + "3" * 30, "absolute", "success", None, float("2" * 30)),
    ("0.1~0.2", "absolute", "success", None, 0.15),
    ("1万-2万", "count", "error", None, None),
    (">=1000", "count", "error", None, None),
    ("10万+", "count", "error", None, None),
    ("1000~", "count", "error", None, None),
    (".5", "count", "error", None, None),
    ("1e3", "count", "error", None, None),
    ("5%", "count", "error", None, None),
    ("暂无", "count", "empty", None, None),
    ("——", "count", "empty", None, None),
    ("NULL", "count", "empty", None, None),
    ("元", "count", "empty", None, None),
    (None, "count", "empty", None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, *_) in enumerate(CASES)], "i int, raw string")
    specs = [(k, F.col("raw"), k) for k in ("absolute", "count", "amount", "rate")]
    return {r["i"]: r for r in with_parsed(df, specs).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_cell(parsed, index):
    raw, kind, status, value, estimate = CASES[index]
    cell = parsed[index][kind]
    assert cell["status"] == status, raw
    if value is not None:
        assert cell["value"] == value, raw
    if estimate is None:
        assert cell["estimate"] is None
    else:
        assert cell["estimate"] == pytest.approx(estimate), raw


def test_whole_numbers_keep_all_digits(parsed):
    numbers = {CASES[i][0]: parsed[i]["absolute"]["number"] for i in parsed}
    assert numbers["0.1234567890123"] == 0.1234567890123 and numbers["2.3k"] == 2300.0
    assert numbers["12345678901234567890123万"] == 12345678901234567890123e4


def test_reasons(parsed):
    reasons = {CASES[i][0]: parsed[i]["count"]["reason"] for i in parsed}
    assert reasons["5%"] == "绝对数字段出现百分比"
    assert reasons["1e3"] == "无法解析数值"
    assert reasons["暂无"] == "空值"


def test_plan_size_does_not_grow_with_measures(spark):
    df = spark.createDataFrame([("1",)], "raw string")
    one = with_parsed(df, [("a", F.col("raw"), "count")])
    many = with_parsed(df, [(f"a{i}", F.col("raw"), "count") for i in range(20)])
    one_len = len(one._jdf.queryExecution().optimizedPlan().toString())
    many_len = len(many._jdf.queryExecution().optimizedPlan().toString())
    assert many_len < 3 * one_len


def test_cells_of_a_batch_are_read_at_once_by_the_same_rules(spark, parsed):
    more = ["5--6", "+-5", "-5-6", "1~2~3", "<5以上", "<-5", "5千以上", "0.00015~1", "9" * 26, "1" + "0" * 26, "0.1234567890126", "-2.5", "½", " 5　"]
    kinds = ["count", "amount", "rate"]
    texts = spark.createDataFrame([(raw,) for raw, *_ in CASES] + [(raw,) for raw in more], "raw string").coalesce(1)
    read = texts.select("raw", read_measures(F.array(F.lit("9"), "raw"), F.array(F.lit(1), F.lit(1), F.lit(1)), kinds).alias("m"))
    assert "lambdafunction" not in read._jdf.queryExecution().optimizedPlan().toString()
    found = {r["raw"]: r for r in read.select("raw", *[outcome(F.get("m", F.lit(i))).alias(k) for i, k in enumerate(kinds)]).collect()}
    for row in with_parsed(texts, [(k, F.col("raw"), k) for k in kinds]).collect():
        for kind in kinds:
            assert found[row["raw"]][kind] == tuple(row[kind][x] for x in ("value", "status", "reason")), (row["raw"], kind)


def test_missing_columns_and_cells_are_empty(spark):
    rows = spark.createDataFrame([(1, ["7", None], [0, 1, 2]), (2, ["8"], None), (3, ["x", "9"], [1, None, 0])], "i int, cells array<string>, at array<int>")
    read = rows.select("i", read_measures(F.col("cells"), F.col("at"), ["count"] * 3).alias("m")).select("i", F.transform("m", outcome).alias("m"))
    found = {r["i"]: [(None if c["value"] is None else int(c["value"]), c["status"]) for c in r["m"]] for r in read.collect()}
    empty = (None, "empty")
    assert found == {1: [(7, "success"), empty, empty], 2: [empty] * 3, 3: [(9, "success"), empty, (None, "error")]}
