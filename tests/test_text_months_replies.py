"""Display forms and match keys, months from names, JSON in replies."""

import json

import pytest
from pyspark.sql import functions as F

from sheetfold.functions.months import month_label, month_of_text
from sheetfold.functions.text import display_form, match_key


def test_display_and_key(spark):
    texts = ["nan", "None", " null", "ＡＢＣ　１２", "  搜索人数 ", "点击-人数_（元）", "A~B—C", None, "\t关键词\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", display_form(F.col("t")).alias("d"), match_key(F.col("t")).alias("k")).collect()
    got = {r["t"]: (r["d"], r["k"]) for r in rows}
    assert got["nan"] == ("", "")
    assert got["None"] == ("", "")
    assert got[" null"] == ("null", "null")
    assert got["ＡＢＣ　１２"] == ("ABC 12", "abc12")
    assert got["  搜索人数 "] == ("搜索人数", "搜索人数")
    assert got["点击-人数_（元）"] == ("点击-人数_(元)", "点击人数(元)")
    assert got["A~B—C"] == ("A~B—C", "abc")
    assert got[None] == ("", "")
    assert got["\t关键词\n"] == ("关键词", "关键词")


MONTHS = [
    ("2025-11_x.xlsx", "2025-11"),
    ("2025-13.xlsx", None),
    ("data.xlsx", None),
    ("20250501-20250531.xlsx", "2025-05"),
    ("2025年5月_京东.xlsx", "2025-05"),
    ("2025 年 3 月.csv", "2025-03"),
    ("2025.5.xlsx", "2025-05"),
    ("202511.xlsx", "2025-11"),
    ("报表202512_65617.xlsx", "2025-12"),
    ("1999-05.xlsx", None),
    ("x_2024-1_2025年10月.xlsx", "2025-10"),
]


@pytest.mark.parametrize("name,month", MONTHS)
def test_month_of_name(spark, name, month):
    row = spark.createDataFrame([(name,)], "n string").select(month_of_text(F.col("n")).alias("m")).first()
    assert row["m"] == month


def test_month_label(spark):
    rows = spark.createDataFrame([("2025-05",), ("未识别月份",)], "m string").select(month_label(F.col("m")).alias("l")).collect()
    assert [r["l"] for r in rows] == ["2025年5月", "未识别月份"]


def test_nfkc_matches_python(spark):
    import unicodedata

    from sheetfold.functions.text import nfkc_strip, nfkc_strip_array

    # made-up texts mixing full-width forms, combining marks and compatibility characters
    texts = ["ＡＢＣ１２３", "Ａ́", "①②", "ﬁle", "　￥１，２００　", "２０２５年５月", "ｋｇ㎏", "plain 123", "　\t"]
    df = spark.createDataFrame([(t, [t, "x"]) for t in texts], "t string, a array<string>")
    rows = df.select("t", nfkc_strip(F.col("t")).alias("n"), nfkc_strip_array(F.col("a")).alias("na")).collect()
    for r in rows:
        expected = unicodedata.normalize("NFKC", r["t"]).strip()
        assert r["n"] == expected
        assert r["na"] == [expected, "x"]
