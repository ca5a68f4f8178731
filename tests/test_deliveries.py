"""Unchecked rows, made up for the test, are loaded or set aside."""

from datetime import datetime
from decimal import Decimal

import pytest

from sheetfold.plans.deliveries import load_deliveries

JD, DOUYIN, EMPTY = "in/京东数据/2024-01_京东.csv", "in/抖音数据/2024-01_抖音.xlsx", "in/京东数据/2024-02_京东.csv"
HEADER = ["日期", "销量", "销售额", "浏览量", "订单量"]
ROWS = [
    (JD, 0, "CSV", 0, ["关键词", "成交金额"], None),
    (JD, 0, "CSV", 1, ["牙刷", "10"], None),
    (JD, 0, "CSV", 2, ["牙膏", "100"], None),
    (JD, 0, "CSV", 2, ["牙膏", "200"], None),  # two versions of one row
    (JD, 0, "CSV", -1, ["牙膏", "400"], None),
    (JD, 0, "CSV", None, ["牙膏", "800"], None),
    (DOUYIN, 0, "电动牙刷", 0, ["细分类目", "牙刷"], None),
    (DOUYIN, 0, "电动牙刷", 1, HEADER, None),
    (DOUYIN, 0, "电动牙刷", 2, ["2024-01-01", "1", "7", "1", "1"], None),
    (EMPTY, None, None, None, None, "no sheet number"),
    ("in/~$lock.csv", 0, "CSV", -2, ["a"], None),
    (None, 0, "CSV", 0, ["a"], None),
]
AGAIN = [1, 1, 3, 11]


@pytest.fixture
def rules(spark, small):
    return [spark.read.parquet(f"{small}/{name}.parquet") for name in ("field_aliases", "category_terms", "platform_markers")]


def test_every_delivered_row_is_accounted_for(spark, rules, tmp_path):
    sent = [*ROWS, *(ROWS[i] for i in AGAIN)]
    rows = [(i, datetime(2024, 5, 1), *r) for i, r in enumerate(reversed(sent))]
    schema = "delivery_id long, delivered_at timestamp, file_key string, sheet_idx int, sheet string, row_idx long, cells array<string>, load_error string"
    got = load_deliveries(spark.createDataFrame(rows, schema), *rules, output=str(tmp_path / "out")).collect()
    assert {r.file_key: tuple(r)[1:] for r in got} == {
        JD: ("jd", "2024-01", 9, 2, 3, 4, Decimal(10)),
        DOUYIN: ("douyin", "2024-01", 3, 3, 0, 0, Decimal(7)),
        EMPTY: ("jd", "2024-02", 1, 0, 0, 1, Decimal(0)),
        "in/~$lock.csv": (None, None, 1, 0, 0, 1, Decimal(0)),
        None: (None, None, 2, 0, 1, 1, Decimal(0)),
    }
    bad = spark.read.parquet(str(tmp_path / "out/checked/usable=false")).collect()
    assert {(r.file_key, tuple(r.cells or ())[-1:]): r.reasons for r in bad} == {
        (JD, ("100",)): ["duplicate_position"],
        (JD, ("200",)): ["duplicate_position"],
        (JD, ("400",)): ["bad_position"],
        (JD, ("800",)): ["marker_with_cells"],
        (EMPTY, ()): ["bad_position"],
        ("in/~$lock.csv", ("a",)): ["not_a_data_file", "bad_position"],
        (None, ("a",)): ["not_a_data_file"],
    }
    monthly = spark.read.parquet(str(tmp_path / "out/monthly_merge")).where("category = '牙刷'").collect()
    assert {(r.platform, r.gmv + r.revenue) for r in monthly} == {("jd", 10), ("douyin", 7)}
