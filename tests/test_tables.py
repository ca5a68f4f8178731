"""Laws of the result tables on the smallest test scale."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sheetfold.plans import tables as T
from sheetfold.plans.run import KEYWORD_MEASURES, PRODUCT_MEASURES, ConsolidationRun


def test_keyword_monthly_plus_other_equals_detail(spark, small):
    clean = T.keyword_reports(spark, small).collect()
    monthly = T.keyword_category_monthly(spark, small).collect()
    other = T.unclassified_rows(spark, small).where("platform = 'jd'").collect()
    assert len(other) == sum(1 for r in clean if r["category"] == "其他")
    expected = defaultdict(lambda: defaultdict(Decimal))
    for r in clean:
        if r["category"] != "其他":
            for m in KEYWORD_MEASURES:
                expected[(r["month"], r["category"])][m] += Decimal(r[m])
    for r in monthly:
        for m in KEYWORD_MEASURES:
            assert Decimal(r[m]) == expected[(r["month"], r["category"])][m]
    months = {r["month"] for r in clean}
    assert len(monthly) == 5 * len(months)


def test_keyword_rows_are_the_non_blank_rows(spark, small):
    assert T.keyword_reports(spark, small).count() == T.drop_blank_rows(spark, small).count()


def test_cells_add_up(spark, small):
    cells = T.metric_validate(spark, small)
    per_row = cells.groupBy("file_key", "sheet", "row_idx").count().agg(F.max("count")).first()[0]
    assert per_row <= 7
    statuses = {r["status"] for r in cells.select("status").distinct().collect()}
    assert statuses <= {"success", "empty", "error"}
    errors = cells.where("status = 'error'").count()
    assert T.cell_errors(spark, small).where("platform = 'jd'").count() == errors


def test_rankings(spark, small):
    ranks = T.top_k_by_metric(spark, small).collect()
    groups = defaultdict(list)
    for r in ranks:
        groups[(r["metric"], r["file_key"], r["sheet"])].append(r)
    for rows in groups.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 10
        values = [r["sort_value"] for r in rows]
        assert values == sorted(values, reverse=True)


def test_dedup_is_idempotent_and_reports_groups(spark, small):
    detail = T.product_detail(spark, small).collect()
    kept = T.dedup_keep_last(spark, small).collect()
    keys = {(r["month"], r["title"]) for r in detail}
    assert len(kept) == len(keys)
    last = {}
    for r in detail:
        key = (r["month"], r["title"])
        if key not in last or (r["file_key"], r["sheet_idx"]) > (last[key]["file_key"], last[key]["sheet_idx"]):
            last[key] = r
    assert {(r["file_key"], r["sheet_idx"]) for r in kept} == {(r["file_key"], r["sheet_idx"]) for r in last.values()}
    dups = T.duplicate_report(spark, small).collect()
    assert sum(1 for r in dups if r["kept"]) == len({(r["month"], r["title"]) for r in dups})


def test_merged_monthly_keeps_platforms_apart(spark, small):
    merged = T.monthly_merge(spark, small).collect()
    for r in merged:
        if r["platform"] == "jd":
            assert all(r[m] == 0 for m in PRODUCT_MEASURES)
        else:
            assert all(r[m] == 0 for m in KEYWORD_MEASURES)
    positions = [r["position"] for r in T.report_order(spark, small).collect()]
    assert sorted(positions) == list(range(1, len(merged) + 1))


def test_catalog_keeps_latest_version(spark, small):
    listing = spark.read.parquet(f"{small}/export_files.parquet").collect()
    catalog = {r["file_key"]: r["file_id"] for r in T.file_catalog(spark, small).collect()}
    for key, fid in catalog.items():
        versions = [r for r in listing if r["file_key"] == key]
        best = max(versions, key=lambda r: (r["uploaded_at"], r["file_id"]))
        assert best["file_id"] == fid


def test_review_gates(spark, small):
    decisions = T.category_override(spark, small).collect()
    allowed = {"牙刷", "牙膏", "医疗器械", "药物", "漱口水/护理用品"}
    for r in decisions:
        if r["accepted"]:
            assert r["model_category"] in allowed and r["confidence"] >= 0.7 and r["category"] == r["model_category"]
        else:
            assert r["category"] == r["rule_category"]
        if r["status"] == "skipped":
            assert r["model_category"] is None and not r["accepted"]


@pytest.mark.parametrize("name", ["keyword_monthly_totals", "approx_distinct_keywords", "monthly_top_keywords"])
def test_keyword_analytics_run(spark, small, name):
    assert getattr(T, name)(spark, small).count() > 0


def test_shuffle_joins_give_the_same_tables(spark, small):
    """With broadcasts off every per-file and per-sheet join shuffles
    instead; the results must not change."""
    from sheetfold.plans.run import ConsolidationRun

    names = ("keyword_clean", "product_reports", "monthly_merge", "error_report")
    expected = {name: sorted(map(tuple, getattr(T, name)(spark, small).collect()), key=repr) for name in names}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled = ConsolidationRun.open(spark, small)
    try:
        for name in names:
            assert sorted(map(tuple, getattr(shuffled, name)().collect()), key=repr) == expected[name], name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        shuffled.release()
