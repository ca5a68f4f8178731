"""Late uploads and the month dimension on a made-up listing."""

import datetime as dt

from sheetfold.plans import tables as T


def _write_tables(spark, folder, listing):
    spark.createDataFrame(
        listing,
        "file_id long, file_key string, path string, relative_path string, file string, parent_dir string, "
        "extension string, archive string, size_bytes long, uploaded_at timestamp",
    ).write.parquet(f"{folder}/export_files.parquet")
    spark.createDataFrame([], "file_id long, sheet_idx int, sheet string, row_idx long, cells array<string>, load_error string").write.parquet(
        f"{folder}/sheet_rows.parquet"
    )
    spark.createDataFrame(
        [], "reply_id long, task string, platform string, subject string, sheet string, file_id long, raw_reply string, status string, replied_at timestamp"
    ).write.parquet(f"{folder}/review_replies.parquet")
    spark.createDataFrame([(1, "jd", "keyword", 0, "关键词")], "alias_id long, rule_set string, field string, alias_rank int, alias string").write.parquet(
        f"{folder}/field_aliases.parquet"
    )
    spark.createDataFrame(
        [(1, "jd", "牙刷", 0, "牙刷", 0, None)],
        "term_id long, rule_set string, category string, category_rank int, term string, term_rank int, veto_term string",
    ).write.parquet(f"{folder}/category_terms.parquet")
    spark.createDataFrame([(1, "jd", "name", 0, "京东")], "marker_id long, platform string, kind string, marker_rank int, marker string").write.parquet(
        f"{folder}/platform_markers.parquet"
    )


def test_late_uploads_and_months(spark, tmp_path):
    folder = str(tmp_path / "tables")

    def row(fid, key, at):
        name = key.split("/")[-1]
        return (fid, key, key, key, name, key.split("/")[0], ".xlsx", None, 10, at)

    # made-up uploads: on time, late twice (an earlier version superseded), no month
    listing = [
        row(1, "京东数据/2025-05_a.xlsx", dt.datetime(2025, 6, 3)),
        row(2, "京东数据/2025-05_b.xlsx", dt.datetime(2025, 7, 1)),
        row(3, "京东数据/2025-05_b.xlsx", dt.datetime(2025, 8, 15, 12)),
        row(4, "京东数据/2025-03_c.xlsx", dt.datetime(2025, 5, 31)),
        row(5, "京东数据/data.xlsx", dt.datetime(2026, 1, 1)),
    ]
    _write_tables(spark, folder, listing)
    late = {r["file_key"]: r for r in T.late_upload_report(spark, folder).collect()}
    assert set(late) == {"京东数据/2025-05_b.xlsx"}
    entry = late["京东数据/2025-05_b.xlsx"]
    assert entry["days_late"] == 75 and entry["superseded_versions"] == 1
    months = {r["month"]: r for r in T.month_dimension(spark, folder).collect()}
    assert set(months) == {"2025-05", "2025-03", "未识别月份"}
    assert (months["未识别月份"]["sort_year"], months["未识别月份"]["is_valid"]) == (9999, False)
    assert months["2025-03"]["label"] == "2025年3月"


def test_repeated_and_blank_headers(spark, tmp_path):
    folder = str(tmp_path / "tables")
    at = dt.datetime(2025, 6, 3)
    key = "京东数据/2025-05_a.xlsx"
    _write_tables(spark, folder, [(1, key, key, key, "2025-05_a.xlsx", "京东数据", ".xlsx", None, 10, at)])
    # replace the rule and row tables with ones for this case
    spark.createDataFrame(
        [(1, "jd", "keyword", 0, "关键词"), (2, "jd", "gmv", 0, "成交金额")],
        "alias_id long, rule_set string, field string, alias_rank int, alias string",
    ).write.mode("overwrite").parquet(f"{folder}/field_aliases.parquet")
    # made-up sheet: a blank header, a repeated header and a cell past the header
    spark.createDataFrame(
        [
            (1, 0, "关键词明细", 0, ["关键词", "", "成交金额", "成交金额", None]),
            (1, 0, "关键词明细", 1, ["牙刷A", "x", "1,200", "5%", "y"]),
        ],
        "file_id long, sheet_idx int, sheet string, row_idx long, cells array<string>",
    ).selectExpr("*", "cast(null as string) as load_error").write.mode("overwrite").parquet(f"{folder}/sheet_rows.parquet")
    full = T.keyword_full(spark, folder).first()
    assert full["raw"] == {"关键词": "牙刷A", "Unnamed: 1": "x", "成交金额": "1,200", "成交金额.1": "5%", "Unnamed: 4": "y"}
    assert full["gmv"] is None  # the repeated header resolves to its last column, a percent
    clean = T.keyword_clean(spark, folder).first()
    assert clean["gmv"] == 0 and clean["keyword"] == "牙刷A" and clean["category"] == "牙刷"
    errors = T.cell_errors(spark, folder).collect()
    assert [(e["column"], e["raw_value"], e["reason"], e["row_number"]) for e in errors] == [
        ("成交金额", "5%", "绝对数字段出现百分比", 2)
    ]
