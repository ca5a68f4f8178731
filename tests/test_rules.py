"""Classification rules, detection cascade and topics on made-up inputs."""

import datetime as dt

from pyspark.sql import functions as F

from sheetfold.functions.text import match_key
from sheetfold.operators.classify import classify_keyword, classify_product
from sheetfold.plans.run import ConsolidationRun
from sheetfold.sources.tables import Rules, inputs_from_frames

TERMS = [
    # term_id, rule_set, category, category_rank, term, term_rank, veto_term
    (1, "jd", "医疗器械", 0, "冲牙器", 0, None),
    (2, "jd", "漱口水/护理用品", 1, "漱口水", 0, None),
    (3, "jd", "牙刷", 2, "牙刷", 0, None),
    (4, "jd", "药物", 4, "口腔溃疡", 0, "制药"),
    (5, "douyin", "牙刷", 0, "电动牙刷", 0, None),
    (6, "douyin", "牙膏", 1, "牙膏", 0, None),
    (7, "douyin", "药物", 3, "口腔溃疡", 0, None),
]
ALIASES = [(1, "jd", "keyword", 0, "关键词"), (2, "jd", "gmv", 0, "成交金额")]
MARKERS = [
    (1, "jd", "name", 0, "京东"),
    (2, "jd", "name", 1, "jd"),
    (3, "douyin", "name", 0, "抖音"),
    (4, "douyin", "name", 1, "douyin"),
    (5, "douyin", "name", 2, "dy"),
]


def _rules(spark):
    terms = spark.createDataFrame(
        TERMS, "term_id long, rule_set string, category string, category_rank int, term string, term_rank int, veto_term string"
    )
    aliases = spark.createDataFrame(ALIASES, "alias_id long, rule_set string, field string, alias_rank int, alias string")
    markers = spark.createDataFrame(MARKERS, "marker_id long, platform string, kind string, marker_rank int, marker string")
    return terms, aliases, markers


def test_keyword_rules(spark):
    terms, aliases, markers = _rules(spark)
    rules = Rules.from_tables(aliases, terms, markers)
    words = ["电动牙刷 冲牙器", "口腔溃疡贴", "某制药 口腔溃疡贴", "", "牙线", "漱口水牙刷", "ＡＢ 牙刷"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {
        r["w"]: (r["v"]["category"], r["v"]["confidence"], r["v"]["matched_term"])
        for r in df.select("w", classify_keyword(match_key(F.col("w")), rules).alias("v")).collect()
    }
    assert got["电动牙刷 冲牙器"] == ("医疗器械", 0.9, "冲牙器")  # category order beats position
    assert got["口腔溃疡贴"] == ("药物", 0.9, "口腔溃疡")
    assert got["某制药 口腔溃疡贴"] == ("其他", 0.4, None)  # veto
    assert got[""] == ("其他", 0.0, None)
    assert got["牙线"] == ("其他", 0.4, None)
    assert got["漱口水牙刷"] == ("漱口水/护理用品", 0.9, "漱口水")
    assert got["ＡＢ 牙刷"][0] == "牙刷"


def test_product_rules(spark):
    terms, aliases, markers = _rules(spark)
    rules = Rules.from_tables(aliases, terms, markers)
    pairs = [("牙膏", "任意标题"), ("未知", "电动牙刷"), ("", "牙膏"), ("儿童", "儿童牙膏套装"), ("溃疡", "贴片"), ("其它", "别的")]
    df = spark.createDataFrame(pairs, "fine string, title string")
    out = df.select("fine", classify_product(match_key(F.col("fine")), match_key(F.col("title")), rules).alias("v")).collect()
    got = {r["fine"]: (r["v"]["category"], r["v"]["confidence"]) for r in out}
    assert got["牙膏"] == ("牙膏", 0.95)
    assert got["未知"] == ("其他", 0.2)
    assert got[""] == ("其他", 0.2)
    assert got["儿童"] == ("牙膏", 0.85)  # found in fine category + title
    assert got["溃疡"] == ("药物", 0.85)  # the term contains the fine category
    assert got["其它"] == ("其他", 0.4)


def test_detection_cascade(spark):
    terms, aliases, markers = _rules(spark)
    at = dt.datetime(2025, 6, 1)
    # made-up upload listing: one data file per folder, plus junk
    files = [
        (1, "京东数据-口臭/data.xlsx", "京东数据-口臭", "data.xlsx", ".xlsx"),
        (2, "JD数据-口臭/data.xlsx", "JD数据-口臭", "data.xlsx", ".xlsx"),
        (3, "抖音数据-牙结石/data.xlsx", "抖音数据-牙结石", "data.xlsx", ".xlsx"),
        (4, "douyin数据-牙结石/data.xlsx", "douyin数据-牙结石", "data.xlsx", ".xlsx"),
        (5, "未知文件夹/data.xlsx", "未知文件夹", "data.xlsx", ".xlsx"),
        (6, "study/2025年5月_京东_美白.xlsx", "study", "2025年5月_京东_美白.xlsx", ".XLSX"),
        (7, "未知文件夹/2025年5月_京东_美白.xlsx", "未知文件夹", "2025年5月_京东_美白.xlsx", ".xlsx"),
        (8, "__MACOSX/京东数据/data.xlsx", "京东数据", "data.xlsx", ".xlsx"),
        (9, "京东数据/~$data.xlsx", "京东数据", "~$data.xlsx", ".xlsx"),
    ]
    listing = spark.createDataFrame(
        [(i, k, k, k, f, p, e, None, 1, at) for i, k, p, f, e in files],
        "file_id long, file_key string, path string, relative_path string, file string, parent_dir string, "
        "extension string, archive string, size_bytes long, uploaded_at timestamp",
    )
    rows = spark.createDataFrame([], "file_id long, sheet_idx int, sheet string, row_idx long, cells array<string>, load_error string")
    replies = spark.createDataFrame(
        [], "reply_id long, task string, platform string, subject string, sheet string, file_id long, raw_reply string, status string, replied_at timestamp"
    )
    run = ConsolidationRun(inputs_from_frames(listing, rows, replies, aliases, terms, markers))
    try:
        got = {r["file_id"]: r for r in run.file_facts.collect()}
        assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
        assert (got[1]["platform"], got[1]["topic"], got[1]["source"]) == ("jd", "口臭", "folder_rule")
        assert got[2]["platform"] == "jd"
        assert (got[3]["platform"], got[3]["topic"]) == ("douyin", "牙结石")
        assert got[4]["platform"] == "douyin"
        assert (got[5]["platform"], got[5]["source"], got[5]["needs_confirm"]) == ("unknown", "unknown", True)
        assert got[6]["platform"] == "douyin"  # the folder name study holds dy
        assert (got[7]["platform"], got[7]["source"], got[7]["topic"]) == ("jd", "file_rule", "美白")
        assert got[7]["month"] == "2025-05" and got[5]["month"] == "未识别月份"
    finally:
        run.release()
