"""Header resolution, the date-header locator and the fine-category label on made-up grids."""

from pyspark.sql import functions as F

from sheetfold.functions.text import display_array
from sheetfold.operators import layout
from sheetfold.plans.run import ConsolidationRun


def _aliases(spark, rows):
    return spark.createDataFrame(rows, "rule_set string, field string, alias_rank int, alias_key string")


def test_resolution_tiers(spark):
    # made-up header rows of three sheets
    headers = [
        (1, ["关键词", "搜索人数(人)", "搜索人数", "成交金额(元)"]),
        (2, ["排名", "热词", "-", "GMV区间", "点击人数", "点击人数"]),
        (3, ["商品", "成交金额", "交易金额"]),
    ]
    rows = spark.createDataFrame(headers, "sheet int, cells array<string>")
    cells = layout.header_cells(rows, ["sheet"])
    aliases = _aliases(
        spark,
        [
            ("jd", "keyword", 0, "关键词"),
            ("jd", "keyword", 1, "热词"),
            ("jd", "search_users", 0, "搜索人数"),
            ("jd", "gmv", 0, "成交金额"),
            ("jd", "gmv", 1, "gmv"),
            ("jd", "click_users", 0, "点击人数"),
        ],
    )
    got = {
        (r["sheet"], r["field"]): (r["col_idx"], r["tier"])
        for r in layout.resolve_columns(cells, ["sheet"], aliases).collect()
    }
    assert got[(1, "keyword")] == (0, "exact")
    assert got[(1, "search_users")] == (2, "exact")  # exact beats an earlier containing header
    assert got[(1, "gmv")] == (3, "contains")
    assert got[(2, "keyword")] == (1, "exact")
    assert got[(2, "gmv")] == (3, "contains")  # the header contains the alias key
    assert got[(2, "click_users")] == (5, "exact")  # a repeated header resolves to its last column
    assert (2, "search_users") not in got  # '-' has an empty key and matches nothing
    assert got[(3, "gmv")] == (1, "exact")


def test_fine_category_label(spark):
    label = "细分类目"
    grids = [
        (1, ["细分类目", "电动牙刷"], ["", "销量"]),  # a blank below: the cell to the right
        (2, ["细分类目", "x"], ["牙膏", "y"]),  # the cell below wins
        (3, ["标题", "细分类目"], None),  # nothing below or to the right
        (4, ["细分类目", "", "细分类目", "漱口水"], ["", "a"]),  # blanks and the label itself are skipped
        (5, ["日期", "销量"], ["2025-05-01", "1"]),  # no label
        (6, ["细分类目"], ["日期"]),  # a header right under the label
    ]
    df = spark.createDataFrame(grids, "sheet int, row0 array<string>, row1 array<string>")
    shown = df.select("sheet", display_array(F.col("row0")).alias("s0"), display_array(F.col("row1")).alias("s1"))
    got = {
        r["sheet"]: r["f"]
        for r in shown.select("sheet", layout.fine_category(F.col("s0"), F.col("s1"), label).alias("f")).collect()
    }
    assert got == {1: "电动牙刷", 2: "牙膏", 3: "未知", 4: "漱口水", 5: "未知", 6: "日期"}


def test_a_label_is_found_in_any_cell_of_its_row(spark):
    rows = [(1, ["x", "统计日期"]), (2, ["ＤＡＴＥ", None]), (3, ["nan", "x"]), (4, None), (5, [None, " Date "])]
    df = spark.createDataFrame(rows, "i int, cells array<string>")
    found = lambda label: {r.i for r in df.where(layout.contains_label(F.col("cells"), label)).collect()}
    assert found("日期") == {1} and found("DATE") == {2} and found("Date") == {5} and found("an") == set()


def test_only_rows_of_product_files_are_searched_for_the_date_label(spark, small):
    run = ConsolidationRun.open(spark, small)
    plan = run.dy_located._jdf.queryExecution().optimizedPlan().toString()
    run.release()
    above, below = plan.split("Join Inner", 1)
    assert "ArrowEvalPython" in above and "ArrowEvalPython" not in below, plan
