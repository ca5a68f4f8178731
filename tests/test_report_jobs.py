"""The two report jobs write their side tables; reviewed categories reach the rows."""

from dataclasses import replace
from datetime import datetime

from sheetfold.plans import tables as T
from sheetfold.plans.inbox import REPLIES
from sheetfold.plans.run import ConsolidationRun
from sheetfold.sources.tables import read_inputs


def test_side_tables_are_written(spark, small, tmp_path):
    T.keyword_reports(spark, small, output=str(tmp_path / "keywords"))
    T.product_reports(spark, small, output=str(tmp_path / "products"))

    def rows(path):
        return sorted(map(repr, spark.read.parquet(str(tmp_path / path)).collect()))

    for name in ("keyword_category_monthly", "top_k_by_metric", "sheet_quality"):
        assert rows(f"keywords/{name}") == sorted(map(repr, getattr(T, name)(spark, small).collect())), name
    for name in ("product_fine_monthly", "product_category_monthly", "product_failures"):
        assert rows(f"products/{name}") == sorted(map(repr, getattr(T, name)(spark, small).collect())), name
    for name in ("cell_errors", "load_quarantine", "unclassified_rows"):
        expected = getattr(T, name)(spark, small).where("platform = 'jd'").collect()
        assert rows(f"keywords/{name}") == sorted(map(repr, expected)), name


def test_accepted_review_replaces_a_weak_category(spark, small):
    clean = {(r.file_key, r.sheet, r.row_idx): r for r in T.keyword_clean(spark, small).collect()}
    weak = min(r.keyword for r in clean.values() if r.category == "其他" and r.keyword)
    # a reply made up for the test
    reply = (1, "category", "jd", weak, None, None, '{"category": "牙膏", "confidence": 0.99}', "ok", datetime(2025, 1, 1))
    inputs = replace(read_inputs(spark, small), review_replies=spark.createDataFrame([reply], REPLIES))
    run = ConsolidationRun(inputs, review=True)
    reviewed = run.keyword_clean().collect()
    run.release()
    assert len(reviewed) == len(clean)
    for r in reviewed:
        before = clean[r.file_key, r.sheet, r.row_idx]
        assert r.category == ("牙膏" if r.keyword == weak else before.category)
        assert r.gmv == before.gmv
