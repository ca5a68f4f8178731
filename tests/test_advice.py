"""Advice on a finished run.  The reviewer and its replies are made up for the test."""

import json

import pandas as pd

from sheetfold.plans import reviews
from sheetfold.plans import tables as T

REPLIES = {
    "merge_check": {"issues": ["a month has no products", {"month": "2024-01"}], "confidence": 0.8},
    "error_fix": {"suggestions": [{"error_type": "cell", "reason": "a percent sign", "fix": "check the column"}], "confidence": 0.9},
    "summary": {"summary": "All files were read.", "confidence": 0.7},
}


def test_reviewer_is_asked_about_the_runs_own_results(spark, small, tmp_path):
    def answers(requests: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"raw_reply": [json.dumps(REPLIES[t]) for t in requests.task], "status": "ok"})

    run = T.run_for(spark, small)
    advice = reviews.review_outcome(run, str(tmp_path / "store"), answers).collect()
    assert sorted((r.task, r.error_type, r.reason, r.advice) for r in advice if r.task != "merge_check") == [
        ("error_fix", "cell", "a percent sign", "check the column"), ("summary", None, None, "All files were read."),
    ]
    assert sorted(r.reason for r in advice if r.task == "merge_check") == ["a month has no products", '{"month":"2024-01"}']
    subjects = {r.task: json.loads(r.subject) for r in advice}
    counts = run.overview_counts().first().asDict()
    assert subjects["merge_check"] == {k: counts[k] for k in ("monthly_rows", "ranking_rows", "jd_files", "douyin_files")}
    errors = T.error_report(spark, small).orderBy("platform", "file_key", "sheet", "row_number", "column", "reason").limit(30).collect()
    assert len(subjects["error_fix"]) == len(errors) and {e["file_key"] for e in subjects["error_fix"]} == {e.file_key for e in errors}


def test_without_a_reviewer_the_run_sums_itself_up(spark, small, tmp_path):
    advice = reviews.review_outcome(T.run_for(spark, small), str(tmp_path / "store")).collect()
    assert [r.task for r in advice] == ["summary"] and advice[0].advice.startswith("files ")
