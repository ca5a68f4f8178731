"""Asking a reviewer again.  Requests and replies are made up for the tests."""

from datetime import datetime

import pandas as pd

from sheetfold.plans import reviews


def test_no_request_is_asked_more_often_than_allowed(spark, tmp_path):
    def always_late(requests: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"raw_reply": [None] * len(requests), "status": ["timeout"] * len(requests)})

    logged = {"new": [], "failed once": ["error"], "failed often": ["error"] * 4, "skipped": ["skipped"], "answered": ["error", "ok"]}
    rows = [
        (100 * i + n, "category", "jd", subject, None, None, None, status, datetime(2025, 1, 1 + n))
        for i, (subject, statuses) in enumerate(logged.items())
        for n, status in enumerate(statuses)
    ]
    store = str(tmp_path / "replies")
    spark.createDataFrame(rows, reviews.REPLY_SCHEMA).write.parquet(store)
    requests = spark.createDataFrame(
        [("category", "jd", s, None, None) for s in logged], "task string, platform string, subject string, sheet string, file_id long"
    )
    got = reviews.retry_rounds(requests.union(requests), store, always_late, partitions=2).collect()
    assert {r.subject: (r.status, r.calls) for r in got} == {
        "new": ("timeout", 3),
        "failed once": ("timeout", 3),
        "failed often": ("error", 4),
        "skipped": ("timeout", 3),
        "answered": ("ok", 2),
    }
    assert len(got) == len(logged)
