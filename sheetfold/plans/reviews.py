"""Obtaining reviewer replies, and reading the report-only ones.

A reviewer is any callable from a pandas frame of requests (task, platform,
subject, sheet, file_id) to a frame of replies (raw_reply, status) of the
same length: a model client, a queue for people, or a lookup of stored
answers.  :func:`obtain_replies` calls it only for requests that have no
stored reply yet, in Arrow batches spread over ``partitions`` tasks (which
bounds the number of concurrent calls), and appends the new replies to the
store before anything uses them, so a recomputed stage never asks twice.
:func:`retry_rounds` repeats that for requests whose latest reply is
missing or failed, up to a number of attempts.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import review
from ..session import shared_folder, table_exists
from . import tables as T
from .run import ConsolidationRun

# Executors run the reviewer wrapper without the package installed: ship
# the module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST_KEY = ["task", "platform", "subject", "sheet", "file_id"]
REPLY_SCHEMA = (
    "reply_id long, task string, platform string, subject string, sheet string, file_id long, "
    "raw_reply string, status string, replied_at timestamp"
)

def _calls() -> Column:
    """Replies of a group that took a call: skipped requests did not."""
    return F.count_if(F.col("status") != "skipped")


def no_reviewer(requests: pd.DataFrame) -> pd.DataFrame:
    """The reviewer of a run without one configured: every call is skipped."""
    return pd.DataFrame({"raw_reply": [None] * len(requests), "status": ["skipped"] * len(requests)})


def _request_id(cols: list[str]) -> F.Column:
    """A stable non-negative id of a request, with room for the attempt
    number in its low three bits."""
    hashed = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols])
    return F.pmod(hashed, F.lit(1 << 59)) * F.lit(8)


def obtain_replies(
    requests: DataFrame,
    store: str,
    reviewer: Callable[[pd.DataFrame], pd.DataFrame] = no_reviewer,
    attempt: int = 1,
    partitions: int = 8,
    retry_statuses: tuple[str, ...] = (),
    most_calls: int | None = None,
) -> DataFrame:
    """Ask the reviewer for requests without a usable stored reply and
    append its replies to the Parquet store at ``store``.

    A request is asked when it has no stored reply or was skipped for want of
    a reviewer that there is now, or (with ``retry_statuses``) when its latest stored reply has one of those
    statuses.  One that has been asked ``most_calls`` times is left alone; a skipped request was not asked.  Returns the whole store afterwards."""
    spark = requests.sparkSession
    requests = requests.select(*REQUEST_KEY).distinct()
    stored = (
        spark.read.schema(REPLY_SCHEMA).parquet(store)
        if table_exists(spark, store)
        else spark.createDataFrame([], REPLY_SCHEMA)
    )
    if reviewer is not no_reviewer:
        retry_statuses = (*retry_statuses, "skipped")
    latest = stored.groupBy(*REQUEST_KEY).agg(
        F.max_by("status", F.struct("replied_at", "reply_id")).alias("_last"), _calls().alias("_calls")
    )
    keyed = requests.join(latest, [requests[c].eqNullSafe(latest[c]) for c in REQUEST_KEY], "left").select(
        *[requests[c] for c in REQUEST_KEY], "_last", "_calls"
    )
    todo = keyed.where(F.col("_last").isNull() | F.col("_last").isin(*retry_statuses))
    if most_calls is not None:
        todo = todo.where(F.coalesce("_calls", F.lit(0)) < most_calls)
    todo = todo.select(*REQUEST_KEY)

    def call(batches):
        for batch in batches:
            if len(batch) == 0:
                continue
            answers = reviewer(batch[REQUEST_KEY])
            out = batch[REQUEST_KEY].copy()
            out["raw_reply"] = answers["raw_reply"].values
            out["status"] = answers["status"].values
            yield out

    asked = todo.repartition(partitions).mapInPandas(
        call, "task string, platform string, subject string, sheet string, file_id long, raw_reply string, status string"
    )
    fresh = asked.select(
        (_request_id(REQUEST_KEY) + F.lit(attempt)).alias("reply_id"),
        *REQUEST_KEY,
        "raw_reply",
        "status",
        F.current_timestamp().alias("replied_at"),
    )
    fresh.write.mode("append").parquet(store)
    return spark.read.schema(REPLY_SCHEMA).parquet(store)


def retry_rounds(
    requests: DataFrame,
    store: str,
    reviewer: Callable[[pd.DataFrame], pd.DataFrame] = no_reviewer,
    attempts: int = 3,
    partitions: int = 8,
) -> DataFrame:
    """Ask again, in rounds, for requests whose latest reply is missing or
    failed (error or timeout), up to ``attempts`` calls per request, those already stored included.
    Returns one row per request: its latest reply and the number of calls."""
    log = None
    for attempt in range(1, attempts + 1):
        log = obtain_replies(
            requests, store, reviewer, attempt, partitions, retry_statuses=("error", "timeout"), most_calls=attempts
        )
    keys = requests.select(*REQUEST_KEY).distinct()
    per_request = log.groupBy(*REQUEST_KEY).agg(
        F.max_by(F.struct("reply_id", "raw_reply", "status", "replied_at"), F.struct("replied_at", "reply_id")).alias("last"),
        _calls().alias("calls"),
    )
    joined = keys.join(per_request, [keys[c].eqNullSafe(per_request[c]) for c in REQUEST_KEY], "left")
    return joined.select(
        *[keys[c] for c in REQUEST_KEY],
        F.col("last.reply_id").alias("reply_id"),
        F.col("last.status").alias("status"),
        F.col("last.raw_reply").alias("raw_reply"),
        F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
    )


def _seed_store(spark: SparkSession, folder: str, store: str) -> None:
    """Copy the logged replies of a run folder into a new reply store."""
    log = spark.read.parquet(f"{folder.rstrip('/')}/review_replies.parquet").dropDuplicates(["reply_id"])
    log.select(*[c.split(" ")[0] for c in REPLY_SCHEMA.split(", ")]).write.mode("overwrite").parquet(store)


def review_run(spark: SparkSession, folder: str, reviewer=no_reviewer) -> DataFrame:
    """One reply per review request: stored replies first, the reviewer for
    the rest (without one configured, those calls are skipped)."""
    store = f"{shared_folder(spark)}/reply-store-{abs(hash((folder, id(spark)))):x}"
    _seed_store(spark, folder, store)
    requests = T.review_requests(spark, folder)
    log = obtain_replies(requests, store, reviewer)
    latest = log.groupBy(*REQUEST_KEY).agg(
        F.max_by(F.struct("reply_id", "raw_reply", "status", "replied_at"), F.struct("replied_at", "reply_id")).alias("r")
    )
    keys = requests.select(*REQUEST_KEY).distinct()
    joined = keys.join(latest, [keys[c].eqNullSafe(latest[c]) for c in REQUEST_KEY], "left")
    return joined.select(
        *[keys[c] for c in REQUEST_KEY],
        F.col("r.reply_id").alias("reply_id"),
        F.col("r.raw_reply").alias("raw_reply"),
        F.col("r.status").alias("status"),
        F.col("r.replied_at").alias("replied_at"),
    )


def reply_retry_rounds(spark: SparkSession, folder: str, reviewer=no_reviewer, attempts: int = 3) -> DataFrame:
    """Review requests after up to ``attempts`` rounds of asking again."""
    store = f"{shared_folder(spark)}/retry-store-{abs(hash((folder, id(spark)))):x}"
    _seed_store(spark, folder, store)
    return retry_rounds(T.review_requests(spark, folder), store, reviewer, attempts)


# Errors of a run that one request shows to the reviewer.
ERRORS_SHOWN = 30


def advisory_requests(run: ConsolidationRun) -> DataFrame:
    """What a finished run asks its reviewer about: whether the merged tables fit
    the files, what to do about its first errors (none, no request), and a summary.
    ``subject`` holds the run's own figures or errors as JSON, so a later run with the same
    results finds the stored reply."""
    counts = run.overview_counts()
    fit = F.to_json(F.struct("monthly_rows", "ranking_rows", "jd_files", "douyin_files"))
    outcome = F.to_json(F.struct("files_scanned", "jd_files", "douyin_files", "unknown_files", "failed_files", "manual_items"))
    asked = counts.select(F.inline(F.array(
        F.struct(F.lit("merge_check").alias("task"), fit.alias("subject")),
        F.struct(F.lit("summary").alias("task"), outcome.alias("subject")),
    )))
    errors = run.error_report()
    first = errors.orderBy("platform", "file_key", "sheet", "row_number", "column", "reason").limit(ERRORS_SHOWN)
    shown = first.agg(F.sort_array(F.collect_list(F.struct(*errors.columns))).alias("errors")).where(F.size("errors") > 0)
    no_text = F.lit(None).cast("string")
    return asked.union(shown.select(F.lit("error_fix"), F.to_json("errors"))).select(
        "task", no_text.alias("platform"), "subject", no_text.alias("sheet"), F.lit(None).cast("long").alias("file_id")
    )


def advice_of(log: DataFrame) -> DataFrame:
    """Advice in the latest usable reply of each task and subject: one row per
    issue of a merge check, per suggested fix and per summary."""
    tasks = log.where(F.col("task").isin("merge_check", "error_fix", "summary"))
    ok = F.col("ok")
    usable = review.latest_replies(tasks, None, ["task", "subject"]).where(review.usable(ok))
    entry = "array<struct<error_type:string,reason:string,fix:string>>"
    text = F.coalesce(review.text_field(ok, "summary"), review.text_field(ok, "text"), ok["strict"])
    issues = F.from_json(review.text_field(ok, "issues"), "array<string>")
    nothing = F.lit(None).cast("string")
    found = (
        F.when(F.col("task") == "error_fix", F.from_json(review.text_field(ok, "suggestions"), entry))
        .when(F.col("task") == "merge_check", F.transform(issues, lambda i: F.struct(nothing.alias("error_type"), i.alias("reason"), nothing.alias("fix"))))
        .otherwise(F.array(F.struct(nothing.alias("error_type"), nothing.alias("reason"), text.alias("fix"))))
    )
    return usable.select("task", "subject", F.inline(found), ok["confidence"].alias("confidence")).withColumnRenamed("fix", "advice")


def review_outcome(run: ConsolidationRun, store: str, reviewer: Callable[[pd.DataFrame], pd.DataFrame] = no_reviewer) -> DataFrame:
    """Ask the reviewer about a finished run; the replies go to ``store`` first.
    Nothing in them changes a result table.  Without a usable summary, one is
    written from the run's counts."""
    spark = run.spark
    requests = run._keep(advisory_requests(run))
    log = review.reply_log(obtain_replies(requests, store, reviewer, partitions=1))
    advice = run._keep(advice_of(log.join(requests.select("task", "subject"), ["task", "subject"], "left_semi")))
    if not advice.where("task = 'summary'").isEmpty():
        return advice
    counts = F.from_json("subject", "files_scanned long, jd_files long, douyin_files long, unknown_files long, failed_files long")
    sentence = F.format_string("files %d: jd %d, douyin %d, unknown %d, failed %d", *(counts[c] for c in ("files_scanned", "jd_files", "douyin_files", "unknown_files", "failed_files")))
    no_text = F.lit(None).cast("string")
    plain = requests.where("task = 'summary'").select("task", "subject", no_text.alias("error_type"), no_text.alias("reason"), sentence.alias("advice"), F.lit(1.0).alias("confidence"))
    return advice.union(plain)


def advisory_reviews(spark: SparkSession, folder: str, reviewer: Callable[[pd.DataFrame], pd.DataFrame] = no_reviewer) -> DataFrame:
    """Report-only advice on the run of a folder, followed by the advice on single
    files that the reply log holds."""
    store = f"{shared_folder(spark)}/advice-{uuid.uuid4().hex}"
    logged = review.reply_log(spark.read.parquet(f"{folder.rstrip('/')}/review_replies.parquet"))
    return review_outcome(T.run_for(spark, folder), store, reviewer).union(advice_of(logged))
