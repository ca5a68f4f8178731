"""Applying reviewer replies to weak rule results.

Weak results (other or low-confidence categories, unresolved columns,
files without platform or month) become review requests.  A reviewer (a
model, a person or a stored log) answers with free text; the reply used
for a request is its latest reply with status ok, parsed into a JSON
object.  Each task then accepts or rejects the proposal by an allow-list
and a confidence threshold, and the rule result stands when it is
rejected or no usable reply exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.replies import parse_reply

ALLOWED_PLATFORMS = ("jd", "douyin")
SHEET_TYPES = ("data", "summary", "instruction", "empty", "unknown")

# Default acceptance thresholds per task.
CATEGORY_THRESHOLD = 0.70
PLATFORM_THRESHOLD = 0.75
COLUMN_THRESHOLD = 0.80
MONTH_THRESHOLD = 0.85


def reply_log(review_replies: DataFrame) -> DataFrame:
    """Replies with duplicate log lines collapsed and ok replies parsed."""
    unique = review_replies.dropDuplicates(["reply_id"])
    parsed = F.when(F.col("status") == "ok", parse_reply(F.col("raw_reply")))
    return unique.withColumn("parsed", parsed)


def latest_replies(log: DataFrame, task: str | None, keys: list[str]) -> DataFrame:
    """Per request key: the latest ok reply (``ok``) and the latest failed
    one (``failed``: status error or timeout), each a struct or null.
    ``task`` None keeps replies of every task (put task in ``keys``)."""
    order = F.struct("replied_at", "reply_id")
    body = F.struct(
        "reply_id",
        "raw_reply",
        "replied_at",
        F.col("parsed.json").alias("json"),
        F.col("parsed.strict").alias("strict"),
        F.col("parsed.confidence").alias("confidence"),
    )
    mine = log if task is None else log.where(F.col("task") == task)
    ok = mine.where(F.col("status") == "ok").groupBy(*keys).agg(F.max_by(body, order).alias("ok"))
    failed = (
        mine.where(F.col("status").isin("error", "timeout"))
        .groupBy(*keys)
        .agg(F.max_by(F.struct("reply_id", "raw_reply", "replied_at"), order).alias("failed"))
    )
    return ok.join(failed, keys, "full")


def usable(reply: Column) -> Column:
    return reply.isNotNull() & reply["json"].isNotNull()


def decision_status(ok_reply: Column, failed_reply: Column, accepted: Column) -> tuple[Column, Column]:
    """(override status, audit status) of one request."""
    good = usable(ok_reply)
    override = F.when(good, F.when(accepted, "accepted").otherwise("rejected")).otherwise("skipped")
    audit = (
        F.when(good, F.when(accepted, "accepted").otherwise("rejected"))
        .when(ok_reply.isNotNull() | failed_reply.isNotNull(), "error")
        .otherwise("skipped")
    )
    return override, audit


def used_reply(ok_reply: Column, failed_reply: Column) -> Column:
    """The reply an audit event points at: the latest ok reply, else the
    latest failed one."""
    return F.coalesce(
        F.when(ok_reply.isNotNull(), F.struct(ok_reply["reply_id"].alias("reply_id"), ok_reply["raw_reply"].alias("raw_reply"), ok_reply["replied_at"].alias("replied_at"))),
        F.when(failed_reply.isNotNull(), F.struct(failed_reply["reply_id"].alias("reply_id"), failed_reply["raw_reply"].alias("raw_reply"), failed_reply["replied_at"].alias("replied_at"))),
    )


def text_field(reply: Column, path: str) -> Column:
    return F.get_json_object(reply["strict"], "$." + path)


def is_json_true(reply: Column, path: str) -> Column:
    """True only for a JSON boolean true (the text "true" does not count)."""
    value = F.variant_get(F.parse_json(reply["strict"]), "$." + path, "variant")
    return F.coalesce(F.to_json(value) == "true", F.lit(False))
