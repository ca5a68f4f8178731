"""Apply reviewer replies to keyword categories as the replies arrive.

Replies are read as a stream of Parquet files.  Each micro-batch lands its
replies under ``<state>/replies/batch=<id>`` (overwrite, so a replayed
batch replaces itself and a duplicated log line changes nothing, since
replies are keyed by reply_id) and then recomputes the decisions of the
keyword requests whose subject the batch answers, rewriting the decision
table partitioned by a hash bucket of the subject so only touched buckets
are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import review
from ..operators.classify import CATEGORIES

BUCKETS = 64


def keyword_requests(keyword_rows: DataFrame) -> DataFrame:
    """Per keyword match key among rows the rules leave weak: the display
    form of its first occurrence in source order and its rule category."""
    weak = keyword_rows.where((F.col("rule_category") == "其他") | (F.col("confidence") < 0.7))
    return weak.groupBy("keyword_key").agg(
        F.min_by(F.struct("keyword", "rule_category"), F.struct("file_key", "sheet_idx", "row_idx")).alias("first")
    ).select(
        "keyword_key",
        F.col("first.keyword").alias("keyword"),
        F.col("first.rule_category").alias("rule_category"),
    )


def decide(requests: DataFrame, replies: DataFrame, threshold: float = review.CATEGORY_THRESHOLD) -> DataFrame:
    """category_override decisions of keyword requests from a reply log."""
    log = review.reply_log(replies.where((F.col("task") == "category") & (F.col("platform") == "jd")))
    latest = review.latest_replies(log, "category", ["subject"])
    ok = F.col("ok")
    good = review.usable(ok)
    proposed = F.coalesce(review.text_field(ok, "items[0].category"), review.text_field(ok, "category"))
    accepted = F.coalesce(good & proposed.isin(*CATEGORIES) & (ok["confidence"] >= threshold), F.lit(False))
    joined = requests.join(latest, requests["keyword"] == latest["subject"], "left")
    return joined.select(
        "keyword",
        "rule_category",
        F.when(accepted, proposed).otherwise(F.col("rule_category")).alias("category"),
        accepted.alias("accepted"),
    )


def start_reply_stream(
    spark: SparkSession,
    landing: str,
    reply_schema,
    requests: DataFrame,
    state: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    replies_path = f"{state}/replies"
    decisions_path = f"{state}/decisions"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.limit(1).count() == 0:
            return
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(replies_path)
        log = spark.read.parquet(replies_path).drop("batch")
        subjects = batch.where(F.col("task") == "category").select(F.col("subject").alias("keyword")).distinct()
        bucket = F.pmod(F.xxhash64("keyword"), F.lit(BUCKETS)).cast("int")
        touched = subjects.select(bucket.alias("bucket")).distinct()
        if batch_id == 0:
            wanted = requests
        else:
            wanted = requests.withColumn("bucket", bucket).join(F.broadcast(touched), "bucket", "left_semi").drop("bucket")
        decide(wanted, log).withColumn("bucket", bucket).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("bucket").parquet(decisions_path)

    stream = spark.readStream.schema(reply_schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_decisions(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(f"{state}/decisions").select("keyword", "rule_category", "category", "accepted")
