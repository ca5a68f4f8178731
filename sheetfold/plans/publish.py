"""Publishing a run, and keeping stored tables current as uploads arrive.

* :func:`report_sink` writes every result table of a run as its own
  Parquet dataset partitioned by ``run_id`` (a rerun with the same id
  replaces that partition, never appends) and writes a manifest last.
* :func:`consolidate_run` is the whole job: publish, then return the run's
  overview counts.
* :func:`upsert_keyword_rows` merges fresh results into a stored table,
  rewriting only the partitions a batch touches; :mod:`monthly_store` keeps the
  monthly table.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_folder, table_exists
from ..sources.tables import inputs_from_frames
from . import monthly_store
from . import tables as T
from .monthly_store import stored_rows
from .run import ConsolidationRun

OUTPUT_TABLES = (
    # (table name, platform it belongs to or None, function of the run)
    ("detection", None, lambda r: r.file_facts.select("file_key", "relative_path", "platform", "topic", "source", "confidence", "needs_confirm", "month")),
    ("keyword_clean", "jd", lambda r: r.keyword_clean()),
    ("keyword_monthly", "jd", lambda r: r.keyword_category_monthly()),
    ("keyword_rankings", "jd", lambda r: r.top_k()),
    ("sheet_report", "jd", lambda r: r.sheet_quality()),
    ("product_detail", "douyin", lambda r: r.product_reports()),
    ("product_fine_monthly", "douyin", lambda r: r.product_fine_monthly()),
    ("product_monthly", "douyin", lambda r: r.product_category_monthly()),
    ("product_failures", "douyin", lambda r: r.product_failures()),
    ("monthly_merge", None, lambda r: r.monthly_merge()),
    ("ranking_merge", None, lambda r: r.top_k_merge()),
    ("errors", None, lambda r: r.error_report()),
    ("manual_queue", None, lambda r: r.manual_queue()),
    ("unclassified_jd", "jd", lambda r: r.unclassified_rows().where(F.col("platform") == "jd")),
    ("unclassified_douyin", "douyin", lambda r: r.unclassified_rows().where(F.col("platform") == "douyin")),
)

REVIEW_TABLES = (
    ("category_review", lambda r: r.category_override()),
    ("audit_log", lambda r: r.audit_log()),
)


def _write_partition(df: DataFrame, path: str, run_id: str) -> int:
    """Replace the ``run_id`` partition of a dataset, also by no rows at all;
    returns the number of rows written."""
    part = f"{path}/run_id={quote(run_id, safe=' ')}"
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(part)
    return df.sparkSession.read.schema(df.schema).parquet(part).count()


def publish_run(run: ConsolidationRun, output: str, run_id: str) -> DataFrame:
    """Write every table of ``run`` under ``output`` and return the manifest."""
    spark = run.spark
    counts = {
        row["platform"]: row["n"]
        for row in run.routed_files.groupBy("platform").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    entries = []
    for name, platform, build in OUTPUT_TABLES:
        if platform is not None and not counts.get(platform):
            continue
        entries.append((name, run_id, _write_partition(build(run), f"{output}/{name}", run_id)))
    if run.review:
        for name, build in REVIEW_TABLES:
            entries.append((name, run_id, _write_partition(build(run), f"{output}/{name}", run_id)))
    manifest = spark.createDataFrame(entries, "table_name string, run_id string, row_count bigint")
    _write_partition(manifest.drop("run_id"), f"{output}/_manifest", run_id)
    return spark.read.schema(manifest.schema).parquet(f"{output}/_manifest").where(F.col("run_id") == run_id).select(
        "table_name", "run_id", "row_count"
    )


def report_sink(
    spark: SparkSession, folder: str, run_id: str = "run-1", output: str | None = None, review_on: bool = False
) -> DataFrame:
    """Publish every result table of a run and return its manifest."""
    output = output or f"{shared_folder(spark)}/published"
    return publish_run(T.run_for(spark, folder, review=review_on), output.rstrip("/"), run_id)


def consolidate_run(
    spark: SparkSession, folder: str, run_id: str = "run-1", output: str | None = None, review_on: bool = False
) -> DataFrame:
    """The whole job: publish every table, then return the overview counts."""
    report_sink(spark, folder, run_id, output, review_on)
    return T.run_for(spark, folder, review=review_on).overview_counts()


# ------------------------------------------------------------------ upserts
def upload_batches(export_files: DataFrame, batches: int) -> DataFrame:
    """Number the uploads 1..batches in uploaded_at order, in batches of
    about equal size.  The cut points are approximate quantiles of the
    upload time (``batches - 1`` values), so no task ever holds the whole
    listing; uploads sharing a cut-point instant fall in the same batch."""
    seconds = F.col("uploaded_at").cast("double")
    fractions = [i / batches for i in range(1, batches)]
    cuts = export_files.agg(
        F.percentile_approx(seconds, F.array(*[F.lit(f) for f in fractions]) if fractions else F.array(F.lit(1.0)), 10000).alias("_cuts")
    )
    numbered = export_files.crossJoin(F.broadcast(cuts)).withColumn(
        "batch", (F.size(F.filter("_cuts", lambda c: c < seconds)) + 1).cast("int")
    )
    if not fractions:
        numbered = numbered.withColumn("batch", F.lit(1))
    return numbered.drop("_cuts")


KEYWORD_TARGET_COLUMNS = [
    "file_id",
    "month",
    "file_key",
    "sheet",
    "row_idx",
    "keyword",
    "search_users",
    "searches",
    "click_users",
    "clicks",
    "gmv",
    "deals",
    "listings",
    "category",
    "confidence",
]


def _bucket(file_key: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(file_key), F.lit(buckets)).cast("int")


def upsert_keyword_rows(
    spark: SparkSession,
    target: str,
    uploads: DataFrame,
    sheet_rows: DataFrame,
    field_aliases: DataFrame,
    category_terms: DataFrame,
    platform_markers: DataFrame,
    review_replies: DataFrame,
    buckets: int = 64,
) -> None:
    """Merge one batch of uploads into a stored keyword table.

    The target is partitioned by a hash bucket of file_key.  Only buckets
    holding a file_key of the batch are rewritten: each keeps the stored
    rows of file keys whose stored version is newer than the batch's (or
    that the batch does not touch) and takes the batch's rows for the rest.
    Rows of a replaced version disappear whole, including sheets and rows
    the new version no longer has; applying a batch twice changes nothing.
    """
    inputs = inputs_from_frames(uploads, sheet_rows, review_replies, field_aliases, category_terms, platform_markers)
    run = ConsolidationRun(inputs)
    try:
        fresh_rows = run.keyword_rows.select(*KEYWORD_TARGET_COLUMNS)
        batch_versions = run.catalog.select(
            "file_key", F.col("file_id").alias("_new_id"), F.col("uploaded_at").alias("_new_at")
        )
        stored = stored_rows(spark, target, "file_key") if table_exists(spark, target) else None
        touched = batch_versions.select(_bucket(F.col("file_key"), buckets).alias("bucket")).distinct()
        if stored is None:
            merged = fresh_rows.withColumn("uploaded_at", F.lit(None).cast("timestamp"))
            merged = merged.join(batch_versions, "file_key").select(
                *KEYWORD_TARGET_COLUMNS, F.col("_new_at").alias("uploaded_at")
            )
        else:
            old = stored.join(F.broadcast(touched), "bucket", "left_semi").drop("bucket")
            stored_versions = old.select("file_key", F.col("file_id").alias("_old_id"), F.col("uploaded_at").alias("_old_at")).distinct()
            versions = batch_versions.join(stored_versions, "file_key", "full")
            newer_stored = (F.col("_old_at") > F.col("_new_at")) | (
                (F.col("_old_at") == F.col("_new_at")) & (F.col("_old_id") >= F.col("_new_id"))
            )
            winner = versions.select(
                "file_key",
                F.when(F.col("_new_id").isNull() | newer_stored, F.col("_old_id")).otherwise(F.col("_new_id")).alias("_keep_id"),
            )
            keep_old = old.join(winner, (old["file_key"] == winner["file_key"]) & (old["file_id"] == winner["_keep_id"]), "left_semi")
            fresh = fresh_rows.join(batch_versions, "file_key").select(*KEYWORD_TARGET_COLUMNS, F.col("_new_at").alias("uploaded_at"))
            keep_new = fresh.join(winner, (fresh["file_key"] == winner["file_key"]) & (fresh["file_id"] == winner["_keep_id"]), "left_semi")
            merged = keep_old.select(*KEYWORD_TARGET_COLUMNS, "uploaded_at").unionByName(keep_new)
            # the merged buckets are read from the target, so land them first
            staging = f"{target}__staging"
            merged.withColumn("bucket", _bucket(F.col("file_key"), buckets)).write.mode("overwrite").parquet(staging)
            merged = spark.read.parquet(staging).drop("bucket")
        (
            merged.withColumn("bucket", _bucket(F.col("file_key"), buckets))
            .unionByName(touched, allowMissingColumns=True)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(target)
        )
    finally:
        run.release()


def file_version_upsert(spark: SparkSession, folder: str, batches: int = 3, target: str | None = None) -> DataFrame:
    """Apply all uploads in ``batches`` upload-ordered batches to a stored
    keyword table and return the table."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

    target = target or f"{shared_folder(spark)}/keyword_store-{id(spark):x}-{abs(hash(folder)):x}"
    numbered = upload_batches(read("export_files"), batches)
    for b in range(1, batches + 1):
        batch = numbered.where(F.col("batch") == b).drop("batch")
        upsert_keyword_rows(
            spark, target, batch, read("sheet_rows"), read("field_aliases"), read("category_terms"),
            read("platform_markers"), read("review_replies"),
        )
    return stored_rows(spark, target, "file_key").select(*KEYWORD_TARGET_COLUMNS)


def monthly_table_merge(spark: SparkSession, folder: str, batches: int = 3, store: str | None = None) -> DataFrame:
    """Apply all uploads in ``batches`` upload-ordered runs to a stored monthly
    table and return it."""

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

    store = store or f"{shared_folder(spark)}/monthly-{uuid.uuid4().hex}"
    numbered = upload_batches(read("export_files"), batches)
    rules = [read(name) for name in ("field_aliases", "category_terms", "platform_markers")]
    for b in range(1, batches + 1):
        monthly_store.apply_uploads(store, numbered.where(F.col("batch") == b).drop("batch"), read("sheet_rows"), *rules, run_number=b)
    return monthly_store.current_monthly(spark, store)
