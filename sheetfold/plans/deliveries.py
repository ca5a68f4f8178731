"""A run over rows that nobody checked: usable ones are loaded, the rest set
aside with every reason, and each delivered row is accounted for."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_folder
from ..sources.inbox import base_name, extension_of, names_data_file
from ..sources.tables import inputs_from_frames
from .monthly_store import NO_REPLIES
from .run import ConsolidationRun

POSITION = ("file_key", "sheet_idx", "row_idx")
CONTENT = (*POSITION, "sheet", "cells", "load_error")


def checked_rows(deliveries: DataFrame) -> DataFrame:
    """Each distinct delivered row once, with ``times`` (how often it came) and
    ``reasons``: why it cannot be used, empty for a good row.

    Reasons: ``not_a_data_file``, ``bad_position`` (no or a negative sheet, a
    negative row), ``marker_with_cells`` (cells without a row) and
    ``duplicate_position`` (other rows claim the same place; none is believed).
    Rows are counted in partial sums, so one that was sent again and again is
    no burden for any task."""
    once = deliveries.groupBy(*CONTENT).agg(F.count("*").alias("times"))
    repeated = once.groupBy(*(F.col(c).alias(f"_{c}") for c in POSITION)).count().where("count > 1")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in POSITION]
    placed = once.join(repeated, same[0] & same[1] & same[2], "left")
    reasons = F.array(
        F.when(~_is_data_file(), "not_a_data_file"),
        F.when(F.col("sheet_idx").isNull() | (F.col("sheet_idx") < 0) | (F.col("row_idx") < 0), "bad_position"),
        F.when(F.col("row_idx").isNull() & F.col("cells").isNotNull(), "marker_with_cells"),
        F.when(F.col("count").isNotNull(), "duplicate_position"),
    )
    return placed.select(*CONTENT, "times", F.array_compact(reasons).alias("reasons"))


def _is_data_file() -> Column:
    return F.coalesce(names_data_file(F.col("file_key")), F.lit(False))


def listing_of(file_keys: DataFrame) -> DataFrame:
    """An ``export_files`` listing of distinct file keys."""
    key = F.col("file_key")
    folder = F.coalesce(F.try_element_at(F.split(key, "/"), F.lit(-2)), F.lit(""))
    return file_keys.select(
        F.monotonically_increasing_id().alias("file_id"), "file_key", key.alias("path"), key.alias("relative_path"),
        base_name(key).alias("file"), folder.alias("parent_dir"), extension_of(key).alias("extension"),
        F.lit(None).cast("string").alias("archive"), F.lit(0).cast("long").alias("size_bytes"),
        F.timestamp_seconds(F.lit(0)).alias("uploaded_at"),
    )


def delivery_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the delivered rows of a folder and account for them per file."""
    deliveries, *rules = (
        spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
        for name in ("row_deliveries", "field_aliases", "category_terms", "platform_markers")
    )
    return load_deliveries(deliveries, *rules, output=output or f"{shared_folder(spark)}/deliveries-{uuid.uuid4().hex}")


def load_deliveries(
    deliveries: DataFrame, field_aliases: DataFrame, category_terms: DataFrame, platform_markers: DataFrame, output: str
) -> DataFrame:
    """Set unusable rows aside, and run on the rest.

    Writes below ``output``: ``checked`` (every distinct row with its reasons, in
    a folder for the good and one for the bad rows), ``export_files.parquet`` and
    ``sheet_rows.parquet`` (the good rows as other jobs read them), and
    ``monthly_merge``.  Returns per ``file_key``, null included, how many rows were
    delivered, loaded, copies and set aside, with the file's platform, month and
    total value.  Rows delivered again change nothing but the copies."""
    spark = deliveries.sparkSession

    def kept(df: DataFrame, name: str, *partitions: str) -> DataFrame:
        df.write.partitionBy(*partitions).parquet(f"{output}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output}/{name}")

    checked = kept(checked_rows(deliveries).withColumn("usable", F.size("reasons") == 0), "checked", "usable")
    files = kept(listing_of(checked.where(_is_data_file()).select("file_key").distinct()), "export_files.parquet")
    loaded = checked.where("usable").join(files.select("file_id", "file_key"), "file_key")
    rows = kept(loaded.select("file_id", "sheet_idx", "sheet", "row_idx", "cells", "load_error"), "sheet_rows.parquet")

    run = ConsolidationRun(
        inputs_from_frames(files, rows, spark.createDataFrame([], NO_REPLIES), field_aliases, category_terms, platform_markers)
    )
    try:
        kept(run.monthly_merge(), "monthly_merge")
        counts = checked.groupBy("file_key").agg(
            F.sum("times").alias("delivered"),
            F.count_if("usable").alias("loaded"),
            F.sum(F.col("times") - 1).alias("copies"),
            F.count_if(~F.col("usable")).alias("quarantined"),
        )
        values = run.keyword_rows.select("file_key", F.col("gmv").alias("value")).union(run.dy_records.select("file_key", "revenue"))
        values = values.groupBy("file_key").agg(F.sum("value").cast("decimal(28,2)").alias("value"))
        facts = run.file_facts.select("file_key", "platform", "month")
        return kept(
            counts.join(facts, "file_key", "left").join(values, "file_key", "left").select(
                "file_key", "platform", "month", "delivered", "loaded", "copies", "quarantined",
                F.coalesce("value", F.lit(0).cast("decimal(28,2)")).alias("value"),
            ),
            "account",
        )
    finally:
        run.release()
