"""Keep the merged monthly table current while uploads arrive.

The upload listing is read as a stream of Parquet files (one or more
listing rows per file, in upload order).  Each micro-batch
parses its own uploads only and rewrites the months that they touch (see
:mod:`sheetfold.plans.monthly_store`).  A micro-batch replayed after a restart
finds its uploads applied and changes nothing, or applies them if it had failed.

Progress lives in the checkpoint folder; both folders must be on storage
every executor shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans import monthly_store


def start_upload_stream(
    spark: SparkSession,
    landing: str,
    listing_schema,
    sheet_rows: DataFrame,
    field_aliases: DataFrame,
    category_terms: DataFrame,
    platform_markers: DataFrame,
    state: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once every landed
    listing file is processed."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            monthly_store.apply_uploads(
                state, batch, sheet_rows, field_aliases, category_terms, platform_markers, run_number=batch_id + 1
            )

    stream = (
        spark.readStream.schema(listing_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_monthly(spark: SparkSession, state: str) -> DataFrame:
    """The merged monthly table the stream keeps current."""
    return monthly_store.current_monthly(spark, state).drop("source_files", "updated_run")
