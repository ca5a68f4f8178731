"""From raw uploads (loose files and ZIP archives with their bytes) to results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_folder
from ..sources import inbox
from ..sources.blocks import decode_blocks
from ..sources.tables import inputs_from_frames
from .run import ConsolidationRun

REPLIES = (
    "reply_id long, task string, platform string, subject string, sheet string, file_id long,"
    " raw_reply string, status string, replied_at timestamp"
)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def archive_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows of every data file inside the uploaded ZIP archives."""
    uploads = _read(spark, folder, "raw_uploads")
    return inbox.decode_uploads(uploads.where(inbox.is_archive(F.col("name"))))


def large_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows of the large CSV uploads that are stored in blocks."""
    return decode_blocks(_read(spark, folder, "upload_blocks"))


def import_uploads(spark: SparkSession, uploads: DataFrame, output: str, blocks: DataFrame | None = None) -> None:
    """Decode an inbox into the tables that the other jobs read.

    ``blocks`` adds large CSV files that are stored in blocks.  Writes below
    ``output``: ``export_files.parquet`` (the current version of
    every readable file), ``sheet_rows.parquet`` (their rows) and
    ``incidents.parquet`` (one row per file or archive that cannot be read);
    ``decoded`` and ``listed`` hold the steps between."""

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output}/{name}")
        return spark.read.parquet(f"{output}/{name}")

    rows = inbox.decode_uploads(uploads)
    names = uploads.select("upload_id", "name", "uploaded_at", F.length("content").cast("long").alias("size_bytes"))
    if blocks is not None:
        rows = rows.union(decode_blocks(blocks))
        once = blocks.select("upload_id", "name", "uploaded_at", "block_no", F.length("content").alias("size")).distinct()
        names = names.union(once.groupBy("upload_id", "name", "uploaded_at").agg(F.sum("size")))
    decoded = kept(rows, "decoded")
    listed = kept(inbox.listed_files(names, decoded), "listed")
    readable = listed.where("load_error is null").drop("load_error")
    kept(readable.drop("upload_id", "member"), "export_files.parquet")
    kept(inbox.rows_of_files(readable, decoded), "sheet_rows.parquet")
    incidents = decoded.where("load_error is not null").select("upload_id", "member", "load_error")
    kept(incidents.join(names.drop("size_bytes"), "upload_id"), "incidents.parquet")


def _monthly_of_inbox(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """The merged monthly table over imported uploads, with the rules of ``folder``."""
    inputs = inputs_from_frames(
        _read(spark, output, "export_files"),
        _read(spark, output, "sheet_rows"),
        spark.createDataFrame([], REPLIES),
        *(_read(spark, folder, name) for name in ("field_aliases", "category_terms", "platform_markers")),
    )
    return ConsolidationRun(inputs).monthly_merge()


def raw_upload_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The merged monthly table over an inbox of raw uploads.  The decoded
    tables are written to ``output``, by default a new shared folder."""
    output = output or f"{shared_folder(spark)}/inbox-{uuid.uuid4().hex}"
    import_uploads(spark, _read(spark, folder, "raw_uploads"), output)
    return _monthly_of_inbox(spark, folder, output)


def bulk_upload_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The merged monthly table over an inbox that also holds large CSV files
    in blocks."""
    output = output or f"{shared_folder(spark)}/inbox-{uuid.uuid4().hex}"
    import_uploads(spark, _read(spark, folder, "raw_uploads"), output, blocks=_read(spark, folder, "upload_blocks"))
    return _monthly_of_inbox(spark, folder, output)
