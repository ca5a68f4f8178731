"""Uploaded objects with their bytes: loose files and ZIP archives.

``decode_uploads`` turns every data file of an inbox into untyped sheet rows
on the executors.  ``listed_files`` picks the current version of each file,
and ``rows_of_files`` gives its rows the file ids of that listing, so both
fit the jobs that read ``export_files`` and ``sheet_rows``.
"""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .catalog import DATA_EXTENSIONS, is_data_file
from .decode import decode_csv, decode_xlsx

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODED = (
    "upload_id long, member string, sheet_idx int, sheet string, row_idx long, cells array<string>, load_error string"
)
_ARROW = pa.schema(
    [
        ("upload_id", pa.int64()),
        ("member", pa.string()),
        ("sheet_idx", pa.int32()),
        ("sheet", pa.string()),
        ("row_idx", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("load_error", pa.string()),
    ]
)
_ROWS_PER_BATCH = 2_000


def is_archive(name: Column) -> Column:
    return F.lower(name).endswith(".zip")


def _accepted(archive: str, member: str) -> bool:
    """Whether an archive member is a data file inside the archive's root."""
    folders, name = posixpath.split(member)
    return (
        posixpath.splitext(name)[1].lower() in DATA_EXTENSIONS
        and not name.startswith(("~$", "."))
        and "__macosx" not in f"{archive}/{folders}".lower().split("/")
        and not member.startswith("/")
        and ".." not in folders.split("/")
    )


def _file_rows(name: str, content: bytes) -> list[tuple]:
    """(sheet_idx, sheet, row_idx, cells, load_error) of one data file."""
    if not name.lower().endswith(".csv"):
        return [row[1:] for row in decode_xlsx(name, content)]
    rows = []
    for _, sheet_idx, sheet, row_idx, cells, error in decode_csv(name, content, missing=frozenset([""])):
        while cells and cells[-1] is None:
            cells.pop()
        rows.append((sheet_idx, sheet, row_idx, cells, error))
    while len(rows) > 1 and not rows[-1][3]:
        rows.pop()
    if rows[0][3] == [] and len(rows) == 1:
        return [(0, "CSV", None, None, None)]
    return rows


def _upload_rows(upload_id: int, name: str, content: bytes | None):
    """Rows of a loose file or of all members of an archive.  Whatever
    cannot be read gives one row with the reason."""
    if content is None:
        yield (upload_id, None, 0, None, None, None, "no content")
    elif not name.lower().endswith(".zip"):
        for row in _file_rows(name, content):
            yield (upload_id, None, *row)
    else:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except Exception as exc:  # a damaged archive must not end the job
            yield (upload_id, None, 0, None, None, None, f"{type(exc).__name__}: {exc}")
            return
        # of members with equal paths the last one counts
        for member, info in {i.filename: i for i in archive.infolist() if _accepted(name, i.filename)}.items():
            try:
                rows = _file_rows(member, archive.read(info))
            except Exception as exc:  # nor must a damaged member
                rows = [(0, None, None, None, f"{type(exc).__name__}: {exc}")]
            for row in rows:
                yield (upload_id, member, *row)


def _decode(batches):
    names = _ARROW.names
    for batch in batches:
        rows = []
        for i in range(batch.num_rows):
            for row in _upload_rows(*(column[i].as_py() for column in batch.columns)):
                rows.append(dict(zip(names, row)))
                if len(rows) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, _ARROW)


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Sheet rows of every data file among ``uploads`` (upload_id, name,
    content); ``member`` is the path inside an archive, null for a loose
    file.  One file at a time is held in memory."""
    data = is_archive(F.col("name")) | names_data_file(F.col("name"))
    return uploads.where(data).select("upload_id", "name", "content").mapInArrow(_decode, DECODED)


def base_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def extension_of(path: Column) -> Column:
    return F.regexp_extract(base_name(path), r"(?s)^.+(\.[^.]*)$", 1)


def names_data_file(name: Column) -> Column:
    return is_data_file(name, base_name(name), extension_of(name))


def listed_files(uploads: DataFrame, decoded: DataFrame) -> DataFrame:
    """The newest version of every file, as an ``export_files`` listing with
    the columns ``upload_id``, ``member`` and ``load_error`` beside it.

    ``uploads`` holds ``upload_id``, ``name``, ``uploaded_at`` and ``size_bytes``.
    A file is a loose upload or an archive member.  A later archive replaces
    only members that it holds too, and an unreadable one replaces nothing.
    The file ids are only stable once the listing is written."""
    files = (
        decoded.groupBy("upload_id", "member")
        .agg(F.max("load_error").alias("load_error"))
        .join(uploads.select("upload_id", "name", "uploaded_at", "size_bytes"), "upload_id")
        .where(~is_archive(F.col("name")) | F.col("member").isNotNull())
        .withColumn("file_key", F.concat_ws("/", "name", "member"))
    )
    newest = Window.partitionBy("file_key").orderBy(F.col("uploaded_at").desc(), F.col("upload_id").desc())
    folders = F.split("file_key", "/")
    folder = F.coalesce(F.try_element_at(folders, F.lit(-2)), F.lit(""))
    at_root = F.col("member").isNotNull() & ~F.contains("member", F.lit("/"))
    return (
        files.withColumn("_version", F.row_number().over(newest))
        .where("_version = 1")
        .select(
            F.monotonically_increasing_id().alias("file_id"),
            "file_key",
            F.col("file_key").alias("path"),
            F.coalesce("member", "name").alias("relative_path"),
            base_name(F.col("file_key")).alias("file"),
            F.when(at_root, F.regexp_replace(folder, r"(?i)\.zip$", "")).otherwise(folder).alias("parent_dir"),
            extension_of(F.col("file_key")).alias("extension"),
            F.when(F.col("member").isNotNull(), F.col("name")).alias("archive"),
            F.col("size_bytes").cast("long").alias("size_bytes"),
            "uploaded_at",
            "upload_id",
            "member",
            "load_error",
        )
    )


def rows_of_files(files: DataFrame, decoded: DataFrame) -> DataFrame:
    """The decoded rows of listed files, in the ``sheet_rows`` shape."""
    ids = files.select("file_id", F.col("upload_id").alias("_upload"), F.col("member").alias("_member"))
    same = (F.col("upload_id") == F.col("_upload")) & F.col("member").eqNullSafe(F.col("_member"))
    return decoded.join(ids, same).select("file_id", "sheet_idx", "sheet", "row_idx", "cells", "load_error")
