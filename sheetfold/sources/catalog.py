"""The file catalog: which uploads are current data files.

A data file has a spreadsheet or CSV extension (any letter case), no path
segment named ``__MACOSX`` and a name that does not start with ``~$`` (an
editor lock file) or a dot.  A corrected export is uploaded again under the
same ``file_key``; the current version is the latest upload, ties broken by
the larger ``file_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DATA_EXTENSIONS = (".xlsx", ".xls", ".csv")


def is_data_file(file_key: Column, file: Column, extension: Column) -> Column:
    junk_folder = F.exists(F.split(file_key, "/"), lambda s: F.lower(s) == "__macosx")
    lock_or_hidden = file.startswith("~$") | file.startswith(".")
    return F.lower(extension).isin(*DATA_EXTENSIONS) & ~junk_folder & ~lock_or_hidden


def version_order() -> list[Column]:
    """Newest upload first; the larger file_id wins a tie."""
    return [F.col("uploaded_at").desc(), F.col("file_id").desc()]


def file_catalog(export_files: DataFrame) -> DataFrame:
    """One row per current data file."""
    data = export_files.where(is_data_file(F.col("file_key"), F.col("file"), F.col("extension")))
    newest = Window.partitionBy("file_key").orderBy(*version_order())
    return (
        data.withColumn("_version", F.row_number().over(newest))
        .where(F.col("_version") == 1)
        .select(
            "file_id",
            "file_key",
            "relative_path",
            "file",
            "parent_dir",
            F.lower("extension").alias("extension"),
            "archive",
            "uploaded_at",
        )
    )


def archive_members(export_files: DataFrame) -> DataFrame:
    """Accept or reject every member of an uploaded ZIP archive.

    A member is accepted when it is a data file and its path stays inside
    the archive root (no leading ``/``, no ``..`` segment).  Nested archives
    are never opened, so a ``.zip`` member is junk.
    """
    members = export_files.where(F.col("archive").isNotNull())
    data = is_data_file(F.col("file_key"), F.col("file"), F.col("extension"))
    escapes = F.col("relative_path").startswith("/") | F.exists(
        F.split("relative_path", "/"), lambda s: s == ".."
    )
    accepted = data & ~escapes
    reason = F.when(~data, "junk").when(escapes, "unsafe_path")
    return members.select(
        "archive",
        "relative_path",
        "file_id",
        accepted.alias("accepted"),
        F.when(~accepted, reason).alias("reason"),
    )


def input_problems(export_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows a job cannot use, one row per (row, reason).

    Reasons: ``orphan_row`` (no such upload), ``not_a_data_file``,
    ``bad_position`` (negative sheet or row index), ``duplicate_position``
    (every member of a repeated (file_id, sheet_idx, row_idx)) and
    ``marker_with_cells`` (a marker row, null row_idx, carrying cells).
    """
    files = export_files.select(
        "file_id", is_data_file(F.col("file_key"), F.col("file"), F.col("extension")).alias("_data")
    )
    rows = sheet_rows.select(
        "file_id", "sheet_idx", "row_idx", F.col("cells").isNotNull().alias("_has_cells")
    )
    keys = ["file_id", "sheet_idx", "row_idx"]
    # Counting first keeps a heavily repeated position to one partial
    # aggregate per task; the join back then lists every member.
    repeated = rows.groupBy(*keys).count().where(F.col("count") > 1).select(
        *[F.col(k).alias("_" + k) for k in keys], F.col("count").alias("_copies")
    )
    same = [rows[k].eqNullSafe(repeated["_" + k]) for k in keys]
    checked = (
        rows.join(repeated, same[0] & same[1] & same[2], "left")
        .drop(*["_" + k for k in keys])
        .join(files, "file_id", "left")
    )
    reasons = F.array(
        F.when(F.col("_data").isNull(), F.lit("orphan_row")),
        F.when(F.col("_data") == F.lit(False), F.lit("not_a_data_file")),
        F.when((F.col("sheet_idx") < 0) | (F.col("row_idx") < 0), F.lit("bad_position")),
        F.when(F.col("_copies").isNotNull(), F.lit("duplicate_position")),
        F.when(F.col("row_idx").isNull() & F.col("_has_cells"), F.lit("marker_with_cells")),
    )
    return checked.select(
        F.lit("sheet_rows").alias("source"),
        "file_id",
        "sheet_idx",
        "row_idx",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
    )


# Reference SQL (DuckDB, input tables registered as views under their names)
# stating the same results as file_catalog, archive_members and input_problems.
_IS_DATA_SQL = (
    "(lower(extension) IN ('.xlsx', '.xls', '.csv')"
    " AND NOT list_contains(list_transform(string_split(file_key, '/'), lambda s: lower(s)), '__macosx')"
    " AND NOT starts_with(file, '~$') AND NOT starts_with(file, '.'))"
)

CURRENT_DATA_FILES_SQL = f"""
SELECT file_id, file_key, relative_path, file, parent_dir, lower(extension) AS extension, archive, uploaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_key ORDER BY uploaded_at DESC, file_id DESC) AS version
    FROM export_files
    WHERE {_IS_DATA_SQL}
)
WHERE version = 1
"""

ARCHIVE_MEMBER_CHECK_SQL = f"""
SELECT archive, relative_path, file_id,
       is_data AND NOT escapes AS accepted,
       CASE WHEN is_data AND NOT escapes THEN NULL WHEN NOT is_data THEN 'junk' ELSE 'unsafe_path' END AS reason
FROM (
    SELECT *, {_IS_DATA_SQL} AS is_data,
           starts_with(relative_path, '/') OR list_contains(string_split(relative_path, '/'), '..') AS escapes
    FROM export_files
    WHERE archive IS NOT NULL
)
"""

UNUSABLE_ROWS_SQL = f"""
WITH files AS (SELECT file_id, {_IS_DATA_SQL} AS is_data FROM export_files),
rows AS (
    SELECT r.file_id, r.sheet_idx, r.row_idx, r.cells IS NOT NULL AS has_cells, f.is_data,
           count(*) OVER (PARTITION BY r.file_id, r.sheet_idx, r.row_idx) AS copies
    FROM sheet_rows r LEFT JOIN files f ON r.file_id = f.file_id
)
SELECT 'sheet_rows' AS source, file_id, sheet_idx, row_idx, 'orphan_row' AS reason FROM rows WHERE is_data IS NULL
UNION ALL
SELECT 'sheet_rows', file_id, sheet_idx, row_idx, 'not_a_data_file' FROM rows WHERE is_data = false
UNION ALL
SELECT 'sheet_rows', file_id, sheet_idx, row_idx, 'bad_position' FROM rows WHERE sheet_idx < 0 OR row_idx < 0
UNION ALL
SELECT 'sheet_rows', file_id, sheet_idx, row_idx, 'duplicate_position' FROM rows WHERE copies > 1
UNION ALL
SELECT 'sheet_rows', file_id, sheet_idx, row_idx, 'marker_with_cells' FROM rows WHERE row_idx IS NULL AND has_cells
"""
