"""Catalog queries against their reference SQL run by DuckDB."""

import duckdb
import pytest

from sheetfold.plans import tables as T
from sheetfold.sources.catalog import ARCHIVE_MEMBER_CHECK_SQL, CURRENT_DATA_FILES_SQL, UNUSABLE_ROWS_SQL


def _duck(folder, sql):
    con = duckdb.connect()
    for name in ("export_files", "sheet_rows"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.sql(sql).fetchall()


def _norm(rows, width):
    return sorted(tuple(str(v) if v is not None else None for v in r[:width]) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    "name,sql,width",
    [
        ("file_catalog", CURRENT_DATA_FILES_SQL, 7),
        ("archive_expand", ARCHIVE_MEMBER_CHECK_SQL, 5),
        ("input_validation", UNUSABLE_ROWS_SQL, 5),
    ],
)
def test_matches_reference_sql(spark, data_dir, scale, name, sql, width):
    folder = f"{data_dir}/{scale}"
    got = getattr(T, name)(spark, folder).collect()
    assert _norm(got, width) == _norm(_duck(folder, sql), width)


def test_odd_rows_are_reported(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    made_up = spark.read.parquet(f"{folder}/sheet_rows.parquet").limit(3)
    # made-up damage for the test: a negative row index, an orphan file, a copy
    from pyspark.sql import functions as F

    bad = made_up.withColumn("row_idx", F.lit(-1).cast("long")).unionByName(
        made_up.withColumn("file_id", F.lit(-99).cast("long"))
    ).unionByName(made_up)
    from sheetfold.sources.catalog import input_problems

    rows = input_problems(spark.read.parquet(f"{folder}/export_files.parquet"), made_up.unionByName(bad)).collect()
    reasons = {r["reason"] for r in rows}
    assert {"bad_position", "orphan_row", "duplicate_position"} <= reasons
