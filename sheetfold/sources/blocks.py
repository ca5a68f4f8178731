"""Large CSV uploads that are stored in blocks, decoded by many tasks.

A block can end anywhere: inside a record, a quoted cell or a character.  What
a byte means depends on all bytes before it, yet no task has to read them all:

1. Every block is scanned by itself, for each state that the text may be in
   where the block starts.  The scans soon agree, so this costs little more than one.
2. The few numbers found are chained per upload, which gives every block its true
   first state and the number of its first row.
3. Each block takes over the end of its last record from the blocks behind
   it, and is then decoded as a CSV text of its own.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What the next byte belongs to: a new record, a new cell, a cell without
# quotes, a quoted cell, or what follows a quote inside a quoted cell.
RECORD, CELL, PLAIN, QUOTED, CLOSED = range(5)
MARKS = re.compile(rb'[",\r\n]')

_ROWS_PER_BATCH = 2_000
_PARSED = "upload_id long, row_idx long, cells array<string>, load_error string"


def record_ends(block: bytes, state: int, known: frozenset[int] = frozenset()) -> tuple[list[tuple[int, bool]], int | None]:
    """Places behind each record that ends in a block, and the state at its end.

    A place comes with whether the record counts as a row; empty lines do not.
    The scan stops at a place of ``known``, with no state."""
    ends, at = [], 0
    for mark in MARKS.finditer(block):
        place, sign = mark.start(), mark.group()
        if place > at and state != QUOTED:
            state = PLAIN
        if state == QUOTED:
            if sign == b'"':
                state = CLOSED
        elif sign == b'"':
            state = PLAIN if state == PLAIN else QUOTED
        elif sign == b",":
            state = CELL
        else:
            ends.append((place + 1, state != RECORD))
            state = RECORD
            if place + 1 in known:
                return ends, None
        at = place + 1
    return ends, PLAIN if at < len(block) and state != QUOTED else state


def scan_block(block: bytes, first: bool) -> list[tuple[int, int, int, int]]:
    """For each state at the start of a block: the state at its end, the place behind
    the first record that ends in it (-1: none does), the rows up to there, and
    all rows that end in it."""
    mark = len(BOM_UTF8) if first and block.startswith(BOM_UTF8) else 0
    ends, last = record_ends(block[mark:], RECORD)
    ends = [(place + mark, row) for place, row in ends]
    after, rows = {}, 0
    for place, row in reversed(ends):
        after[place] = rows
        rows += row
    found = [(last, *(ends[0] if ends else (-1, 0)), rows)]
    for state in (CELL, PLAIN, QUOTED, CLOSED):
        own, end = record_ends(block, state, frozenset(after))
        total = sum(row for _, row in own) + (after[own[-1][0]] if end is None else 0)
        found.append((last if end is None else end, *(own[0] if own else (-1, 0)), total))
    return [tuple(map(int, f)) for f in found]


def chain_blocks(scans: pd.DataFrame) -> pd.DataFrame:
    """Where the records of one upload start, from the scans of its blocks.

    ``lead`` bytes of a block belong to the last record of block ``owner``; the
    rest starts with row ``first_row``.  An upload that lacks a block gives one row
    with the ``problem``."""
    scans = scans.drop_duplicates("block_no").sort_values("block_no")
    upload, blocks = int(scans.upload_id.iloc[0]), int(scans.blocks.max())
    columns = ["upload_id", "block_no", "owner", "lead", "first_row", "problem"]
    if scans.block_no.tolist() != list(range(blocks)):
        return pd.DataFrame([(upload, -1, -1, 0, 0, f"{len(scans)} of {blocks} blocks found")], columns=columns)
    planned, state, owner, rows = [], RECORD, 0, 0
    for number, size, found in zip(scans.block_no, scans["size"], scans.found):
        end, first, first_rows, all_rows = found[4 * state : 4 * state + 4]
        if number == 0:
            lead, first_row = 0, 0
        elif first < 0:
            lead, first_row = size, rows
        else:
            lead, first_row = first, rows + first_rows
        planned.append((upload, number, owner, lead, first_row, None))
        if first >= 0:
            owner = number
        state, rows = end, rows + all_rows
    return pd.DataFrame(planned, columns=columns)


def csv_rows(content: bytes) -> list[list[str | None]]:
    """Cells of each row of a CSV text: null for an empty cell, none behind the
    last filled one; lines without any character are left out."""
    csv.field_size_limit(1 << 31)
    rows = []
    for row in csv.reader(io.StringIO(content.decode(), newline="")):
        if row:
            cells = [c or None for c in row]
            while cells and cells[-1] is None:
                cells.pop()
            rows.append(cells)
    return rows


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("upload_id", pa.int64()), ("row_idx", pa.int64()), ("cells", pa.list_(pa.string())), ("load_error", pa.string())]
    )
    for batch in batches:
        for upload, first_row, content, ends in zip(*(column.to_pylist() for column in batch.columns)):
            content = b"".join([content, *(e["part"] for e in ends or [])])
            try:
                rows = csv_rows(content.removeprefix(BOM_UTF8) if first_row == 0 else content)
            except (UnicodeDecodeError, csv.Error) as exc:
                yield pa.RecordBatch.from_pylist([{"upload_id": upload, "load_error": f"{type(exc).__name__}: {exc}"}], schema)
                continue
            for start in range(0, len(rows), _ROWS_PER_BATCH):
                part = rows[start : start + _ROWS_PER_BATCH]
                numbers = range(first_row + start, first_row + start + len(part))
                columns = [[upload] * len(part), numbers, part, [None] * len(part)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def decode_blocks(blocks: DataFrame) -> DataFrame:
    """Sheet rows of CSV files stored in blocks, as ``decode_uploads`` gives them
    for whole files.

    ``blocks`` holds ``upload_id``, ``block_no`` from 0, ``blocks`` (how many the
    upload has) and ``content``; a block may be there more than once.  Only a
    byte-order mark must not be split.  An upload that lacks a block or is not
    UTF-8 gives one row with the reason.  The decoded rows are written to the
    shared folder once, because an error in the last block takes back the rows of all others."""

    @F.pandas_udf("array<int>")
    def scanned(contents: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([[n for f in scan_block(c, i == 0) for n in f] for c, i in zip(contents, numbers)], dtype=object)

    spark = blocks.sparkSession
    folder = f"{shared_folder(spark)}/blocks-{uuid.uuid4().hex}"
    scans = blocks.select("upload_id", "block_no", "blocks", F.length("content").alias("size"), scanned("content", "block_no").alias("found"))
    scans.groupBy("upload_id").applyInPandas(
        chain_blocks, "upload_id long, block_no int, owner int, lead int, first_row long, problem string"
    ).write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")

    key = ["upload_id", "block_no"]
    placed = blocks.groupBy(*key).agg(F.first("content").alias("content")).join(plan.where("problem is null"), key)
    ends = (
        placed.where("lead > 0")
        .select("upload_id", F.col("owner").alias("block_no"), F.struct(F.col("block_no").alias("number"), F.expr("substring(content, 1, lead)").alias("part")).alias("end"))
        .groupBy(*key)
        .agg(F.array_sort(F.collect_list("end")).alias("ends"))
    )
    texts = placed.join(ends, key, "left").select("upload_id", "first_row", F.expr("substring(content, lead + 1)").alias("content"), "ends")
    texts.where("length(content) > 0 or ends is not null").mapInArrow(_parse, _PARSED).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    found = rows.groupBy("upload_id").agg(
        F.max("load_error").alias("error"), F.max(F.when(F.size("cells") > 0, F.col("row_idx"))).alias("last_filled")
    )
    problems = plan.groupBy("upload_id").agg(F.max("problem").alias("problem"))
    uploads = problems.join(found, "upload_id", "left").select("upload_id", F.coalesce("problem", "error").alias("error"), "last_filled")
    no_text, sheet = F.lit(None).cast("string"), F.lit("CSV")
    good = rows.join(uploads.where("error is null"), "upload_id").where("row_idx <= last_filled").select(
        "upload_id", no_text.alias("member"), F.lit(0).alias("sheet_idx"), sheet.alias("sheet"), "row_idx", "cells", no_text.alias("load_error")
    )
    other = uploads.where("error is not null or last_filled is null").select(
        "upload_id", no_text.alias("member"), F.lit(0).alias("sheet_idx"), F.when(F.col("error").isNull(), sheet).alias("sheet"),
        F.lit(None).cast("long").alias("row_idx"), F.lit(None).cast("array<string>").alias("cells"), F.col("error").alias("load_error"),
    )
    return good.union(other)
