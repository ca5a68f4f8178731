"""CSV files stored in blocks, against the decoder of whole files.  All files
are made up for the test."""

import random
from datetime import datetime

from sheetfold.plans.inbox import import_uploads
from sheetfold.sources.blocks import decode_blocks
from sheetfold.sources.inbox import decode_uploads

FIRST = 'a,"b ""x""\r\n,",c\r\n'


def cut(rng, content, longest):
    """Blocks of random sizes; the first holds a whole byte-order mark."""
    parts, at = [], 0
    while at < len(content) or not parts:
        size = rng.randint(1, longest) + (3 if at == 0 else 0)
        parts.append(content[at : at + size])
        at += size
    return parts


def stored(spark, files, longest, seed=1):
    rng = random.Random(seed)
    rows = []
    for upload, content in enumerate(files):
        parts = cut(rng, content, longest)
        rows += [(upload, i, len(parts), f"in/京东数据/{upload}.csv", datetime(2024, 5, 1), p) for i, p in enumerate(parts)]
    rows += rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "upload_id long, block_no int, blocks int, name string, uploaded_at timestamp, content binary")


def whole(spark, files):
    rows = [(i, f"in/京东数据/{i}.csv", datetime(2024, 5, 1), c) for i, c in enumerate(files)]
    return spark.createDataFrame(rows, "upload_id long, name string, uploaded_at timestamp, content binary")


def rows_of(decoded):
    return sorted((r.upload_id, r.member, r.sheet_idx, r.sheet or "", -1 if r.row_idx is None else r.row_idx, r.cells, r.load_error is None) for r in decoded.collect())


def test_blocks_decode_like_whole_files(spark):
    rng = random.Random(7)
    # Signs in any order: stray quotes, open quotes, line breaks of every kind, blank lines.
    noise = ["".join(rng.choices(['"', ",", "\r\n", "\n", "\r", "a", "牙", ' "', '""'], [3, 4, 1, 2, 1, 5, 3, 1, 1], k=150)) for _ in range(60)]
    files = [(FIRST + n).encode() for n in noise] + [("﻿" + '"q",2\n' + n).encode() for n in noise[:10]]
    files += [b"", b"\n\n", b",,\n,\n", b"a\n,,\n\n,", b'"' + b"long " * 300 + b'"\nb', "牙,b\n".encode("gb18030"), b"a,b\n" * 40 + b"\xff"]
    expected = rows_of(decode_uploads(whole(spark, files)))
    for longest in (3, 40, 5000):
        assert rows_of(decode_blocks(stored(spark, files, longest))) == expected


def test_upload_without_a_block_is_one_incident(spark):
    blocks = stored(spark, [b"a,b\n1,2\n" * 9, b"c\n3\n" * 9], 10)
    got = decode_blocks(blocks.where("not (upload_id = 0 and block_no = 2)")).collect()
    assert [r.load_error is None for r in got if r.upload_id == 0] == [False]
    assert len([r for r in got if r.upload_id == 1]) == 18
    assert decode_blocks(blocks.limit(0)).count() == 0


def test_blocks_are_imported_beside_whole_uploads(spark, tmp_path):
    files = ["关键词,成交金额\n牙刷,5\n".encode()]
    loose = whole(spark, files).selectExpr("upload_id + 100 as upload_id", "concat('loose/', name) as name", "uploaded_at", "content")
    import_uploads(spark, loose, str(tmp_path), blocks=stored(spark, files, 8))
    listing = spark.read.parquet(f"{tmp_path}/export_files.parquet")
    assert sorted((r.file_key, r.size_bytes) for r in listing.collect()) == [("in/京东数据/0.csv", len(files[0])), ("loose/in/京东数据/0.csv", len(files[0]))]
    rows = spark.read.parquet(f"{tmp_path}/sheet_rows.parquet").groupBy("file_id").count().collect()
    assert [r["count"] for r in rows] == [2, 2]
