"""Values, replies and stored rows that must neither get lost nor linger."""

from pyspark.sql import functions as F
from sheetfold.functions.text import nfkc_strip
from sheetfold.plans.publish import _write_partition

# Replies made up for the test: a number no float holds, brackets nested
# too deeply for a parser, half of a surrogate pair, prose around an object.
REPLIES = {
    "huge": ('{"confidence": 1' + "0" * 400 + "}", 0.0),
    "deep": ("[" * 100_000, None),
    "half": ('{"a": "\\ud800", "confidence": 0.5}', 0.5),
    "prose": ('see {this} or {"confidence": 0.9, "b": {"c": "}"}} thanks {"d": 1}', 0.9),
    "list": ('[{"confidence": 1}]', None),
    "fence": ('```json\n{"confidence": 0.7}\n```', 0.7),
}


def test_white_space_before_the_end_goes(spark):
    texts = ["a\u0085", "a ", "a \n", " a"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0] for r in rows.select(nfkc_strip(F.col("t"))).collect()} == {"a"}


def test_rerun_replaces_a_table_by_no_rows(spark, tmp_path):
    rows, path = spark.range(3), str(tmp_path / "table")
    assert (_write_partition(rows, path, "a"), _write_partition(rows, path, "b")) == (3, 3)
    assert _write_partition(rows.where("id < 0"), path, "a") == 0
    assert [r.run_id for r in spark.read.parquet(path).select("run_id").distinct().collect()] == ["b"]
