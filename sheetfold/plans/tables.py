"""Every result table of a consolidation run as a function ``(spark, folder)``.

Each function reads the run's input tables from ``folder`` (see
:mod:`sheetfold.sources.tables`) and returns a lazy DataFrame with a fixed
schema.  Functions that share intermediate tables (parsed keyword rows,
product records, file facts) share one :class:`ConsolidationRun` per
session, folder and parameter set, so a job that asks for several tables
computes the common work once.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.months import DAY_MICROS, UNKNOWN_MONTH, is_valid_month, month_end_micros, month_label
from ..functions.numbers import with_parsed
from ..functions.text import display_form, key_of_display, match_key
from ..operators import layout, review
from ..operators.classify import CATEGORIES, OTHER
from ..session import shared_folder
from ..sources.catalog import archive_members, file_catalog as catalog_of, input_problems
from ..sources.tables import spread
from .run import KEYWORD_MEASURES, PRODUCT_MEASURES, ConsolidationRun, _merge_platforms

_RUNS: dict[tuple, ConsolidationRun] = {}
_LOCK = threading.Lock()


_RUN_DEFAULTS = {
    "review": False,
    "min_platform_confidence": review.PLATFORM_THRESHOLD,
    "category_threshold": review.CATEGORY_THRESHOLD,
    "column_threshold": review.COLUMN_THRESHOLD,
    "month_threshold": review.MONTH_THRESHOLD,
}


def run_for(spark: SparkSession, folder: str, **params) -> ConsolidationRun:
    """The shared run object of a session, input folder and parameters."""
    params = {**_RUN_DEFAULTS, **params}
    key = (id(spark), folder.rstrip("/"), tuple(sorted(params.items())))
    with _LOCK:
        run = _RUNS.get(key)
        if run is None or run.spark is not spark:
            run = ConsolidationRun.open(spark, folder, **params)
            _RUNS[key] = run
        return run


def release_runs() -> None:
    """Unpersist every shared intermediate table (between unrelated jobs)."""
    with _LOCK:
        for run in _RUNS.values():
            run.release()
        _RUNS.clear()


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- sources
def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Current data files among all uploads, junk skipped."""
    return catalog_of(_read(spark, folder, "export_files"))


def archive_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Members of uploaded ZIP archives, accepted or rejected with a reason."""
    return archive_members(_read(spark, folder, "export_files"))


def input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded rows a job cannot use, one row per (row, reason)."""
    return input_problems(_read(spark, folder, "export_files"), _read(spark, folder, "sheet_rows"))


def schema_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per current file: its first sheet names and the top cells of its first sheets, the sample detection reads."""
    return run_for(spark, folder).schema_sample.select("file_key", "sheet_names", "sample_texts")


def header_bind(spark: SparkSession, folder: str) -> DataFrame:
    """Header cells (row 0) of every sheet of a current data file."""
    run = run_for(spark, folder)
    rows = run.current_rows.where(F.col("row_idx") == 0).select("file_key", "sheet_idx", "cells")
    return layout.header_cells(rows, ["file_key", "sheet_idx"]).select(
        "file_key", F.col("sheet_idx").cast("int").alias("sheet_idx"), "col_idx", "header", "header_key"
    )


# --------------------------------------------------------- cell cleaning
def _distinct_cell_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null cell texts of all decoded rows.  Each row's texts
    are de-duplicated before the shuffle, and the distinct runs as a
    partial aggregate, so a text repeated in a third of all rows costs
    one record per task."""
    rows = spread(_read(spark, folder, "sheet_rows"))
    return (
        rows.select(F.explode(F.array_distinct(F.filter("cells", lambda c: c.isNotNull()))).alias("raw"))
        .distinct()
    )


def text_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Display form and match key of every distinct cell text."""
    texts = _distinct_cell_texts(spark, folder).select("raw", display_form(F.col("raw")).alias("display"))
    return texts.select("raw", "display", key_of_display(F.col("display")).alias("match_key"))


def quantity_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct cell text read as one number with its unit."""
    parsed = with_parsed(_distinct_cell_texts(spark, folder), [("q", F.col("raw"), "absolute")])
    return parsed.select(
        "raw",
        F.col("q.canonical").alias("canonical"),
        F.col("q.number").alias("value"),
        (F.col("q.status") == "empty").alias("is_empty"),
    )


def range_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Point estimates of bucketed ranges and bounds."""
    parsed = with_parsed(_distinct_cell_texts(spark, folder), [("q", F.col("raw"), "absolute")])
    return parsed.select("raw", F.col("q.form").alias("form"), F.col("q.estimate").alias("estimate"))


def rate_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Point estimates of percentage ranges and bounds, in percentage points."""
    parsed = with_parsed(_distinct_cell_texts(spark, folder), [("q", F.col("raw"), "rate")])
    return parsed.select("raw", F.col("q.form").alias("form"), F.col("q.exact").cast("double").alias("estimate"))


def metric_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every resolved keyword measure cell: raw text, rounded value, and status (success, empty or error) with a reason."""
    return run_for(spark, folder).metric_cells().select(
        "file_key", "sheet", "row_idx", "field", "raw", "value", "status", "reason"
    )


# ------------------------------------------------------ months and topics
def month_assign(spark: SparkSession, folder: str, review_on: bool = False) -> DataFrame:
    """Report month of every current file (from its name, its folder, an accepted reply, or the unknown label) and where it came from."""
    facts = run_for(spark, folder, review=review_on).file_facts
    return facts.select("file_key", "month", F.col("month_source").alias("source"))


def month_dimension(spark: SparkSession, folder: str, review_on: bool = False) -> DataFrame:
    """Every month in use with its validity, a sort key that puts the unknown month last, and a display label."""
    months = month_assign(spark, folder, review_on).select("month").distinct()
    valid = is_valid_month(F.col("month"))
    return months.select(
        "month",
        valid.alias("is_valid"),
        F.when(valid, F.substring("month", 1, 4).cast("int")).otherwise(9999).alias("sort_year"),
        F.when(valid, F.substring("month", 6, 2).cast("int")).otherwise(99).alias("sort_month"),
        month_label(F.col("month")).alias("label"),
    )


def topic_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Topic of every current file from its folder name, else from its file name."""
    return run_for(spark, folder).rule_facts.select("file_key", F.col("rule_topic").alias("topic"))


# -------------------------------------------------------------- detection
def platform_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Platform named by marker words in each file's folder and in its file name."""
    return run_for(spark, folder).rule_facts.select("file_key", "folder_platform", "file_platform")


def platform_by_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Schema-marker hits of each platform in each file's sample, and the clear winner if any."""
    return run_for(spark, folder).rule_facts.select(
        "file_key",
        F.coalesce("jd_hits", F.lit(0)).cast("int").alias("jd_hits"),
        F.coalesce("douyin_hits", F.lit(0)).cast("int").alias("douyin_hits"),
        F.col("schema_winner").alias("winner"),
        F.col("schema_confidence").cast("double").alias("confidence"),
    )


def platform_detect(spark: SparkSession, folder: str, review_on: bool = False) -> DataFrame:
    """The detection table: platform, topic, rule source, confidence and manual flag per current file."""
    return run_for(spark, folder, review=review_on).file_facts.select(
        "file_key", "platform", "topic", "source", "confidence", "needs_confirm"
    )


def platform_route(spark: SparkSession, folder: str, review_on: bool = False) -> DataFrame:
    """Decoded rows of files routed to a platform, tagged with it; unknown files are left out."""
    return run_for(spark, folder, review=review_on).routed_rows.select(
        "platform", "file_key", "sheet_idx", "sheet", "row_idx", "cells", "load_error"
    )


def manual_queue(spark: SparkSession, folder: str, review_on: bool = False) -> DataFrame:
    """Files whose platform needs a person to confirm it, with the rule's verdict."""
    return run_for(spark, folder, review=review_on).manual_queue()


def platform_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The topic reported for each platform: the first non-empty topic among its files."""
    return run_for(spark, folder).platform_topic.select("platform", "topic")


# -------------------------------------------------------- keyword reports
def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword-report data rows with at least one filled cell, keeping their row numbers."""
    run = run_for(spark, folder)
    rows = run.routed_rows.where(
        (F.col("platform") == "jd") & (F.col("row_idx") >= 1) & F.exists("cells", lambda c: c.isNotNull())
    )
    return rows.select("file_key", "sheet_idx", "sheet", "row_idx")


def column_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved column (or null) of every field of the three keyword rule
    sets, per keyword sheet with a header row."""
    run = run_for(spark, folder)
    rule_sets = ["jd", "jd_rank", "jd_display"]
    keys = ["file_id", "file_key", "sheet_idx"]
    grid = layout.field_grid(run.jd_header_rows, keys, run.rules, rule_sets)
    resolved = run.jd_resolved.select("file_id", "sheet_idx", "rule_set", "field", "col_idx", "tier")
    return grid.join(resolved, ["file_id", "sheet_idx", "rule_set", "field"], "left").select(
        "file_key",
        F.col("sheet_idx").cast("int").alias("sheet_idx"),
        "rule_set",
        "field",
        F.col("col_idx").cast("int").alias("col_idx"),
        "tier",
    )


def sheet_union(spark: SparkSession, folder: str) -> DataFrame:
    """All keyword sheets stacked with columns aligned by canonical field."""
    parsed = run_for(spark, folder).jd_parsed
    return parsed.select(
        "file_key",
        "sheet",
        "row_idx",
        "keyword_raw",
        *[f"{f}_raw" for f in KEYWORD_MEASURES],
        "ctr_raw",
        "conversion_raw",
    )


def keyword_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword table by rules alone: lineage, keyword, seven cleaned measures, category."""
    return run_for(spark, folder).keyword_clean()


def _write_side_tables(spark: SparkSession, output: str | None, tables: dict[str, DataFrame]) -> None:
    """Write tables below ``output``, by default a new shared folder."""
    output = output or f"{shared_folder(spark)}/reports-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{output}/{name}")


def keyword_reports(
    spark: SparkSession, folder: str, review_on: bool = False, output: str | None = None
) -> DataFrame:
    """The keyword table of a run, with reviewed categories when review is on.

    Writes the monthly sums, rankings, sheet report, failed cells, rows and
    files left out, and unclassified keywords to ``output``."""
    run = run_for(spark, folder, review=review_on)
    jd = F.col("platform") == "jd"
    side = {
        "keyword_category_monthly": run.keyword_category_monthly(),
        "top_k_by_metric": run.top_k(),
        "sheet_quality": run.sheet_quality(),
        "cell_errors": run.cell_errors().where(jd),
        "load_quarantine": run.load_quarantine().where(jd),
        "unclassified_rows": run.unclassified_rows().where(jd),
    }
    _write_side_tables(spark, output, side)
    return run.keyword_clean()


def keyword_full(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword rows with their raw cells by header beside the parsed measures (null when unparsed)."""
    return run_for(spark, folder).keyword_full()


def classify_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Rule category of every distinct keyword match key."""
    rows = run_for(spark, folder).jd_parsed.select("keyword_key", "rule")
    # one row per key; the verdict depends on the key only
    return rows.groupBy("keyword_key").agg(F.first("rule").alias("rule")).select(
        "keyword_key",
        F.col("rule.category").alias("category"),
        F.col("rule.confidence").alias("confidence"),
        F.col("rule.matched_term").alias("matched_term"),
    )


def top_k_by_metric(spark: SparkSession, folder: str, review_on: bool = False) -> DataFrame:
    """The ten leading keyword rows per sheet for each ranked metric, with their raw cells."""
    return run_for(spark, folder, review=review_on).top_k()


def sheet_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword sheet: rows, product column, measures found and missing, cells parsed and failed."""
    return run_for(spark, folder).sheet_quality()


def keyword_category_monthly(spark: SparkSession, folder: str, review_on: bool = False) -> DataFrame:
    """Keyword measures summed per month and category (other excluded), every observed month with all five categories."""
    return run_for(spark, folder, review=review_on).keyword_category_monthly()


# --------------------------------------------------------- product grids
def header_locate(spark: SparkSession, folder: str) -> DataFrame:
    """Per product grid: the first row holding the date label (the header) and the data row under it."""
    out = run_for(spark, folder).header_locate()
    return out.select("file_key", F.col("sheet_idx").cast("int").alias("sheet_idx"), "header_row", "data_row", "accepted")


def label_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per product grid: the fine category next to its label in the first row."""
    out = run_for(spark, folder).label_lookup()
    return out.select("file_key", F.col("sheet_idx").cast("int").alias("sheet_idx"), "fine_category")


def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per located product header: the columns of the four measures, and which are missing."""
    out = run_for(spark, folder).required_columns()
    return out.withColumn("sheet_idx", F.col("sheet_idx").cast("int"))


def product_detail(spark: SparkSession, folder: str) -> DataFrame:
    """One record per accepted product grid: title, fine category, category and four measures."""
    out = run_for(spark, folder).product_detail()
    return out.withColumn("sheet_idx", F.col("sheet_idx").cast("int"))


def classify_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Rule category of every distinct (fine category, title) key pair."""
    recs = run_for(spark, folder).dy_records_rules.select(
        key_of_display(F.col("fine_category")).alias("fine_key"),
        key_of_display(F.col("title")).alias("title_key"),
        "rule",
    )
    return recs.groupBy("fine_key", "title_key").agg(F.first("rule").alias("rule")).select(
        "fine_key",
        "title_key",
        F.col("rule.category").alias("category"),
        F.col("rule.confidence").alias("confidence"),
        F.col("rule.matched_term").alias("matched_term"),
    )


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Product records with only the last record kept per month and title."""
    out = run_for(spark, folder).dedup_keep_last()
    return out.withColumn("sheet_idx", F.col("sheet_idx").cast("int"))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every member of each repeated (month, title) group of product records, the kept one marked."""
    out = run_for(spark, folder).duplicate_report()
    return out.select(
        "month", "title", "file_key", F.col("sheet_idx").cast("int").alias("sheet_idx"), "group_size", "kept"
    )


def product_reports(
    spark: SparkSession, folder: str, review_on: bool = False, output: str | None = None
) -> DataFrame:
    """The product table of a run: de-duplicated records, reviewed categories when review is on.

    Writes the monthly sums, failed and repeated sheets, and unclassified
    products to ``output``."""
    run = run_for(spark, folder, review=review_on)
    side = {
        "product_fine_monthly": run.product_fine_monthly(),
        "product_category_monthly": run.product_category_monthly(),
        "product_failures": run.product_failures(),
        "unclassified_rows": run.unclassified_rows().where(F.col("platform") == "douyin"),
    }
    _write_side_tables(spark, output, side)
    return run.product_reports()


def product_fine_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Product measures summed per month, fine category and category, other included."""
    return run_for(spark, folder).product_fine_monthly()


def product_category_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Product measures summed per month and category (other excluded), densified, with lineage."""
    return run_for(spark, folder).product_category_monthly()


# --------------------------------------------------- errors and incidents
def cell_errors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per measure cell that could not be read, with its header, raw text and reason."""
    return run_for(spark, folder).cell_errors()


def load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents for unreadable files, refused files and product grids that fail layout checks."""
    return run_for(spark, folder).load_quarantine()


def error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cell errors and incidents of both platforms in one table."""
    return run_for(spark, folder).error_report()


def product_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Product incidents followed by duplicate notices."""
    return run_for(spark, folder).product_failures()


def unclassified_rows(spark: SparkSession, folder: str, review_on: bool = False) -> DataFrame:
    """Rows still in the other category, per platform, for follow-up."""
    return run_for(spark, folder, review=review_on).unclassified_rows()


def file_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per routed file: sheets, rows, cells parsed and failed, incidents."""
    run = run_for(spark, folder)
    files = run.routed_files.select("file_id", "file_key", "platform")
    sheets = run.sheets.groupBy("file_id").agg(F.countDistinct("sheet_idx").alias("sheets"))
    jd_rows = run.jd_parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("jd_rows"),
        *[
            F.sum(
                sum(
                    F.when(F.col(f"{f}_col").isNotNull() & (F.col(f"{f}_v.status") == s), 1).otherwise(0)
                    for f in KEYWORD_MEASURES
                )
            ).alias(f"jd_{s}")
            for s in ("success", "error")
        ],
    )
    dy_rows = run.dy_records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("dy_rows"),
        *[
            F.sum(sum(F.when(F.col(f"{f}_v.status") == s, 1).otherwise(0) for f in PRODUCT_MEASURES)).alias(f"dy_{s}")
            for s in ("success", "error")
        ],
    )
    incidents = run.load_quarantine().groupBy("file_key").agg(F.count(F.lit(1)).alias("incidents"))
    out = (
        files.join(sheets, "file_id", "left")
        .join(jd_rows, "file_id", "left")
        .join(dy_rows, "file_id", "left")
        .join(incidents, "file_key", "left")
    )
    ok = F.coalesce("jd_success", "dy_success", F.lit(0)).cast("bigint")
    failed = F.coalesce("jd_error", "dy_error", F.lit(0)).cast("bigint")
    return out.select(
        "file_key",
        "platform",
        F.coalesce("sheets", F.lit(0)).cast("bigint").alias("sheets"),
        F.coalesce("jd_rows", "dy_rows", F.lit(0)).cast("bigint").alias("rows"),
        ok.alias("cells_ok"),
        failed.alias("cells_failed"),
        F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
        F.when(ok + failed > 0, failed / (ok + failed)).cast("double").alias("failed_share"),
    )


# --------------------------------------------------------------- rollups
def grid_densify(spark: SparkSession, folder: str) -> DataFrame:
    """Every observed month of each platform with the five categories in report order."""
    return run_for(spark, folder).grid_densify().select("platform", "month", "category", "category_order", "has_rows")


def source_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The files behind each monthly sum: count and the first twenty names."""
    return run_for(spark, folder).source_lineage()


def monthly_merge(spark: SparkSession, folder: str, review_on: bool = False) -> DataFrame:
    """Monthly rows of both platforms in one table, each with its own measures; never summed across platforms."""
    return run_for(spark, folder, review=review_on).monthly_merge()


def top_k_merge(spark: SparkSession, folder: str, review_on: bool = False) -> DataFrame:
    """The keyword rankings of all sheets in one table, tagged with platform, topic and metric."""
    return run_for(spark, folder, review=review_on).top_k_merge()


def monthly_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly category sums kept apart per file topic."""
    run = run_for(spark, folder)
    topics = run.routed_files.select("file_key", "topic")
    out = []
    for platform, measures in (("jd", KEYWORD_MEASURES), ("douyin", PRODUCT_MEASURES)):
        detail = run._detail(platform).join(topics, "file_key", "left")
        sums = run._sums(platform, detail, ("topic",))
        lineage = run.lineage(platform, detail, ("topic",)).select("topic", "month", "category", "source_files")
        out.append(
            sums.join(lineage, ["topic", "month", "category"], "left").select(
                F.lit(platform).alias("platform"), "topic", "month", "category", *measures, "source_files"
            )
        )
    return _merge_platforms(out[0], out[1])


def _sales_value() -> F.Column:
    return F.when(F.col("platform") == "jd", F.col("gmv")).otherwise(F.col("revenue")).cast("decimal(28,2)")


def category_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of its platform's monthly sales value."""
    merged = monthly_merge(spark, folder).select("platform", "topic", "month", "category", _sales_value().alias("value"))
    total = F.sum("value").over(Window.partitionBy("platform", "topic", "month"))
    return merged.select(
        "platform",
        "topic",
        "month",
        "category",
        "value",
        F.when(total != 0, F.col("value") / total).cast("double").alias("share"),
    )


def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each category's monthly sales value against the previous calendar month."""
    merged = monthly_merge(spark, folder).where(is_valid_month(F.col("month")))
    current = merged.select("platform", "topic", "month", "category", _sales_value().alias("value"))
    previous = current.select(
        "platform",
        "topic",
        "category",
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        F.col("value").alias("previous_value"),
    )
    joined = current.join(previous, ["platform", "topic", "month", "category"], "left")
    change = (F.col("value") - F.col("previous_value")).cast("decimal(28,2)")
    return joined.select(
        "platform",
        "topic",
        "month",
        "category",
        "value",
        "previous_value",
        change.alias("change"),
        F.when(F.col("previous_value") != 0, change / F.col("previous_value")).cast("double").alias("change_ratio"),
    )


def cross_platform_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword gmv beside product revenue per month and category."""
    jd = keyword_category_monthly(spark, folder).select("month", "category", F.col("gmv").alias("jd_gmv"))
    dy = product_category_monthly(spark, folder).select("month", "category", F.col("revenue").alias("douyin_revenue"))
    return jd.join(dy, ["month", "category"], "full").select(
        "month",
        "category",
        F.col("jd_gmv").cast("decimal(28,2)").alias("jd_gmv"),
        F.col("douyin_revenue").cast("decimal(28,2)").alias("douyin_revenue"),
    )


def report_order(spark: SparkSession, folder: str) -> DataFrame:
    """Presentation position of every merged monthly row."""
    merged = monthly_merge(spark, folder).select("platform", "topic", "month", "category")
    valid = is_valid_month(F.col("month"))
    order = F.create_map(*[x for i, c in enumerate(CATEGORIES) for x in (F.lit(c), F.lit(i + 1))])
    # the merged table is a few rows per platform and month, so one ordered
    # window over it is small
    position = F.row_number().over(
        Window.orderBy(
            F.when(F.col("platform") == "jd", 0).when(F.col("platform") == "douyin", 1).otherwise(2),
            F.col("platform"),
            F.col("topic"),
            F.when(valid, F.substring("month", 1, 4).cast("int")).otherwise(9999),
            F.when(valid, F.substring("month", 6, 2).cast("int")).otherwise(99),
            F.col("month"),
            F.coalesce(order[F.col("category")], F.lit(99)),
        )
    )
    return merged.select("platform", "topic", "month", "category", position.cast("bigint").alias("position"))


# ------------------------------------------------------- keyword analytics
def keyword_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and keyword match key: rows and summed measures across all
    sheets and files.  The heavy keyword (a tenth of all rows) reduces to
    one partial aggregate per task before the shuffle."""
    rows = run_for(spark, folder).keyword_rows.where(F.col("keyword") != "")
    first = F.min_by("keyword", F.struct("file_key", "sheet_idx", "row_idx"))
    sums = rows.groupBy("month", "keyword_key").agg(
        first.alias("keyword"),
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(m).alias(m) for m in KEYWORD_MEASURES],
        F.first("rule_category").alias("category"),
    )
    return sums.select(
        "month",
        "keyword_key",
        "keyword",
        F.col("rows").cast("bigint"),
        *[F.col(m).cast("decimal(28,2)" if m == "gmv" else "bigint").alias(m) for m in KEYWORD_MEASURES],
        "category",
    )


def monthly_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten leading keywords of each month by gmv and by search users."""
    totals = keyword_monthly_totals(spark, folder)
    entries = F.array(
        F.struct(F.lit("gmv").alias("metric"), F.col("gmv").cast("decimal(28,2)").alias("value")),
        F.struct(F.lit("search_users").alias("metric"), F.col("search_users").cast("decimal(28,2)").alias("value")),
    )
    long = totals.select("month", "keyword_key", "keyword", F.inline(entries))
    order = Window.partitionBy("month", "metric").orderBy(F.col("value").desc(), F.col("keyword_key").asc())
    ranked = long.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 10)
    return ranked.select("month", "metric", F.col("rank").cast("int"), "keyword_key", "keyword", "value")


def keyword_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last month and number of months each keyword appears in."""
    totals = keyword_monthly_totals(spark, folder).where(is_valid_month(F.col("month")))
    return totals.groupBy("keyword_key").agg(
        F.min_by("keyword", "month").alias("keyword"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.countDistinct("month").cast("bigint").alias("months"),
    )


def approx_distinct_keywords(spark: SparkSession, folder: str, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Approximate distinct keyword keys per month and category.

    HyperLogLog++ merges fixed-size sketches, so a month holding a third of
    all rows still ships one sketch per task and never its keys.  Groups
    whose sketch estimates fewer than ``exact_below`` keys are counted
    exactly in a second pass restricted (by a semi join against the list of
    such groups, at most months x categories rows) to those groups, so
    small groups are exact and the exact pass handles a bounded number of
    keys per group."""
    rows = run_for(spark, folder).keyword_rows.where(F.col("keyword") != "").select("month", "category", "keyword_key")
    sketches = rows.groupBy("month", "category").agg(
        F.approx_count_distinct("keyword_key", rsd).cast("bigint").alias("approx"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
    small = sketches.where(F.col("approx") < exact_below).select("month", "category")
    exact = (
        rows.join(F.broadcast(small), ["month", "category"], "left_semi")
        .groupBy("month", "category", "keyword_key")
        .agg(F.lit(1).alias("_one"))
        .groupBy("month", "category")
        .agg(F.count(F.lit(1)).cast("bigint").alias("exact"))
    )
    return sketches.join(exact, ["month", "category"], "left").select(
        "month", "category", F.coalesce("exact", "approx").alias("distinct_keywords"), "rows"
    )


def approx_measure_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of parsed per-row gmv."""
    run = run_for(spark, folder)
    rows = run.jd_parsed.where(F.col("gmv_v.status") == "success").select(
        "month", F.col("rule.category").alias("category"), F.col("gmv_v.value").cast("double").alias("gmv")
    )
    q = F.percentile_approx("gmv", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return rows.groupBy("month", "category").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")).select(
        "month",
        "category",
        "n",
        F.col("q")[0].cast("decimal(28,2)").alias("p50"),
        F.col("q")[1].cast("decimal(28,2)").alias("p90"),
    )


def late_upload_report(spark: SparkSession, folder: str, grace_days: int = 60) -> DataFrame:
    """Files uploaded more than ``grace_days`` after the end of their month."""
    uploads = _read(spark, folder, "export_files")
    facts = run_for(spark, folder).file_facts.where(is_valid_month(F.col("month")))
    late_by = F.unix_micros("uploaded_at") - month_end_micros(F.col("month"))
    late = facts.select("file_id", "file_key", "month", "uploaded_at", late_by.alias("_late_by")).where(
        F.col("_late_by") > grace_days * DAY_MICROS
    )
    versions = uploads.select("file_key", F.col("file_id").alias("_fid"), F.col("uploaded_at").alias("_at"))
    older = (
        late.join(versions, "file_key")
        .where(
            (F.col("_at") < F.col("uploaded_at"))
            | ((F.col("_at") == F.col("uploaded_at")) & (F.col("_fid") < F.col("file_id")))
        )
        .groupBy("file_key")
        .agg(F.count(F.lit(1)).alias("superseded_versions"))
    )
    return late.join(older, "file_key", "left").select(
        "file_key",
        "month",
        "uploaded_at",
        F.expr(f"_late_by div {DAY_MICROS}").alias("days_late"),
        F.coalesce("superseded_versions", F.lit(0)).cast("bigint").alias("superseded_versions"),
    )


# ---------------------------------------------------------------- review
def review_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The weak rule results a reviewer should look at, one row per distinct request."""
    return run_for(spark, folder).review_requests.select("task", "platform", "subject", "sheet", "file_id")


def reply_json_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON object recovered from each logged reviewer reply."""
    log = review.reply_log(_read(spark, folder, "review_replies"))
    return log.select("reply_id", F.when(F.col("raw_reply").isNotNull(), review.parse_reply(F.col("raw_reply"))["json"]).alias("json"))


def category_override(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewer category decisions for weak keyword and product classifications."""
    return run_for(spark, folder).category_override().select(
        "platform", "subject", "rule_category", "model_category", "confidence", "accepted", "category", "status"
    )


def platform_override(spark: SparkSession, folder: str, min_confidence: float = 0.75) -> DataFrame:
    """Reviewer platform decisions for files the rules leave without a platform."""
    run = run_for(spark, folder, min_platform_confidence=min_confidence)
    return run.platform_override.select("file_key", "model_platform", "confidence", "accepted", "topic", "status")


def column_override(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewer column mappings that fill unresolved keyword fields with headers that exist."""
    return run_for(spark, folder).column_override.select("file_key", "sheet", "field", "header", "col_idx")


def month_override(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewer month decisions for files whose names give no month."""
    return run_for(spark, folder).month_override.select("file_key", "month", "confidence", "accepted", "status")


def optional_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed values of the topic, sheet-type and numeric-anomaly replies."""
    log = review.reply_log(_read(spark, folder, "review_replies"))
    tasks = ("topic", "sheet_type", "numeric_anomaly")
    subjects = log.where(F.col("task").isin(*tasks)).select("task", "subject").distinct()
    latest = review.latest_replies(log.where(F.col("task").isin(*tasks)), None, ["task", "subject"])
    ok = F.col("ok")
    good = review.usable(ok)
    sheet_type = review.text_field(ok, "sheet_type")
    value = (
        F.when(F.col("task") == "topic", F.when(good, F.coalesce(F.trim(review.text_field(ok, "keyword")), F.lit(""))).otherwise(""))
        .when(
            F.col("task") == "sheet_type",
            F.when(good & sheet_type.isin(*review.SHEET_TYPES), sheet_type).otherwise("unknown"),
        )
        .otherwise(
            F.when(good & review.is_json_true(ok, "can_auto_apply"), F.coalesce(review.text_field(ok, "strategy"), F.lit(""))).otherwise("")
        )
    )
    return subjects.join(latest, ["task", "subject"], "left").select(
        "task", "subject", value.alias("value"), F.when(good, ok["confidence"]).otherwise(0.0).alias("confidence")
    )


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """One audit event per review request: rule result, reply, decision and status."""
    return run_for(spark, folder).audit_log()


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of audit events, accepted events, errors and skipped requests."""
    log = audit_log(spark, folder)
    return log.agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(F.col("accepted")).cast("bigint").alias("accepted"),
        F.count_if(F.col("status") == "error").cast("bigint").alias("errors"),
        F.count_if(F.col("status") == "skipped").cast("bigint").alias("skipped"),
    )


def audit_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit events that were not accepted, split into rejected and error views."""
    log = audit_log(spark, folder).where(~F.col("accepted"))
    return log.select(
        F.when(F.col("status") == "error", "error").otherwise("rejected").alias("view"),
        "task",
        "platform",
        "subject",
        "sheet",
        "status",
    )


# -------------------------------------------------------------- overview
def run_overview(spark: SparkSession, folder: str, review_on: bool = False) -> DataFrame:
    """One-row summary of a run: files by platform and outcome, reviews, queue and table sizes."""
    counts = run_for(spark, folder, review=review_on).overview_counts()
    summary = F.format_string(
        "files %d: jd %d, douyin %d, unknown %d, failed %d",
        "files_scanned",
        "jd_files",
        "douyin_files",
        "unknown_files",
        "failed_files",
    )
    return counts.select("*", summary.alias("summary"))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"annotations", "threading"}]
