"""One consolidation run over a listing of uploads and their decoded rows.

:class:`ConsolidationRun` builds every result table of a run as a lazy
DataFrame.  Shared intermediate tables (the file facts, the parsed keyword
rows, the product records) are built once per run object and reused by the
outputs that need them; nothing is collected on the driver except the
fixed rule vocabularies.

Join strategy: per-file and per-sheet tables are written first, so Spark
knows their size in bytes and broadcasts those below its threshold; larger
ones are joined by a shuffle on the file or sheet key, where adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.measures import outcome, read_measures, value_of
from ..functions.months import UNKNOWN_MONTH, is_valid_month, month_from_prepared, month_of_text
from ..functions.numbers import with_parsed
from ..functions.text import display_array, display_form, key_of_display
from ..operators import classify, detection, layout, review
from ..operators.classify import CATEGORIES, OTHER
from ..sources.catalog import file_catalog
from ..session import shared_folder
from ..sources.tables import Inputs, needs_spreading, read_inputs, spread

# Canonical measures of keyword reports, and whether each is an amount.
KEYWORD_MEASURES = ("search_users", "searches", "click_users", "clicks", "gmv", "deals", "listings")
AMOUNT_FIELDS = ("gmv", "revenue")
# Measures of product grids.
PRODUCT_MEASURES = ("units", "revenue", "views", "orders")
# Ranked metrics, in report order; ctr and conversion are rates.
RANK_METRICS = ("conversion", "gmv", "click_users", "search_users", "ctr", "deals")
RATE_METRICS = ("ctr", "conversion")
# Raw columns shown beside every ranked row.
DISPLAY_FIELDS = KEYWORD_MEASURES + ("ctr", "conversion")
TOP_K = 10

SHEET = ["file_id", "sheet_idx"]


def _kind(field: str) -> str:
    if field in RATE_METRICS:
        return "rate"
    return "amount" if field in AMOUNT_FIELDS else "count"


def _zero(field: str) -> Column:
    return F.lit(0).cast("decimal(28,2)") if field in AMOUNT_FIELDS else F.lit(0).cast("bigint")


def _typed(value: Column, field: str) -> Column:
    return value.try_cast("decimal(28,2)") if field in AMOUNT_FIELDS else value.try_cast("bigint")


class ConsolidationRun:
    """All tables of one run.

    Parameters mirror the review switches: ``review`` turns on the use of
    reviewer replies (off by default, when replies are ignored), and the
    thresholds gate which replies are accepted.
    """

    def __init__(
        self,
        inputs: Inputs,
        review: bool = False,
        min_platform_confidence: float = review.PLATFORM_THRESHOLD,
        category_threshold: float = review.CATEGORY_THRESHOLD,
        column_threshold: float = review.COLUMN_THRESHOLD,
        month_threshold: float = review.MONTH_THRESHOLD,
    ):
        self.inputs = inputs
        self.rules = inputs.rules
        self.spark: SparkSession = inputs.export_files.sparkSession
        self.review = review
        self.min_platform_confidence = min_platform_confidence
        self.category_threshold = category_threshold
        self.column_threshold = column_threshold
        self.month_threshold = month_threshold
        self._folder: str | None = None
        self._written: list[str] = []
        self._persisted: list[DataFrame] = []

    @classmethod
    def open(cls, spark: SparkSession, folder: str, **params) -> "ConsolidationRun":
        return cls(read_inputs(spark, folder), **params)

    # ------------------------------------------------------------------ utils
    def _keep(self, df: DataFrame) -> DataFrame:
        """Write a table that several outputs reuse to the run's folder in
        the shared storage and read it back.

        The written table cuts the lineage (later plans start from a Parquet
        scan, with column pruning, instead of repeating the derivation), and
        it survives the loss of any executor."""
        if self._folder is None:
            self._folder = f"{shared_folder(self.spark)}/sheetfold-run-{uuid.uuid4().hex}"
        path = f"{self._folder}/t{len(self._written):03d}"
        df.write.mode("overwrite").parquet(path)
        self._written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete the intermediate tables this run wrote."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()
        if self._folder is not None:
            jvm = self.spark._jvm
            path = jvm.org.apache.hadoop.fs.Path(self._folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._folder = None
        self._written.clear()

    def _label(self, rule_set: str, field: str) -> str:
        return self.rules.label(rule_set, field)

    # ---------------------------------------------------------------- catalog
    @cached_property
    def rows(self) -> DataFrame:
        """The decoded rows.  An input in fewer splits than the cores (a
        small one) is spread over them once and kept in memory and local
        disk, so later steps do not repeat the shuffle; its lineage is one
        scan and one repartition, cheap to recompute if an executor is
        lost.  A large input is used as it is."""
        rows = self.inputs.sheet_rows
        if needs_spreading(rows):
            kept = spread(rows).persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(kept)
            return kept
        return rows

    @cached_property
    def catalog(self) -> DataFrame:
        """Current data files (file_catalog)."""
        return self._keep(file_catalog(self.inputs.export_files))

    @cached_property
    def current_rows(self) -> DataFrame:
        """Sheet rows of current data files, with their file_key."""
        files = self._keep(self.catalog.select("file_id", "file_key"))
        return self.rows.join(files, "file_id", "inner")

    @cached_property
    def sheets(self) -> DataFrame:
        """One row per sheet of a current data file."""
        return self.current_rows.groupBy("file_id", "file_key", "sheet_idx").agg(
            F.max("sheet").alias("sheet"),
            F.max("load_error").alias("load_error"),
            F.max(F.when(F.col("row_idx") == 0, True)).alias("has_header"),
            F.count("row_idx").alias("n_rows"),
        )

    @cached_property
    def replies(self) -> DataFrame:
        return self._keep(review.reply_log(self.inputs.review_replies))

    # ------------------------------------------------------------- detection
    @cached_property
    def schema_sample(self) -> DataFrame:
        """Sheet names and top cells of the first sheets of every file."""
        names = (
            self.current_rows.where((F.col("sheet_idx") < 8) & F.col("sheet").isNotNull())
            .groupBy("file_id", "sheet_idx")
            .agg(F.max("sheet").alias("sheet"))
            .groupBy("file_id")
            .agg(F.array_sort(F.collect_list(F.struct("sheet_idx", "sheet"))).alias("_names"))
        )
        texts = (
            self.current_rows.where(
                (F.col("sheet_idx") < 3) & (F.col("row_idx") <= 3) & F.col("cells").isNotNull()
            )
            .select("file_id", "sheet_idx", "row_idx", F.posexplode("cells").alias("pos", "text"))
            .where(F.col("text").isNotNull())
            .groupBy("file_id")
            .agg(F.array_sort(F.collect_list(F.struct("sheet_idx", "row_idx", "pos", "text"))).alias("_texts"))
        )
        empty = F.array().cast("array<string>")
        return (
            self.catalog.select("file_id", "file_key")
            .join(names, "file_id", "left")
            .join(texts, "file_id", "left")
            .select(
                "file_id",
                "file_key",
                F.coalesce(F.transform("_names", lambda s: s["sheet"]), empty).alias("sheet_names"),
                F.coalesce(F.transform("_texts", lambda s: s["text"]), empty).alias("sample_texts"),
            )
        )

    @cached_property
    def rule_facts(self) -> DataFrame:
        """Per file: name rules, months, topics and schema score (no review)."""
        rules = self.rules
        keys = detection.sample_keys(F.col("sample_texts"))
        sample = self.schema_sample.select(
            "file_id",
            detection.schema_hits(keys, rules, "jd").alias("jd_hits"),
            detection.schema_hits(keys, rules, "douyin").alias("douyin_hits"),
        )
        shown = self.catalog.join(sample, "file_id", "left").select(
            "*",
            display_form(F.col("parent_dir")).alias("_parent"),
            display_form(F.col("file")).alias("_name"),
        )
        staged = shown.select(
            "*",
            detection.name_platform(F.col("_parent"), rules).alias("folder_platform"),
            detection.name_platform(F.col("_name"), rules).alias("file_platform"),
            month_from_prepared(F.translate("_name", "_/.", "---")).alias("month_file"),
            month_from_prepared(F.translate("_parent", "_/.", "---")).alias("month_folder"),
            detection.folder_topic(F.col("_parent"), rules).alias("_folder_topic"),
            detection.stem_topic(F.col("file"), rules).alias("_stem_topic"),
        )
        winner, confidence = detection.schema_verdict(F.col("jd_hits"), F.col("douyin_hits"))
        topic = F.when(F.col("_folder_topic") != "", F.col("_folder_topic")).otherwise(F.col("_stem_topic"))
        return self._keep(
            staged.withColumn("rule_topic", topic)
            .withColumn("schema_winner", winner)
            .withColumn("schema_confidence", confidence)
            .drop("_parent", "_name", "_folder_topic", "_stem_topic")
        )

    def _rule_verdict(self) -> tuple[Column, Column, Column]:
        strong_schema = F.col("schema_winner").isNotNull() & (
            F.col("schema_confidence") >= F.lit(self.min_platform_confidence)
        )
        platform = F.coalesce(
            F.col("folder_platform"), F.col("file_platform"), F.when(strong_schema, F.col("schema_winner"))
        )
        source = (
            F.when(F.col("folder_platform").isNotNull(), "folder_rule")
            .when(F.col("file_platform").isNotNull(), "file_rule")
            .when(strong_schema, "schema_rule")
        )
        confidence = (
            F.when(F.col("folder_platform").isNotNull(), 0.95)
            .when(F.col("file_platform").isNotNull(), 0.85)
            .when(strong_schema, F.col("schema_confidence"))
        )
        return platform, source, confidence

    @cached_property
    def platform_override(self) -> DataFrame:
        """Reviewer platform per file that rules 1 to 3 leave open."""
        platform, _, _ = self._rule_verdict()
        open_files = self.rule_facts.where(platform.isNull()).select("file_id", "file_key")
        latest = review.latest_replies(self.replies, "platform", ["file_id"])
        joined = open_files.join(latest, "file_id", "left")
        ok = F.col("ok")
        proposed = review.text_field(ok, "platform")
        threshold = max(review.PLATFORM_THRESHOLD, self.min_platform_confidence)
        good = review.usable(ok)
        accepted = good & proposed.isin(*review.ALLOWED_PLATFORMS) & (ok["confidence"] >= threshold)
        topic = F.trim(review.text_field(ok, "keyword"))
        status, audit = review.decision_status(ok, F.col("failed"), accepted)
        return joined.select(
            "file_id",
            "file_key",
            F.when(good, proposed).alias("model_platform"),
            F.when(good, ok["confidence"]).alias("confidence"),
            F.coalesce(accepted, F.lit(False)).alias("accepted"),
            F.when(accepted & (topic != ""), topic).alias("topic"),
            status.alias("status"),
            audit.alias("audit_status"),
            review.used_reply(ok, F.col("failed")).alias("reply"),
        )

    @cached_property
    def month_override(self) -> DataFrame:
        """Reviewer month per file whose name and folder give none."""
        open_files = self.rule_facts.where(
            F.col("month_file").isNull() & F.col("month_folder").isNull()
        ).select("file_id", "file_key")
        latest = review.latest_replies(self.replies, "month", ["file_id"])
        ok = F.col("ok")
        good = review.usable(ok)
        month = month_of_text(review.text_field(ok, "month"))
        accepted = good & (ok["confidence"] >= self.month_threshold) & month.isNotNull()
        status, audit = review.decision_status(ok, F.col("failed"), accepted)
        return open_files.join(latest, "file_id", "left").select(
            "file_id",
            "file_key",
            F.when(good, month).alias("month"),
            F.when(good, ok["confidence"]).alias("confidence"),
            F.coalesce(accepted, F.lit(False)).alias("accepted"),
            status.alias("status"),
            audit.alias("audit_status"),
            review.used_reply(ok, F.col("failed")).alias("reply"),
            F.when(good, review.text_field(ok, "month")).alias("proposed"),
        )

    @cached_property
    def file_facts(self) -> DataFrame:
        """The detection table plus month and topic, one row per file."""
        facts = self.rule_facts
        platform, source, confidence = self._rule_verdict()
        facts = facts.select("*", platform.alias("_p"), source.alias("_s"), confidence.alias("_c"))
        if self.review:
            po = self.platform_override.select(
                "file_id",
                F.col("accepted").alias("_po_ok"),
                F.col("model_platform").alias("_po_p"),
                F.col("confidence").alias("_po_c"),
                F.col("topic").alias("_po_t"),
            )
            mo = self.month_override.where("accepted").select("file_id", F.col("month").alias("_mo"))
            facts = facts.join(po, "file_id", "left").join(mo, "file_id", "left")
            ai = F.coalesce(F.col("_po_ok"), F.lit(False))
            review_month = F.col("_mo")
        else:
            ai = F.lit(False)
            review_month = F.lit(None).cast("string")
            facts = facts.withColumn("_po_p", F.lit(None).cast("string")).withColumn(
                "_po_c", F.lit(None).cast("double")
            ).withColumn("_po_t", F.lit(None).cast("string"))
        decided = F.col("_p").isNotNull()
        weak = F.col("schema_winner").isNotNull()
        final_platform = (
            F.when(decided, F.col("_p")).when(ai, F.col("_po_p")).when(weak, F.col("schema_winner")).otherwise("unknown")
        )
        final_source = F.when(decided, F.col("_s")).when(ai, "ai").when(weak, "schema_rule").otherwise("unknown")
        final_conf = (
            F.when(decided, F.col("_c"))
            .when(ai, F.col("_po_c"))
            .when(weak, F.col("schema_confidence"))
            .otherwise(0.0)
        )
        topic = F.when(~decided & ai & F.col("_po_t").isNotNull(), F.col("_po_t")).otherwise(F.col("rule_topic"))
        month = F.coalesce(F.col("month_file"), F.col("month_folder"), review_month, F.lit(UNKNOWN_MONTH))
        month_source = (
            F.when(F.col("month_file").isNotNull(), "file")
            .when(F.col("month_folder").isNotNull(), "folder")
            .when(review_month.isNotNull(), "review")
            .otherwise("none")
        )
        return self._keep(
            facts.select(
                "file_id",
                "file_key",
                "relative_path",
                "file",
                "parent_dir",
                "extension",
                "archive",
                "uploaded_at",
                "folder_platform",
                "file_platform",
                "jd_hits",
                "douyin_hits",
                "schema_winner",
                "schema_confidence",
                "rule_topic",
                "month_file",
                "month_folder",
                final_platform.alias("platform"),
                topic.alias("topic"),
                final_source.alias("source"),
                final_conf.cast("double").alias("confidence"),
                (~decided & ~ai).alias("needs_confirm"),
                month.alias("month"),
                month_source.alias("month_source"),
                F.col("_po_p").alias("model_platform"),
            )
        )

    @cached_property
    def routed_files(self) -> DataFrame:
        return self._keep(
            self.file_facts.where(F.col("platform").isin("jd", "douyin")).select(
                "file_id", "file_key", "platform", "month", "topic", "extension", "file"
            )
        )

    @cached_property
    def routed_rows(self) -> DataFrame:
        """Sheet rows of files routed to a platform (platform_route)."""
        return self.rows.join(
            self.routed_files.select("file_id", "file_key", "platform", "month", "extension"), "file_id", "inner"
        )

    @cached_property
    def unreadable_files(self) -> DataFrame:
        return self._keep(
            self.sheets.where(F.col("load_error").isNotNull())
            .groupBy("file_id")
            .agg(F.min("load_error").alias("load_error"))
        )

    @cached_property
    def routed_sheets(self) -> DataFrame:
        """Sheets of routed, readable files."""
        return self._keep(
            self.sheets.join(self.routed_files.select("file_id", "platform", "month", "extension"), "file_id")
            .join(self.unreadable_files.select("file_id"), "file_id", "left_anti")
        )

    # ------------------------------------------------------- keyword branch
    @cached_property
    def jd_header_rows(self) -> DataFrame:
        return self.routed_rows.where((F.col("platform") == "jd") & (F.col("row_idx") == 0)).select(
            "file_id", "file_key", "sheet_idx", "sheet", "cells"
        )

    @cached_property
    def jd_headers(self) -> DataFrame:
        """header_bind over keyword-report sheets."""
        return layout.header_cells(self.jd_header_rows, ["file_id", "file_key", "sheet_idx"])

    @cached_property
    def jd_resolved(self) -> DataFrame:
        aliases = layout.alias_frame(self.spark, self.rules, ["jd", "jd_rank", "jd_display"])
        return layout.resolve_columns(self.jd_headers, ["file_id", "file_key", "sheet_idx"], aliases)

    @cached_property
    def column_override(self) -> DataFrame:
        """Reviewer column mappings that fill unresolved keyword fields with
        headers that really exist (leftmost column of that header)."""
        rules = self.rules
        field_of_alias = {rules.first_alias("jd", f): f for f in rules.fields("jd")}
        unresolved = (
            layout.field_grid(self.jd_header_rows, ["file_id", "file_key", "sheet_idx", "sheet"], rules, ["jd"])
            .join(self.jd_resolved.select("file_id", "sheet_idx", "rule_set", "field", "col_idx"), ["file_id", "sheet_idx", "rule_set", "field"], "left")
            .where(F.col("col_idx").isNull())
            .select("file_id", "file_key", "sheet_idx", "sheet", "field")
        )
        # Only a missing measure makes a request; its reply may then name the keyword column too.
        unresolved = unresolved.join(unresolved.where(F.col("field").isin(*KEYWORD_MEASURES)).select(*SHEET), SHEET, "left_semi")
        latest = review.latest_replies(self.replies, "columns", ["file_id", "sheet"])
        ok = F.col("ok")
        entries = (
            latest.where(review.usable(ok) & (ok["confidence"] >= self.column_threshold))
            .select(
                "file_id",
                "sheet",
                F.explode(F.from_json(F.get_json_object(ok["strict"], "$.mapping"), "map<string,string>")).alias(
                    "alias", "header"
                ),
            )
        )
        mapping = F.create_map(*[x for a, f in field_of_alias.items() for x in (F.lit(a), F.lit(f))])
        entries = entries.withColumn("field", mapping[F.col("alias")]).where(
            F.col("field").isNotNull() & (display_form(F.col("header")) != "")
        )
        headers = (
            self.jd_headers.select("file_id", "sheet_idx", "col_idx", display_form(F.col("header")).alias("shown"))
            .groupBy("file_id", "sheet_idx", "shown")
            .agg(F.min("col_idx").alias("col_idx"))
        )
        wanted = unresolved.join(entries, ["file_id", "sheet", "field"], "inner").withColumn(
            "shown", display_form(F.col("header"))
        )
        return wanted.join(headers, ["file_id", "sheet_idx", "shown"], "inner").select(
            "file_id", "file_key", "sheet_idx", "sheet", "field", "header", F.col("col_idx").cast("int").alias("col_idx")
        )

    @cached_property
    def jd_layout(self) -> DataFrame:
        """One row per keyword sheet with a header row: the raw header cells
        and the resolved column of every field."""
        rule_sets = ["jd", "jd_rank", "jd_display"]
        resolved = self.jd_resolved.select("file_id", "sheet_idx", "rule_set", "field", "col_idx")
        if self.review:
            fill = self.column_override.select("file_id", "sheet_idx", "field", F.col("col_idx").alias("_fill"))
            grid = layout.field_grid(self.jd_header_rows, ["file_id", "sheet_idx"], self.rules, rule_sets)
            resolved = (
                grid.join(resolved, ["file_id", "sheet_idx", "rule_set", "field"], "left")
                .join(fill, ["file_id", "sheet_idx", "field"], "left")
                .select(
                    "file_id",
                    "sheet_idx",
                    "rule_set",
                    "field",
                    F.when(F.col("rule_set") != "jd_display", F.coalesce("col_idx", "_fill"))
                    .otherwise(F.col("col_idx"))
                    .alias("col_idx"),
                )
            )
        wide = layout.wide_layout(resolved, ["file_id", "sheet_idx"], self.rules, rule_sets)
        # every field the keyword tables read gets a column, null when the
        # rule tables do not define it
        expected = (
            [f"jd__{f}" for f in ("keyword",) + KEYWORD_MEASURES]
            + [f"jd_rank__{m}" for m in RANK_METRICS]
            + [f"jd_display__{f}" for f in RATE_METRICS]
        )
        for name in expected:
            if name not in wide.columns:
                wide = wide.withColumn(name, F.lit(None).cast("int"))
        return self._keep(
            self.jd_header_rows.select("file_id", "sheet_idx", F.col("cells").alias("header_row")).join(
                wide, ["file_id", "sheet_idx"], "left"
            )
        )

    @cached_property
    def jd_parsed(self) -> DataFrame:
        """Every non-blank keyword data row with its measures parsed.

        Each row is stored with its cells, its sheet's columns and headers and
        the parsed measures, one field each: fields cost much less to write than
        array items, and a table reads only those it asks for."""
        rules = self.rules
        named = [f"jd__{f}" for f in ("keyword",) + KEYWORD_MEASURES]
        parsed = [f"jd__{f}" for f in KEYWORD_MEASURES] + [f"jd_rank__{m}" for m in RANK_METRICS]
        shown = [f"jd_display__{f}" for f in RATE_METRICS]
        header = lambda name: F.get("header_row", F.coalesce(name, F.lit(0)) if name == "jd__keyword" else F.col(name))
        fields = lambda items: F.struct(*[item.alias(f"f{i}") for i, item in enumerate(items)])
        sheets = self.jd_layout.select(
            *SHEET,
            F.array(*parsed).alias("measure_at"),
            fields(F.col(name) for name in parsed).alias("measure_cols"),
            fields([F.coalesce("jd__keyword", F.lit(0)), *map(F.col, shown)]).alias("text_cols"),
            fields(header(name) for name in named).alias("headers"),
        )
        rows = self.routed_rows.where(
            (F.col("platform") == "jd")
            & (F.col("row_idx") >= 1)
            & F.exists("cells", lambda c: c.isNotNull())
        ).join(self.unreadable_files.select("file_id"), "file_id", "left_anti")
        rows = rows.join(sheets, SHEET, "left")
        item = lambda name, i: F.col(name)[f"f{i}"]
        kw_col = F.coalesce(item("text_cols", 0), F.lit(0))
        kinds = [_kind(f) for f in KEYWORD_MEASURES + RANK_METRICS]
        stored = rows.select(
            "file_id",
            "file_key",
            "sheet_idx",
            "sheet",
            "row_idx",
            "month",
            "cells",
            "measure_cols",
            "text_cols",
            "headers",
            display_form(F.get("cells", kw_col)).alias("keyword"),
            read_measures(F.col("cells"), F.col("measure_at"), kinds).alias("measures"),
        ).withColumn("keyword_key", key_of_display(F.col("keyword")))
        stored = stored.withColumn("measures", fields(F.get("measures", F.lit(i)) for i in range(len(kinds))))
        if rules.keyword_terms is None:
            stored = self._keep(stored.withColumn("rule", classify.classify_keyword(F.col("keyword_key"), rules)))
        else:
            stored = self._keep(stored)
            stored = self._keep(stored.join(self._keep(classify.classify_keys(stored, rules.keyword_terms)), "keyword_key"))
        cols = [kw_col.alias("keyword_col"), F.get("cells", kw_col).alias("keyword_raw"), item("headers", 0).alias("keyword_header")]
        for i, f in enumerate(KEYWORD_MEASURES):
            cols += [
                item("measure_cols", i).alias(f"{f}_col"),
                F.get("cells", item("measure_cols", i)).alias(f"{f}_raw"),
                item("headers", i + 1).alias(f"{f}_header"),
                outcome(item("measures", i)).alias(f"{f}_v"),
            ]
        for i, m in enumerate(RANK_METRICS, len(KEYWORD_MEASURES)):
            cols += [
                F.get("cells", item("measure_cols", i)).alias(f"rank_{m}_raw"),
                value_of(item("measures", i)).alias(f"rank_{m}_sort"),
            ]
        for i, f in enumerate(RATE_METRICS, 1):
            cols.append(F.get("cells", item("text_cols", i)).alias(f"{f}_raw"))
        kept = ["file_id", "file_key", "sheet_idx", "sheet", "row_idx", "month", "cells", "keyword", "keyword_key", "rule"]
        return stored.select(*kept, *cols)

    @cached_property
    def jd_category_review(self) -> DataFrame:
        """category_override rows of keyword requests."""
        requests = self.review_requests.where((F.col("task") == "category") & (F.col("platform") == "jd"))
        rule = self.jd_rule_by_keyword
        return self._category_decisions(requests.join(rule, "subject", "left"), "jd")

    @cached_property
    def jd_rule_by_keyword(self) -> DataFrame:
        return (
            self.jd_parsed.groupBy(F.col("keyword").alias("subject"))
            .agg(F.first("rule", ignorenulls=True).alias("rule"))
            .select("subject", F.col("rule.category").alias("rule_category"), F.col("rule.confidence").alias("rule_confidence"))
        )

    @cached_property
    def _weak_rule(self) -> Column:
        """Rows whose rule category needs a reviewer."""
        return (F.col("rule.category") == OTHER) | (F.col("rule.confidence") < 0.7)

    @cached_property
    def _weak_product(self) -> Column:
        """Product records whose rule category needs a reviewer."""
        return self._weak_rule | (F.col("fine_category") == layout.UNKNOWN_FINE_CATEGORY)

    @cached_property
    def jd_categorised(self) -> DataFrame:
        """Parsed keyword rows with their final category and confidence.
        Only rows with a weak rule result can have a reviewed one, so the
        others take no part in that join."""
        by_rule = self.jd_parsed.select(
            "*", F.col("rule.category").alias("category"), F.col("rule.confidence").alias("confidence")
        )
        if not self.review:
            return by_rule
        accepted = self._keep(
            self.jd_category_review.where("accepted").select(
                F.col("subject").alias("keyword"),
                F.col("category").alias("_cat"),
                F.col("confidence").alias("_conf"),
            )
        )
        reviewed = (
            by_rule.where(self._weak_rule)
            .join(accepted, "keyword", "left")
            .withColumn("category", F.coalesce("_cat", "category"))
            .withColumn("confidence", F.coalesce("_conf", "confidence"))
        )
        return by_rule.where(~self._weak_rule).unionByName(reviewed.select(by_rule.columns))

    @cached_property
    def keyword_rows(self) -> DataFrame:
        """The keyword clean table with lineage columns kept for reuse."""
        return self.jd_categorised.select(
            "month",
            "file_key",
            "sheet",
            "row_idx",
            "keyword",
            *[F.coalesce(_typed(F.col(f"{f}_v.value"), f), _zero(f)).alias(f) for f in KEYWORD_MEASURES],
            "category",
            "confidence",
            "file_id",
            "sheet_idx",
            "keyword_key",
            F.col("rule.category").alias("rule_category"),
        )

    def keyword_clean(self) -> DataFrame:
        return self.keyword_rows.select(
            "month", "file_key", "sheet", "row_idx", "keyword", *KEYWORD_MEASURES, "category", "confidence"
        )

    def metric_cells(self) -> DataFrame:
        """metric_validate: one row per data row and resolved measure."""
        entries = F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"{f}_col").alias("col"),
                    F.col(f"{f}_raw").alias("raw"),
                    F.col(f"{f}_header").alias("header"),
                    F.col(f"{f}_v").alias("v"),
                )
                for f in KEYWORD_MEASURES
            ]
        )
        cells = self.jd_parsed.select(
            "file_key", "sheet", "sheet_idx", "row_idx", F.inline(F.filter(entries, lambda e: e["col"].isNotNull()))
        )
        return cells.select(
            "file_key",
            "sheet",
            "sheet_idx",
            "row_idx",
            "field",
            "raw",
            "header",
            F.col("v.value").cast("decimal(28,2)").alias("value"),
            F.col("v.status").alias("status"),
            F.col("v.reason").alias("reason"),
        )

    def keyword_full(self) -> DataFrame:
        """Raw cells as a header -> text map beside the unzeroed measures."""
        shown = F.transform(
            display_array(F.col("header_row")),
            lambda h, i: F.when(h == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(h),
        )

        # a repeated header gets the first free suffix of .1, .2 ... in column order
        def with_name(names, header):
            suffixed = F.transform(
                F.sequence(F.lit(1), F.size(names) + 1), lambda n: F.concat(header, F.lit("."), n.cast("string"))
            )
            free = F.filter(suffixed, lambda name: ~F.array_contains(names, name))
            return F.concat(names, F.array(F.when(F.array_contains(names, header), F.get(free, 0)).otherwise(header)))

        names = F.aggregate(shown, F.array().cast("array<string>"), with_name)
        headers = self._keep(self.jd_layout.select(*SHEET, names.alias("_names")))
        raw = F.map_from_arrays("_names", F.transform("_names", lambda _, i: F.get("cells", i)))
        return self.jd_categorised.join(headers, SHEET, "left").select(
            "file_key",
            "sheet",
            "row_idx",
            "keyword",
            F.coalesce(raw, F.create_map().cast("map<string,string>")).alias("raw"),
            *[_typed(F.col(f"{f}_v.value"), f).alias(f) for f in KEYWORD_MEASURES],
            "category",
            "confidence",
        )

    def top_k(self) -> DataFrame:
        """Top rows per keyword sheet and metric (top_k_by_metric)."""
        base = self.jd_parsed
        display = F.create_map(*[x for f in DISPLAY_FIELDS for x in (F.lit(f), F.col(f"{f}_raw"))])
        entries = F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    F.col(f"rank_{m}_raw").alias("raw_value"),
                    F.col(f"rank_{m}_sort").cast("decimal(28,4)").alias("sort_value"),
                )
                for m in RANK_METRICS
            ]
        )
        long = base.select(
            "file_id",
            "file_key",
            "sheet_idx",
            "sheet",
            "month",
            "row_idx",
            "keyword",
            display.alias("display"),
            F.inline(F.filter(entries, lambda e: e["sort_value"].isNotNull())),
        )
        # row_number() <= k plans as a partial group limit before the
        # shuffle, so a huge sheet sends at most k rows per task and metric.
        order = Window.partitionBy("file_id", "sheet_idx", "metric").orderBy(
            F.col("sort_value").desc(), F.col("row_idx").asc()
        )
        ranked = long.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_K)
        return ranked.select(
            "metric",
            "file_key",
            "sheet",
            "month",
            F.col("rank").cast("int").alias("rank"),
            "keyword",
            "raw_value",
            "sort_value",
            "display",
        )

    def sheet_quality(self) -> DataFrame:
        sheets = self.routed_sheets.where(F.col("platform") == "jd")
        rows = self.jd_parsed.groupBy(*SHEET).agg(
            F.count(F.lit(1)).alias("rows"),
            *[
                F.sum(
                    sum(
                        (F.when(F.col(f"{f}_col").isNotNull() & (F.col(f"{f}_v.status") == s), 1).otherwise(0))
                        for f in KEYWORD_MEASURES
                    )
                ).alias(name)
                for s, name in (("success", "cells_ok"), ("error", "cells_failed"))
            ],
        )
        lay = self.jd_layout
        found = sum(F.when(F.col(f"jd__{f}").isNotNull(), 1).otherwise(0) for f in KEYWORD_MEASURES)
        product = F.get(F.col("header_row"), F.coalesce(F.col("jd__keyword"), F.lit(0)))
        info = lay.select(*SHEET, product.alias("product_column"), found.alias("metrics_found"))
        out = sheets.join(info, SHEET, "left").join(rows, SHEET, "left")
        n = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
        metrics_found = F.coalesce(F.col("metrics_found"), F.lit(0)).cast("int")
        return out.select(
            "file_key",
            "sheet",
            "month",
            n.alias("rows"),
            "product_column",
            metrics_found.alias("metrics_found"),
            (F.lit(len(KEYWORD_MEASURES)) - metrics_found).cast("int").alias("metrics_missing"),
            F.coalesce(F.col("cells_ok"), F.lit(0)).cast("bigint").alias("cells_ok"),
            F.coalesce(F.col("cells_failed"), F.lit(0)).cast("bigint").alias("cells_failed"),
            F.when(n > 0, "成功").otherwise("空表").alias("status"),
        )

    # ------------------------------------------------------- product branch
    @cached_property
    def dy_sheets(self) -> DataFrame:
        return self.routed_sheets.where((F.col("platform") == "douyin") & (F.col("extension") != ".csv"))

    @property
    def dy_rows(self) -> DataFrame:
        return self.routed_rows.where((F.col("platform") == "douyin") & (F.col("extension") != ".csv"))

    @property
    def dy_located(self) -> DataFrame:
        """The first row with a date label of every product sheet that has one."""
        # The tested cells depend on a column of the file, so the test runs after
        # the join, on product rows only, and not on every row of the scan.
        cells = F.when(F.col("extension") != ".csv", F.col("cells"))
        is_header = layout.contains_label(cells, self._label("douyin", "date"))
        rows = self.dy_rows.where(F.col("row_idx").isNotNull() & is_header)
        return rows.groupBy(*SHEET).agg(F.min("row_idx").alias("header_row"))

    @cached_property
    def dy_points(self) -> DataFrame:
        """Per product sheet: header row index and the four rows the record
        is read from (row 0, row 1, header row, data row)."""
        rows = self.dy_rows
        located = self._keep(self.dy_located)
        sheets = self.dy_sheets.join(located, SHEET, "left")
        wanted = sheets.select(
            *SHEET,
            F.explode(
                F.array_distinct(
                    F.filter(
                        F.array(F.lit(0).cast("bigint"), F.lit(1).cast("bigint"), F.col("header_row"), F.col("header_row") + 1),
                        lambda r: r.isNotNull(),
                    )
                )
            ).alias("row_idx"),
        )
        picked = self._keep(wanted).join(rows.select(*SHEET, "row_idx", "cells"), [*SHEET, "row_idx"], "inner")
        pivot = picked.join(sheets.select(*SHEET, "header_row"), SHEET).groupBy(*SHEET).agg(
            F.max(F.when(F.col("row_idx") == 0, F.col("cells"))).alias("row0"),
            F.max(F.when(F.col("row_idx") == 1, F.col("cells"))).alias("row1"),
            F.max(F.when(F.col("row_idx") == F.col("header_row"), F.col("cells"))).alias("header_cells"),
            F.max(F.when(F.col("row_idx") == F.col("header_row") + 1, F.col("cells"))).alias("data_cells"),
            F.max(F.when(F.col("row_idx") == F.col("header_row") + 1, True)).alias("has_data"),
        )
        return self._keep(
            sheets.join(pivot, SHEET, "left").select(
                "file_id",
                "file_key",
                "sheet_idx",
                "sheet",
                "month",
                "header_row",
                F.when(F.col("has_data"), F.col("header_row") + 1).alias("data_row"),
                "row0",
                "row1",
                display_array(F.col("row0")).alias("shown0"),
                display_array(F.col("row1")).alias("shown1"),
                "header_cells",
                "data_cells",
            )
        )

    def header_locate(self) -> DataFrame:
        return self.dy_points.select(
            "file_key",
            "sheet_idx",
            "header_row",
            "data_row",
            (F.col("header_row").isNotNull() & F.col("data_row").isNotNull()).alias("accepted"),
        )

    def label_lookup(self) -> DataFrame:
        label = self._label("douyin", "fine_label")
        sheets = self.routed_sheets.where(F.col("platform") == "douyin")
        rows = self.routed_rows.where((F.col("platform") == "douyin") & F.col("row_idx").isin(0, 1))
        firsts = rows.groupBy(*SHEET).agg(
            F.max(F.when(F.col("row_idx") == 0, F.col("cells"))).alias("row0"),
            F.max(F.when(F.col("row_idx") == 1, F.col("cells"))).alias("row1"),
        )
        shown = sheets.join(firsts, SHEET, "left").select(
            "file_key",
            "sheet_idx",
            "row0",
            display_array(F.col("row0")).alias("shown0"),
            display_array(F.col("row1")).alias("shown1"),
        )
        return shown.select(
            "file_key",
            "sheet_idx",
            F.when(F.col("row0").isNull(), F.lit(layout.UNKNOWN_FINE_CATEGORY))
            .otherwise(layout.fine_category(F.col("shown0"), F.col("shown1"), label))
            .alias("fine_category"),
        )

    @cached_property
    def dy_required(self) -> DataFrame:
        located = self.dy_points.where(F.col("header_row").isNotNull() & F.col("data_row").isNotNull())
        cells = layout.header_cells(located.select(*SHEET, F.col("header_cells").alias("cells")), SHEET)
        rows = [
            (a.rule_set, a.field, a.rank, a.key)
            for f in PRODUCT_MEASURES
            for a in self.rules.aliases_of("douyin", f)
            if a.key != ""
        ]
        aliases = self.spark.createDataFrame(rows, "rule_set string, field string, alias_rank int, alias_key string")
        resolved = layout.resolve_columns(cells, SHEET, aliases)
        wide = resolved.groupBy(*SHEET).agg(
            *[F.max(F.when(F.col("field") == f, F.col("col_idx"))).alias(f"{f}_col") for f in PRODUCT_MEASURES]
        )
        out = located.select(*SHEET, "file_key").join(wide, SHEET, "left")
        missing = F.filter(
            F.array(*[F.when(F.col(f"{f}_col").isNull(), F.lit(f)) for f in PRODUCT_MEASURES]),
            lambda x: x.isNotNull(),
        )
        return out.select("*", missing.alias("missing")).withColumn("accepted", F.size("missing") == 0)

    def required_columns(self) -> DataFrame:
        return self.dy_required.select(
            "file_key",
            "sheet_idx",
            *[F.col(f"{f}_col").cast("int").alias(f"{f}_col") for f in PRODUCT_MEASURES],
            "missing",
            "accepted",
        )

    @cached_property
    def dy_records(self) -> DataFrame:
        """product_detail with parsed cells kept for error reports."""
        label = self._label("douyin", "fine_label")
        ok = self.dy_required.where("accepted").select(*SHEET, *[f"{f}_col" for f in PRODUCT_MEASURES])
        recs = self.dy_points.join(ok, SHEET, "inner")
        title = display_form(F.col("sheet"))
        fine = layout.fine_category(F.col("shown0"), F.col("shown1"), label)
        cols = [
            "file_id",
            "file_key",
            "sheet_idx",
            "sheet",
            "month",
            "data_row",
            title.alias("title"),
            F.when(F.col("row0").isNull(), F.lit(layout.UNKNOWN_FINE_CATEGORY)).otherwise(fine).alias("fine_category"),
        ]
        for f in PRODUCT_MEASURES:
            cols += [
                F.get(F.col("data_cells"), F.col(f"{f}_col")).alias(f"{f}_raw"),
                F.get(F.col("header_cells"), F.col(f"{f}_col")).alias(f"{f}_header"),
            ]
        recs = with_parsed(recs.select(*cols), [(f"{f}_v", F.col(f"{f}_raw"), _kind(f)) for f in PRODUCT_MEASURES])
        recs = recs.withColumn(
            "rule",
            classify.classify_product(
                key_of_display(F.col("fine_category")), key_of_display(F.col("title")), self.rules
            ),
        )
        category = F.col("rule.category")
        confidence = F.col("rule.confidence")
        if self.review:
            accepted = self._category_decisions(
                self.review_requests.where((F.col("task") == "category") & (F.col("platform") == "douyin")).join(
                    self.dy_rule_by_title, "subject", "left"
                ),
                "douyin",
            ).where("accepted")
            recs = recs.join(
                accepted.select(F.col("subject").alias("title"), F.col("category").alias("_cat"), F.col("confidence").alias("_conf")),
                "title",
                "left",
            )
            weak = self._weak_product
            category = F.when(weak, F.coalesce("_cat", category)).otherwise(category)
            confidence = F.when(weak, F.coalesce("_conf", confidence)).otherwise(confidence)
        return self._keep(
            recs.select(
                "*",
                category.alias("category"),
                confidence.alias("confidence"),
                *[F.coalesce(_typed(F.col(f"{f}_v.value"), f), _zero(f)).alias(f) for f in PRODUCT_MEASURES],
            )
        )

    @cached_property
    def dy_rule_by_title(self) -> DataFrame:
        return (
            self.dy_records_rules.groupBy(F.col("title").alias("subject"))
            .agg(F.max_by("rule", F.struct("file_key", "sheet_idx")).alias("rule"))
            .select("subject", F.col("rule.category").alias("rule_category"), F.col("rule.confidence").alias("rule_confidence"))
        )

    @cached_property
    def dy_records_rules(self) -> DataFrame:
        """Product records with rule categories only (input of review)."""
        label = self._label("douyin", "fine_label")
        ok = self.dy_required.where("accepted").select(*SHEET)
        recs = self.dy_points.join(ok, SHEET, "inner")
        title = display_form(F.col("sheet"))
        fine = F.when(F.col("row0").isNull(), F.lit(layout.UNKNOWN_FINE_CATEGORY)).otherwise(
            layout.fine_category(F.col("shown0"), F.col("shown1"), label)
        )
        recs = recs.select("file_key", "sheet_idx", "file_id", "sheet", title.alias("title"), fine.alias("fine_category"))
        return recs.withColumn(
            "rule",
            classify.classify_product(key_of_display(F.col("fine_category")), key_of_display(F.col("title")), self.rules),
        )

    def product_detail(self) -> DataFrame:
        return self.dy_records.select(
            "file_key",
            "sheet_idx",
            "month",
            "title",
            "fine_category",
            "category",
            "confidence",
            *PRODUCT_MEASURES,
        )

    @cached_property
    def dy_groups(self) -> DataFrame:
        """Per (month, title): record count and the kept record's key.  An
        aggregate, so a title repeated in a third of all files still reduces
        to one partial row per task before the shuffle."""
        return self.dy_records.groupBy("month", "title").agg(
            F.count(F.lit(1)).alias("group_size"),
            F.max(F.struct("file_key", "sheet_idx")).alias("kept"),
        )

    @cached_property
    def dy_kept(self) -> DataFrame:
        """dedup_keep_last over product records."""
        keep = self.dy_groups.select(
            F.col("kept.file_key").alias("file_key"), F.col("kept.sheet_idx").alias("sheet_idx")
        )
        return self._keep(self.dy_records.join(keep, ["file_key", "sheet_idx"], "left_semi"))

    def dedup_keep_last(self) -> DataFrame:
        return self.dy_kept.select(
            "file_key",
            "sheet_idx",
            "month",
            "title",
            "fine_category",
            "category",
            "confidence",
            *PRODUCT_MEASURES,
        )

    def duplicate_report(self) -> DataFrame:
        groups = self.dy_groups.where(F.col("group_size") > 1)
        return self.dy_records.join(groups, ["month", "title"], "inner").select(
            "month",
            "title",
            "file_key",
            "sheet_idx",
            F.col("group_size").cast("bigint").alias("group_size"),
            ((F.col("kept.file_key") == F.col("file_key")) & (F.col("kept.sheet_idx") == F.col("sheet_idx"))).alias(
                "kept"
            ),
            "sheet",
        )

    def product_reports(self) -> DataFrame:
        return self.dy_kept.select(
            "month", "title", "fine_category", "category", "confidence", *PRODUCT_MEASURES
        )

    # ---------------------------------------------------- errors, incidents
    def cell_errors(self) -> DataFrame:
        jd = (
            self.metric_cells()
            .where(F.col("status") == "error")
            .select(
                F.lit("jd").alias("platform"),
                "file_key",
                "sheet",
                (F.col("row_idx") + 1).alias("row_number"),
                F.col("header").alias("column"),
                F.col("raw").alias("raw_value"),
                "reason",
            )
        )
        entries = F.array(
            *[
                F.struct(
                    F.col(f"{f}_header").alias("column"),
                    F.col(f"{f}_raw").alias("raw_value"),
                    F.col(f"{f}_v.status").alias("status"),
                    F.col(f"{f}_v.reason").alias("reason"),
                )
                for f in PRODUCT_MEASURES
            ]
        )
        dy = self.dy_records.select(
            F.lit("douyin").alias("platform"),
            "file_key",
            "sheet",
            (F.col("data_row") + 1).alias("row_number"),
            F.inline(F.filter(entries, lambda e: e["status"] == "error")),
        ).drop("status")
        return jd.unionByName(dy).select(
            "platform",
            "file_key",
            "sheet",
            F.col("row_number").cast("bigint").alias("row_number"),
            "column",
            "raw_value",
            F.lit("parse_error").alias("error_type"),
            "reason",
            F.lit("set_to_zero").alias("action"),
        )

    def load_quarantine(self) -> DataFrame:
        files = self.routed_files.select("file_id", "file_key", "platform", "extension")
        unreadable = files.join(self.unreadable_files, "file_id").where(
            ~((F.col("platform") == "douyin") & (F.col("extension") == ".csv"))
        ).select(
            "platform",
            "file_key",
            F.lit(None).cast("string").alias("sheet"),
            F.lit("unreadable_file").alias("reason"),
            F.col("load_error").alias("detail"),
        )
        csv = files.where((F.col("platform") == "douyin") & (F.col("extension") == ".csv")).select(
            "platform",
            "file_key",
            F.lit(None).cast("string").alias("sheet"),
            F.lit("csv_not_supported").alias("reason"),
            F.lit(None).cast("string").alias("detail"),
        )
        no_header = self.dy_points.where(F.col("header_row").isNull() | F.col("data_row").isNull()).select(
            F.lit("douyin").alias("platform"),
            "file_key",
            "sheet",
            F.lit("no_header_row").alias("reason"),
            F.lit(None).cast("string").alias("detail"),
        )
        missing = (
            self.dy_required.where(~F.col("accepted"))
            .join(self.dy_points.select(*SHEET, "sheet"), SHEET)
            .select(
                F.lit("douyin").alias("platform"),
                "file_key",
                "sheet",
                F.lit("missing_columns").alias("reason"),
                F.array_join("missing", ",").alias("detail"),
            )
        )
        return unreadable.unionByName(csv).unionByName(no_header).unionByName(missing).withColumn(
            "action", F.lit("skipped")
        )

    def error_report(self) -> DataFrame:
        incidents = self.load_quarantine().select(
            "platform",
            "file_key",
            "sheet",
            F.lit(None).cast("bigint").alias("row_number"),
            F.lit(None).cast("string").alias("column"),
            F.col("detail").alias("raw_value"),
            F.col("reason").alias("error_type"),
            "reason",
            "action",
        )
        return self.cell_errors().unionByName(incidents)

    def product_failures(self) -> DataFrame:
        failures = self.load_quarantine().where(F.col("platform") == "douyin").select(
            "file_key", "sheet", "reason", "action"
        )
        dups = self.duplicate_report().select(
            "file_key",
            "sheet",
            F.lit("duplicate_title").alias("reason"),
            F.when(F.col("kept"), "kept").otherwise("dropped").alias("action"),
        )
        return failures.unionByName(dups)

    def manual_queue(self) -> DataFrame:
        replied = self.platform_override.select("file_id", F.col("model_platform").alias("_replied"))
        return self.file_facts.where("needs_confirm").join(replied, "file_id", "left").select(
            F.lit("platform").alias("kind"),
            "platform",
            "file_key",
            F.col("relative_path").alias("raw_value"),
            F.col("source").alias("rule_result"),
            F.col("_replied").alias("model_result"),
            F.lit("needs_platform_confirmation").alias("reason"),
        )

    def unclassified_rows(self) -> DataFrame:
        jd = self.keyword_rows.where(F.col("category") == OTHER).select(
            F.lit("jd").alias("platform"),
            "month",
            "file_key",
            "sheet",
            "row_idx",
            F.col("keyword").alias("name"),
            "confidence",
        )
        dy = self.dy_kept.where(F.col("category") == OTHER).select(
            F.lit("douyin").alias("platform"),
            "month",
            "file_key",
            "sheet",
            F.lit(None).cast("bigint").alias("row_idx"),
            F.col("title").alias("name"),
            "confidence",
        )
        return jd.unionByName(dy)

    # --------------------------------------------------------------- rollups
    def _detail(self, platform: str) -> DataFrame:
        if platform == "jd":
            return self.keyword_rows.select("month", "category", "file_key", *KEYWORD_MEASURES)
        return self.dy_kept.select("month", "category", "file_key", *PRODUCT_MEASURES)

    def grid(self, platform: str, detail: DataFrame | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
        """grid_densify for one platform: every observed month (per extra
        key) with the five categories in order."""
        detail = self._detail(platform) if detail is None else detail
        seen = detail.groupBy(*keys, "month").agg(
            F.collect_set(F.when(F.col("category") != OTHER, F.col("category"))).alias("_seen")
        )
        cats = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(i + 1).alias("category_order")) for i, c in enumerate(CATEGORIES)])
        return seen.select(
            F.lit(platform).alias("platform"),
            *keys,
            "month",
            F.inline(cats),
            "_seen",
        ).select(
            "platform",
            *keys,
            "month",
            "category",
            F.col("category_order").cast("int").alias("category_order"),
            F.array_contains("_seen", F.col("category")).alias("has_rows"),
        )

    def grid_densify(self) -> DataFrame:
        return self.grid("jd").unionByName(self.grid("douyin"))

    def _sums(self, platform: str, detail: DataFrame | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
        detail = self._detail(platform) if detail is None else detail
        measures = KEYWORD_MEASURES if platform == "jd" else PRODUCT_MEASURES
        sums = (
            detail.where(F.col("category") != OTHER)
            .groupBy(*keys, "month", "category")
            .agg(*[F.sum(m).alias(m) for m in measures])
        )
        grid = self.grid(platform, detail, keys)
        out = grid.join(sums, [*keys, "month", "category"], "left")
        return out.select(
            *keys,
            "month",
            "category",
            "category_order",
            *[F.coalesce(_typed(F.col(m), m), _zero(m)).alias(m) for m in measures],
        )

    def keyword_category_monthly(self) -> DataFrame:
        return self._sums("jd").select("month", "category", *KEYWORD_MEASURES)

    def product_fine_monthly(self) -> DataFrame:
        return self.dy_kept.groupBy("month", "fine_category", "category").agg(
            *[_typed(F.sum(m), m).alias(m) for m in PRODUCT_MEASURES]
        )

    def lineage(self, platform: str, detail: DataFrame | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
        """source_lineage: contributors per grid row, first 20 listed."""
        detail = self._detail(platform) if detail is None else detail
        contributors = detail.where(F.col("category") != OTHER).select(*keys, "month", "category", "file_key").distinct()
        first = Window.partitionBy(*keys, "month", "category").orderBy("file_key")
        listed = (
            contributors.withColumn("_n", F.row_number().over(first))
            .where(F.col("_n") <= 20)
            .groupBy(*keys, "month", "category")
            .agg(F.array_join(F.array_sort(F.collect_list("file_key")), ",").alias("source_files"))
        )
        counts = contributors.groupBy(*keys, "month", "category").agg(F.count(F.lit(1)).alias("file_count"))
        grid = self.grid(platform, detail, keys)
        return (
            grid.join(listed, [*keys, "month", "category"], "left")
            .join(counts, [*keys, "month", "category"], "left")
            .select(
                "platform",
                *keys,
                "month",
                "category",
                F.coalesce("source_files", F.lit("")).alias("source_files"),
                F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count"),
            )
        )

    def source_lineage(self) -> DataFrame:
        return self.lineage("jd").unionByName(self.lineage("douyin"))

    @cached_property
    def platform_topic(self) -> DataFrame:
        return topic_of_platforms(self.file_facts)

    def product_category_monthly(self) -> DataFrame:
        sums = self._sums("douyin")
        topic = self.platform_topic.where(F.col("platform") == "douyin").select("topic")
        lineage = self.lineage("douyin").select("month", "category", "source_files", "file_count")
        return sums.crossJoin(F.broadcast(topic)).join(lineage, ["month", "category"], "left").select(
            F.lit("douyin").alias("platform"),
            "topic",
            "month",
            "category",
            *PRODUCT_MEASURES,
            "source_files",
            "file_count",
        )

    def monthly_merge(self) -> DataFrame:
        return self.merged_monthly(self._detail("jd"), self._detail("douyin"), self.platform_topic)

    def merged_monthly(self, keywords: DataFrame, products: DataFrame, topics: DataFrame) -> DataFrame:
        """monthly_merge over the given keyword and product rows: ``month``,
        ``category``, ``file_key`` and the measures, in any parts that add up."""
        sides = []
        for platform, detail, measures in (("jd", keywords, KEYWORD_MEASURES), ("douyin", products, PRODUCT_MEASURES)):
            files = self.lineage(platform, detail).select("month", "category", "source_files")
            topic = F.broadcast(topics.where(F.col("platform") == platform).select("topic"))
            sums = self._sums(platform, detail).join(files, ["month", "category"], "left").crossJoin(topic)
            sides.append(sums.select(F.lit(platform).alias("platform"), "topic", "month", "category", *measures, "source_files"))
        return _merge_platforms(*sides)

    def top_k_merge(self) -> DataFrame:
        topic = self.platform_topic.where(F.col("platform") == "jd").select("topic")
        ranks = self.top_k()
        return ranks.crossJoin(F.broadcast(topic)).select(
            F.lit("jd").alias("platform"),
            "topic",
            F.when(F.col("metric") == "gmv", "销售金额").otherwise(F.col("metric")).alias("metric"),
            "file_key",
            "sheet",
            "month",
            "rank",
            "keyword",
            "raw_value",
            "sort_value",
        )

    # ---------------------------------------------------------------- review
    @cached_property
    def review_requests(self) -> DataFrame:
        """Weak rule results that need a reviewer, one row per request."""
        jd = (
            self.jd_parsed.where(self._weak_rule)
            .select(
                F.lit("category").alias("task"),
                F.lit("jd").alias("platform"),
                F.col("keyword").alias("subject"),
                F.lit(None).cast("string").alias("sheet"),
                F.lit(None).cast("bigint").alias("file_id"),
            )
            .distinct()
        )
        dy = (
            self.dy_records_rules.where(self._weak_product)
            .select(
                F.lit("category").alias("task"),
                F.lit("douyin").alias("platform"),
                F.col("title").alias("subject"),
                F.lit(None).cast("string").alias("sheet"),
                F.lit(None).cast("bigint").alias("file_id"),
            )
            .distinct()
        )
        grid = layout.field_grid(self.jd_header_rows, ["file_id", "file_key", "sheet_idx", "sheet"], self.rules, ["jd"])
        measures = grid.where(F.col("field").isin(*KEYWORD_MEASURES)).join(
            self.jd_resolved.select("file_id", "sheet_idx", "rule_set", "field", "col_idx"),
            ["file_id", "sheet_idx", "rule_set", "field"],
            "left",
        )
        columns = (
            measures.where(F.col("col_idx").isNull())
            .select(
                F.lit("columns").alias("task"),
                F.lit("jd").alias("platform"),
                F.col("file_key").alias("subject"),
                "sheet",
                "file_id",
            )
            .distinct()
        )
        platform, _, _ = self._rule_verdict()
        facts = self.rule_facts
        plat = facts.where(platform.isNull()).select(
            F.lit("platform").alias("task"),
            F.col("schema_winner").alias("platform"),
            F.col("file_key").alias("subject"),
            F.lit(None).cast("string").alias("sheet"),
            "file_id",
        )
        month = (
            self.file_facts.where(F.col("month_file").isNull() & F.col("month_folder").isNull())
            .select(
                F.lit("month").alias("task"),
                F.when(F.col("platform") != "unknown", F.col("platform")).alias("platform"),
                F.col("file_key").alias("subject"),
                F.lit(None).cast("string").alias("sheet"),
                "file_id",
            )
        )
        return self._keep(jd.unionByName(dy).unionByName(columns).unionByName(plat).unionByName(month))

    def _category_decisions(self, requests: DataFrame, platform: str) -> DataFrame:
        latest = review.latest_replies(self.replies.where(F.col("platform") == platform), "category", ["subject"])
        ok = F.col("ok")
        good = review.usable(ok)
        proposed = F.coalesce(
            review.text_field(ok, "items[0].category"), review.text_field(ok, "category")
        )
        accepted = good & proposed.isin(*CATEGORIES) & (ok["confidence"] >= self.category_threshold)
        status, audit = review.decision_status(ok, F.col("failed"), accepted)
        return requests.join(latest, "subject", "left").select(
            F.lit(platform).alias("platform"),
            "subject",
            "rule_category",
            F.when(good, proposed).alias("model_category"),
            F.when(good, ok["confidence"]).alias("confidence"),
            F.coalesce(accepted, F.lit(False)).alias("accepted"),
            F.when(accepted, proposed).otherwise(F.col("rule_category")).alias("category"),
            status.alias("status"),
            audit.alias("audit_status"),
            review.used_reply(ok, F.col("failed")).alias("reply"),
        )

    def category_override(self) -> DataFrame:
        jd = self.jd_category_review
        dy = self._category_decisions(
            self.review_requests.where((F.col("task") == "category") & (F.col("platform") == "douyin")).join(
                self.dy_rule_by_title, "subject", "left"
            ),
            "douyin",
        )
        return jd.unionByName(dy)

    def audit_log(self) -> DataFrame:
        req = self.review_requests
        cat = self.category_override().select(
            F.lit("category").alias("task"),
            "platform",
            "subject",
            F.lit(None).cast("string").alias("sheet"),
            F.col("rule_category").alias("rule_result"),
            F.col("model_category").alias("model_result"),
            "confidence",
            "accepted",
            F.col("audit_status").alias("status"),
            "reply",
        )
        facts = self.file_facts.select("file_id", F.col("platform").alias("_detected"), "month_file", "month_folder", "source", "schema_winner")
        plat = (
            self.platform_override.join(facts, "file_id", "left")
            .select(
                F.lit("platform").alias("task"),
                F.col("schema_winner").alias("platform"),
                F.col("file_key").alias("subject"),
                F.lit(None).cast("string").alias("sheet"),
                F.lit("unknown").alias("rule_result"),
                F.col("model_platform").alias("model_result"),
                "confidence",
                "accepted",
                F.col("audit_status").alias("status"),
                "reply",
            )
        )
        month = (
            self.month_override.join(facts, "file_id", "left")
            .select(
                F.lit("month").alias("task"),
                F.when(F.col("_detected") != "unknown", F.col("_detected")).alias("platform"),
                F.col("file_key").alias("subject"),
                F.lit(None).cast("string").alias("sheet"),
                F.lit(UNKNOWN_MONTH).alias("rule_result"),
                F.coalesce(F.col("month"), F.col("proposed")).alias("model_result"),
                "confidence",
                "accepted",
                F.col("audit_status").alias("status"),
                "reply",
            )
        )
        col_req = req.where(F.col("task") == "columns")
        unresolved = (
            layout.field_grid(self.jd_header_rows, ["file_id", "sheet_idx", "sheet"], self.rules, ["jd"])
            .where(F.col("field").isin(*KEYWORD_MEASURES))
            .join(self.jd_resolved.select("file_id", "sheet_idx", "rule_set", "field", "col_idx"), ["file_id", "sheet_idx", "rule_set", "field"], "left")
            .where(F.col("col_idx").isNull())
            .groupBy("file_id", "sheet")
            .agg(F.array_join(F.array_sort(F.collect_list(F.struct(F.lit(0), F.col("field")))).getField("field"), ",").alias("rule_result"))
        )
        latest = review.latest_replies(self.replies, "columns", ["file_id", "sheet"])
        ok = F.col("ok")
        good = review.usable(ok)
        accepted = good & (ok["confidence"] >= self.column_threshold)
        _, audit = review.decision_status(ok, F.col("failed"), accepted)
        cols = (
            col_req.join(unresolved, ["file_id", "sheet"], "left")
            .join(latest, ["file_id", "sheet"], "left")
            .select(
                "task",
                "platform",
                "subject",
                "sheet",
                "rule_result",
                F.when(good, review.text_field(ok, "mapping")).alias("model_result"),
                F.when(good, ok["confidence"]).alias("confidence"),
                F.coalesce(accepted, F.lit(False)).alias("accepted"),
                audit.alias("status"),
                review.used_reply(ok, F.col("failed")).alias("reply"),
            )
        )
        events = cat.unionByName(plat).unionByName(month).unionByName(cols)
        return events.select(
            "task",
            "platform",
            "subject",
            "sheet",
            "rule_result",
            "model_result",
            "confidence",
            "accepted",
            "status",
            F.col("reply.reply_id").alias("reply_id"),
            F.col("reply.raw_reply").alias("raw_reply"),
            F.col("reply.replied_at").alias("created_at"),
        )

    # ---------------------------------------------------------------- overview
    def overview_counts(self) -> DataFrame:
        facts = self.file_facts
        files = facts.agg(
            F.count(F.lit(1)).alias("files_scanned"),
            F.count_if(F.col("platform") == "jd").alias("jd_files"),
            F.count_if(F.col("platform") == "douyin").alias("douyin_files"),
            F.count_if(F.col("platform") == "unknown").alias("unknown_files"),
            F.count_if(F.col("needs_confirm")).alias("manual_items"),
        )
        failed = self.error_report().select("file_key").distinct().agg(F.count(F.lit(1)).alias("failed_files"))
        if self.review:
            log = self.audit_log()
            reviews = log.agg(
                F.count_if(F.col("status").isin("accepted", "rejected")).alias("reviews_made"),
                F.count_if(F.col("accepted")).alias("reviews_accepted"),
            )
        else:
            reviews = self.spark.range(1).select(
                F.lit(0).cast("bigint").alias("reviews_made"), F.lit(0).cast("bigint").alias("reviews_accepted")
            )
        monthly = self.monthly_merge().agg(F.count(F.lit(1)).alias("monthly_rows"))
        ranking = self.top_k_merge().agg(F.count(F.lit(1)).alias("ranking_rows"))
        # one-row aggregates side by side
        row = files.crossJoin(failed).crossJoin(reviews).crossJoin(monthly).crossJoin(ranking)
        return row.select(
            F.col("files_scanned").cast("bigint"),
            F.col("jd_files").cast("bigint"),
            F.col("douyin_files").cast("bigint"),
            F.col("unknown_files").cast("bigint"),
            (F.col("jd_files") + F.col("douyin_files") - F.col("failed_files")).cast("bigint").alias("succeeded_files"),
            F.col("failed_files").cast("bigint"),
            F.col("reviews_made").cast("bigint"),
            F.col("reviews_accepted").cast("bigint"),
            F.col("manual_items").cast("bigint"),
            F.col("monthly_rows").cast("bigint"),
            F.col("ranking_rows").cast("bigint"),
        )


def topic_of_platforms(files: DataFrame) -> DataFrame:
    """One topic per platform: the first non-empty one among its files."""
    named = F.col("topic") != ""
    return files.where(F.col("platform").isin("jd", "douyin")).groupBy("platform").agg(
        F.coalesce(F.min_by(F.when(named, F.col("topic")), F.when(named, F.col("file_key"))), F.lit("")).alias("topic")
    )


def _merge_platforms(jd: DataFrame, dy: DataFrame) -> DataFrame:
    """monthly_merge layout: both measure sets, zeros where a platform has
    none, '' for missing text."""
    out = jd.unionByName(dy, allowMissingColumns=True)
    cols = ["platform", "topic", "month", "category"]
    measures = PRODUCT_MEASURES + KEYWORD_MEASURES
    return out.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols],
        *[F.coalesce(_typed(F.col(m), m), _zero(m)).alias(m) for m in measures],
        F.coalesce(F.col("source_files"), F.lit("")).alias("source_files"),
    )


__all__ = ["ConsolidationRun", "is_valid_month"]
