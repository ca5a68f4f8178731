"""Loading the inputs of a consolidation run.

A run reads six tables from one folder of Parquet files:

* ``export_files``   one row per uploaded file (re-uploads repeat a file_key),
* ``sheet_rows``     one row per decoded sheet row, cells as array<string>,
* ``review_replies`` logged reviewer replies,
* ``field_aliases``, ``category_terms``, ``platform_markers``: rule tables.

Rule tables are small, fixed vocabularies.  They are read to the driver once
(after a size check) and turned into literal expressions, so the hot path
over sheet rows needs no join against them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import display_value, key_value

INPUT_TABLES = (
    "export_files",
    "sheet_rows",
    "review_replies",
    "field_aliases",
    "category_terms",
    "platform_markers",
)

# Rule tables beyond this size are not vocabularies any more; they would
# need a join plan instead of literal expressions.
MAX_RULE_ROWS = 20_000

# Keyword terms that are compiled into an expression; more stay a table.
LISTED_TERMS = 1_000


@dataclass(frozen=True)
class Alias:
    rule_set: str
    field: str
    rank: int
    alias: str
    key: str


@dataclass(frozen=True)
class Term:
    rule_set: str
    category: str
    category_rank: int
    term: str
    term_rank: int
    key: str
    veto_key: str | None
    term_id: int


@dataclass(frozen=True)
class Marker:
    platform: str
    kind: str
    rank: int
    marker: str
    key: str


class RuleTableTooLarge(ValueError):
    pass


def _bounded_rows(df: DataFrame, name: str):
    rows = df.limit(MAX_RULE_ROWS + 1).collect()
    if len(rows) > MAX_RULE_ROWS:
        raise RuleTableTooLarge(f"{name} has more than {MAX_RULE_ROWS} rows")
    return rows


@dataclass
class Rules:
    """Rule vocabularies held on the driver, in their rank order."""

    aliases: list[Alias]
    terms: list[Term]
    markers: list[Marker]
    keyword_terms: DataFrame | None = None  # set when there are too many to list

    @classmethod
    def from_tables(cls, field_aliases: DataFrame, category_terms: DataFrame, platform_markers: DataFrame) -> "Rules":
        aliases = [
            Alias(r.rule_set, r.field, int(r.alias_rank), r.alias, key_value(r.alias))
            for r in _bounded_rows(field_aliases.select("rule_set", "field", "alias_rank", "alias", "alias_id"), "field_aliases")
        ]
        aliases.sort(key=lambda a: (a.rule_set, a.field, a.rank))
        keyword_terms = category_terms.where("rule_set = 'jd'")
        if keyword_terms.limit(LISTED_TERMS + 1).count() > LISTED_TERMS:
            category_terms = category_terms.where("rule_set <> 'jd'")
        else:
            keyword_terms = None
        terms = [
            Term(
                r.rule_set,
                r.category,
                int(r.category_rank),
                r.term,
                int(r.term_rank),
                key_value(r.term),
                key_value(r.veto_term) if r.veto_term else None,
                int(r.term_id),
            )
            for r in _bounded_rows(category_terms, "category_terms")
        ]
        terms.sort(key=lambda t: (t.rule_set, t.category_rank, t.term_rank, t.term_id))
        markers = [
            Marker(r.platform, r.kind, int(r.marker_rank), r.marker, key_value(r.marker))
            for r in _bounded_rows(platform_markers, "platform_markers")
        ]
        markers.sort(key=lambda m: (m.platform, m.kind, m.rank))
        return cls(aliases, terms, markers, keyword_terms)

    def fields(self, rule_set: str) -> list[str]:
        seen: list[str] = []
        for a in self.aliases:
            if a.rule_set == rule_set and a.field not in seen:
                seen.append(a.field)
        return seen

    def aliases_of(self, rule_set: str, field: str | None = None) -> list[Alias]:
        return [a for a in self.aliases if a.rule_set == rule_set and (field is None or a.field == field)]

    def first_alias(self, rule_set: str, field: str) -> str | None:
        found = self.aliases_of(rule_set, field)
        return found[0].alias if found else None

    def terms_of(self, rule_set: str) -> list[Term]:
        return [t for t in self.terms if t.rule_set == rule_set]

    def markers_of(self, platform: str, kind: str) -> list[Marker]:
        return [m for m in self.markers if m.platform == platform and m.kind == kind]

    def platforms(self) -> list[str]:
        """Platforms in detection order: jd is tested before douyin."""
        order = {"jd": 0, "douyin": 1}
        return sorted({m.platform for m in self.markers}, key=lambda p: (order.get(p, 9), p))

    def label(self, rule_set: str, field: str) -> str | None:
        """Display form of a field's first alias; None when the rules have
        none (the label is then never found)."""
        alias = self.first_alias(rule_set, field)
        return display_value(alias) if alias is not None else None


@dataclass
class Inputs:
    export_files: DataFrame
    sheet_rows: DataFrame
    review_replies: DataFrame
    rules: Rules


def needs_spreading(df: DataFrame) -> bool:
    """True when an input arrives in fewer splits than the session's
    default parallelism (such as a single Parquet row group)."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy input at least the session's default parallelism.

    A large input already arrives in many splits and is returned as it is
    (no shuffle).  A small one would otherwise run every per-row step in
    one task, so it is spread round robin over the cores; that shuffle
    moves little data by definition."""
    if needs_spreading(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read the six input tables of a run from ``folder``."""
    path = folder.rstrip("/")

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{path}/{name}.parquet")

    return inputs_from_frames(
        read("export_files"),
        read("sheet_rows"),
        read("review_replies"),
        read("field_aliases"),
        read("category_terms"),
        read("platform_markers"),
    )


def inputs_from_frames(export_files, sheet_rows, review_replies, field_aliases, category_terms, platform_markers) -> Inputs:
    """Inputs from DataFrames already at hand (tests, streams, other sources)."""
    rules = Rules.from_tables(field_aliases, category_terms, platform_markers)
    export_files = export_files.withColumn("uploaded_at", F.col("uploaded_at").cast("timestamp"))
    review_replies = review_replies.withColumn("replied_at", F.col("replied_at").cast("timestamp"))
    return Inputs(export_files, sheet_rows, review_replies, rules)
