"""Sheet layouts: header rows, canonical columns, and product grids.

Keyword reports carry one header row (row 0) whose wording, order and
extras vary by export.  Each header is reduced to its match key and
resolved against ranked aliases of every canonical field: an exact alias
match first, then containment in either direction.  Product grids have a
preamble; their header is the first row holding a date label, and the
product's fine category sits next to a label in the first row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import display_array, display_form, key_of_display, match_key, nfkc_strip
from ..sources.tables import Rules

# Fine category reported when a product grid names none.
UNKNOWN_FINE_CATEGORY = "未知"


def header_cells(header_rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per header cell: keys, col_idx, header (raw) and header_key
    (match key; '' for a null cell)."""
    cells = header_rows.select(*keys, F.posexplode("cells").alias("col_idx", "header"))
    return cells.select(
        *keys,
        F.col("col_idx").cast("int").alias("col_idx"),
        "header",
        F.coalesce(match_key(F.col("header")), F.lit("")).alias("header_key"),
    )


def alias_frame(spark, rules: Rules, rule_sets: list[str]) -> DataFrame:
    rows = [
        (a.rule_set, a.field, a.rank, a.key)
        for rs in rule_sets
        for a in rules.aliases_of(rs)
        if a.key != ""
    ]
    return spark.createDataFrame(rows, "rule_set string, field string, alias_rank int, alias_key string")


def resolve_columns(cells: DataFrame, keys: list[str], aliases: DataFrame) -> DataFrame:
    """Winning column per (keys, rule_set, field) among resolvable fields.

    Headers sharing a key count at the first one's position and resolve to
    the last such column.  The exact tier (equal keys) beats containment;
    within a tier, earlier aliases win, then headers further left.  Empty
    keys never match.  Returns keys, rule_set, field, col_idx, tier.
    """
    headers = (
        cells.where(F.col("header_key") != "")
        .groupBy(*keys, "header_key")
        .agg(F.min("col_idx").alias("first_pos"), F.max("col_idx").alias("last_col"))
    )
    hk, ak = F.col("header_key"), F.col("alias_key")
    # The alias vocabulary is a fixed rule table of a few dozen rows, so the
    # theta join streams the headers against a broadcast copy.
    candidates = headers.join(
        F.broadcast(aliases), (hk == ak) | hk.contains(ak) | ak.contains(hk), "inner"
    ).select(
        *keys,
        "rule_set",
        "field",
        F.struct(
            F.when(hk == ak, 0).otherwise(1).alias("tier"),
            F.col("alias_rank"),
            F.col("first_pos"),
            F.col("last_col"),
        ).alias("pick"),
    )
    best = candidates.groupBy(*keys, "rule_set", "field").agg(F.min("pick").alias("pick"))
    return best.select(
        *keys,
        "rule_set",
        "field",
        F.col("pick.last_col").alias("col_idx"),
        F.when(F.col("pick.tier") == 0, "exact").otherwise("contains").alias("tier"),
    )


def field_grid(sheets: DataFrame, keys: list[str], rules: Rules, rule_sets: list[str]) -> DataFrame:
    """Every sheet paired with every field of the given rule sets (an
    explode of a literal list, not a join)."""
    pairs = F.array(
        *[
            F.struct(F.lit(rs).alias("rule_set"), F.lit(f).alias("field"))
            for rs in rule_sets
            for f in rules.fields(rs)
        ]
    )
    return sheets.select(*keys, F.inline(pairs))


def wide_layout(resolved: DataFrame, keys: list[str], rules: Rules, rule_sets: list[str]) -> DataFrame:
    """One row per sheet with a column ``<rule_set>__<field>`` holding the
    resolved col_idx (null when unresolved)."""
    aggs = [
        F.max(F.when((F.col("rule_set") == rs) & (F.col("field") == f), F.col("col_idx"))).alias(f"{rs}__{f}")
        for rs in rule_sets
        for f in rules.fields(rs)
    ]
    return resolved.groupBy(*keys).agg(*aggs)


def contains_label(cells: Column, label_display: str) -> Column:
    """True when some cell's display form contains the label (never when
    the rules define no label)."""
    if not label_display:
        return F.lit(False)
    # One look at the whole row rules out most rows before cells are tested.
    row = nfkc_strip(F.array_join(cells, "\n"))
    likely = F.when(row.contains(label_display), cells)
    return F.exists(display_array(likely), lambda c: c.contains(label_display))


def fine_category(shown0: Column, shown1: Column, label_display: str) -> Column:
    """Value beside the first label cell of row 0: the row 1 cell below it,
    else row 0 cells to its right; blanks and the label itself are skipped.
    Takes the display forms of rows 0 and 1 (``display_array``) as column
    references."""
    if not label_display:
        return F.lit(UNKNOWN_FINE_CATEGORY)
    shown1 = F.coalesce(shown1, F.array().cast("array<string>"))
    pos = F.array_position(shown0, label_display)
    below = F.get(shown1, (pos - 1).cast("int"))
    right = F.filter(
        F.slice(shown0, F.greatest(pos + 1, F.lit(1)).cast("int"), F.greatest(F.size(shown0), F.lit(1))),
        lambda c: (c != "") & (c != label_display),
    )
    below_ok = F.when((below != "") & (below != label_display), below)
    chosen = F.when(pos > 0, F.coalesce(below_ok, F.get(right, 0)))
    return F.coalesce(chosen, F.lit(UNKNOWN_FINE_CATEGORY))


__all__ = [
    "header_cells",
    "alias_frame",
    "resolve_columns",
    "field_grid",
    "wide_layout",
    "contains_label",
    "fine_category",
    "display_form",
    "key_of_display",
]
