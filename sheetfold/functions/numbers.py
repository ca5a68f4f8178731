"""Reading measure cells: exact numbers, bucketed ranges, bounds and units.

A cell is first put into canonical form (NFKC; thousands separators, white
space and currency words removed; dash, tilde and comparison words unified),
then the first whole-text rule that matches decides its value:

1. an empty marker                    -> empty
2. a percent sign in an absolute field -> error
3. ``<N``, ``≤N`` or ``N以下``          -> half the bound
4. ``>N``, ``≥N`` or ``N以上``          -> the bound
5. two numbers around ``~`` (or a ``-`` between digits) -> their midpoint
6. one optionally signed number        -> the number
7. anything else                       -> error

``N`` is a decimal number with an optional unit (千/k/K, 万/w/W, 亿).  Rates
drop every ``%`` first, take no unit on a bound, and stay in percentage
points.  Values are exact decimals, rounded half-to-even per cell before
any sum or ranking.

The parse is three stacked projections with one flat column per cell and
stage: the canonical text, then a ``(form, estimate)`` pair from a single
``CASE`` whose branches run only when their rule applies, then the final
status, reason and rounded value.  Each rule's regular expressions appear
once in the plan and run once per cell, and plain numbers (most cells) are
read with a single pattern test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import WS_CLASS, nfkc_strip, nfkc_strip_array

# Texts that mean an empty cell, compared after canonical form, any case.
EMPTY_MARKERS = ("", "-", "--", "~", "~~", "/", "\\", "无", "暂无", "空", "不详", "nan", "none", "null")

# Unit suffixes and their factors.
UNIT_FACTORS = {"千": 1000, "k": 1000, "K": 1000, "万": 10000, "w": 10000, "W": 10000, "亿": 100000000}

# Reasons written next to every parsed cell.
REASON_EMPTY = "空值"
REASON_PERCENT = "绝对数字段出现百分比"
REASON_UNPARSED = "无法解析数值"

# Decimal places of the rounded value per kind of measure.
SCALES = {"count": 0, "amount": 2, "rate": 4}

_PLAIN = r"^[0-9]+(?:\.[0-9]+)?$"
_WITH_UNIT = r"^([+-]?[0-9]+(?:\.[0-9]+)?)(千|万|亿|[kKwW])?$"
_UNSIGNED_WITH_UNIT = r"^([0-9]+(?:\.[0-9]+)?)(千|万|亿|[kKwW])?$"
_UNSIGNED = r"^([0-9]+(?:\.[0-9]+)?)()$"
_DASH_SPLIT = r"(?s)^(.*?[0-9])-([0-9].*)$"

# Exact type of measures: 26 integer and 12 fractional digits.
_EXACT = "decimal(38,12)"

# Digits that the exact type may not hold.
_MANY_DIGITS = r"[0-9]{24}|\.[0-9]{9}"


def canonical_text(raw: Column) -> Column:
    """Canonical form of a measure cell (null stays null)."""
    t = nfkc_strip(raw)
    return canonical_of_normalised(t)


def canonical_of_normalised(t: Column) -> Column:
    """Canonical rewrite of a text that is already NFKC and trimmed."""
    t = F.regexp_replace(t, "(?U)[" + WS_CLASS + ",，]+|人民币|元|￥|¥", "")
    t = F.translate(t, "－—–～至到", "---~~~")
    t = F.regexp_replace(F.regexp_replace(t, "大于等于", "≥"), "小于等于", "≤")
    return F.regexp_replace(F.regexp_replace(t, "大于", ">"), "小于", "<")


def is_empty_marker(canon: Column) -> Column:
    return canon.isNull() | F.lower(canon).isin(*EMPTY_MARKERS)


def _scientific(text: Column, pattern: str) -> Column:
    """A whole text ``[sign]N[unit]`` (pattern groups 1 and 2) with its unit as
    an exponent, such as ``1.5e4``; null when the text has another shape."""
    pairs = [F.lit(""), F.lit("e0")]
    for name, factor in UNIT_FACTORS.items():
        pairs += [F.lit(name), F.lit(f"e{len(str(factor)) - 1}")]
    digits = F.regexp_extract(text, pattern, 1)
    return F.when(digits != "", F.concat(digits, F.try_element_at(F.create_map(*pairs), F.regexp_extract(text, pattern, 2))))


def number_of(text: Column, pattern: str = _WITH_UNIT) -> Column:
    """Exact value of a whole text ``[sign]N[unit]``, null when the text has
    another shape, is null, or has more integer digits than the exact type."""
    return _scientific(text, pattern).try_cast(_EXACT)


def float_of(text: Column, pattern: str = _WITH_UNIT) -> Column:
    """The double nearest to the value, with any number of digits."""
    return _scientific(text, pattern).try_cast("double")


# Kind codes carried beside each cell inside the parsing lambda.
KIND_CODES = {"count": 0, "amount": 1, "rate": 2, "absolute": 3}


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element
    ``transform``), so a lambda never recomputes a shared subexpression."""
    return F.get(F.transform(F.array(value), body), 0)


def _parse_one(text: Column, kind: Column) -> Column:
    """Parsed struct of one NFKC-normalised, trimmed cell text."""
    rate = kind == 2
    half = F.lit(0.5).cast("decimal(1,1)")

    def bound_value(body: Column) -> Column:
        return F.when(rate, number_of(body, _UNSIGNED)).otherwise(number_of(body, _UNSIGNED_WITH_UNIT))

    def pair(form: str, value: Column | None, unbounded: Column | None = None) -> Column:
        """``unbounded`` is the value as a double, used where nothing is rounded."""
        return F.struct(
            F.lit(form).alias("form"),
            (value if value is not None else F.lit(None)).try_cast(_EXACT).alias("estimate"),
            F.when(kind == 3, unbounded if unbounded is not None else F.lit(None)).cast("double").alias("unbounded"),
        )

    def shapes(t: Column) -> Column:
        tilde = F.instr(t, "~")
        dash = F.when(tilde == 0, F.regexp_extract(t, _DASH_SPLIT, 1))
        return F.struct(
            t.alias("t"),
            F.when(t.startswith("<") | t.startswith("≤"), F.substring(t, 2, 1 << 30))
            .when(t.endswith("以下"), F.regexp_extract(t, "(?s)^(.*)以下$", 1))
            .alias("upper"),
            F.when(t.startswith(">") | t.startswith("≥"), F.substring(t, 2, 1 << 30))
            .when(t.endswith("以上"), F.regexp_extract(t, "(?s)^(.*)以上$", 1))
            .alias("lower"),
            F.when(tilde > 0, F.substring_index(t, "~", 1)).when(dash != "", dash).alias("left"),
            F.when(tilde > 0, F.substring(t, tilde + 1, 1 << 30))
            .when(dash != "", F.regexp_extract(t, _DASH_SPLIT, 2))
            .alias("right"),
        )

    def form_and_estimate(c: Column, s: Column) -> Column:
        t, left, right = s["t"], s["left"], s["right"]
        middle = F.when(t.rlike(_MANY_DIGITS), (float_of(left) + float_of(right)) / 2)
        return (
            F.when(is_empty_marker(c), pair("empty", None))
            .when(~rate & (kind != 3) & c.contains("%"), pair("percent", None))
            .when(t == "", pair("error", None))
            .when(t.rlike(_PLAIN), pair("single", t.try_cast(_EXACT), t.try_cast("double")))
            .when(s["upper"].isNotNull(), pair("upper_bound", bound_value(s["upper"]) * half, float_of(s["upper"], _UNSIGNED_WITH_UNIT) / 2))
            .when(s["lower"].isNotNull(), pair("lower_bound", bound_value(s["lower"]), float_of(s["lower"], _UNSIGNED_WITH_UNIT)))
            .when(left.isNotNull(), pair("range", (number_of(left) + number_of(right)) * half, middle))
            .otherwise(pair("single", number_of(t), float_of(t)))
        )

    def finish(c: Column, fe: Column) -> Column:
        # lambdas get no common-subexpression elimination: bind the pair,
        # the rounded value and the outcome once each
        def rounded_of(f: Column) -> Column:
            exact = f["estimate"]
            rounded = (
                F.when(kind == 0, F.bround(exact, 0))
                .when(kind == 1, F.bround(exact, 2))
                .when(kind == 2, F.bround(exact, 4))
                .otherwise(exact)
            ).try_cast("decimal(30,4)")
            return F.struct(f["form"].alias("form"), exact.alias("exact"), rounded.alias("rounded"), f["unbounded"].alias("unbounded"))

        def outcome(v: Column) -> Column:
            form = v["form"]
            known = v["unbounded"].isNotNull() | (v["exact"].isNotNull() & v["rounded"].isNotNull())
            ok = ~form.isin("empty", "percent", "error") & known
            estimate = F.coalesce(v["unbounded"], v["exact"].cast("double"))
            return F.struct(form.alias("form"), v["exact"].alias("exact"), v["rounded"].alias("rounded"), ok.alias("ok"), estimate.alias("estimate"))

        def build(o: Column) -> Column:
            form, exact, ok = o["form"], o["exact"], o["ok"]
            return F.struct(
                c.alias("canonical"),
                F.when(ok, form).when(form == "empty", "empty").otherwise("error").alias("form"),
                F.when(form == "empty", "empty").when(ok, "success").otherwise("error").alias("status"),
                F.when(form == "empty", REASON_EMPTY)
                .when(form == "percent", REASON_PERCENT)
                .when(ok, "")
                .otherwise(REASON_UNPARSED)
                .alias("reason"),
                F.when(ok, o["estimate"]).alias("estimate"),
                F.when(ok, exact).alias("exact"),
                F.when(ok, o["rounded"]).alias("value"),
                F.when(kind == 3, float_of(c)).alias("number"),
            )

        return _bind(fe, lambda f: _bind(rounded_of(f), lambda v: _bind(outcome(v), build)))

    full = _bind(
        canonical_of_normalised(text),
        lambda c: _bind(
            shapes(F.when(rate, F.regexp_replace(c, "%", "")).otherwise(c)),
            lambda s: _bind(form_and_estimate(c, s), lambda fe: finish(c, fe)),
        ),
    )
    # null cells and plain numbers (the common case) skip the canonical
    # rewrite and the rule chain; CASE evaluates only the branch it takes
    return (
        F.when(text.isNull(), finish(text, pair("empty", None)))
        .when(text.rlike(_PLAIN), finish(text, pair("single", text.try_cast(_EXACT), text.try_cast("double"))))
        .otherwise(full)
    )


def parse_texts(texts: Column, kinds: Column) -> Column:
    """Element-wise parse of an array of NFKC-normalised cell texts, with a
    parallel array of kind codes (``KIND_CODES``)."""
    return F.transform(texts, lambda t, i: _parse_one(t, F.get(kinds, i)))


def with_parsed(df: DataFrame, specs: list[tuple[str, Column, str]], normalised: bool = False) -> DataFrame:
    """Add one parsed struct column per spec ``(name, raw cell, kind)``.

    ``kind`` is ``count`` or ``amount`` (absolute measures with the percent
    check, rounded to 0 or 2 places), ``rate`` (percent dropped, bounds
    without unit, 4 places) or ``absolute`` (absolute rules without the
    percent check, unrounded).  Each struct holds canonical, form, status,
    reason, estimate (double), exact (decimal), value (rounded decimal, null
    unless success) and number (for ``absolute``: the whole text read as one
    number).  With ``normalised`` the raw cells are already NFKC and trimmed.

    All cells of a row travel as one array: NFKC runs once per row (in
    Python only when some cell needs it) and one lambda parses every
    element, so the plan has the same size for one measure or twenty.
    """
    names = [n for n, _, _ in specs]
    raws = F.array(*[raw.cast("string") for _, raw, _ in specs])
    texts = raws if normalised else nfkc_strip_array(raws)
    kinds = F.array(*[F.lit(KIND_CODES[k]) for _, _, k in specs])
    out = df.select("*", parse_texts(texts, kinds).alias("__parsed"))
    return out.select(
        *[c for c in df.columns], *[F.get(F.col("__parsed"), i).alias(n) for i, n in enumerate(names)]
    )
