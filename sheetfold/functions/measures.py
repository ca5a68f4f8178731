"""Reading many measure cells at once.

The rules are those of :mod:`sheetfold.functions.numbers`, for the kinds that
are rounded (``count``, ``amount`` and ``rate``).  An Arrow UDF takes the cells
of a whole batch of rows: each rule is one vectorised step over the batch's
distinct texts, where an expression per cell would be interpreted for
every cell.  Numbers are whole ten-thousandths; those with too many digits for
64 bits, which are rare, are worked out one by one.
"""

from __future__ import annotations

import sys
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from .numbers import EMPTY_MARKERS, REASON_EMPTY, REASON_PERCENT, REASON_UNPARSED, SCALES, UNIT_FACTORS

# Executors run the UDF without the package installed: ship the module's
# functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space of Unicode and the ASCII information separators.
_WS = r"\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_DROPPED = "[" + _WS + ",，]+|人民币|元|￥|¥"
_WORDS = (("大于等于", "≥"), ("小于等于", "≤"), ("大于", ">"), ("小于", "<"))

# One number with a bound's sign or word, or two numbers around a joint.
_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?"
_UNIT = "|".join(UNIT_FACTORS)
_SHAPE = (
    rf"^(?P<mark>[<≤>≥]?)(?P<a>{_NUMBER})(?P<ua>(?:{_UNIT})?)"
    rf"(?:(?P<joint>[~-])(?P<b>{_NUMBER})(?P<ub>(?:{_UNIT})?))?(?P<tail>(?:以下|以上)?)$"
)
# Digits that may not fit 64 bits.
_LONG = r"[0-9]{12}|\.[0-9]{5}"
_LARGEST = 1e13

EMPTY, PERCENT, ERROR, SUCCESS = 0, 1, 2, 3
_KINDS = tuple(SCALES)
# Values of 64 bits are cheap to store and read; only others take the wide type.
_VALUE, _WIDE = pa.decimal128(18, 4), pa.decimal128(30, 4)
_EXACT = Context(prec=80)


def _canonical(texts: pa.Array) -> pa.Array:
    texts = pc.replace_substring_regex(pc.utf8_normalize(texts, "NFKC"), _DROPPED, "")
    texts = pc.replace_substring_regex(texts, "[－—–]", "-")
    texts = pc.replace_substring_regex(texts, "[～至到]", "~")
    for word, sign in _WORDS:
        texts = pc.replace_substring(texts, word, sign)
    return texts


def _exact_value(a: str, ua: str, b: str, ub: str, halved: bool, places: int) -> int | None:
    """The value in ten-thousandths, from numbers of at most 26 whole and 12
    decimal digits; None if it has more whole digits."""
    total = Decimal(0)
    for number, unit in ((a, ua), (b, ub)):
        if number:
            value = _EXACT.multiply(Decimal(number), Decimal(UNIT_FACTORS.get(unit, 1)))
            value = value.quantize(Decimal("1e-12"), ROUND_HALF_UP, _EXACT)
            if abs(value) >= 10**26:
                return None
            total = _EXACT.add(total, value)
    total = _EXACT.divide(total, Decimal(2)) if halved else total
    total = total.quantize(Decimal(1).scaleb(-places), ROUND_HALF_EVEN, _EXACT)
    return int(total.scaleb(4, _EXACT)) if abs(total) < 10**26 else None


def read_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, dict[tuple[int, int], int]]:
    """States and values in ten-thousandths of non-null texts, one row per kind
    in the order of ``SCALES``, and the values beyond 64 bits by (kind, text)."""
    canonical = _canonical(texts)
    empty = np.asarray(pc.is_in(pc.utf8_lower(canonical), pa.array(EMPTY_MARKERS, canonical.type)))
    percent = np.asarray(pc.match_substring(canonical, "%"))
    stripped = pc.replace_substring(canonical, "%", "")
    parts = pc.extract_regex(stripped, _SHAPE)
    fits = np.asarray(parts.is_valid())
    part = {name: pc.fill_null(pc.struct_field(parts, name), "") for name in ("mark", "a", "ua", "joint", "b", "ub", "tail")}
    is_ = lambda name, *values: np.asarray(pc.is_in(part[name], pa.array(values, canonical.type)))
    units = pa.array(UNIT_FACTORS, canonical.type)
    factors = np.array([*UNIT_FACTORS.values(), 1])

    def number(digits: str, unit: str) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.replace_substring(part[digits], "+", "")
        value = np.asarray(pc.cast(pc.if_else(pc.equal(plain, ""), "0", plain), pa.float64()))
        factor = factors[np.asarray(pc.fill_null(pc.index_in(part[unit], units), len(units)))]
        large = np.abs(value) * factor >= _LARGEST
        return np.rint(np.where(large, 0, value) * 1e4).astype(np.int64) * factor, large

    signed = lambda name: np.asarray(pc.match_substring_regex(part[name], "^[+-]"))
    (a, a_large), (b, b_large) = number("a", "ua"), number("b", "ub")
    long = fits & (np.asarray(pc.match_substring_regex(stripped, _LONG)) | a_large | b_large)
    marked, tailed, joined = ~is_("mark", ""), ~is_("tail", ""), ~is_("joint", "")
    bound, unit = marked | tailed, ~is_("ua", "")
    halved = is_("mark", "<", "≤") | is_("tail", "以下") | joined
    fits &= ~(marked & tailed) & ~(joined & bound) & ~(bound & signed("a"))
    fits &= ~(is_("joint", "-") & (unit | signed("b")))  # a dash joins only two digits
    twice = np.where(halved, a + b, 2 * a)

    states = np.empty((len(_KINDS), len(texts)), np.int8)
    values = np.zeros((len(_KINDS), len(texts)), np.int64)
    beyond = {}
    for k, kind in enumerate(_KINDS):
        ok = fits & ~(bound & unit) if kind == "rate" else fits
        states[k] = np.where(empty, EMPTY, np.where(percent & (kind != "rate"), PERCENT, np.where(ok, SUCCESS, ERROR)))
        step = 2 * 10 ** (4 - SCALES[kind])
        whole, rest = np.divmod(twice, step)
        whole += (2 * rest > step) | ((2 * rest == step) & (whole % 2 == 1))
        values[k] = whole * (step // 2)
        for i in np.flatnonzero(long & (states[k] == SUCCESS)):
            value = _exact_value(*(part[x][i].as_py() for x in ("a", "ua", "b", "ub")), halved[i], SCALES[kind])
            if value is None:
                states[k, i] = ERROR
            else:
                beyond[k, i] = value
    return states, values, beyond


def _decimals(values: np.ndarray, valid: np.ndarray) -> pa.Array:
    words = np.stack([values, values >> 63], axis=1)
    bits = pa.py_buffer(np.packbits(valid, bitorder="little"))
    return pa.Array.from_buffers(_VALUE, len(values), [bits, pa.py_buffer(words)])


def _wide_decimals(size: int, beyond: dict[int, int]) -> pa.Array:
    """Nulls, but for the values given by place."""
    if not beyond:
        return pa.nulls(size, _WIDE)
    words, valid = np.zeros((size, 2), np.int64), np.zeros(size, bool)
    for i, value in beyond.items():
        words[i], valid[i] = np.frombuffer(value.to_bytes(16, "little", signed=True), np.int64), True
    bits = pa.py_buffer(np.packbits(valid, bitorder="little"))
    return pa.Array.from_buffers(_WIDE, size, [bits, pa.py_buffer(words)])


def _picked(cells: pa.Array, columns: pa.Array, width: int) -> pa.Array:
    """The cells of each row at its ``width`` columns, null where a column or cell is missing."""
    starts, ends = (np.asarray(cells.offsets)[x].astype(np.int64)[:, None] for x in (slice(None, -1), slice(1, None)))
    at = np.asarray(pc.fill_null(columns.flatten(), -1)).astype(np.int64)
    wanted = np.full((len(cells), width), -1, np.int64)
    wanted[np.asarray(columns.is_valid())] = at.reshape(-1, width)
    place = starts + wanted
    return cells.values.take(pa.array(place.ravel(), mask=((wanted < 0) | (place >= ends)).ravel()))


def read_measures(cells: Column, columns: Column, kinds: list[str]) -> Column:
    """Read the cells at ``columns``, an array with one position (or null) per kind.

    Gives an array of one (state, value, wide) per kind, where ``wide`` holds a value too
    large for ``value``; :func:`outcome` explains it."""
    codes = np.array([_KINDS.index(k) for k in kinds])

    def read(cells: pa.Array, columns: pa.Array) -> pa.Array:
        coded = _picked(cells, columns, len(codes)).dictionary_encode()
        null = np.asarray(coded.indices.is_null())
        at = np.asarray(pc.fill_null(coded.indices, 0))
        kind = np.tile(codes, len(cells))
        state, value, far = np.full(len(kind), EMPTY, np.int8), np.zeros(len(kind), np.int64), {}
        if len(coded.dictionary):
            states, values, beyond = read_texts(coded.dictionary)
            state, value = np.where(null, EMPTY, states[kind, at]).astype(np.int8), values[kind, at]
            for i in np.flatnonzero(np.isin(at, [t for _, t in beyond]) & ~null) if beyond else ():
                if (kind[i], at[i]) in beyond:
                    far[i] = beyond[kind[i], at[i]]
        fits = state == SUCCESS
        fits[list(far)] = False
        found = pa.StructArray.from_arrays(
            [pa.array(state), _decimals(value, fits), _wide_decimals(len(value), far)], ["state", "value", "wide"]
        )
        return pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1, dtype=np.int32) * len(codes)), found)

    return F.arrow_udf(read, "array<struct<state:tinyint,value:decimal(18,4),wide:decimal(30,4)>>")(cells, columns)


def value_of(read: Column) -> Column:
    """The value of one cell, null unless it was read."""
    return F.coalesce(read["value"].cast("decimal(30,4)"), read["wide"])


def outcome(read: Column) -> Column:
    """(value, status, reason) of one cell, as :func:`sheetfold.functions.numbers.with_parsed`
    gives them: the rounded value, null unless the status is success."""
    state = read["state"]
    return F.struct(
        value_of(read).alias("value"),
        F.when(state == EMPTY, "empty").when(state == SUCCESS, "success").otherwise("error").alias("status"),
        F.when(state == EMPTY, REASON_EMPTY).when(state == PERCENT, REASON_PERCENT).when(state == SUCCESS, "").otherwise(REASON_UNPARSED).alias("reason"),
    )
