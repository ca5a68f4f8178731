"""Report months from file and folder names.

A month is searched anywhere in a text after NFKC, trimming, and turning
``_``, ``/`` and ``.`` into ``-``.  Three spellings are tried in order, and
the order of the spellings beats their position in the text:

* ``20YY年M月`` (white space allowed around 年 and 月),
* ``20YY-M``,
* ``20YYMM`` with a two-digit month.

``M`` is one or two digits from 1 to 12 and may not be followed by another
digit, so ``2025-11`` is November and ``2025-13`` is no month at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS_CLASS, display_form

# Months that cannot be read from names are reported under this label.
UNKNOWN_MONTH = "未识别月份"

_WS = "[" + WS_CLASS + "]*"
MONTH_PATTERNS = (
    "(?U)(20[0-9]{2})" + _WS + "年" + _WS + "(0?[1-9]|1[0-2])" + _WS + "月",
    "(20[0-9]{2})-(0?[1-9]|1[0-2])(?![0-9])",
    "(20[0-9]{2})(0[1-9]|1[0-2])",
)


def month_from_prepared(value: Column) -> Column:
    """``yyyy-MM`` found in a display-form text whose ``_ / .`` are already
    ``-`` (pass a column reference: the text is read several times)."""
    found = None
    for pattern in MONTH_PATTERNS:
        year = F.regexp_extract(value, pattern, 1)
        month = F.regexp_extract(value, pattern, 2)
        candidate = F.when(year != "", F.format_string("%s-%02d", year, month.cast("int")))
        found = candidate if found is None else F.coalesce(found, candidate)
    return F.when(value != "", found)


def month_of_text(text: Column) -> Column:
    """``yyyy-MM`` found in a text, or null.

    The normalised text is bound once (as the single element of an array)
    so the pattern search reads it without repeating its derivation."""
    prepared = F.translate(display_form(text), "_/.", "---")
    return F.get(F.transform(F.array(prepared), month_from_prepared), 0)


def is_valid_month(month: Column) -> Column:
    return month.rlike("^20[0-9]{2}-(0[1-9]|1[0-2])$")


def month_label(month: Column) -> Column:
    """``2025-05`` -> ``2025年5月``; other texts keep their own label."""
    return F.when(
        is_valid_month(month),
        F.format_string(
            "%d年%d月", F.substring(month, 1, 4).cast("int"), F.substring(month, 6, 2).cast("int")
        ),
    ).otherwise(month)


DAY_MICROS = 86_400_000_000


def month_end_micros(month: Column) -> Column:
    """First instant after a valid month (UTC), in microseconds since 1970."""
    next_month = F.add_months(F.to_date(F.concat(month, F.lit("-01"))), 1)
    return F.unix_date(next_month).cast("long") * DAY_MICROS
