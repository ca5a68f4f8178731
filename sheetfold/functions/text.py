"""Display form and match key of free text.

The display form of a text is its Unicode NFKC form with surrounding white
space removed; the literal texts ``nan``, ``none`` and ``null`` (any case)
and nulls become the empty string.  The match key drops white space and the
separators ``_ - — ~`` and lower-cases the rest; it is what headers, markers
and rule terms are compared on.

Spark has no NFKC function, so normalisation runs in Arrow-batched UDFs.  Texts made only of characters that NFKC leaves unchanged (ASCII, CJK
unified ideographs and a few common punctuation marks) skip Python: a UDF
receives a null for them, which keeps the Arrow transfer and the Python work
proportional to the rare texts that really need it.
"""

from __future__ import annotations

import unicodedata

import sys

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Executors run these UDFs without the package installed: ship the
# module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters whose NFKC form is themselves and that never combine with a
# neighbour: ASCII, CJK unified ideographs, en and em dash, curly quotes,
# less-or-equal and greater-or-equal, the cent, pound and yen signs, and the
# CJK comma, full stop and bracket marks.
NFKC_STABLE_CLASS = (
    r"\x{0}-\x{7F}\x{4E00}-\x{9FFF}\x{2013}\x{2014}\x{2018}\x{2019}"
    r"\x{201C}\x{201D}\x{2264}\x{2265}\x{A2}\x{A3}\x{A5}\x{3001}\x{3002}\x{300A}-\x{3011}"
)
_STABLE_RE = r"\A[" + NFKC_STABLE_CLASS + r"]*\z"

# White space as Python's str.isspace() defines it: Unicode White_Space plus
# the four ASCII information separators.
WS_CLASS = r"\s\x{1C}-\x{1F}"
_ASCII_WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "

# Texts that mean "no value" in exported sheets.
NULL_WORDS = ("nan", "none", "null")


def nfkc_strip_value(value):
    """NFKC form of one text with surrounding white space removed."""
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).strip()


@F.arrow_udf(StringType())
def _nfkc_strip(texts: pa.Array) -> pa.Array:
    return pa.array([nfkc_strip_value(t) for t in texts.to_pylist()], pa.string())


@F.pandas_udf(ArrayType(StringType()))
def _nfkc_strip_all(arrays: pd.Series) -> pd.Series:
    def one(values):
        if values is None:
            return None
        return [nfkc_strip_value(v) for v in values]

    return arrays.map(one, na_action="ignore")


# Characters whose NFKC form is a single other character, applied in the
# JVM: the full-width forms U+FF01-U+FF5E become U+0021-U+007E, the
# ideographic space a space, and the full-width cent, pound and yen signs
# their ordinary forms.
_WIDE_FROM = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "\u3000\uffe0\uffe1\uffe5"
_WIDE_TO = "".join(chr(c) for c in range(0x21, 0x7F)) + " \u00a2\u00a3\u00a5"


def narrow(text: Column) -> Column:
    """Replace the one-to-one NFKC characters (full-width forms) in the JVM."""
    return F.translate(text, _WIDE_FROM, _WIDE_TO)


def is_nfkc_stable(text: Column) -> Column:
    """True when NFKC would leave the text unchanged (checked in the JVM)."""
    return text.rlike(_STABLE_RE)


def _trim(text: Column) -> Column:
    """Remove surrounding ASCII white space, the only kind in stable texts."""
    return F.btrim(text, F.lit(_ASCII_WS))


def nfkc_strip(text: Column) -> Column:
    """NFKC and trim.  Stable texts, by far the most, are only trimmed; others
    get their full-width forms narrowed in the JVM, and Python runs for
    those that are still outside the stable set then."""
    stable = is_nfkc_stable(text)
    narrowed = narrow(text)
    rare = ~stable & ~is_nfkc_stable(narrowed)
    return F.when(stable, _trim(text)).when(~rare, _trim(narrowed)).otherwise(_nfkc_strip(F.when(rare, text)))


def nfkc_strip_array(cells: Column) -> Column:
    """Element-wise :func:`nfkc_strip` over an array of texts."""
    rare = F.exists(cells, lambda c: ~is_nfkc_stable(c) & ~is_nfkc_stable(narrow(c)))
    trimmed = F.transform(cells, lambda c: _trim(F.when(is_nfkc_stable(c), c).otherwise(narrow(c))))
    return F.when(F.coalesce(rare, F.lit(False)), _nfkc_strip_all(F.when(rare, cells))).otherwise(trimmed)


def display_form(text: Column) -> Column:
    """Display form: '' for null or a null word, else NFKC and trimmed."""
    return (
        F.when(text.isNull(), F.lit(""))
        .when(F.lower(text).isin(*NULL_WORDS), F.lit(""))
        .otherwise(nfkc_strip(text))
    )


def display_array(cells: Column) -> Column:
    """Display form of every element of an array (nulls become '')."""
    normalised = nfkc_strip_array(
        F.transform(cells, lambda c: F.when(~F.lower(c).isin(*NULL_WORDS), c))
    )
    return F.transform(normalised, lambda c: F.coalesce(c, F.lit("")))


def key_of_display(display: Column) -> Column:
    """Match key of a text that is already in display form."""
    return F.lower(F.regexp_replace(display, "(?U)[" + WS_CLASS + "_\\-—~]", ""))


def match_key(text: Column) -> Column:
    """Match key of raw text."""
    return key_of_display(display_form(text))


# Python twins of the column functions, for rule tables held on the driver.
def display_value(value):
    if value is None or value.lower() in NULL_WORDS:
        return ""
    return nfkc_strip_value(value)


def key_value(value):
    import re

    return re.sub(r"[\s_\-—~]", "", display_value(value)).lower()
