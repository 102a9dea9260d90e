"""Column expressions shared by the cleaning, profiling and analytical jobs.

Everything here returns a ``pyspark.sql.Column`` built from JVM-side
functions, so it stays inside whole-stage code generation. The one
exception is :func:`name_normal_form`, an Arrow-batched pandas UDF for
Unicode normalisation, which Spark SQL has no built-in for.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values that a flat-file reader with pandas defaults treats as missing,
# besides the empty string. Matching is exact: case and white space count.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The file's own placeholder for a missing sexual orientation.
ORIENTATION_PLACEHOLDER = "Na"

# A year written as an optional minus, digits, and an optional point followed by zeros.
_INT_TEXT = r"^(-?[0-9]+)(\.0+)?\z"
# Whole numbers and decimals as text.
NUMBER_FORMATS = {"integer": r"^-?[0-9]+\z", "decimal": r"^-?[0-9]+(\.[0-9]+)?\z"}
# Ways to write a date, with a four-digit year: the shape of the text, and the pattern that reads it.
DATE_FORMATS = {
    "yyyy-m-d": (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
    "m/d/yyyy": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
    "d/m/yyyy": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "d/M/yyyy"),
}


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """NULL for a null, the empty string or an exact missing-value token; else the text unchanged."""
    c = col_(c)
    return F.when(c.isNull() | (c == "") | c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def int_from_text(c: str | Column) -> Column:
    """Integer from text such as ``1950`` or ``1950.0``; NULL for anything else or an int overflow."""
    c = col_(c)
    digits = F.regexp_extract(c, _INT_TEXT, 1)
    return F.when(c.rlike(_INT_TEXT), digits.try_cast("int"))


def date_from_text(c: str | Column, fmt: str = "yyyy-m-d") -> Column:
    """Date from text in one of DATE_FORMATS that names a real calendar day; NULL otherwise."""
    c, (shape, pattern) = col_(c), DATE_FORMATS[fmt]
    return F.when(c.rlike(shape), F.try_to_date(c, pattern))


def nan_to_null(c: str | Column) -> Column:
    """NULL in place of a floating NaN, so that a float column follows SQL missing semantics."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def decade(year: str | Column) -> Column:
    """The decade of a year: 1987 gives 1980. ``pmod`` keeps it right below zero as well."""
    y = col_(year)
    return (y - F.pmod(y, F.lit(10))).cast("int")


def trimmed_length(c: str | Column) -> Column:
    """Code points after removing trailing spaces, as a fixed-width text column stores them."""
    return F.char_length(F.rtrim(col_(c)))


def ratio_half_up(num: str | Column, den: str | Column, factor: int = 100, scale: int = 1) -> Column:
    """``factor * num / den`` rounded to ``scale`` decimals, halves away from zero, computed exactly.

    Floating division followed by ``round`` misrounds some exact halves, and a
    decimal quotient of fixed scale can misround near a half when the
    denominator is large, so the rounding is done in integer arithmetic:
    ``sign(n) * floor((2 * m * |n| + d) / (2 * d)) / 10^scale`` with ``m = factor * 10^scale``.
    NULL when the denominator is zero or NULL.
    """
    return half_up_units(num, den, factor, scale) / F.lit(float(10 ** scale))


def half_up_units(num: str | Column, den: str | Column, factor: int = 100, scale: int = 1) -> Column:
    """The integer count of ``10^-scale`` units in :func:`ratio_half_up`, for exact sums and differences."""
    n, d = col_(num).cast("long"), col_(den).cast("long")
    m = factor * 10 ** scale
    units = F.signum(n).cast("long") * _int_div(F.lit(2 * m) * F.abs(n) + d, F.lit(2) * d)
    return F.when(d > 0, units)


def ratio_half_even(num: str | Column, den: str | Column, factor: int = 100, scale: int = 1) -> Column:
    """``factor * num / den`` rounded to ``scale`` decimals, exact halves to the even digit.

    For non-negative counts. NULL when the denominator is zero or NULL.
    """
    n, d = col_(num).cast("long"), col_(den).cast("long")
    scaled = F.lit(factor * 10 ** scale) * n
    q = _int_div(scaled, d)
    r2 = (scaled - q * d) * F.lit(2)
    units = (F.when(r2 > d, q + 1)
             .when((r2 == d) & (F.pmod(q, F.lit(2)) == 1), q + 1)
             .otherwise(q))
    return F.when(d > 0, units / F.lit(float(10 ** scale)))


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of longs for a positive divisor.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the decimal quotient is
    an exact integer and no floating rounding can creep in.
    """
    exact = (a - F.pmod(a, b)).cast("decimal(20,0)") / b.cast("decimal(20,0)")
    return F.when(b > 0, exact.cast("long"))


def mean_half_up(total: str | Column, count: str | Column, scale: int = 1) -> Column:
    """Exact mean ``total / count`` rounded to ``scale`` decimals, halves away from zero."""
    return ratio_half_up(total, count, factor=1, scale=scale)


def year_span_label(name: str | Column, first: str | Column, last: str | Column) -> Column:
    """``name (first→last)`` with the arrow U+2192."""
    return F.concat(col_(name), F.lit(" ("), col_(first).cast("string"), F.lit("→"),
                    col_(last).cast("string"), F.lit(")"))


def title_year_label(title: str | Column, year: str | Column) -> Column:
    """``title (year)``."""
    return F.concat(col_(title), F.lit(" ("), col_(year).cast("string"), F.lit(")"))


def two_line_label(name: str | Column, detail: str | Column) -> Column:
    """``name``, a line feed, then ``(detail)``."""
    return F.concat(col_(name), F.lit("\n("), col_(detail), F.lit(")"))


def mapped_value(c: str | Column, mapping: dict[str, str], default: str) -> Column:
    """Recode exact text through a small literal map, with a fallback for anything else."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col_(c)), F.lit(default))


def name_normal_form(names: str | Column) -> Column:
    """NFKC form, case-folded, trimmed, with inner white-space runs collapsed to one space.

    An Arrow-batched pandas UDF. Its body is defined here, inside the call,
    so it is shipped to the Python workers by value and needs nothing but the
    standard library there.
    """
    def normal_forms(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(text):
            if text is None:
                return None
            return " ".join(ud.normalize("NFKC", text).casefold().split())

        return values.map(one)

    return F.pandas_udf(normal_forms, T.StringType())(col_(names))
