"""Column expressions shared by every report.

All helpers return ``pyspark.sql.Column`` objects built from Spark's own
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names, January first; used in period labels.
MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
              "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# The ten capacity classes in display order; the position (1-based) is the
# class's sort ordinal.
BUCKETS = ["6 kg", "7 kg", "8 kg", "9 kg", "10 kg", "11 kg", "12 kg",
           "13 kg", "14 kg", "> 14 kg"]

# Product category codes and the upper-cased `loading` value each selects.
CATEGORY_CODES = {"FL": "FRONTLOADING", "TL": "TOPLOADING", "WDR": "WDR"}

UNKNOWN = "Unknown"

# White space as Python's str.strip()/str.split() see it (Unicode aware).
WS_CLASS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_key(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Integer month key ``year*12 + month``; consecutive months differ by 1."""
    return (col(year) * 12 + col(month)).cast("int")


def key_year(key: str | Column) -> Column:
    """Year of a period key (inverse of :func:`period_key`)."""
    return F.floor((col(key) - 1) / 12).cast("int")


def key_month(key: str | Column) -> Column:
    """Month of a period key (inverse of :func:`period_key`)."""
    return (F.pmod(col(key) - 1, F.lit(12)) + 1).cast("int")


def capacity_bucket(capacity: str | Column = "capacity") -> Column:
    """Capacity class label: NULL for missing or non-positive capacity,
    '6 kg' below 7, '> 14 kg' above 14, otherwise the whole kilograms."""
    c = col(capacity)
    return (F.when(c.isNull() | (c <= 0), F.lit(None).cast("string"))
            .when(c < 7, F.lit("6 kg"))
            .when(c > 14, F.lit("> 14 kg"))
            .otherwise(F.concat(F.floor(c).cast("string"), F.lit(" kg"))))


def bucket_order(capacity: str | Column = "capacity") -> Column:
    """Sort ordinal 1..10 of :func:`capacity_bucket`, NULL where it is NULL."""
    c = col(capacity)
    return (F.when(c.isNull() | (c <= 0), F.lit(None).cast("int"))
            .when(c < 7, F.lit(1))
            .when(c > 14, F.lit(10))
            .otherwise((F.floor(c) - 5).cast("int")))


def bucket_table_expr() -> Column:
    """Array of the ten (bucket, bucket_order) structs, for densifying grids
    with ``explode`` instead of a join."""
    return F.array(*[F.struct(F.lit(b).alias("bucket"), F.lit(i + 1).alias("bucket_order"))
                     for i, b in enumerate(BUCKETS)])


def or_unknown(c: str | Column) -> Column:
    """NULL or empty text reads 'Unknown' (no trimming)."""
    v = col(c)
    return F.when(v.isNull() | (v == ""), F.lit(UNKNOWN)).otherwise(v)


def round2(x: str | Column) -> Column:
    """Round a double to 2 places, half to even on its exact binary value
    (the result Python's ``round(x, 2)`` gives).  ``format_number`` rounds
    the exact value half-even; Spark's ``round``/``bround`` do not."""
    return F.regexp_replace(F.format_number(col(x).cast("double"), 2), ",", "").cast("double") + F.lit(0.0)


def pct(part: str | Column, whole: str | Column) -> Column:
    """Percentage ``100 * part / whole`` as a double, 0.0 unless whole > 0.

    The product is exact, so only the division rounds."""
    p, w = col(part), col(whole)
    return F.when(w > 0, p.cast("double") * 100.0 / w.cast("double")).otherwise(F.lit(0.0))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, 0.0 unless den > 0."""
    n, d = col(num), col(den)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def sales_value(price: str | Column = "price", units: str | Column = "sales_units") -> Column:
    """Line value ``price * sales_units`` (DECIMAL(26,2)), NULL if either is NULL."""
    return col(price) * col(units)


def month_abbr(month: str | Column = "month") -> Column:
    """Three-letter English month name, empty outside 1-12."""
    m = col(month)
    names = F.array(*[F.lit(n) for n in MONTH_ABBR])
    return F.when((m >= 1) & (m <= 12), F.element_at(names, m)).otherwise(F.lit(""))


def trend_label(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Trend axis label such as 'Jun-25'."""
    return F.concat(month_abbr(month), F.lit("-"),
                    F.lpad(F.pmod(col(year), F.lit(100)).cast("string"), 2, "0"))


def category_code(loading: str | Column = "loading") -> Column:
    """'FL', 'TL' or 'WDR' when upper-cased loading names the category, else NULL."""
    u = F.upper(col(loading))
    expr = F.lit(None).cast("string")
    for code, value in reversed(list(CATEGORY_CODES.items())):
        expr = F.when(u == value, F.lit(code)).otherwise(expr)
    return expr


def strip_ws(c: str | Column) -> Column:
    """Remove Unicode white space from both ends (Python's ``str.strip()``)."""
    return F.regexp_replace(col(c), rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def is_blank(c: str | Column) -> Column:
    """True for NULL or text made only of white space."""
    v = col(c)
    return v.isNull() | (strip_ws(v) == "")


def general_number_text(x: str | Column) -> Column:
    """Format a number like Python's ``'%g'``: up to 6 significant digits,
    trailing zeros and a trailing point dropped."""
    d = col(x).cast("double")
    e = F.floor(F.log10(F.abs(d)))
    fixed = F.regexp_replace(
        F.regexp_replace(
            F.regexp_replace(F.call_function("format_number", d, F.greatest(F.lit(0), F.lit(5) - e).cast("int")), ",", ""),
            r"(\.\d*?)0+$", "$1"),
        r"\.$", "")
    mant = F.regexp_replace(
        F.regexp_replace(F.format_string("%.5e", d), r"(\.\d*?)0+e", "$1e"), r"\.e", "e")
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d == 0, F.lit("0"))
            .when((e >= -4) & (e < 6), fixed)
            .otherwise(mant))
