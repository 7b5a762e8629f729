"""Period bounds and report windows.

Every relative window (last 3 months, a year earlier, ...) starts from the
first and last month of the *whole* sales table.  The bounds are taken as a
scalar subquery, so they stay inside the report's own plan: Spark computes
them once and can still use them to prune period partitions of the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washboard.functions.common import key_month, key_year, period_key

# Months covered by each trailing-window name; any other name means 3.
TRAILING_MONTHS = {"1m": 1, "3m": 3, "6m": 6, "12m": 12}


@dataclass(frozen=True)
class Bounds:
    """Smallest (``first``) and largest (``last``) period key of a table."""
    first: Column
    last: Column


def period_bounds_frame(sales: DataFrame) -> DataFrame:
    """One row: ``min_key``, ``max_key`` and their years and months (NULL when empty)."""
    b = sales.select(period_key().alias("k")).agg(F.min("k").alias("min_key"), F.max("k").alias("max_key"))
    return b.select(
        F.col("min_key").cast("int").alias("min_key"),
        F.col("max_key").cast("int").alias("max_key"),
        key_year("min_key").alias("first_year"),
        key_month("min_key").alias("first_month"),
        key_year("max_key").alias("last_year"),
        key_month("max_key").alias("last_month"),
    )


def table_bounds(sales: DataFrame) -> Bounds:
    """Scalar-subquery columns for the first and last period key of ``sales``."""
    b = sales.select(period_key().alias("k")).agg(F.struct(F.min("k").alias("lo"), F.max("k").alias("hi")).alias("b"))
    s = b.scalar()
    return Bounds(first=s.getField("lo"), last=s.getField("hi"))


def trailing_months(duration: str) -> int | None:
    """Number of trailing months a duration keeps; None for 'all' and 'custom'."""
    if duration in ("all", "custom"):
        return None
    return TRAILING_MONTHS.get(duration, 3)


def parse_period_bound(text: str | None) -> int | None:
    """A 'YYYY-MM' bound as a period key; a malformed bound is ignored (None).
    The month is not range-checked, so '2024-13' equals '2025-01'."""
    if not text:
        return None
    parts = text.split("-")
    if len(parts) != 2:
        return None
    try:
        return int(parts[0]) * 12 + int(parts[1])
    except ValueError:
        return None


def in_window(lo: Column | int | None, hi: Column | int | None, key: Column | None = None) -> Column:
    """``lo <= key <= hi`` with either bound optional."""
    k = period_key() if key is None else key
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (k >= lo)
    if hi is not None:
        cond = cond & (k <= hi)
    return cond


def report_window(bounds: Bounds, duration: str = "all", start_period: str | None = None,
                  end_period: str | None = None) -> Column:
    """Row filter of the capacity, standings and price reports: the trailing
    window ending at the table's last month, ANDed with optional bounds."""
    n = trailing_months(duration)
    cond = F.lit(True)
    if n is not None:
        cond = cond & (period_key() >= bounds.last - (n - 1))
    lo, hi = parse_period_bound(start_period), parse_period_bound(end_period)
    return cond & in_window(lo, hi)
