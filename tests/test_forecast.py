"""Forecasts beat last year's figures and never look ahead."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from washboard.operators.forecast import brand_forecasts
from washboard.sources.tables import SALES, read_table


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_known_months(spark, folder):
    sales = read_table(spark, os.path.join(data_root(), folder), SALES)
    rows = brand_forecasts(sales).collect()
    sold, months = {}, {}
    for r in sales.select("state", "brand", "year", "month", "sales_units").toLocalIterator():
        key, k = (r.state or "Unknown", r.brand or "Unknown"), r.year * 12 + r.month
        sold[key, k] = sold.get((key, k), 0) + (r.sales_units or 0)
        months[key] = min(k, months.get(key, k))
    last = max(k for _, k in sold)
    found = {((r.state, r.brand), r.year * 12 + r.month): r for r in rows}
    assert len(found) == len(rows)
    assert set(found) == {(key, k) for key, first in months.items() if first <= last - 3 for k in range(last - 2, last + 4)}
    for (key, k), r in found.items():
        assert r.units == (sold.get((key, k), 0) if k <= last else None) and r.baseline == sold.get((key, k - 12), 0)
    known = [r for r in rows if r.units is not None]
    error, plain = (sum(abs(guess(r) - r.units) for r in known) for guess in (lambda r: r.forecast, lambda r: r.baseline))
    assert error <= plain


def test_later_units_change_no_earlier_forecast(spark):
    # Made-up sales: one steady brand, one that starts too late, one with gaps and nulls.
    rows = [("A", "steady", 2023 + i // 12, i % 12 + 1, 10 + i % 12) for i in range(36)]
    rows += [("A", "late", 2025, 11, 5), (None, "", 2023, 5, None), ("", None, 2025, 2, 7)]
    sales = spark.createDataFrame(rows, "state string, brand string, year int, month int, sales_units int")
    late = F.col("year") * 12 + F.col("month") > 2025 * 12 + 9
    known = lambda df: {(r.brand, r.month): r.forecast for r in brand_forecasts(df).where("units is not null").collect()}
    changed = sales.withColumn("sales_units", F.when(late, F.lit(100000)).otherwise(F.col("sales_units")))
    assert known(sales) == known(changed) and len(known(sales)) == 6
    assert known(sales)["steady", 12] == 21
    assert brand_forecasts(sales.limit(0)).count() == 0
