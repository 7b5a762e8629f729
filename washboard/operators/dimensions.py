"""Filter choices and derived row fields for dashboards.

Option lists (states, cities, brands, months) always come from the whole,
unfiltered table.  Positions in ordered lists are computed with a window
over the already de-duplicated values, which are dimension sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washboard.functions.common import (bucket_order, capacity_bucket, category_code, month_abbr, or_unknown,
                                        period_key, sales_value)


def dimension_values(sales: DataFrame) -> DataFrame:
    """Sorted distinct non-empty states, cities and brands (exact text)."""
    long = sales.select(F.explode(F.array(
        F.struct(F.lit("state").alias("dimension"), F.col("state").alias("value")),
        F.struct(F.lit("city").alias("dimension"), F.col("city").alias("value")),
        F.struct(F.lit("brand").alias("dimension"), F.col("brand").alias("value")),
    )).alias("d")).select("d.dimension", "d.value")
    distinct = long.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    pos = F.row_number().over(Window.partitionBy("dimension").orderBy("value"))
    return distinct.select("dimension", "value", pos.cast("int").alias("position"))


def state_city_pairs(sales: DataFrame) -> DataFrame:
    """Distinct (state, city) pairs where both are non-empty."""
    return (sales.select("state", "city")
            .filter(F.col("state").isNotNull() & (F.col("state") != "")
                    & F.col("city").isNotNull() & (F.col("city") != ""))
            .distinct())


def available_periods(sales: DataFrame) -> DataFrame:
    """Distinct months, newest first, with 'Jun 2025' labels and '2025-06' values."""
    months = sales.select("year", "month").distinct()
    pos = F.row_number().over(Window.orderBy(F.desc("year"), F.desc("month")))
    return months.select(
        "year", "month",
        F.concat(month_abbr("month"), F.lit(" "), F.col("year").cast("string")).alias("label"),
        F.concat(F.col("year").cast("string"), F.lit("-"), F.lpad(F.col("month").cast("string"), 2, "0")).alias("value"),
        pos.cast("int").alias("position"))


def enrich_sales_rows(sales: DataFrame) -> DataFrame:
    """Per-row derived fields every report shares (a pure projection: no
    shuffle)."""
    return sales.select(
        "marketing_id",
        period_key().alias("period_key"),
        capacity_bucket("capacity").alias("bucket"),
        bucket_order("capacity").alias("bucket_order"),
        sales_value().alias("sales_value"),
        or_unknown("state").alias("state_label"),
        or_unknown("brand").alias("brand_label"),
        category_code("loading").alias("category"))


# Reference answers in DuckDB SQL.
REPORT_DIMENSION_VALUES_SQL = """
WITH d AS (
  SELECT 'state' AS dimension, state AS value FROM market_sales
  UNION SELECT 'city', city FROM market_sales
  UNION SELECT 'brand', brand FROM market_sales)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM d WHERE value IS NOT NULL AND value <> ''
"""

REPORT_STATE_CITY_PAIRS_SQL = """
SELECT DISTINCT state, city FROM market_sales
WHERE state IS NOT NULL AND state <> '' AND city IS NOT NULL AND city <> ''
"""

REPORT_AVAILABLE_PERIODS_SQL = """
WITH m AS (SELECT DISTINCT year, month FROM market_sales)
SELECT year, month,
       CASE WHEN month BETWEEN 1 AND 12 THEN
         ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] ELSE '' END
         || ' ' || CAST(year AS VARCHAR) AS label,
       CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS value,
       CAST(row_number() OVER (ORDER BY year DESC, month DESC) AS INTEGER) AS position
FROM m
"""

PERIOD_BOUNDS_SQL = """
WITH b AS (SELECT min(year*12+month) AS lo, max(year*12+month) AS hi FROM market_sales)
SELECT CAST(lo AS INTEGER) AS min_key, CAST(hi AS INTEGER) AS max_key,
       CAST((lo - 1) // 12 AS INTEGER) AS first_year, CAST((lo - 1) % 12 + 1 AS INTEGER) AS first_month,
       CAST((hi - 1) // 12 AS INTEGER) AS last_year, CAST((hi - 1) % 12 + 1 AS INTEGER) AS last_month
FROM b
"""

ENRICH_SALES_ROWS_SQL = """
SELECT marketing_id, CAST(year*12+month AS INTEGER) AS period_key,
       CASE WHEN capacity IS NULL OR capacity <= 0 THEN NULL WHEN capacity < 7 THEN '6 kg'
            WHEN capacity > 14 THEN '> 14 kg' ELSE CAST(CAST(floor(capacity) AS INTEGER) AS VARCHAR) || ' kg' END AS bucket,
       CAST(CASE WHEN capacity IS NULL OR capacity <= 0 THEN NULL WHEN capacity < 7 THEN 1
            WHEN capacity > 14 THEN 10 ELSE CAST(floor(capacity) AS INTEGER) - 5 END AS INTEGER) AS bucket_order,
       price * sales_units AS sales_value,
       CASE WHEN state IS NULL OR state = '' THEN 'Unknown' ELSE state END AS state_label,
       CASE WHEN brand IS NULL OR brand = '' THEN 'Unknown' ELSE brand END AS brand_label,
       CASE upper(loading) WHEN 'FRONTLOADING' THEN 'FL' WHEN 'TOPLOADING' THEN 'TL' WHEN 'WDR' THEN 'WDR' END AS category
FROM market_sales
"""
