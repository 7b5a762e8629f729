"""Prices and revenue of models compared across channels, rivals and years.

All three reports count only rows with a named item, a positive price and positive units.
Sales rows are summed by model first, so everything later grows with the number of models.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from washboard.functions.common import capacity_bucket, category_code, or_unknown, period_key, sales_value
from washboard.operators.periods import in_window, table_bounds

YEAR = 12
QUARTER = 3


def priced(rows: DataFrame) -> DataFrame:
    """Rows of a named item with a positive price and positive units."""
    return rows.where((F.col("item") != "") & (F.col("price") > 0) & (F.col("sales_units") > 0))


def last_year(sales: DataFrame) -> DataFrame:
    """The priced rows of the table's last twelve months."""
    last = table_bounds(sales).last
    return priced(sales.where(in_window(last - (YEAR - 1), last)))


def channel_price_index(sales: DataFrame) -> DataFrame:
    """How far each channel sells each brand above or below the market price of the same models.

    An index of 100 is market level.  The market price of a model is its revenue per unit over
    all channels in the same month.
    """
    cells = (last_year(sales).groupBy("sp_cell", or_unknown("brand").alias("brand"), "item", "year", "month")
             .agg(F.sum("sales_units").alias("units"), F.sum(sales_value()).alias("revenue")))
    model = Window.partitionBy("brand", "item", "year", "month")
    market_price = F.sum("revenue").over(model).cast("double") / F.sum("units").over(model)
    out = (cells.withColumn("market", F.col("units") * market_price).groupBy("sp_cell", "brand")
           .agg(F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                F.sum("market").alias("market_revenue")))
    return out.withColumn("price_index", 100 * F.col("revenue").cast("double") / F.col("market_revenue"))


def revenue_change(sales: DataFrame) -> DataFrame:
    """Each brand's revenue change in each state over the last three months against a year earlier.

    Models sold in one of the two periods alone count as launched or dropped.  For the others
    the change is split into price (new units at the price difference), volume (old revenue
    scaled by the growth in units) and mix (the shift between cheap and expensive models).
    """
    last = table_bounds(sales).last
    new = in_window(last - (QUARTER - 1), last)
    old = in_window(last - (YEAR + QUARTER - 1), last - YEAR)
    rows = priced(sales.where(new | old)).select(
        or_unknown("state").alias("state"), or_unknown("brand").alias("brand"), "item", new.alias("new"),
        "sales_units", sales_value().alias("value"))

    def total(column: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))

    items = rows.groupBy("state", "brand", "item").agg(
        total("sales_units", ~F.col("new")).alias("q0"), total("sales_units", F.col("new")).alias("q1"),
        total("value", ~F.col("new")).alias("r0"), total("value", F.col("new")).alias("r1"))
    at_old_price = F.when(F.col("q0") > 0, F.col("q1") * F.col("r0").cast("double") / F.col("q0"))
    items = items.withColumn("at_old_price", at_old_price)
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    sums = items.groupBy("state", "brand").agg(
        total("r0", F.lit(True)).alias("old_revenue"), total("r1", F.lit(True)).alias("new_revenue"),
        total("r1", F.col("q0") == 0).alias("launched"), (-total("r0", F.col("q1") == 0)).alias("dropped"),
        (total("q1", both) / F.sum(F.when(both, F.col("q0")))).alias("growth"),
        total("r0", both).cast("double").alias("kept_old"), total("r1", both).cast("double").alias("kept_new"),
        total("at_old_price", both).alias("at_old_price"))
    effects = {"price_effect": F.col("kept_new") - F.col("at_old_price"),
               "volume_effect": (F.col("growth") - 1) * F.col("kept_old"),
               "mix_effect": F.col("at_old_price") - F.col("growth") * F.col("kept_old")}
    return sums.select("state", "brand", *[F.col(c).cast("decimal(38,2)").alias(c)
                                           for c in ("old_revenue", "new_revenue", "launched", "dropped")],
                       *[F.coalesce(F.round(e, 2), F.lit(0.0)).alias(name) for name, e in effects.items()])


def rival_models(sales: DataFrame) -> DataFrame:
    """Each model with the model of another brand that sells nearest to its average price.

    Rivals share category and capacity class.  Equal distances go to the model with most units,
    then to the first brand and item.  Models are laid out by price: every price level keeps
    its best model and the best one of a second brand, and each level knows the next level on
    either side that another brand reaches, so no two models are compared needlessly.
    """
    brand = F.upper("brand")
    group = ["category", "bucket"]
    rows = last_year(sales).where((brand != "") & (brand != "UNKNOWN")).select(
        category_code("loading").alias("category"), capacity_bucket().alias("bucket"), brand.alias("brand"), "item",
        "sales_units", sales_value().alias("value"))
    models = rows.where("category is not null and bucket is not null").groupBy(*group, "brand", "item").agg(
        F.sum("sales_units").alias("units"), (F.sum("value") * 100).cast("decimal(36,0)").alias("cents"))
    # Whole cents, half up, without an inexact division.
    cents = F.expr("(2 * cents + units) div (2 * units)")
    models = models.withColumn("asp", (cents.cast("decimal(17,0)") * F.lit(Decimal("0.01"))).cast("decimal(15,2)"))

    entry = F.struct((-F.col("units")).alias("fewer"), "brand", "item", "asp")
    brands = models.groupBy(*group, "asp", "brand").agg(F.min(entry).alias("best"))
    place = F.row_number().over(Window.partitionBy(*group, "asp").orderBy("best"))
    levels = brands.withColumn("place", place).where("place <= 2").groupBy(*group, "asp").agg(
        F.sort_array(F.collect_list("best")).alias("level"))

    only = F.when(F.size("level") == 1, F.col("level")[0]["brand"])
    levels = levels.withColumn("only", only)
    sides = {}
    for side, order in (("below", F.col("asp").asc()), ("above", F.col("asp").desc())):
        along = Window.partitionBy(*group).orderBy(order)
        turns = F.col("only").isNull() | ~F.col("only").eqNullSafe(F.lag("only").over(along))
        levels = levels.withColumn(f"next_{side}", F.lag("level").over(along))
        # The level before a run of levels that the same brand has to itself.
        levels = levels.withColumn(f"turn_{side}", F.when(turns, F.struct(F.col(f"next_{side}").alias("level"))))
        levels = levels.withColumn(f"run_{side}", F.last(f"turn_{side}", ignorenulls=True).over(along)["level"])
        levels = levels.withColumn(f"past_{side}", F.lag(f"run_{side}").over(along))
        sides[side] = [f"next_{side}", f"past_{side}"]
    near = levels.select(*group, "asp", F.flatten(F.filter(
        F.array("level", *sides["below"], *sides["above"]), lambda level: level.isNotNull())).alias("near"))

    others = F.transform(F.filter("near", lambda m: m["brand"] != F.col("brand")), lambda m: F.struct(
        F.abs(m["asp"] - F.col("asp")).alias("distance"), m["fewer"].alias("fewer"), m["brand"].alias("brand"),
        m["item"].alias("item"), m["asp"].alias("asp")))
    return models.join(near, [*group, "asp"]).withColumn("rival", F.array_min(others)).select(
        *group, "brand", "item", "units", "asp", F.col("rival.brand").alias("rival_brand"),
        F.col("rival.item").alias("rival_item"), F.col("rival.asp").alias("rival_asp"))


_LAST = "(SELECT max(year * 12 + month) FROM market_sales)"
_PRICED = "item <> '' AND price > 0 AND sales_units > 0"
_BRAND = "COALESCE(NULLIF(brand, ''), 'Unknown')"

# Reference answers of the three reports, in DuckDB SQL.
CHANNEL_PRICE_INDEX_SQL = f"""
WITH s AS (
  SELECT sp_cell, {_BRAND} AS brand, item, year, month, sales_units AS q, price * sales_units AS r FROM market_sales
  WHERE year * 12 + month > {_LAST} - 12 AND {_PRICED}),
m AS (SELECT brand, item, year, month, CAST(sum(r) AS DOUBLE) / sum(q) AS p FROM s GROUP BY ALL)
SELECT sp_cell, brand, CAST(sum(q) AS BIGINT) AS units, sum(r) AS revenue, sum(q * p) AS market_revenue,
       100 * CAST(sum(r) AS DOUBLE) / sum(q * p) AS price_index
FROM s JOIN m USING (brand, item, year, month) GROUP BY sp_cell, brand
"""

EXPLAIN_REVENUE_CHANGE_SQL = f"""
WITH s AS (
  SELECT COALESCE(NULLIF(state, ''), 'Unknown') AS state, {_BRAND} AS brand, item, sales_units AS q,
         price * sales_units AS r, {_LAST} - (year * 12 + month) AS age
  FROM market_sales WHERE {_PRICED}),
i AS (
  SELECT state, brand, item, sum(q) FILTER (age < 3) AS q1, sum(r) FILTER (age < 3) AS r1,
         sum(q) FILTER (age >= 12) AS q0, sum(r) FILTER (age >= 12) AS r0
  FROM s WHERE age < 3 OR age BETWEEN 12 AND 14 GROUP BY ALL),
g AS (SELECT state, brand, CAST(sum(q1) AS DOUBLE) / sum(q0) AS g FROM i WHERE q0 > 0 AND q1 > 0 GROUP BY ALL)
SELECT state, brand, COALESCE(sum(r0), 0) AS old_revenue, COALESCE(sum(r1), 0) AS new_revenue,
       COALESCE(sum(r1) FILTER (q0 IS NULL), 0) AS launched, COALESCE(-sum(r0) FILTER (q1 IS NULL), 0) AS dropped,
       COALESCE(round(sum(q1 * (CAST(r1 AS DOUBLE) / q1 - CAST(r0 AS DOUBLE) / q0)), 2), 0) AS price_effect,
       COALESCE(round(sum((g - 1) * r0) FILTER (q1 > 0), 2), 0) AS volume_effect,
       COALESCE(round(sum((q1 - g * q0) * (CAST(r0 AS DOUBLE) / q0)), 2), 0) AS mix_effect
FROM i LEFT JOIN g USING (state, brand) GROUP BY state, brand
"""

FIND_RIVAL_MODELS_SQL = f"""
WITH s AS (
  SELECT CASE upper(loading) WHEN 'FRONTLOADING' THEN 'FL' WHEN 'TOPLOADING' THEN 'TL' WHEN 'WDR' THEN 'WDR' END AS category,
         CASE WHEN capacity <= 0 THEN NULL WHEN capacity < 7 THEN '6 kg' WHEN capacity > 14 THEN '> 14 kg'
              ELSE CAST(floor(capacity) AS INTEGER) || ' kg' END AS bucket,
         upper(brand) AS brand, item, sales_units AS q, price * sales_units AS r
  FROM market_sales WHERE year * 12 + month > {_LAST} - 12 AND {_PRICED} AND upper(brand) NOT IN ('', 'UNKNOWN')),
m AS (
  SELECT category, bucket, brand, item, CAST(sum(q) AS BIGINT) AS units,
         CAST((CAST(sum(r) * 200 AS HUGEINT) + sum(q)) // (2 * sum(q)) AS DECIMAL(17,0)) * 0.01 AS asp
  FROM s WHERE category IS NOT NULL AND bucket IS NOT NULL GROUP BY ALL)
SELECT a.*, b.brand AS rival_brand, b.item AS rival_item, b.asp AS rival_asp
FROM m a LEFT JOIN m b ON a.category = b.category AND a.bucket = b.bucket AND a.brand <> b.brand
QUALIFY row_number() OVER (PARTITION BY a.category, a.bucket, a.brand, a.item
                           ORDER BY abs(a.asp - b.asp), b.units DESC, b.brand, b.item) = 1
"""
