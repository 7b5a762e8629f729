"""Report jobs over the monthly sales table.

Each job ``name(spark, tables_dir)`` reads ``market_sales`` from the folder
and returns the report as a lazy DataFrame; ``name_from(sales)`` builds the
same report from a sales DataFrame the caller already holds (for example
one pinned version shared by several reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washboard.functions.common import category_code, or_unknown
from washboard.operators import capacity, dimensions, forecast, kpis, market, pricing, shares, standings
from washboard.operators.periods import in_window, period_bounds_frame, report_window, table_bounds
from washboard.sources.tables import SALES, read_table


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SALES)


# --------------------------------------------------------------------------
# State share reports
# --------------------------------------------------------------------------

def branch_market_share_from(sales: DataFrame) -> DataFrame:
    """Brand share of each state over the last 3 months, with the change in
    points against the same 3 months a year earlier."""
    cur, past, comparable = shares.window_pair(table_bounds(sales), months=3, offset=12)
    return shares.state_brand_share(sales, cur, past, comparable)


def branch_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand share of each state over the last 3 months, with the change in
    points against the same 3 months a year earlier."""
    return branch_market_share_from(_sales(spark, tables_dir))


def branch_market_share_custom_from(sales: DataFrame) -> DataFrame:
    """Front-loading machines over calendar 2024 against one month earlier,
    shown for the brands AQUAVO and LUMERA only."""
    bounds = table_bounds(sales)
    lo, hi = 2024 * 12 + 1, 2024 * 12 + 12
    past = (F.lit(lo - 1), F.lit(hi - 1))
    rows = sales.filter(F.upper("loading") == "FRONTLOADING")
    report = shares.state_brand_share(rows, (F.lit(lo), F.lit(hi)), past, past[0] >= bounds.first)
    return shares.show_only_brands(report, ["Aquavo", "Lumera"])


def branch_market_share_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Front-loading machines over calendar 2024 against one month earlier,
    shown for the brands AQUAVO and LUMERA only."""
    return branch_market_share_custom_from(_sales(spark, tables_dir))


def branch_market_share_all_time_from(sales: DataFrame) -> DataFrame:
    """All-time brand shares within the states NORLAND and SØRVIK."""
    bounds = table_bounds(sales)
    rows = sales.filter(F.upper("state").isin("NORLAND", "SØRVIK"))
    past = (bounds.first - 1, bounds.last - 1)
    return shares.state_brand_share(rows, (bounds.first, bounds.last), past, past[0] >= bounds.first)


def branch_market_share_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time brand shares within the states NORLAND and SØRVIK."""
    return branch_market_share_all_time_from(_sales(spark, tables_dir))


def category_branch_share_from(sales: DataFrame) -> DataFrame:
    """The 3-month share report with year-on-year change for each product
    category (FL, TL, WDR), computed in one job keyed by category."""
    cur, past, comparable = shares.window_pair(table_bounds(sales), months=3, offset=12)
    rows = sales.withColumn("category", category_code("loading")).filter(F.col("category").isNotNull())
    return shares.state_brand_share(rows, cur, past, comparable, keys=["category"],
                                    key_columns=[F.col("category")])


def category_branch_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3-month share report with year-on-year change for each product
    category (FL, TL, WDR), computed in one job keyed by category."""
    return category_branch_share_from(_sales(spark, tables_dir))


def brand_share_series_from(sales: DataFrame) -> DataFrame:
    """Month-by-month state shares of every brand, with the change from the
    month before."""
    return shares.brand_share_series(sales, table_bounds(sales).first)


def brand_share_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-by-month state shares of every brand, with the change from the
    month before."""
    return brand_share_series_from(_sales(spark, tables_dir))


def sales_by_channel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sales channel's share of every state's units over the last 3 months."""
    sales = _sales(spark, tables_dir)
    last = table_bounds(sales).last
    return shares.channel_share(sales, last - 2, last)


def share_report_nested_from(sales: DataFrame) -> DataFrame:
    """The 3-month state share report folded into one row per state."""
    return shares.nest_share_report(branch_market_share_from(sales))


def share_report_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3-month state share report folded into one row per state."""
    return share_report_nested_from(_sales(spark, tables_dir))


def period_bounds_from(sales: DataFrame) -> DataFrame:
    """First and last month of the table as period keys, years and months."""
    return period_bounds_frame(sales)


def period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last month of the table as period keys, years and months."""
    return period_bounds_from(_sales(spark, tables_dir))


# --------------------------------------------------------------------------
# Capacity-class reports
# --------------------------------------------------------------------------

def capacity_share_grid_from(sales: DataFrame) -> DataFrame:
    """Brand x capacity-class grid over the whole table."""
    return capacity.capacity_share_grid(sales)


def capacity_share_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand x capacity-class grid over the whole table."""
    return capacity_share_grid_from(_sales(spark, tables_dir))


def capacity_bucket_totals_from(sales: DataFrame) -> DataFrame:
    """Units of each of the ten capacity classes."""
    return capacity.capacity_bucket_totals(sales)


def capacity_bucket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each of the ten capacity classes."""
    return capacity_bucket_totals_from(_sales(spark, tables_dir))


def capacity_share_trend_from(sales: DataFrame) -> DataFrame:
    """Monthly brand shares within each class over the last twelve months."""
    return capacity.capacity_share_trend(sales, report_window(table_bounds(sales), "12m"))


def capacity_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly brand shares within each class over the last twelve months."""
    return capacity_share_trend_from(_sales(spark, tables_dir))


def capacity_grid_nested_from(sales: DataFrame) -> DataFrame:
    """The brand x class grid folded into one row per brand."""
    return capacity.nest_capacity_grid(capacity_share_grid_from(sales))


def capacity_grid_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brand x class grid folded into one row per brand."""
    return capacity_grid_nested_from(_sales(spark, tables_dir))


def state_capacity_grid_from(sales: DataFrame) -> DataFrame:
    """The brand x class grid computed separately for every state."""
    sales = sales.withColumn("state", or_unknown("state"))
    return capacity.capacity_share_grid(sales, keys=["state"])


def state_capacity_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brand x class grid computed separately for every state."""
    return state_capacity_grid_from(_sales(spark, tables_dir))


def approx_sku_counts_from(sales: DataFrame) -> DataFrame:
    """Sketch-based distinct model counts per brand and class."""
    return capacity.approx_sku_counts(sales)


def approx_sku_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct model counts per brand and class."""
    return approx_sku_counts_from(_sales(spark, tables_dir))


def approx_monthly_models_from(sales: DataFrame) -> DataFrame:
    """Sketch-based distinct models and brands per month."""
    return capacity.approx_monthly_models(sales)


def approx_monthly_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct models and brands per month."""
    return approx_monthly_models_from(_sales(spark, tables_dir))


# --------------------------------------------------------------------------
# Model standings
# --------------------------------------------------------------------------

def sku_standings_item_from(sales: DataFrame) -> DataFrame:
    """Each brand's models ranked by units, with ASP and largest capacity."""
    return standings.item_standings(sales)


def sku_standings_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's models ranked by units, with ASP and largest capacity."""
    return sku_standings_item_from(_sales(spark, tables_dir))


def sku_standings_capacity_from(sales: DataFrame) -> DataFrame:
    """Each brand's capacity classes ranked by units, with ASP."""
    return standings.bucket_standings(sales)


def sku_standings_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's capacity classes ranked by units, with ASP."""
    return sku_standings_capacity_from(_sales(spark, tables_dir))


def sku_standings_filtered_from(sales: DataFrame) -> DataFrame:
    """Model standings of AQUAVO and RINSA top-loaders in the '6 kg', '7 kg'
    and '> 14 kg' choices over the last six months."""
    rows = sales.filter(report_window(table_bounds(sales), "6m")
                        & (F.upper("loading") == "TOPLOADING")
                        & F.upper("brand").isin("AQUAVO", "RINSA")
                        & standings.capacity_choice(["6 kg", "7 kg", "> 14 kg"]))
    return standings.item_standings(rows)


def sku_standings_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model standings of AQUAVO and RINSA top-loaders in the '6 kg', '7 kg'
    and '> 14 kg' choices over the last six months."""
    return sku_standings_filtered_from(_sales(spark, tables_dir))


# --------------------------------------------------------------------------
# Price (MOP) reports
# --------------------------------------------------------------------------

def mop_table_by_price_from(sales: DataFrame) -> DataFrame:
    """Per class, each brand's MOP, volume and revenue, ranked by MOP."""
    return pricing.mop_table(pricing.priced_rows(sales), "price")


def mop_table_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, each brand's MOP, volume and revenue, ranked by MOP."""
    return mop_table_by_price_from(_sales(spark, tables_dir))


def mop_table_by_volume_from(sales: DataFrame) -> DataFrame:
    """The price table ranked by units sold."""
    return pricing.mop_table(pricing.priced_rows(sales), "volume")


def mop_table_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price table ranked by units sold."""
    return mop_table_by_volume_from(_sales(spark, tables_dir))


def mop_table_by_revenue_from(sales: DataFrame) -> DataFrame:
    """The price table ranked by revenue."""
    return pricing.mop_table(pricing.priced_rows(sales), "revenue")


def mop_table_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price table ranked by revenue."""
    return mop_table_by_revenue_from(_sales(spark, tables_dir))


def mop_monthly_trend_from(sales: DataFrame) -> DataFrame:
    """Monthly MOP of each brand in each class."""
    return pricing.mop_monthly_trend(pricing.price_cells(pricing.priced_rows(sales)))


def mop_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly MOP of each brand in each class."""
    return mop_monthly_trend_from(_sales(spark, tables_dir))


def mop_rank_change_from(sales: DataFrame) -> DataFrame:
    """Price-rank movement between the last 3 months and a year earlier."""
    last = table_bounds(sales).last
    now = pricing.mop_table(pricing.priced_rows(sales, in_window(last - 2, last)))
    before = pricing.mop_table(pricing.priced_rows(sales, in_window(last - 14, last - 12)))
    return pricing.mop_rank_change(now, before)


def mop_rank_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-rank movement between the last 3 months and a year earlier."""
    return mop_rank_change_from(_sales(spark, tables_dir))


# --------------------------------------------------------------------------
# Totals, option lists and derived fields
# --------------------------------------------------------------------------

def sales_kpis_from(sales: DataFrame) -> DataFrame:
    """Headline totals of the whole table."""
    return kpis.kpi_totals(sales)


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals of the whole table."""
    return sales_kpis_from(_sales(spark, tables_dir))


def monthly_sales_kpis_from(sales: DataFrame) -> DataFrame:
    """Headline totals for each month."""
    return kpis.kpi_totals(sales, keys=["year", "month"])


def monthly_sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals for each month."""
    return monthly_sales_kpis_from(_sales(spark, tables_dir))


def report_dimension_values_from(sales: DataFrame) -> DataFrame:
    """Sorted distinct states, cities and brands."""
    return dimensions.dimension_values(sales)


def report_dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct states, cities and brands."""
    return report_dimension_values_from(_sales(spark, tables_dir))


def report_state_city_pairs_from(sales: DataFrame) -> DataFrame:
    """Distinct state and city pairs."""
    return dimensions.state_city_pairs(sales)


def report_state_city_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct state and city pairs."""
    return report_state_city_pairs_from(_sales(spark, tables_dir))


def report_available_periods_from(sales: DataFrame) -> DataFrame:
    """Distinct months, newest first, with labels."""
    return dimensions.available_periods(sales)


def report_available_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct months, newest first, with labels."""
    return report_available_periods_from(_sales(spark, tables_dir))


def enrich_sales_rows_from(sales: DataFrame) -> DataFrame:
    """Derived per-row fields: period key, class, line value, labels, category."""
    return dimensions.enrich_sales_rows(sales)


def enrich_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived per-row fields: period key, class, line value, labels, category."""
    return enrich_sales_rows_from(_sales(spark, tables_dir))


def forecast_brand_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's monthly units in each state, forecast three months ahead and checked on the last three."""
    return forecast.brand_forecasts(_sales(spark, tables_dir))


# --------------------------------------------------------------------------
# Market comparisons
# --------------------------------------------------------------------------

def channel_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each channel sells each brand above or below the market price of the same models."""
    return market.channel_price_index(_sales(spark, tables_dir))


def explain_revenue_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's revenue change in each state by price, volume, mix, new and dropped models."""
    return market.revenue_change(_sales(spark, tables_dir))


def find_rival_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model with the model of another brand that sells nearest to its price."""
    return market.rival_models(_sales(spark, tables_dir))
