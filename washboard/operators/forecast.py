"""Monthly units of each brand in each state: a forecast with a check on the last known months.

Several plain guesses compete: the same month a year earlier, medians and means of the latest
months, and a blend.  The guess with the smallest total error over the quarters before a
forecast's start makes that forecast, so it never uses a month after its start.  Sales rows
are summed by month before anything else; all later work grows with states times brands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washboard.functions.common import key_month, key_year, or_unknown, period_key
from washboard.session import stored

AHEAD = 3
# Starts of forecasts, in months before the last one: the future, and the last known months.
STARTS = [0, AHEAD]
# Months before a start whose forecasts decide which guess is used.
TRIAL_MONTHS = 12


def units_in(month: Column) -> Column:
    return F.coalesce(F.try_element_at("months", month.cast("int")), F.lit(0).cast("bigint"))


def latest(count: int) -> Column:
    """The units of the last months up to the start of a forecast, in ascending order."""
    return F.sort_array(F.transform(F.sequence(F.col("start") - (count - 1), F.col("start")), units_in))


def median(count: int) -> Column:
    return (latest(count)[(count - 1) // 2] + latest(count)[count // 2]) / 2.0


def guesses() -> list[Column]:
    """What may come in the month ``target``, from months up to ``start`` alone."""
    year_ago = units_in(F.col("target") - 12).cast("double")
    mean = F.aggregate(latest(12), F.lit(0.0), lambda total, units: total + units) / 12
    return [year_ago, median(3), median(6), median(12), mean, (year_ago + median(12)) / 2]


def brand_forecasts(sales: DataFrame) -> DataFrame:
    """One row per state, brand and month, from the last three known months to three months ahead.

    ``units`` is what was sold, null for months to come; ``baseline`` is the figure of a year
    earlier.  Missing months and null units count 0, a missing state or brand reads 'Unknown'.
    States and brands that first sold in the last three months have no rows, nor has an empty table.
    """
    monthly = stored(sales.groupBy(or_unknown("state").alias("state"), or_unknown("brand").alias("brand"), period_key().cast("int").alias("k"))
                     .agg(F.coalesce(F.sum("sales_units"), F.lit(0)).alias("units")), "monthly-units")
    series = (monthly.groupBy("state", "brand")
              .agg(F.map_from_entries(F.collect_list(F.struct("k", "units"))).alias("months"), F.min("k").alias("first"))
              .withColumn("last", monthly.agg(F.max("k")).scalar()).where(F.col("first") <= F.col("last") - AHEAD))
    back = F.sequence(F.lit(0), F.lit(max(STARTS) + TRIAL_MONTHS), F.lit(AHEAD))
    guessed = (series.withColumn("back", F.explode(back)).withColumn("start", F.col("last") - F.col("back"))
               .withColumn("target", F.explode(F.sequence(F.col("start") + 1, F.col("start") + AHEAD)))
               .select("state", "brand", "back", F.col("target").alias("k"), F.array(*guesses()).alias("guesses"),
                       F.when(F.col("target") <= F.col("last"), units_in(F.col("target"))).alias("units"),
                       units_in(F.col("target") - 12).alias("baseline")))

    # Each quarter before a start is a trial for it.
    serves = F.filter(F.array(*map(F.lit, STARTS)), lambda s: (F.col("back") > s) & (F.col("back") <= s + TRIAL_MONTHS))
    errors = F.array(*[F.sum(F.abs(F.col("guesses")[i] - F.col("units"))) for i in range(len(guesses()))])
    best = (guessed.select("guesses", "units", F.explode(serves).alias("back")).groupBy("back").agg(errors.alias("errors"))
            .select("back", F.array_position("errors", F.array_min("errors")).cast("int").alias("best")))
    return guessed.where(F.col("back").isin(STARTS)).join(best, "back").select(
        "state", "brand", key_year("k").cast("int").alias("year"), key_month("k").cast("int").alias("month"),
        "units", "baseline", F.element_at("guesses", F.col("best")).alias("forecast"))
