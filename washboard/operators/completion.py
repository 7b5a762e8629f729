"""Missing attributes of sales rows, completed from other rows of the same city or item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washboard.functions.common import UNKNOWN

# Each attribute with the column whose equal values share it.
ATTRIBUTES = {"state": "city", "brand": "item", "loading": "item", "capacity": "item", "drying_function": "item",
              "steam_funct_int": "item", "first_activity": "item", "motor_type": "item", "steam_function": "item"}


def present(column: str) -> Column:
    """The value, or NULL if it counts as missing."""
    value = F.col(column)
    if column == "capacity":
        return F.when(value > 0, value)
    if column == "first_activity":
        return value
    return F.when((value != "") & ~((value == UNKNOWN) & F.lit(column in ("brand", "state"))), value)


def usual_values(sales: DataFrame, shared_by: str) -> DataFrame:
    """One row per city or item with the value that most of its rows have in each attribute.

    The smallest value wins ties.  Rows are counted per value before any value is chosen.
    """
    columns = [c for c, by in ATTRIBUTES.items() if by == shared_by]
    # A struct with one field per attribute keeps every value's own type and order.
    votes = F.array(*[F.struct(F.lit(c).alias("column"), *[(present(o) if o == c else F.lit(None).cast(sales.schema[o].dataType)).alias(o)
                                                           for o in columns]) for c in columns])
    votes = sales.where(F.col(shared_by) != "").select(shared_by, F.explode(votes).alias("vote"))
    counts = votes.where(F.coalesce(*[F.col("vote")[c].cast("string") for c in columns]).isNotNull()).groupBy(shared_by, "vote").count()
    best = [F.min(F.when(F.col("vote.column") == c, F.struct((-F.col("count")).alias("fewer"), F.col("vote")[c].alias("value"))))["value"]
            .alias(f"usual {c}") for c in columns]
    return counts.groupBy(shared_by).agg(*best)


def complete_attributes(sales: DataFrame) -> DataFrame:
    """``sales`` with missing attributes completed where possible and all else unchanged."""
    out = sales
    for shared_by in dict.fromkeys(ATTRIBUTES.values()):
        out = out.join(usual_values(sales, shared_by), shared_by, "left")
    return out.select(*[F.coalesce(present(c), F.col(f"usual {c}"), F.col(c)).alias(c) if c in ATTRIBUTES else c
                        for c in sales.columns])
