"""One spelling per name, so that reports stop splitting names by case and spacing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washboard.functions.common import WS_CLASS, strip_ws
from washboard.session import stored

NAME_COLUMNS = ["sp_cell", "brand", "state", "city"]


def spelling(text: Column) -> Column:
    """The text without outer white space and with one space for each inner run of it."""
    return F.regexp_replace(strip_ws(text), f"{WS_CLASS}+", " ")


def standard_spellings(sales: DataFrame, columns: list[str] = NAME_COLUMNS) -> DataFrame:
    """column, text and standard: every different text of the columns with its standard spelling.

    Spellings that differ in case alone are one name, which takes the spelling with most
    rows, the first by code point on ties.
    """
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in columns))).alias("name")
    texts = sales.select(each).select("name.*").where("text is not null").groupBy("column", "text").count()
    texts = texts.withColumn("spelling", spelling(F.col("text"))).withColumn("name", F.lower("spelling"))
    votes = texts.groupBy("column", "name", "spelling").agg(F.sum("count").alias("rows"))
    chosen = votes.groupBy("column", "name").agg(F.min(F.struct((-F.col("rows")).alias("fewer"), "spelling"))["spelling"].alias("standard"))
    return texts.join(chosen, ["column", "name"]).select("column", "text", "standard")


def unify_spellings(sales: DataFrame, columns: list[str] = NAME_COLUMNS) -> DataFrame:
    """``sales`` with every name in its standard spelling and all other columns unchanged.

    Only texts that change are looked up.  They are stored first, so that Spark knows their size
    and needn't gather the sales rows of a common name in one task to join a short list.
    """
    known = stored(standard_spellings(sales, columns).where("text != standard"), "standard-spellings")
    out = sales
    for c in columns:
        own = known.where(F.col("column") == c).select(F.col("text").alias(c), F.col("standard").alias(f"standard {c}"))
        out = out.join(own, c, "left")
    return out.select(*(F.coalesce(f"standard {c}", c).alias(c) if c in columns else c for c in sales.columns))
