"""Compare loads by their rows, repeats included: what a load changes, and which uploads repeat others.

Two rows are equal if all data columns are, NULL being equal to NULL.  Rows are counted
once per table or upload before anything is compared, so repeats never multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washboard.functions.common import sales_value
from washboard.schema import DATA_COLUMNS


def compare_months(current: DataFrame, new: DataFrame) -> DataFrame:
    """Rows, units and revenue of both sides per month, and the rows that both have (``kept_rows``).

    Repeats pair one to one: three copies against two are two kept rows.  Sums skip NULLs
    and are 0 without rows.
    """
    side = lambda df, a, b: df.select(*DATA_COLUMNS, F.lit(a).alias("a"), F.lit(b).alias("b"))
    both = side(current, 1, 0).unionByName(side(new, 0, 1)).groupBy(*DATA_COLUMNS).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    total = lambda x: F.coalesce(F.sum(x), F.lit(0))
    value = sales_value().cast("decimal(38,2)")
    return both.groupBy("year", "month").agg(
        total(F.col("a")).alias("current_rows"), total(F.col("b")).alias("new_rows"), total(F.least("a", "b")).alias("kept_rows"),
        total(F.col("sales_units") * F.col("a")).alias("current_units"), total(F.col("sales_units") * F.col("b")).alias("new_units"),
        total(value * F.col("a")).cast("decimal(38,2)").alias("current_revenue"), total(value * F.col("b")).cast("decimal(38,2)").alias("new_revenue"))


def row_key() -> Column:
    """The same 128 bits for equal rows.  Each value is written with its length, NULL as a sign of its own."""
    text = lambda c: F.coalesce(F.concat(F.octet_length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("-"))
    return F.md5(F.concat(*map(text, DATA_COLUMNS)))


def repeated_uploads(rows: DataFrame, files: DataFrame) -> DataFrame:
    """For every upload that shares rows with earlier ones, the earlier upload with most shared rows.

    ``files`` has file_id and uploaded_at, which order the uploads; of equally similar ones the
    first counts.  Uploads with equal rows are compared once: for any later upload, the first
    of them is at least as good as the others.  An index from rows to different contents then
    finds what they share.
    """
    counted = rows.groupBy("file_id", row_key().alias("row")).agg(F.count("*").alias("times"))
    content = counted.groupBy("file_id").agg(
        F.sum("times").alias("records_count"), F.count("*").alias("rows"),
        F.sum(F.xxhash64("row", "times").cast("decimal(38,0)")).alias("sum_a"),
        F.sum(F.xxhash64("times", "row", F.lit("second")).cast("decimal(38,0)")).alias("sum_b"))
    same = ["records_count", "rows", "sum_a", "sum_b"]
    ordered = content.join(files.select("file_id", F.struct("uploaded_at", "file_id").alias("at")), "file_id")
    first = ordered.groupBy(*same).agg(F.min("at").alias("first"))
    known = ordered.join(first, same).select("file_id", "records_count", "at", "first")

    index = counted.join(known.where("at = first").select("file_id", "first"), "file_id").select("row", "times", "first")
    later = index.select("row", F.col("times").alias("own_times"), F.col("first").alias("own"))
    shared = (later.join(index, "row").groupBy("own", "first").agg(F.sum(F.least("times", "own_times")).alias("shared_rows"))
              .select("own", F.col("first").alias("earlier"), "shared_rows"))
    # A copy of an upload shares with others what the upload does, and all its rows with the upload.
    found = (known.join(shared, F.col("first") == F.col("own")).where(F.col("earlier") < F.col("at"))
             .groupBy("file_id", "records_count").agg(F.min(F.struct((-F.col("shared_rows")).alias("less"), "earlier")).alias("best")))
    return found.select("file_id", F.col("best.earlier.file_id").alias("earlier_file_id"), (-F.col("best.less")).alias("shared_rows"),
                        "records_count", (-F.col("best.less") / F.col("records_count")).alias("overlap"))
