"""Read raw CSV files into cell grids, one row per record, without a header or a width.

Spark cuts a large file into blocks and blocks into lines, but a quoted field may hold line
breaks.  A line ends its record only if the quotes up to there are even in number.  Each
block therefore counts its quotes and its record ends for both cases, quote open or closed at
its start; running sums over a file's blocks tell which case holds and how many records
came before.  Every line then knows its record, in whichever task it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"


def upload_id(path: Column) -> Column:
    """The upload that a file below ``file_id=<id>/`` belongs to."""
    return F.regexp_extract(path, "/file_id=([0-9]+)/[^/]*$", 1).cast("bigint")


def split_record(record: Column) -> Column:
    """The fields of a CSV record, with doubled quotes inside quotes as one; a blank record has none.

    Cut at its quotes, a record has its quoted parts at the odd places.  An empty part between
    two of them is a doubled quote.  Commas count in the other parts alone.
    """
    parts = F.split(record, '"', -1)
    state = F.struct(F.array().cast("array<string>").alias("done"), F.lit("").alias("open"), F.lit(0).alias("place"))

    def add(s: Column, part: Column) -> Column:
        inner = (s["place"] > 0) & (s["place"] < F.size(parts) - 1)
        plain = F.when(s["place"] % 2 == 1, F.array(part)).when(inner & (part == ""), F.array(F.lit('"'))).otherwise(F.split(part, ",", -1))
        cut = F.concat(F.array(F.concat(s["open"], F.get(plain, F.lit(0)))), F.slice(plain, 2, F.size(plain)))
        return F.struct(F.concat(s["done"], F.slice(cut, 1, F.size(cut) - 1)).alias("done"), F.element_at(cut, -1).alias("open"),
                        (s["place"] + 1).alias("place"))

    quoted = F.aggregate(parts, state, add, lambda s: F.concat(s["done"], F.array(s["open"])))
    return (F.when(record == "", F.array().cast("array<string>")).when(F.contains(record, F.lit('"')), quoted)
            .otherwise(F.split(record, ",", -1)))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every file below ``folder/file_id=<id>/`` with their block and their order in it.

    ``quotes`` counts a block's quotes up to the line's end.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        upload_id(F.col("_metadata.file_path")).alias("file_id"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), "value")
    up_to = Window.partitionBy("path", "block").orderBy("line")
    return lines.withColumn("quotes", F.sum(F.length(F.regexp_replace("value", '[^"]+', ""))).over(up_to))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """file_id, number in the file and text of every record.

    Records end with a line feed, with or without a carriage return before it.  A file whose
    last quote never closes can't be cut into records and has none.
    """
    lines = read_lines(spark, folder)
    even = lambda quotes: quotes % 2 == 0
    blocks = lines.groupBy("path", "block").agg(
        F.max("quotes").alias("quotes"), F.count_if(even(F.col("quotes"))).alias("ends_if_closed"), F.count("*").alias("lines"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    closed = even(F.coalesce(F.sum("quotes").over(before), F.lit(0)))
    blocks = blocks.withColumns({"closed": closed, "whole": even(F.sum("quotes").over(Window.partitionBy("path")))})
    ends = F.when(F.col("closed"), F.col("ends_if_closed")).otherwise(F.col("lines") - F.col("ends_if_closed"))
    blocks = blocks.withColumn("earlier", F.coalesce(F.sum(ends).over(before), F.lit(0))).where("whole").select("path", "block", "closed", "earlier")

    ended = even(F.col("quotes")) == F.col("closed")
    earlier_lines = Window.partitionBy("path", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    number = F.col("earlier") + F.coalesce(F.sum(ended.cast("int")).over(earlier_lines), F.lit(0))
    placed = lines.join(blocks, ["path", "block"]).select("file_id", "path", number.alias("row_idx"), "block", "line", "value")
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "line", "value"))), lambda x: x["value"]), "\n")
    records = placed.groupBy("file_id", "path", "row_idx").agg(text.alias("record"))
    marked = F.when(F.col("row_idx") == 0, F.ltrim("record", F.lit(BYTE_ORDER_MARK))).otherwise(F.col("record"))
    return records.select("file_id", "row_idx", F.regexp_replace(marked, r"\r\z", "").alias("record"))


def read_csv_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The grid rows of the CSV files below ``folder/file_id=<id>/``: file_id, sheet (null), row_idx, cells."""
    cell = lambda text: F.struct(F.nullif(text, F.lit("")).alias("text"), F.when(text != "", F.lit("text")).alias("kind"))
    return read_records(spark, folder).select(
        "file_id", F.lit(None).cast("string").alias("sheet"), "row_idx", F.transform(split_record(F.col("record")), cell).alias("cells"))
