"""Uploaded sheets: routing by file type, sheet choice and the cell grid.

Uploads arrive as a table of files and a table of headerless grid rows
(one row per CSV line or sheet row, cells left to right).  These readers
pick the rows that will be loaded: accepted file types only, the chosen
sheet of each workbook, no blank lines, and missing-value markers turned
into empty cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washboard.functions.common import strip_ws

# Cell texts read as missing values (the default markers of common CSV
# readers), compared exactly.
NA_MARKERS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
              "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

CELL_TYPE = "struct<text:string,kind:string>"


def route_files(files: DataFrame) -> DataFrame:
    """Reader per file by extension (any case): 'csv' for .csv, 'workbook'
    for .xlsx/.xls/.xlsb, else NULL (rejected)."""
    name = F.lower(F.col("file_name"))
    reader = (F.when(name.endswith(".csv"), F.lit("csv"))
              .when(name.endswith(".xlsx") | name.endswith(".xls") | name.endswith(".xlsb"), F.lit("workbook")))
    return files.select("file_id", "file_name", reader.alias("reader"), reader.isNotNull().alias("accepted"))


def chosen_sheet(sheet_names: Column) -> Column:
    """The first sheet named 'master' (ignoring case and surrounding white
    space), else the first sheet; NULL for no sheets."""
    master = F.filter(sheet_names, lambda s: F.lower(strip_ws(s)) == "master")
    return F.coalesce(F.try_element_at(master, F.lit(1)), F.try_element_at(sheet_names, F.lit(1)))


def select_sheets(files: DataFrame) -> DataFrame:
    """Sheet read from each accepted workbook that lists sheets."""
    routed = route_files(files).select("file_id", "reader")
    return (files.join(routed, "file_id")
            .filter((F.col("reader") == "workbook") & (F.size("sheet_names") > 0))
            .select("file_id", chosen_sheet(F.col("sheet_names")).alias("sheet")))


def file_sources(files: DataFrame) -> DataFrame:
    """One row per accepted file: its reader and, for workbooks, the sheet
    to read (NULL when the workbook lists none)."""
    routed = route_files(files).filter("accepted").select("file_id", "reader")
    sheets = select_sheets(files)
    return routed.join(sheets, "file_id", "left")


def clean_cell(cell: Column) -> Column:
    """One cell with a missing-value marker turned into an empty cell."""
    empty = F.struct(F.lit(None).cast("string").alias("text"), F.lit(None).cast("string").alias("kind"))
    return F.when(cell.isNull() | cell["text"].isin(*NA_MARKERS), empty).otherwise(cell)


def clean_cells(cells: Column) -> Column:
    """Missing-value markers become empty cells (text and kind NULL)."""
    empty = F.struct(F.lit(None).cast("string").alias("text"), F.lit(None).cast("string").alias("kind"))
    return F.transform(cells, lambda c: F.when(c["text"].isin(*NA_MARKERS), empty).otherwise(c))


def scan_grid(files: DataFrame, rows: DataFrame, clean: bool = True) -> DataFrame:
    """The cell grid of each accepted file: CSV rows (no sheet) or the rows
    of the chosen workbook sheet, without blank lines.  Columns: file_id,
    row_idx, cells.  With ``clean=False`` missing-value markers are left in
    place for the caller to clear cell by cell (:func:`clean_cell`) where
    cells are read, which avoids rewriting every array."""
    sources = file_sources(files)
    grid = rows.filter(F.size("cells") > 0)
    joined = grid.join(sources, "file_id")
    keep = (((F.col("reader") == "csv") & grid["sheet"].isNull())
            | ((F.col("reader") == "workbook") & (grid["sheet"] == sources["sheet"])))
    grid = joined.filter(keep).select(grid["file_id"], grid["row_idx"], grid["cells"])
    return grid.withColumn("cells", clean_cells(F.col("cells"))) if clean else grid
