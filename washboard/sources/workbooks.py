"""Read raw workbooks (.xlsx, .xlsb, .xls) into cell grids, one row per sheet row.

A workbook is a single compressed stream, so one task reads each file; many files spread over
the cluster.  A task holds one workbook at a time, however many it reads.  Only the sheet that
the load uses is decoded, and its rows leave the task in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washboard.session import stored
from washboard.sources.csv_files import upload_id
from washboard.sources.sheets import Cell, open_workbook
from washboard.sources.uploads import CELL_TYPE, chosen_sheet

BATCH_ROWS = 2000
GRID = pa.schema([("file_id", pa.int64()), ("sheet", pa.string()), ("row_idx", pa.int64()),
                  ("cells", pa.list_(pa.struct([("text", pa.string()), ("kind", pa.string())])))])
# Marks a file that breaks off or can't be decoded.
BROKEN = -1


def sheet_names(content: bytes) -> list[str] | None:
    """A workbook's sheets in order; null if it can't be opened."""
    try:
        return list(open_workbook(content))
    except Exception:  # Damaged files fail in as many ways as there are bytes; each only fails itself.
        return None


def row_cells(cells: Iterator[Cell]) -> list[dict]:
    """The cells of one row by column, with empty ones in the gaps."""
    found = {column: {"text": text, "kind": kind} for _, column, text, kind in cells}
    return [found.get(i, {"text": None, "kind": None}) for i in range(max(found) + 1)]


def sheet_rows(file_id: int, content: bytes, sheet: str) -> Iterator[dict]:
    """The grid rows of one sheet, ended by a marker if the sheet can't be read to its end."""
    row = lambda number, cells: {"file_id": file_id, "sheet": sheet, "row_idx": number, "cells": cells}
    try:
        for number, cells in groupby(open_workbook(content)[sheet](), key=lambda c: c[0]):
            yield row(number, row_cells(cells))
    except Exception:  # As above.
        yield row(BROKEN, [])


def list_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [sheet_names(content.as_py()) for content in batch["content"]]
        yield pa.RecordBatch.from_arrays([batch["path"], batch["file_id"], pa.array(names, pa.list_(pa.string()))],
                                         ["path", "file_id", "sheet_names"])


def decode_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, content, sheet in zip(batch["file_id"], batch["content"], batch["sheet"]):
            rows = []
            for row in sheet_rows(file_id.as_py(), content.as_py(), sheet.as_py()):
                rows.append(row)
                if len(rows) == BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, GRID)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, GRID)


def read_workbooks(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The sheet names of every workbook below ``folder/file_id=<id>/``, and the grid rows of the
    sheet that a load reads: file_id, sheet, row_idx, cells.

    A workbook that can't be opened has null names and no rows; one whose sheet breaks off
    has no rows.  Files above 2 GB can't be read.
    """
    books = spark.read.format("binaryFile").load(folder).select("path", upload_id(F.col("path")).alias("file_id"), "content")
    # Grouped by path, workbooks reach Python one by one; otherwise a batch holds all those of a task.
    names = stored(books.groupBy("path").applyInArrow(
        list_sheets, "path string, file_id bigint, sheet_names array<string>"), "sheet-names")
    chosen = names.select("path", chosen_sheet(F.col("sheet_names")).alias("sheet")).where("sheet is not null")
    grid = stored(books.join(chosen, "path").groupBy("path").applyInArrow(
        decode_sheets, f"file_id bigint, sheet string, row_idx bigint, cells array<{CELL_TYPE}>"), "workbook-rows")
    broken = grid.where(F.col("row_idx") == BROKEN).select("file_id")
    return names.drop("path"), grid.join(broken, "file_id", "left_anti")
