"""Upload texts that a load can't read are listed, each with its rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_root
from washboard.functions.matching import py_number
from washboard.operators import cleaning
from washboard.plans import uploads


def test_lost_values_are_the_unreadable_cells(spark):
    tables = os.path.join(data_root(), "odd")
    pipeline = uploads.materialized_pipeline(uploads.UploadInputs.read(spark, tables))
    want = {}
    for r in pipeline.kept.withColumn("date", cleaning.launch_date(F.col("f_first_activity"))).toLocalIterator():
        for field in ("capacity", "sales_units", "price", "first_activity"):
            text = r[f"f_{field}"].text
            if text is None or not text.strip():
                continue
            readable = r.date or text.strip() == "0" if field == "first_activity" else py_number(text) is not None
            if not readable:
                want.setdefault((r.file_id, field, text), []).append(r.row_idx)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in pipeline.lost_values.collect()}
    assert got == {key: (len(rows), min(rows)) for key, rows in want.items()} and got
