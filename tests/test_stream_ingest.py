"""Streaming upload load: every row loads once, however an upload's rows are
spread over the arriving files, also across a restart on the same checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from washboard.plans.load import clean_uploads
from washboard.plans.uploads import UploadInputs
from washboard.schema import DATA_COLUMNS
from washboard.streaming.ingest import grid_stream, run_stream_ingest

FILES_SCHEMA = "file_id bigint, file_name string, uploaded_at timestamp, byte_size bigint, sheet_names array<string>"
ROWS_SCHEMA = "file_id bigint, sheet string, row_idx bigint, cells array<struct<text:string,kind:string>>"

# Three made-up uploads; the last one lacks a period column.
UPLOADS = {
    1: ["Channel,Period,Brand,Units Sold", "Retail,Jun-25,Acme,3", "Online,Jul-25,Bolt,4", "Online,Jul-25,Bolt,4"],
    2: ["Channel,Period,Brand,Units Sold", "Retail,Aug-25,Crux,5"],
    3: ["Channel,Brand,Units Sold", "Retail,Crux,5"],
}
ROWS = [(file_id, None, i, [(text, "text") for text in line.split(",")])
        for file_id, lines in UPLOADS.items() for i, line in enumerate(lines)]


@pytest.fixture(scope="module")
def inputs(spark):
    d = os.path.join(data_root(), "sf0.001")
    files = [(i, f"{i}.csv", dt.datetime(2025, 1, i), 1, None) for i in UPLOADS]
    return UploadInputs(spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(ROWS, ROWS_SCHEMA),
                        spark.read.parquet(f"{d}/header_aliases.parquet"), spark.read.parquet(f"{d}/phrase_vectors.parquet"))


# The rows that arrive together; after the first list of each case the load is stopped and started again.
ARRIVALS = {
    "all at once": [[ROWS]],
    "file by file": [[ROWS[:4]], [ROWS[4:6], ROWS[6:]]],
    "mixed, header last": [[ROWS[7:] + ROWS[2:4]], [ROWS[5:7] + ROWS[1:2], ROWS[:1] + ROWS[4:5]]],
}


@pytest.mark.parametrize("arrivals", ARRIVALS.values(), ids=ARRIVALS)
def test_rows_load_once_in_any_order(spark, inputs, arrivals):
    src, out = tempfile.mkdtemp(prefix="grid-src-"), tempfile.mkdtemp(prefix="grid-out-")
    for run in arrivals:
        for rows in run:
            spark.createDataFrame(rows, ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        loaded = run_stream_ingest(lambda: inputs, grid_stream(spark, src, inputs.rows.schema, files_per_batch=1), out)
    audit, rows = clean_uploads(inputs)
    by_text = lambda df: sorted(map(str, df.select(*DATA_COLUMNS).collect()))
    assert by_text(loaded.sales()) == by_text(rows) and rows.count() == 4
    assert len({r["marketing_id"] for r in loaded.sales().collect()}) == 4
    assert sorted(map(tuple, loaded.audit().drop("batch_id").collect())) == sorted(map(tuple, audit.collect()))
    assert {r["file_id"]: r["status"] for r in loaded.audit().collect()} == {1: "completed", 2: "completed", 3: "failed"}


def test_uploads_listed_after_the_start_load_too(spark, inputs):
    src, out = tempfile.mkdtemp(prefix="grid-src-"), tempfile.mkdtemp(prefix="grid-out-")
    listed = []

    def run(rows, *file_ids):
        """Let rows arrive, and list uploads only when the load already runs."""
        spark.createDataFrame(rows, ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        stream = grid_stream(spark, src, inputs.rows.schema)

        def read_inputs():
            listed.extend(file_ids)
            return replace(inputs, files=inputs.files.where(F.col("file_id").isin(listed)))

        return run_stream_ingest(read_inputs, stream, out)

    ids = lambda loaded: {(r.brand, r.sales_units, r.marketing_id) for r in loaded.sales().collect()}
    first = run(ROWS[4:6])
    assert not ids(first) and [r.status for r in first.audit().collect()] == ["waiting"]
    second = ids(run(ROWS[:4], 1))
    assert len(second) == 3
    third = ids(run(ROWS[6:], 2, 3))
    assert second < third and {b for b, *_ in third} == {"Acme", "Bolt", "Crux"} and len({i for *_, i in third}) == 4
