"""Upload loading: cleaning rules, header detection, column matching, the
audit, and the versioned table, on small uploads built in the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from washboard.functions.common import bucket_order, capacity_bucket
from washboard.operators import cleaning, headers
from washboard.plans.load import load_uploads
from washboard.plans.uploads import UploadInputs, UploadPipeline
from washboard.schema import SALES_SCHEMA
from washboard.sources.store import SalesTable

FILES_SCHEMA = "file_id bigint, file_name string, uploaded_at timestamp, byte_size bigint, sheet_names array<string>"
ROWS_SCHEMA = "file_id bigint, sheet string, row_idx bigint, cells array<struct<text:string,kind:string>>"


def csv_cells(line: str):
    import csv
    return [(c, "text") for c in next(csv.reader([line]))] if line else []


# An invented messy CSV export: preamble, blank-ish line, header on row 2,
# an unnamed column, two price columns and rows that must be dropped.
MESSY = [
    "Monthly extract,,,,,,,,",
    ",,,,,,,,",
    "SP_CELL,Month-Year,Brand Name,,Loading.KG,Units Sold,MRP,Price,Launch Date",
    "Retail,Jun-25, Acme ,x,7.5,3.9,100.5,1,01-02-2020",
    'Online,2025-07-15,0,x,7 kg,,"1,200",2,Jun-75',
    ",Jun-25,Bolt,x,8,1,50,3,0",
    "Retail,unknown,Bolt,x,8,1,50,4,",
]


@pytest.fixture(scope="module")
def uploads(spark):
    d = os.path.join(data_root(), "sf0.001")
    now = dt.datetime(2025, 7, 1)
    files = [(1, "messy.csv", now, 100, None),
             (2, "book.XLSX", now, 100, ["Notes", " MASTER "]),
             (3, "noperiod.csv", now, 100, None),
             (4, "longbrand.csv", now, 100, None),
             (5, "data.json", now, 100, None),
             (6, "empty.csv", now, 100, None)]
    rows = [(1, None, i, csv_cells(line)) for i, line in enumerate(MESSY)]
    # Workbook: the notes sheet comes first, the master sheet holds data with
    # a numeric day serial as period.
    rows += [(2, "Notes", 0, [("read me", "text")]),
             (2, " MASTER ", 0, [("Channel", "text"), ("Period", "text"), ("Units Sold", "text")]),
             (2, " MASTER ", 1, [("Retail", "text"), ("45809", "number"), ("4", "number")])]
    rows += [(3, None, 0, csv_cells("Channel,Brand,Units")), (3, None, 1, csv_cells("Retail,Acme,3"))]
    rows += [(4, None, 0, csv_cells("Channel,Period,Brand")), (4, None, 1, csv_cells("Retail,Jun-25," + "B" * 101))]
    rows += [(6, None, 0, csv_cells("Channel,Period,Brand")), (6, None, 1, csv_cells(",Jun-25,Acme"))]
    inputs = UploadInputs(spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(rows, ROWS_SCHEMA),
                          spark.read.parquet(f"{d}/header_aliases.parquet"),
                          spark.read.parquet(f"{d}/phrase_vectors.parquet"))
    return inputs


def test_messy_csv_header_and_mapping(uploads):
    p = UploadPipeline(uploads)
    hdr = {r["file_id"]: r["header_pos"] for r in p.header_rows.collect()}
    assert hdr[1] == 2
    names = {r["col_idx"]: (r["header"], r["matchable"]) for r in p.header_names.filter("file_id = 1").collect()}
    assert names[3] == ("Unnamed_3", False)
    mapping = {r["field"]: r["col_idx"] for r in p.mapping.filter("file_id = 1").collect()}
    assert mapping["price"] == 6 and mapping["sp_cell"] == 0 and mapping["period"] == 1
    assert mapping["first_activity"] == 8 and mapping["capacity"] == 4


def test_messy_csv_rows(uploads):
    p = UploadPipeline(uploads)
    rows = p.conformed.filter("file_id = 1").orderBy("row_idx").collect()
    got = [(r["sp_cell"], r["year"], r["month"], r["brand"], r["capacity"], r["sales_units"], r["price"],
            r["first_activity"]) for r in rows]
    assert got == [("Retail", 2025, 6, "Acme", Decimal("7.50"), 3, Decimal("100.50"), dt.date(2020, 2, 1)),
                   ("Online", 2025, 7, None, Decimal("0.00"), 0, Decimal("0.00"), dt.date(1975, 6, 1))]
    q = {r["row_idx"]: r["reason"] for r in p.quarantined.filter("file_id = 1").collect()}
    assert q == {5: "no_channel", 6: "no_period"}


def test_audit_outcomes(uploads):
    audit = {r["file_id"]: (r["status"], r["records_count"], r["error"])
             for r in UploadPipeline(uploads).audit.collect()}
    assert audit[1] == ("completed", 2, None)
    assert audit[2] == ("completed", 1, None)
    assert audit[3][0] == "failed" and audit[3][2] == "Required column(s) not identified: period"
    assert audit[4][0] == "failed"
    assert audit[5][0] == "rejected"
    assert audit[6] == ("completed", 0, None)
    wb = UploadPipeline(uploads).conformed.filter("file_id = 2").first()
    assert (wb["year"], wb["month"], wb["sales_units"]) == (2025, 6, 4)


def test_load_replaces_table_and_keeps_old_on_failure(spark, uploads):
    root = tempfile.mkdtemp(prefix="sales-table-")
    table = SalesTable(spark, os.path.join(root, "t"))
    assert table.open().count() == 0
    old = spark.createDataFrame([(1, "Retail", None, 1, 2024, None, "Old", None, None, None, Decimal("7.00"), None,
                                  None, 5, Decimal("10.00"), None, None, None, None)], SALES_SCHEMA)
    table.replace(old)
    assert table.read_rows().count() == 1
    with pytest.raises(Exception):
        table.replace(old.withColumn("sales_units", F.assert_true(F.lit(False))))
    assert [r["brand"] for r in table.read_rows().collect()] == ["Old"]
    load_uploads(uploads, table)
    rows = table.read_rows().collect()
    assert len(rows) == 3 and "Old" not in {r["brand"] for r in rows}
    assert len({r["marketing_id"] for r in rows}) == 3
    assert len({r["created_at"] for r in rows}) == 1
    outcomes = {r["file_id"]: r["status"] for r in table.audit.read().collect()}
    assert outcomes == {1: "completed", 2: "completed", 3: "failed", 4: "failed", 5: "rejected", 6: "completed"}


def test_open_refuses_table_without_capacity(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="no-capacity-"), "t")
    spark.createDataFrame([(1, "x")], "marketing_id bigint, sp_cell string").write.parquet(root)
    with pytest.raises(ValueError, match="capacity"):
        SalesTable(spark, root).open()


@pytest.mark.parametrize("text,kind,want", [
    ("Jun-25", "text", (2025, 6)), ("jun_25", "text", (2025, 6)), ("JUN25", "text", (2025, 6)),
    ("June 2025", "text", (2025, 6)), ("Jun 15, 2025", "text", (2015, 6)), ("01/06/2025", "text", (2025, 1)),
    ("13/06/2025", "text", (2025, 6)), ("45809", "text", (None, None)), ("Q1-25", "text", (None, None)),
    ("45809", "number", (2025, 6)), ("2025-06-15", "date", (2025, 6)), ("2025-06-15 10:30:00", "text", (2025, 6)),
    ("01-06/2025", "text", (None, None)), ("0050-06-01", "text", (50, 6)), ("4000000", "number", (12851, 8)),
])
def test_period_vectors(spark, text, kind, want):
    df = spark.createDataFrame([((text, kind),)], "c struct<text:string,kind:string>")
    r = df.select(cleaning.period_parts(F.col("c")).alias("p")).first()["p"]
    assert (r["year"], r["month"]) == want


@pytest.mark.parametrize("text,want", [
    ("01/06/2025", dt.date(2025, 6, 1)), ("2025/06/01", dt.date(2025, 6, 1)), ("June-25", dt.date(2025, 6, 1)),
    ("Jun-68", dt.date(2068, 6, 1)), ("Jun-69", dt.date(1969, 6, 1)), ("0", None), ("TBD", None),
    ("31-02-2020", None), ("2 Feb 2020", dt.date(2020, 2, 2)), ("1-6-2025", dt.date(2025, 6, 1)),
    ("01-06/2025", None),
])
def test_launch_date_vectors(spark, text, want):
    df = spark.createDataFrame([((text, "text"),)], "c struct<text:string,kind:string>")
    assert df.select(cleaning.launch_date(F.col("c")).alias("d")).first()["d"] == want


@pytest.mark.parametrize("text,units,price", [
    ("3.9", 3, Decimal("3.90")), ("-2.7", -2, Decimal("-2.70")), ("1,200", 0, Decimal("0.00")),
    ("7 kg", 0, Decimal("0.00")), ("N/A", 0, Decimal("0.00")), (" 1e3 ", 1000, Decimal("1000.00")),
    ("0.125", 0, Decimal("0.13")), ("99999999999", None, Decimal("99999999999.00")),
    ("3.99999999999999", 3, Decimal("4.00")), ("0.00499999999999", 0, Decimal("0.00")),
    ("3." + "9" * 40, 3, Decimal("4.00")), ("-2147483648", -2147483648, Decimal("-2147483648.00")),
    ("2147483648", None, Decimal("2147483648.00")),
])
def test_number_vectors(spark, text, units, price):
    df = spark.createDataFrame([((text, "text"),)], "c struct<text:string,kind:string>")
    r = df.select(cleaning.units_value(F.col("c")).alias("u"), cleaning.money_value(F.col("c"), 15).alias("p")).first()
    assert (r["u"], r["p"]) == (units, price)


def test_capacity_buckets(spark):
    vals = [None, 0.0, -1.0, 0.5, 6.99, 7.0, 7.99, 14.0, 14.01]
    df = spark.createDataFrame([(v,) for v in vals], "c double")
    got = [(r[0], r[1]) for r in df.select(capacity_bucket("c"), bucket_order("c")).collect()]
    assert got == [(None, None)] * 3 + [("6 kg", 1), ("6 kg", 1), ("7 kg", 2), ("7 kg", 2), ("14 kg", 9),
                                        ("> 14 kg", 10)]


def test_header_normalization_and_similarity(spark):
    df = spark.createDataFrame([(" Month-Year ", "Loading.KG", "a - b", "Item\nCode")], "a string, b string, c string, d string")
    r = df.select(*[headers.normalize_header(F.col(c)) for c in "abcd"]).first()
    assert tuple(r) == ("month year", "loading kg", "a  b", "item code")

    def lcs(x, y):
        prev = [0] * (len(y) + 1)
        for ch in x:
            cur = [0]
            for j in range(1, len(y) + 1):
                cur.append(prev[j - 1] + 1 if ch == y[j - 1] else max(prev[j], cur[j - 1]))
            prev = cur
        return prev[-1]

    pairs = [("sales units", "units sold"), ("brand", "brand name"), ("", ""), ("kg", ""), ("qty sold", "quantity")]
    df = spark.createDataFrame(pairs, "x string, y string")
    got = [r[0] for r in df.select(headers.similarity_ratio(headers.token_sort(F.col("x")),
                                                            headers.token_sort(F.col("y")))).collect()]
    for (x, y), g in zip(pairs, got):
        sx, sy = " ".join(sorted(x.split())), " ".join(sorted(y.split()))
        want = 100.0 if not sx and not sy else 200.0 * lcs(sx, sy) / (len(sx) + len(sy))
        assert g == pytest.approx(want)


def test_cosine_of_zero_vectors(spark):
    df = spark.createDataFrame([([0.0, 0.0], [1.0, 2.0]), ([1.0, 0.0], [1.0, 0.0])], "u array<float>, v array<float>")
    assert [r[0] for r in df.select(headers.cosine(F.col("u"), F.col("v"))).collect()] == [0.0, 1.0]
