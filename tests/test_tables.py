"""The versioned sales table and report publishing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from washboard.plans import load, reports
from washboard.schema import SALES_COLUMNS
from washboard.sources.store import SalesTable


def test_open_creates_empty_table(spark):
    table = SalesTable(spark, os.path.join(tempfile.mkdtemp(prefix="new-table-"), "t"))
    df = table.open()
    assert df.count() == 0 and df.columns == SALES_COLUMNS
    assert table.open().count() == 0


def test_uncommitted_version_is_invisible(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/market_sales.parquet")
    table = SalesTable(spark, os.path.join(tempfile.mkdtemp(prefix="stopped-"), "t"))
    table.replace(sales)
    # What a stopped write leaves behind: data files without a commit marker.
    (sales.limit(10).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy("year", "month").parquet(table.new_version_path()))
    assert table.read_rows().count() == sales.count()
    table.replace(sales.filter(F.col("year") == 2025))
    assert table.read_rows().count() == sales.filter(F.col("year") == 2025).count()


def test_publish_counts_match_reports(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/market_sales.parquet")
    out = os.path.join(tempfile.mkdtemp(prefix="published-"), "reports")
    counts = dict(load.publish_reports(sales, out))
    assert set(counts) == set(load.PUBLISHED_REPORTS)
    assert counts["branch_market_share"] == reports.branch_market_share_from(sales).count()
    assert counts["capacity_bucket_totals"] == 10
    written = spark.read.parquet(
        [p for p in [os.path.join(out, "sales_kpis", "_versions", v) for v in os.listdir(os.path.join(out, "sales_kpis", "_versions"))]][0])
    assert written.count() == 1
