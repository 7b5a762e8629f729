"""Physical plan checks: no Python in report plans, pruned scans, per-group
limits before shuffles, and partition pruning on the versioned table."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import functions as F

from washboard.operators.headers import leading_rows
from washboard.plans import reports
from washboard.plans.uploads import UploadInputs, UploadPipeline
from washboard.sources.store import SalesTable


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_share_reports_read_the_sales_rows_once(spark, small_dir):
    for job in (reports.branch_market_share, reports.branch_market_share_custom, reports.category_branch_share):
        schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan(job(spark, small_dir)).split("== Initial Plan ==")[0])
        assert sum("sales_units" in s for s in schemas) == 1, job.__name__


def test_header_search_limits_rows_per_file_before_the_shuffle(spark, small_dir):
    grid = UploadPipeline(UploadInputs.read(spark, small_dir)).grid
    p = leading_rows(grid)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in p


def test_versioned_table_prunes_period_partitions(spark, small_dir):
    table = SalesTable(spark, os.path.join(tempfile.mkdtemp(prefix="pruned-"), "t"))
    table.replace(spark.read.parquet(f"{small_dir}/market_sales.parquet"))
    sales = table.read_rows()
    p = plan(sales.filter((F.col("year") == 2024) & (F.col("month") == 6)))
    assert re.search(r"PartitionFilters: \[[^\]]*year", p)
