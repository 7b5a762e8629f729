"""Loading the sales table and publishing report tables.

``load_uploads`` runs the whole upload pipeline and replaces the sales table
with the rows of every file that loads completely.  Rows are cleaned once and
stored; the per-file outcome and the new table version both come from the
stored rows.  The write makes the new version visible in one step.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from washboard.operators.completion import ATTRIBUTES, complete_attributes
from washboard.operators.overlap import compare_months, repeated_uploads
from washboard.operators.spelling import NAME_COLUMNS, unify_spellings
from washboard.plans import reports
from washboard.plans.uploads import UploadInputs, materialized_pipeline
from washboard.schema import DATA_COLUMNS, SALES_COLUMNS
from washboard.session import stored, work_dir
from washboard.sources.csv_files import read_csv_grid
from washboard.sources.store import SalesTable, VersionedTable
from washboard.sources.tables import SALES, table_path
from washboard.sources.uploads import route_files
from washboard.sources.workbooks import read_workbooks


def clean_uploads(inputs: UploadInputs) -> tuple[DataFrame, DataFrame]:
    """The outcome of every upload, and the typed rows (with their file_id) of
    those that load completely.  Each row has a ``marketing_id``, unique in one load
    and stored with the row, so a lost executor never gives a row another id.

    Files that fail (missing channel or period column, a number out of range,
    an over-long text) or are rejected by type have an outcome and no rows.
    """
    p = materialized_pipeline(inputs)
    p.__dict__["typed"] = stored(p.typed.withColumn("marketing_id", F.monotonically_increasing_id() + 1), "typed-rows")
    audit = stored(p.audit, "audit")
    done = audit.filter(F.col("status") == "completed").select("file_id")
    return audit, p.loadable.join(done, "file_id", "left_semi").select("marketing_id", "file_id", "row_idx", *DATA_COLUMNS)


def load_csv_files(inputs: UploadInputs, folder: str) -> tuple[DataFrame, DataFrame]:
    """As ``clean_uploads``, for the CSV files below ``folder/file_id=<id>/`` of the uploads that
    ``inputs`` lists; its own rows are not used."""
    files = inputs.files.join(route_files(inputs.files).where("reader = 'csv'").select("file_id"), "file_id")
    return clean_uploads(replace(inputs, files=files, rows=read_csv_grid(files.sparkSession, folder)))


def load_workbooks(inputs: UploadInputs, folder: str) -> tuple[DataFrame, DataFrame]:
    """As ``load_csv_files``, for workbooks; their sheets too are taken from the files alone."""
    books = route_files(inputs.files).where("reader = 'workbook'").select("file_id")
    names, rows = read_workbooks(inputs.files.sparkSession, folder)
    files = inputs.files.drop("sheet_names").join(books, "file_id").join(names, "file_id", "left")
    return clean_uploads(replace(inputs, files=files, rows=rows))


def load_uploads(inputs: UploadInputs, table: SalesTable,
                 load_time: dt.datetime | None = None) -> tuple[DataFrame, str]:
    """Replace ``table`` with the rows of every completely loadable upload.

    Returns the per-file audit, which ``table.audit`` keeps, and the new
    version's path.  The table is replaced even when no rows load, which
    empties it.
    """
    when = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    audit, rows = clean_uploads(inputs)
    stamp = F.lit(when).cast("timestamp")
    out = rows.select("marketing_id", *DATA_COLUMNS, stamp.alias("created_at"), stamp.alias("updated_at"))
    version = table.replace(out.select(*SALES_COLUMNS))
    table.audit.write(audit)
    return audit, version


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def ingest_sales_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every upload into a new sales table (in the shared working
    folder) and return the table as read after the load."""
    table = SalesTable(spark, work_dir(spark, "sales-table"))
    load_uploads(UploadInputs.read(spark, tables_dir), table)
    return table.read_rows()


def open_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open the sales table of ``tables_dir`` (created empty when absent;
    refused without a capacity column)."""
    return SalesTable(spark, table_path(tables_dir, SALES)).open()


def compare_load_with_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading all uploads would change in each month of the sales table, without changing it."""
    _, rows = clean_uploads(UploadInputs.read(spark, tables_dir))
    return compare_months(SalesTable(spark, table_path(tables_dir, SALES)).open(), rows)


def find_repeated_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that repeat rows of earlier ones, each with the earlier upload that it repeats most."""
    inputs = UploadInputs.read(spark, tables_dir)
    return repeated_uploads(clean_uploads(inputs)[1], inputs.files)


def unify_name_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sales table with one spelling per channel, brand, state and city, and return these names."""
    table = SalesTable(spark, work_dir(spark, "unified-sales"))
    table.replace(unify_spellings(SalesTable(spark, table_path(tables_dir, SALES)).open()))
    return table.read_rows().select("marketing_id", *NAME_COLUMNS)


def fill_missing_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sales table with missing attributes completed from other rows, and return these attributes."""
    table = SalesTable(spark, work_dir(spark, "completed-sales"))
    table.replace(complete_attributes(SalesTable(spark, table_path(tables_dir, SALES)).open()))
    return table.read_rows().select("marketing_id", *ATTRIBUTES)


# The reports a dashboard refresh publishes, each built from the same read.
PUBLISHED_REPORTS = {
    "branch_market_share": reports.branch_market_share_from,
    "capacity_share_grid": reports.capacity_share_grid_from,
    "capacity_bucket_totals": reports.capacity_bucket_totals_from,
    "capacity_share_trend": reports.capacity_share_trend_from,
    "report_dimension_values": reports.report_dimension_values_from,
    "report_available_periods": reports.report_available_periods_from,
    "sku_standings_item": reports.sku_standings_item_from,
    "mop_table_by_price": reports.mop_table_by_price_from,
    "mop_monthly_trend": reports.mop_monthly_trend_from,
    "sales_kpis": reports.sales_kpis_from,
}


REPORT_COLUMNS = ["state", "city", "brand", "item", "loading", "capacity", "price", "sales_units", "year", "month"]


def publish_reports(sales: DataFrame, out_root: str) -> list[tuple[str, int]]:
    """Write every standard report as its own versioned table under
    ``out_root``.  The columns that reports use are read from ``sales`` once
    and stored, so all reports see the same rows whatever happens to the table.
    Row counts are gathered while writing, with no second pass."""
    spark = sales.sparkSession
    sales = stored(sales.select(*REPORT_COLUMNS), "published-sales")
    counts = []
    for name, build in PUBLISHED_REPORTS.items():
        obs = Observation(name)
        df = build(sales).observe(obs, F.count(F.lit(1)).alias("n"))
        VersionedTable(spark, f"{out_root}/{name}").write(df)
        counts.append((name, int(obs.get["n"])))
    return counts


def publish_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the dashboard tables from one read of the sales table and
    list the rows written per report."""
    sales = SalesTable(spark, table_path(tables_dir, SALES)).open()
    counts = publish_reports(sales, work_dir(spark, "reports"))
    return spark.createDataFrame(counts, "report string, row_count bigint")


