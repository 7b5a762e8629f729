"""Running totals kept current while sales rows stream in.

Each job is a Structured Streaming query over the sales rows (a Parquet
folder or file read as a file stream).  The running state is kept per
brand, or per (state, brand), so its size follows the number of brands and
states, not the number of rows.  Every micro-batch writes the whole, small
state as a new version of a snapshot table (see ``sources.store``); the
streaming checkpoint records which input files were consumed and the
state, so a restarted query resumes where it stopped and no row counts
twice.  No watermark is set: rows for old months, however late, still
update the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from washboard.functions.common import or_unknown, pct, round2, sales_value
from washboard.schema import SALES_SCHEMA
from washboard.session import work_dir
from washboard.sources.store import VersionedTable
from washboard.sources.tables import SALES, table_path


# Files read in one batch.  Each batch costs seconds whatever it holds, so small files share one.
BATCH_BYTES = 256 * 2 ** 20
# Parts of the running state.  In every batch each part's task reports on all parts, so what
# reaches the driver grows with their number squared; the state itself is small.
STATE_PARTS = 16


def sales_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The sales rows of ``source`` as a file stream, files of about ``batch_bytes`` per batch.
    ``source`` is a folder of Parquet files, or a single Parquet file (then
    its folder is watched for files of that name)."""
    reader = spark.readStream.schema(SALES_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def run_to_snapshot(state: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> VersionedTable:
    """Run a complete-mode aggregate, writing each batch's full state as a
    new snapshot version.  With ``available_now`` the query stops once every
    file present at start has been processed."""
    spark = state.sparkSession
    table = VersionedTable(spark, out_root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(batch)

    writer = (state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    # The query keeps the settings that it starts with.
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(parts), STATE_PARTS)))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    if available_now:
        query.awaitTermination()
    return table


def brand_totals_state(stream: DataFrame) -> DataFrame:
    """Running units, revenue and row count per exact brand text (NULL
    brand is its own group)."""
    return stream.groupBy("brand").agg(
        F.sum("sales_units").alias("units"), F.sum(sales_value()).alias("revenue"),
        F.count(F.lit(1)).alias("rows"))


def kpis_from_brand_totals(snapshot: DataFrame) -> DataFrame:
    """Headline totals from the per-brand running state."""
    agg = snapshot.agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("total_sales_units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        F.count("brand").cast("long").alias("total_brands"))
    avg = F.when(F.col("total_sales_units") > 0,
                 F.col("total_revenue").cast("double") / F.col("total_sales_units").cast("double")).otherwise(0.0)
    return agg.select("total_sales_units", "total_revenue", avg.alias("avg_price"), "total_brands")


def state_brand_state(stream: DataFrame) -> DataFrame:
    """Running units per (state, brand) with 'Unknown' labels."""
    return stream.select(or_unknown("state").alias("state"), or_unknown("brand").alias("brand"), "sales_units") \
        .groupBy("state", "brand").agg(F.sum("sales_units").alias("units"))


def shares_from_state_brand(snapshot: DataFrame) -> DataFrame:
    """All-time share of each brand in each state from the running state."""
    units = F.coalesce(F.col("units"), F.lit(0)).cast("long")
    iv = F.sum(units).over(Window.partitionBy("state"))
    return snapshot.select("state", "brand", iv.cast("long").alias("industry_volume"), units.alias("units"),
                           round2(pct(units, iv)).alias("share"))


def stream_sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the sales rows into running per-brand totals and report the
    headline figures of the latest snapshot."""
    base = work_dir(spark, "stream-kpis")
    state = brand_totals_state(sales_stream(spark, table_path(tables_dir, SALES)))
    table = run_to_snapshot(state, f"{base}/snapshot", f"{base}/checkpoint")
    return kpis_from_brand_totals(table.read())


def stream_state_brand_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the sales rows into running (state, brand) units and report
    all-time shares from the latest snapshot."""
    base = work_dir(spark, "stream-state-brand")
    state = state_brand_state(sales_stream(spark, table_path(tables_dir, SALES)))
    table = run_to_snapshot(state, f"{base}/snapshot", f"{base}/checkpoint")
    return shares_from_state_brand(table.read())
