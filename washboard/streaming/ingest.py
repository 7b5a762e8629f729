"""Loading uploads continuously as their grid rows arrive.

``upload_rows`` is read as a file stream.  The rows of one upload may arrive
in several batches and in any order, so each batch keeps its grid rows and
then loads every upload it touched anew, from all rows that have arrived.
The clean rows and one outcome per upload are stored under the batch's number.
Readers see, for each upload, the result of the newest batch that touched it.

The table of uploads is read anew for every batch.  Rows of an upload that it doesn't list
yet wait, and the first batch after the upload is listed loads them too.

All three are logs of committed batch folders.  A batch that is replayed after
a restart finds its folders committed and writes nothing, and the streaming
checkpoint records which input files were consumed.  So every loaded row
appears exactly once, whatever the restarts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washboard.plans.load import clean_uploads
from washboard.plans.uploads import UploadInputs
from washboard.schema import DATA_COLUMNS, SALES_COLUMNS, SALES_SCHEMA
from washboard.session import stored, work_dir
from washboard.sources.store import COMMIT_MARKER, VersionedTable
from washboard.sources.tables import UPLOAD_ROWS, table_path

WAITING = "waiting"  # the outcome of an upload that isn't listed yet
AUDIT_SCHEMA = "file_id bigint, file_name string, status string, records_count bigint, error string, batch_id bigint"


class AppendLog(VersionedTable):
    """A table made of committed, append-only batch folders."""

    def batches(self) -> dict[int, str]:
        """The committed batches and their folders."""
        paths = [st.getPath().toString() for st in self._children(self.root) if st.isDirectory()]
        return {int(p.rsplit("/batch-", 1)[1].split("-")[0]): p for p in paths if self._exists(f"{p}/{COMMIT_MARKER}")}

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch; a batch already committed is left as it is."""
        if batch_id not in self.batches():
            df.write.parquet(f"{self.root}/batch-{batch_id}-{uuid.uuid4().hex[:8]}")

    def read_batches(self, schema, wanted: set[int] | None = None) -> DataFrame:
        """The rows of the ``wanted`` committed batches, or of all."""
        paths = [p for n, p in self.batches().items() if wanted is None or n in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class StreamedSales:
    """The sales rows and upload outcomes that a streaming load keeps under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.grid = AppendLog(spark, f"{root}/grid")
        self.rows = AppendLog(spark, f"{root}/sales")
        self.outcomes = AppendLog(spark, f"{root}/audit")

    def audit(self) -> DataFrame:
        """One row per upload: its outcome after the newest batch that loaded it."""
        newest = F.max_by(F.struct("*"), "batch_id").alias("newest")
        return self.outcomes.read_batches(AUDIT_SCHEMA).groupBy("file_id").agg(newest).select("newest.*")

    def sales(self) -> DataFrame:
        """The clean rows of all uploads that load completely, in the sales table's columns."""
        rows = self.rows.read_batches(self.rows_schema()).join(self.audit(), ["file_id", "batch_id"], "left_semi")
        return rows.select(*SALES_COLUMNS)

    @staticmethod
    def rows_schema() -> str:
        types = {f.name: f.dataType.simpleString() for f in SALES_SCHEMA.fields}
        return ", ".join(["file_id bigint", "batch_id bigint", *[f"{c} {types[c]}" for c in SALES_COLUMNS]])

    def load_batch(self, inputs: UploadInputs, batch: DataFrame, batch_id: int) -> None:
        """Keep the batch's grid rows and load the uploads they belong to, and those that waited to be listed."""
        self.grid.append(batch, batch_id)
        before = self.outcomes.read_batches(AUDIT_SCHEMA).where(F.col("batch_id") < batch_id)
        newest = before.groupBy("file_id").agg(F.max_by("status", "batch_id").alias("status")).where(F.col("status") == WAITING)
        listed = newest.join(inputs.files, "file_id", "left_semi").select("file_id")
        touched = stored(self.grid.read_batches(batch.schema, {batch_id}).select("file_id").union(listed).distinct(), "touched-uploads")
        # An upload's earlier rows are in the batches that have an outcome of it.
        earlier = before.join(touched, "file_id", "left_semi").select("batch_id").distinct().collect()
        arrived = self.grid.read_batches(batch.schema, {batch_id, *[r["batch_id"] for r in earlier]})
        of_touched = lambda df: df.join(touched, "file_id", "left_semi")
        audit, rows = clean_uploads(UploadInputs(of_touched(inputs.files), of_touched(arrived), inputs.aliases, inputs.vectors))
        number, stamp = F.lit(batch_id).cast("long").alias("batch_id"), F.current_timestamp()
        # Ids go on from the largest that an earlier batch has stored.
        known = self.rows.read_batches(self.rows_schema()).where(F.col("batch_id") < batch_id)
        last = known.agg(F.max("marketing_id")).first()[0] or 0
        self.rows.append(rows.select("file_id", number, (F.col("marketing_id") + last).alias("marketing_id"), *DATA_COLUMNS,
                                     stamp.alias("created_at"), stamp.alias("updated_at")), batch_id)
        none = F.lit(None).cast("string")
        waiting = touched.join(inputs.files, "file_id", "left_anti").select("file_id", none, F.lit(WAITING), F.lit(0).cast("long"), none)
        self.outcomes.append(audit.union(waiting).select("*", number), batch_id)


def grid_stream(spark: SparkSession, source: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """Upload grid rows of ``source`` (a folder, or one Parquet file whose
    folder is watched for files of that name) as a file stream."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def run_stream_ingest(read_inputs: Callable[[], UploadInputs], stream: DataFrame, out_root: str,
                      available_now: bool = True) -> StreamedSales:
    """Start (or resume) the streaming load of ``stream`` (grid rows) into the tables under ``out_root``.

    ``read_inputs`` is called for every batch, so that it sees uploads listed since the last one.
    """
    loaded = StreamedSales(stream.sparkSession, out_root)
    writer = (stream.writeStream.option("checkpointLocation", f"{out_root}/checkpoint")
              .foreachBatch(lambda batch, batch_id: loaded.load_batch(read_inputs(), batch, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return loaded


def stream_ingest_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the upload grid rows into a sales table and return the table
    after every available file has been processed."""
    read_inputs = lambda: UploadInputs.read(spark, tables_dir)
    stream = grid_stream(spark, table_path(tables_dir, UPLOAD_ROWS), read_inputs().rows.schema)
    return run_stream_ingest(read_inputs, stream, work_dir(spark, "stream-ingest")).sales()
