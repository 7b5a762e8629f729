"""Versioned Parquet tables with all-or-nothing replacement.

A table is a folder ``<root>/_versions/<version>/`` per write.  A version is
visible only once its write job has committed, which Spark's output
committer marks with a ``_SUCCESS`` file written after every data file is
in place.  Readers always open the newest committed version, so they see
the old table or the new one and never a mix; a failed or stopped write
leaves an uncommitted folder that readers ignore, and the previous version
stays readable.  Versions are numbered, so "newest" is the largest name
whatever the writers' clocks say.

Files are listed through Hadoop's FileSystem API, so the same code works
on local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from washboard.schema import SALES_COLUMNS, SALES_SCHEMA

VERSIONS = "_versions"
COMMIT_MARKER = "_SUCCESS"


class VersionedTable:
    """A Parquet table whose every write is a new, atomically visible version."""

    def __init__(self, spark: SparkSession, root: str, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = tuple(partition_by)

    # -- file system helpers --------------------------------------------------
    def _path(self, p: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def _children(self, p: str) -> list:
        if not self._exists(p):
            return []
        return list(self._fs(p).listStatus(self._path(p)))

    def _has_data_files(self, p: str) -> bool:
        it = self._fs(p).listFiles(self._path(p), True)
        while it.hasNext():
            name = it.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return True
        return False

    # -- versions ---------------------------------------------------------------
    def committed_versions(self) -> list[str]:
        """Paths of committed versions, oldest first."""
        base = f"{self.root}/{VERSIONS}"
        names = sorted(st.getPath().getName() for st in self._children(base) if st.isDirectory())
        return [f"{base}/{n}" for n in names if self._exists(f"{base}/{n}/{COMMIT_MARKER}")]

    def current_version(self) -> str | None:
        """The newest committed version, or the root itself when it is a
        plain Parquet dataset written without versions."""
        versions = self.committed_versions()
        if versions:
            return versions[-1]
        if self._exists(self.root) and not self._exists(f"{self.root}/{VERSIONS}") and self._has_data_files(self.root):
            return self.root
        return None

    def exists(self) -> bool:
        return self.current_version() is not None

    def new_version_path(self) -> str:
        names = [st.getPath().getName() for st in self._children(f"{self.root}/{VERSIONS}")]
        last = max((int(name[1:].split("-")[0]) for name in names), default=0)
        return f"{self.root}/{VERSIONS}/v{last + 1:020d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as a new version; it becomes current when the write
        job commits.  Returns the version path."""
        path = self.new_version_path()
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        return path

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The current version (pinned to its file listing at this call)."""
        path = self.current_version()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        if schema is not None and not self._has_data_files(path):
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)


class SalesTable(VersionedTable):
    """The monthly sales table, partitioned by year and month."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, partition_by=("year", "month"))

    def schema_names(self) -> list[str]:
        path = self.current_version()
        if path is None or not self._has_data_files(path):
            return list(SALES_COLUMNS)
        return self.spark.read.parquet(path).columns

    def open(self) -> DataFrame:
        """Read the table, creating it empty with the fixed schema when it does
        not exist.  A table without a ``capacity`` column is refused before
        anything is read or changed."""
        if not self.exists():
            self.replace(self.spark.createDataFrame([], SALES_SCHEMA))
        if "capacity" not in self.schema_names():
            raise ValueError(f"sales table at {self.root} has no column 'capacity'; it must be rebuilt")
        return self.read_rows()

    def read_rows(self) -> DataFrame:
        return self.read(SALES_SCHEMA).select(*SALES_COLUMNS)

    def replace(self, rows: DataFrame) -> str:
        """Replace the whole table with ``rows`` (all 19 columns) in one step.

        Rows are first gathered by month, a large month in several parts, so
        that each month gets a few large files."""
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SALES_SCHEMA.fields])
        return self.write(typed.hint("rebalance", F.col("year"), F.col("month")))

    @property
    def audit(self) -> VersionedTable:
        """The outcome of each file, one version per load."""
        return VersionedTable(self.spark, f"{self.root}/_audit")
