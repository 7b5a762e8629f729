"""Input tables stored as one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SALES = "market_sales"
UPLOAD_FILES = "upload_files"
UPLOAD_ROWS = "upload_rows"
HEADER_ALIASES = "header_aliases"
PHRASE_VECTORS = "phrase_vectors"
SAVED_VIEWS = "saved_views"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))
