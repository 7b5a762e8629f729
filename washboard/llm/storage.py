"""Intermediate tables in the folder that all executors share, and grouped Arrow streams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from washboard.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the written rows, so a lost executor never makes
    Spark repeat the steps before this one.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 min_rows: int = 200_000) -> Iterator[pa.Table]:
    """Regroup a stream sorted by ``keys`` into tables that never cut a group in two.

    Each table has at least ``min_rows`` rows, except the last.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < min_rows:
            continue
        table = pa.Table.from_batches(held)
        cut = last_change(table, keys)
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            rows -= cut
    if rows:
        yield pa.Table.from_batches(held)


def last_change(table: pa.Table, keys: list[str]) -> int:
    """The row at which the last group begins (0 when there is one group)."""
    return int(np.flatnonzero(group_starts(table, keys))[-1])


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """True at the first row of each group of a table sorted by integer ``keys``."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        column = table[key].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return new
