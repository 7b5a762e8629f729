"""CSV files are read as Python's csv module reads them, also in blocks far smaller than a record."""

from __future__ import annotations

import csv
import random

import pytest

from washboard.sources.csv_files import read_csv_grid, read_lines


@pytest.fixture
def tiny_blocks(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "40", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def cells(spark, folder):
    rows = sorted(read_csv_grid(spark, str(folder)).collect(), key=lambda r: (r.file_id, r.row_idx))
    found = {}
    for r in rows:
        assert r.row_idx == len(found.setdefault(r.file_id, []))
        assert all((c.text is None) == (c.kind is None) for c in r.cells)
        found[r.file_id].append([c.text or "" for c in r.cells])
    return found


def test_records_survive_any_split(spark, tmp_path, tiny_blocks):
    # Made-up fields with all that CSV has to quote.
    rng = random.Random(5)
    fields = ["", "a", "Ünï日本", 'say "hi"', '"', '""', ",", "two\nlines", "\n\n", "x\r\ny", " spaced ", "long " * 20, 'mix ",\n" end']
    written = {}
    for file_id, end in ((1, "\n"), (2, "\r\n")):
        written[file_id] = [[rng.choice(fields) for _ in range(rng.randint(0, 6))] for _ in range(60)]
        (tmp_path / f"file_id={file_id}").mkdir()
        with open(tmp_path / f"file_id={file_id}" / "same name.csv", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator=end).writerows(written[file_id])
    assert read_lines(spark, str(tmp_path)).select("path", "block").distinct().count() > 50
    assert cells(spark, tmp_path) == written


def test_open_quotes_and_byte_order_marks(spark, tmp_path):
    for file_id, text in ((1, '﻿a,b\n"c",d'), (2, 'a,b\n"never closed\nx,y\n'), (3, '""\n\n,\n')):
        (tmp_path / f"file_id={file_id}").mkdir()
        (tmp_path / f"file_id={file_id}" / "f.csv").write_text(text, encoding="utf-8")
    assert cells(spark, tmp_path) == {1: [["a", "b"], ["c", "d"]], 3: [[""], [], ["", ""]]}
