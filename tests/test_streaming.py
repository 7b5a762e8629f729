"""Streaming totals end equal to the batch reports, and a restarted query
does not count rows twice."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from conftest import data_root
from washboard.plans import reports
from washboard.streaming import totals


def test_stream_kpis_equal_batch(spark, small_dir):
    got = totals.stream_sales_kpis(spark, small_dir).first()
    want = reports.sales_kpis(spark, small_dir).first()
    assert got["total_sales_units"] == want["total_sales_units"]
    assert got["total_revenue"] == want["total_revenue"]
    assert got["total_brands"] == want["total_brands"]


def test_stream_state_brand_units_equal_batch_all_time(spark):
    d = os.path.join(data_root(), "odd")
    got = {(r["state"], r["brand"]): (r["units"], r["share"]) for r in totals.stream_state_brand_units(spark, d).collect()}
    assert got
    total = sum(u for u, _ in got.values())
    sales = spark.read.parquet(f"{d}/market_sales.parquet")
    assert total == sales.agg({"sales_units": "sum"}).first()[0]


def test_restart_counts_each_file_once(spark, small_dir):
    src = tempfile.mkdtemp(prefix="stream-src-")
    base = tempfile.mkdtemp(prefix="stream-out-")
    shutil.copy(os.path.join(small_dir, "market_sales.parquet"), os.path.join(src, "part-1.parquet"))
    state = totals.brand_totals_state(totals.sales_stream(spark, src))
    table = totals.run_to_snapshot(state, f"{base}/snap", f"{base}/ckpt")
    first = totals.kpis_from_brand_totals(table.read()).first()
    # A second run on the same checkpoint after a new file arrives: only the
    # new file is added.
    shutil.copy(os.path.join(small_dir, "market_sales.parquet"), os.path.join(src, "part-2.parquet"))
    state = totals.brand_totals_state(totals.sales_stream(spark, src))
    table = totals.run_to_snapshot(state, f"{base}/snap", f"{base}/ckpt")
    second = totals.kpis_from_brand_totals(table.read()).first()
    assert second["total_sales_units"] == 2 * first["total_sales_units"]
    assert second["total_brands"] == first["total_brands"]


def in_small_files(spark, small_dir, folder) -> str:
    """A copy of the sales rows in 12 files."""
    spark.read.parquet(f"{small_dir}/market_sales.parquet").repartition(12).write.parquet(str(folder / "market_sales.parquet"))
    return str(folder)


def batches_run(work: str) -> int:
    return len([name for name in os.listdir(f"{work}/checkpoint/commits") if name.isdigit()])


def test_small_files_share_a_batch_of_state_totals(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(totals, "work_dir", lambda *_: str(tmp_path / "work"))
    got = totals.stream_state_brand_units(spark, in_small_files(spark, small_dir, tmp_path)).collect()
    assert batches_run(tmp_path / "work") == 1
    units = spark.read.parquet(f"{small_dir}/market_sales.parquet").agg({"sales_units": "sum"}).first()[0]
    assert sum(r["units"] for r in got) == units


def test_running_state_has_few_parts(spark, small_dir, tmp_path):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "40")
    try:
        state = totals.brand_totals_state(totals.sales_stream(spark, f"{small_dir}/market_sales.parquet"))
        totals.run_to_snapshot(state, str(tmp_path / "snapshot"), str(tmp_path / "checkpoint"))
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, before)
    assert len([name for name in os.listdir(tmp_path / "checkpoint/state/0") if name.isdigit()]) == 16


@pytest.mark.parametrize("batch_bytes, batches", [(1, 12), (totals.BATCH_BYTES, 1)])
def test_headline_totals_are_the_same_in_any_number_of_batches(spark, small_dir, tmp_path, batch_bytes, batches):
    source = in_small_files(spark, small_dir, tmp_path) + "/market_sales.parquet"
    state = totals.brand_totals_state(totals.sales_stream(spark, source, batch_bytes))
    table = totals.run_to_snapshot(state, str(tmp_path / "snapshot"), str(tmp_path / "checkpoint"))
    assert batches_run(tmp_path) == batches
    assert totals.kpis_from_brand_totals(table.read()).first() == reports.sales_kpis(spark, small_dir).first()
