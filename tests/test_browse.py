"""Search, filters, paging and saved views, checked against a plain Python
evaluation of the same rules on small generated tables."""

from __future__ import annotations

import gc
import io
import os
import re
import weakref

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import data_root


def like(value: str | None, needle: str) -> bool | None:
    """SQL ``value LIKE '%needle%'``: % and _ are wildcards, backslash quotes."""
    if value is None:
        return None
    out, i = [], 0
    while i < len(needle):
        ch = needle[i]
        if ch == "\\" and i + 1 < len(needle):
            out.append(re.escape(needle[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.search("".join(out), value, re.S) is not None


MONTH_NAMES = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def typed_period(text: str) -> list[tuple]:
    """The (op, lo, hi, pattern) tests that a typed period condition stands for."""
    head, *tail = [part.strip() for part in text.strip().lower().split("-")]
    if len(tail) > 1:
        return []
    found = [("month", MONTH_NAMES.index(head[:3]) + 1, None, None)] if head[:3] in MONTH_NAMES else []
    number = tail[0] if tail else head
    if re.fullmatch("[+]?[0-9]+", number) and (tail or not found):
        year = int(number)
        full = year + 2000 if year < 100 else year
        found.append(("year", full, None, None) if tail or year >= 100 else ("year_or_mod", full, year, None))
    return found or ([] if tail else [("year_like", None, None, head)])


def period_holds(text: str, year: int, month: int) -> bool:
    holds = {"month": lambda lo, hi, p: month == lo, "year": lambda lo, hi, p: year == lo,
             "year_or_mod": lambda lo, hi, p: year == lo or year % 100 == hi, "year_like": lambda lo, hi, p: like(str(year), p)}
    return all(holds[op](*rest) for op, *rest in typed_period(text))


def num_text(v) -> str:
    return format(v, "f") if v is not None else None


@pytest.fixture(scope="module")
def tiny(spark):
    d = os.path.join(data_root(), "sf0.001")
    sales = [r.asDict() for r in spark.read.parquet(f"{d}/market_sales.parquet").collect()]
    views = [r.asDict(recursive=True) for r in spark.read.parquet(f"{d}/saved_views.parquet").collect()]
    return d, sales, views


PERIOD_VECTORS = {
    "jun-25": [("month", 6, None, None), ("year", 2025, None, None)],
    "jun 25": [("month", 6, None, None)],
    "2025-06": [("year", 2006, None, None)],
    "25": [("year_or_mod", 2025, 25, None)],
    " 2024 ": [("year", 2024, None, None)],
    "2021-2022-1": [],
    "May - 2021": [("month", 5, None, None), ("year", 2021, None, None)],
    "-5": [("year", 2005, None, None)],
    "jan-": [("month", 1, None, None)],
    "-": [],
    "q1": [("year_like", None, None, "%q1%")],
}


VIEW_SCHEMA = ("view_id long, search string, filters array<struct<column: string, condition: string>>, sort_by string, "
               "sort_order string, page int, page_size int")


def save_views(spark, d, folder, views: list[tuple]) -> str:
    """A folder of the sales rows of ``d`` with the given views."""
    spark.createDataFrame(views, VIEW_SCHEMA).write.parquet(str(folder / "saved_views.parquet"))
    spark.read.parquet(f"{d}/market_sales.parquet").write.parquet(str(folder / "market_sales.parquet"))
    return str(folder)


def many_views() -> list[tuple]:
    """Made-up views that all differ, more than 2,000."""
    return [(i, None, [{"column": "price", "condition": f">={i * 20}"}], None, None, 1, 10) for i in range(2100)]


def test_like_helper_edge_cases(spark):
    from washboard.functions.matching import contains_like
    df = spark.createDataFrame([("a%b", "%"), ("axb", "a_b"), (r"a\b", "\\b"), ("abc", "\\")], "v string, n string")
    got = [r[0] for r in df.select(contains_like(F.col("v"), F.col("n"))).collect()]
    assert got == [like("a%b", "%"), like("axb", "a_b"), True, False]
