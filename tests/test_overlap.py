"""Loads and uploads compared by their rows, against plain counting; names unified."""

from __future__ import annotations

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from washboard.operators.overlap import compare_months, repeated_uploads
from washboard.operators.spelling import NAME_COLUMNS, unify_spellings
from washboard.schema import DATA_COLUMNS, SALES_SCHEMA

TYPES = {f.name: f.dataType.simpleString() for f in SALES_SCHEMA.fields}


def sales(spark, rows, more=""):
    """Made-up sales rows from (..., brand, units, price, month); the other columns are NULL."""
    named = spark.createDataFrame(rows, f"{more} brand string, sales_units int, price decimal(15,2), month int")
    extra = [c for c in named.columns if c not in TYPES]
    column = lambda c: F.lit(2024) if c == "year" else F.col(c) if c in named.columns else F.lit(None)
    return named.select(*extra, *(column(c).cast(TYPES[c]).alias(c) for c in DATA_COLUMNS))


def random_row(rng):
    return rng.choice(["A", "B", None]), rng.choice([1, 2, None]), None, rng.randint(1, 3)


def test_kept_rows_pair_one_to_one(spark):
    rng = random.Random(1)
    old, new = [random_row(rng) for _ in range(80)], [random_row(rng) for _ in range(60)] + [("A", 5, None, 9)]
    a, b = collections.Counter(old), collections.Counter(new)
    found = {r.month: r for r in compare_months(sales(spark, old), sales(spark, new)).collect()}
    assert found.keys() == {r[3] for r in old + new}
    for month, r in found.items():
        of = lambda c: sum(n for row, n in c.items() if row[3] == month)
        units = lambda rows: sum(row[1] or 0 for row in rows if row[3] == month)
        assert (r.current_rows, r.new_rows, r.kept_rows) == (of(a), of(b), of(a & b))
        assert (r.current_units, r.new_units, r.new_revenue) == (units(old), units(new), 0)
    assert all(r.kept_rows == r.current_rows == r.new_rows for r in compare_months(sales(spark, old), sales(spark, old)).collect())


def test_the_most_similar_earlier_upload(spark):
    rng = random.Random(3)
    uploads = {i: [random_row(rng) for _ in range(rng.randint(1, 12))] for i in range(20)}
    uploads |= {20: uploads[4], 21: uploads[4], 22: uploads[7] + uploads[7], 23: [("only here", 1, None, 1)]}
    times = {i: dt.datetime(2025, 1, rng.randint(1, 9)) for i in uploads}
    files = spark.createDataFrame(list(times.items()), "file_id bigint, uploaded_at timestamp")
    rows = sales(spark, [(i, *r) for i, rows in uploads.items() for r in rows], "file_id bigint,")
    expected = []
    for i, own in uploads.items():
        earlier = [(-sum((collections.Counter(own) & collections.Counter(rows)).values()), times[e], e)
                   for e, rows in uploads.items() if (times[e], e) < (times[i], i)]
        if earlier and min(earlier)[0] < 0:
            less, _, e = min(earlier)
            expected.append((i, e, -less, len(own), -less / len(own)))
    assert sorted(map(tuple, repeated_uploads(rows, files).collect())) == expected and len(expected) > 15


def test_names_get_their_most_common_spelling(spark):
    names = ["Aqua", "aqua", " AQUA", "AQUA", "Sørvik", "Sorvik", "sØrvik", "New  York", "new york ", None, " ", "", "b", "B"]
    table = spark.createDataFrame([(i, n, n, n, n, "x y  z") for i, n in enumerate(names)], "marketing_id int, sp_cell string, brand string, state string, city string, item string")
    once = unify_spellings(table)
    found = {r.marketing_id: r for r in once.collect()}
    assert [found[i].brand for i in range(len(names))] == ["AQUA"] * 4 + ["Sørvik", "Sorvik", "Sørvik", "New York", "New York", None, "", "", "B", "B"]
    assert all(len({r[c] for c in NAME_COLUMNS}) == 1 and r.item == "x y  z" for r in found.values())
    assert sorted(once.collect()) == sorted(unify_spellings(once).collect())


def test_common_names_are_not_gathered_to_look_up_spellings(spark, small_dir):
    plan = unify_spellings(spark.read.parquet(f"{small_dir}/market_sales.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == len(NAME_COLUMNS) and "SortMergeJoin" not in plan
