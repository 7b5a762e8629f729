"""Missing attributes take the value that most rows of the same city or item have."""

from __future__ import annotations

import os
from collections import Counter

from conftest import data_root
from washboard.operators.completion import ATTRIBUTES, complete_attributes
from washboard.sources.tables import SALES, read_table


def missing(column: str, value) -> bool:
    return value is None or value == "" or (column in ("brand", "state") and value == "Unknown") \
        or (column == "capacity" and value <= 0)


def test_completed_rows_match_plain_counting(spark):
    sales = read_table(spark, os.path.join(data_root(), "odd"), SALES)
    rows = [r.asDict() for r in sales.collect()]
    votes: dict = {}
    for r in rows:
        for column, by in ATTRIBUTES.items():
            if r[by] and not missing(column, r[column]):
                votes.setdefault((column, r[by]), Counter())[r[column]] += 1
    for r in rows:
        for column, by in ATTRIBUTES.items():
            found = votes.get((column, r[by]))
            if found and missing(column, r[column]):
                most = max(found.values())
                r[f"new {column}"] = min((v for v, n in found.items() if n == most),
                                         key=lambda v: v.encode() if isinstance(v, str) else v)
    want = {r["marketing_id"]: {c: r.get(f"new {c}", r[c]) for c in sales.columns} for r in rows}
    done = complete_attributes(sales)
    assert done.schema.names == sales.columns
    got = done.collect()
    assert len(got) == len(rows) and {r.marketing_id: r.asDict() for r in got} == want
