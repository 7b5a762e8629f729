"""Round trip: clean sales rows rendered into uploads with different layouts
(preambles, renamed and reordered columns, mixed period and date spellings)
load back as the same rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from conftest import data_root
from washboard.plans.uploads import UploadInputs, UploadPipeline

FILES_SCHEMA = "file_id bigint, file_name string, uploaded_at timestamp, byte_size bigint, sheet_names array<string>"
ROWS_SCHEMA = "file_id bigint, sheet string, row_idx bigint, cells array<struct<text:string,kind:string>>"
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Three made-up layouts: header names per field, in column order.
LAYOUTS = [
    ["SP_CELL", "Month-Year", "Brand Name", "State", "City", "Item Code", "Loading Type", "Loading.KG",
     "Units Sold", "MRP", "Launch Date", "Motor_Type", "Steam Function"],
    ["Units Sold", "Sales Channel", "brand", "Period", "Capacity", "Price INR", "Region", "Town", "Model",
     "First Activity", "Load Type", "Motor", "Steam"],
    ["Channel", "City", "States", "Item", "Brand", "Date", "Capacity KG", "Quantity", "Price", "Loading",
     "Motor Type", "Steam_Function", "First_Activity"],
]
FIELD_OF = {
    "SP_CELL": "sp_cell", "Sales Channel": "sp_cell", "Channel": "sp_cell",
    "Month-Year": "period", "Period": "period", "Date": "period",
    "Brand Name": "brand", "brand": "brand", "Brand": "brand",
    "State": "state", "Region": "state", "States": "state",
    "City": "city", "Town": "city",
    "Item Code": "item", "Model": "item", "Item": "item",
    "Loading Type": "loading", "Load Type": "loading", "Loading": "loading",
    "Loading.KG": "capacity", "Capacity": "capacity", "Capacity KG": "capacity",
    "Units Sold": "sales_units", "Quantity": "sales_units",
    "MRP": "price", "Price INR": "price", "Price": "price",
    "Launch Date": "first_activity", "First Activity": "first_activity", "First_Activity": "first_activity",
    "Motor_Type": "motor_type", "Motor": "motor_type", "Motor Type": "motor_type",
    "Steam Function": "steam_function", "Steam": "steam_function", "Steam_Function": "steam_function",
}


def make_rows(n: int, seed: int) -> list[dict]:
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        out.append({
            "sp_cell": rnd.choice(["Retail", "Online", "Modern Trade"]),
            "year": rnd.choice([2023, 2024, 2025]), "month": rnd.randint(1, 12),
            "brand": rnd.choice(["Acme", "Bolt", "Crux"]), "state": rnd.choice(["North", "South"]),
            "city": rnd.choice(["Avon", "Brill", "Cole"]), "item": f"M{rnd.randint(10, 99)}",
            "loading": rnd.choice(["FrontLoading", "TopLoading"]),
            "capacity": Decimal(rnd.choice(["6.50", "7.00", "8.00", "14.50"])),
            "sales_units": rnd.randint(-3, 60), "price": Decimal(f"{rnd.randint(1000, 60000)}.{rnd.randint(0, 99):02d}"),
            "first_activity": dt.date(rnd.randint(2016, 2024), rnd.randint(1, 12), rnd.randint(1, 28)),
            "motor_type": rnd.choice(["Inverter", "BLDC"]), "steam_function": rnd.choice(["Yes", "No"]),
        })
    return out


def render(row: dict, field: str, style: int) -> tuple[str, str]:
    y, m = row["year"], row["month"]
    if field == "period":
        return [(f"{MONTHS[m - 1]}-{y % 100:02d}", "text"), (f"{MONTHS[m - 1]} {y}", "text"),
                (f"{y}-{m:02d}-01", "date")][style]
    if field == "first_activity":
        d = row["first_activity"]
        return [(d.strftime("%d-%m-%Y"), "text"), (d.strftime("%d/%m/%Y"), "text"),
                (str((d - dt.date(1899, 12, 30)).days), "number")][style]
    v = row[field]
    return (str(v), "number" if style == 2 and field in ("capacity", "sales_units", "price") else "text")


def test_rendered_uploads_load_back(spark):
    aliases_dir = os.path.join(data_root(), "sf0.001")
    files, grid, expected = [], [], {}
    for f, layout in enumerate(LAYOUTS, start=1):
        rows = make_rows(40, seed=f)
        preamble = [[("Sell-out extract", "text")], [("Figures in INR", "text"), (None, None)]][: f - 1]
        lines = [*preamble, [(h, "text") for h in layout]]
        for r in rows:
            lines.append([render(r, FIELD_OF[h], f - 1) for h in layout])
        name = ["a.csv", "b.CSV", "c.xlsx"][f - 1]
        sheet = "Master" if name.endswith(".xlsx") else None
        files.append((f, name, dt.datetime(2025, 1, 1), 1, ["Master"] if sheet else None))
        for i, cells in enumerate(lines):
            grid.append((f, sheet, i, cells))
        first_data = len(preamble) + 1
        for i, r in enumerate(rows):
            expected[(f, first_data + i)] = r
    inputs = UploadInputs(spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(grid, ROWS_SCHEMA),
                          spark.read.parquet(f"{aliases_dir}/header_aliases.parquet"),
                          spark.read.parquet(f"{aliases_dir}/phrase_vectors.parquet"))
    p = UploadPipeline(inputs)
    audit = {r["file_id"]: r["status"] for r in p.audit.collect()}
    assert audit == {1: "completed", 2: "completed", 3: "completed"}
    got = {(r["file_id"], r["row_idx"]): r for r in p.conformed.collect()}
    assert set(got) == set(expected)
    for key, want in expected.items():
        row = got[key]
        for field, value in want.items():
            assert row[field] == value, (key, field, row[field], value)
