"""The monthly sales table: its fixed schema and column limits."""

from __future__ import annotations

from pyspark.sql import types as T

SALES_SCHEMA = T.StructType([
    T.StructField("marketing_id", T.LongType(), False),
    T.StructField("sp_cell", T.StringType(), False),
    T.StructField("city", T.StringType(), True),
    T.StructField("month", T.IntegerType(), False),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("state", T.StringType(), True),
    T.StructField("brand", T.StringType(), True),
    T.StructField("item", T.StringType(), True),
    T.StructField("drying_function", T.StringType(), True),
    T.StructField("loading", T.StringType(), True),
    T.StructField("capacity", T.DecimalType(12, 2), True),
    T.StructField("steam_funct_int", T.StringType(), True),
    T.StructField("first_activity", T.DateType(), True),
    T.StructField("sales_units", T.IntegerType(), True),
    T.StructField("price", T.DecimalType(15, 2), True),
    T.StructField("motor_type", T.StringType(), True),
    T.StructField("steam_function", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
])

SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

# The sixteen data columns a load fills (no id, no load times).
DATA_COLUMNS = ["sp_cell", "city", "month", "year", "state", "brand", "item",
                "drying_function", "loading", "capacity", "steam_funct_int",
                "first_activity", "sales_units", "price", "motor_type", "steam_function"]

# Descriptive text fields cleaned on load (sp_cell is kept as read).
TEXT_FIELDS = ["city", "state", "brand", "item", "drying_function", "loading",
               "steam_funct_int", "motor_type", "steam_function"]

# Longest text each column accepts; a longer value fails its file's load.
TEXT_LIMITS = {"sp_cell": 100, "city": 255, "state": 100, "brand": 100, "item": 255,
               "drying_function": 100, "loading": 100, "steam_funct_int": 100,
               "motor_type": 100, "steam_function": 100}

# Columns a browse request may filter or sort on.
TEXT_FILTER_COLUMNS = ["sp_cell", "city", "state", "brand", "item", "drying_function",
                       "loading", "steam_funct_int", "motor_type", "steam_function"]
NUMERIC_FILTER_COLUMNS = ["sales_units", "price", "capacity", "sales_value"]
BROWSE_COLUMNS = TEXT_FILTER_COLUMNS + NUMERIC_FILTER_COLUMNS + ["period"]

# Columns keyword search looks in.
SEARCH_COLUMNS = ["sp_cell", "brand", "item", "state", "city"]
