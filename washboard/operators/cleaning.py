"""Cleaning of mapped upload cells into typed sales values.

Every rule is a column expression over one cell ``struct(text, kind)``:
periods and launch dates accept the spellings seen in uploads, spreadsheet
day serials become dates, numbers that do not read as plain decimals count
as zero, and placeholder texts become NULL.  Nothing here needs a shuffle;
a row is cleaned where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from washboard.functions.common import WS_CLASS, strip_ws
from washboard.functions.matching import is_number_text

# Date layouts tried, in order, for a period cell that is not 'Mon-yy'
# style; each may be followed by a time of day.
PERIOD_DATE_FORMATS = ["yyyy-M-d", "yyyy/M/d", "M/d/yyyy", "d/M/yyyy", "M-d-yyyy", "d-M-yyyy", "d MMM yyyy"]

# Launch-date layouts tried in order; the two-digit-year layouts read 69-99
# as 19yy and 00-68 as 20yy; the last group are day-first general forms.
LAUNCH_DATE_FORMATS = ["d-M-yyyy", "yyyy-M-d", "d/M/yyyy", "yyyy/M/d"]
LAUNCH_MONTH_FORMATS = ["MMM-yy", "MMMM-yy"]
LAUNCH_GENERAL_FORMATS = ["d MMM yyyy", "d MMMM yyyy", "MMM d, yyyy", "d.M.yyyy"]

# Placeholder texts that read as missing in descriptive fields (exact case).
TEXT_PLACEHOLDERS = ["nan", "None", "0.0", "0", ""]

MONTH_NUMBERS = {"jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
                 "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12}

_TIME_SUFFIX = r"(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?: ?[AaPp][Mm])?)$"


def serial_date(text: Column) -> Column:
    """Spreadsheet day serial (a number cell) to a date: serials from 61 on
    count from 1899-12-30, lower ones from 1899-12-31 (the 1900 leap-day
    quirk), and 0 is 1900-01-01.  The fraction (time of day) is dropped."""
    n = text.try_cast("double")
    f = F.when(n < 0, F.ceil(n)).otherwise(F.floor(n)).try_cast("int")
    return (F.when(f.isNull(), F.lit(None).cast("date"))
            .when(f >= 61, F.date_add(F.lit("1899-12-30").cast("date"), f))
            .when(f == 0, F.lit("1900-01-01").cast("date"))
            .otherwise(F.date_add(F.lit("1899-12-31").cast("date"), f)))


def _first_date(t: Column, formats: list[str]) -> Column:
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in formats])


def period_parts(cell: Column) -> Column:
    """``struct(year, month)`` of a period cell (NULLs when unreadable).

    Number cells are day serials and date cells ISO dates.  Text that starts
    with letters, an optional '-', '_' or space and digits reads as month
    name (first three letters) and year (two digits mean 20yy); anything
    after is ignored.  Otherwise a list of date layouts is tried.
    """
    text, kind = cell["text"], cell["kind"]
    t = strip_ws(text)
    letters = F.regexp_extract(t, r"^([A-Za-z]+)[-_ ]?([0-9]+)", 1)
    digits = F.regexp_extract(t, r"^([A-Za-z]+)[-_ ]?([0-9]+)", 2)
    months = F.create_map(*[x for k, v in MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    m1 = F.when(letters != "", F.try_element_at(months, F.lower(F.substring(letters, 1, 3))))
    y1 = F.when(digits != "", F.when(F.length(digits) == 2, digits.try_cast("int") + 2000)
                .otherwise(digits.try_cast("int")))
    general = _first_date(F.regexp_replace(t, _TIME_SUFFIX, ""), PERIOD_DATE_FORMATS)
    date = (F.when(kind == "number", serial_date(text))
            .when(kind == "date", F.try_to_date(text, "yyyy-MM-dd")))
    year = (F.when(text.isNull(), F.lit(None).cast("int"))
            .when(kind.isin("number", "date"), F.year(date))
            .when(m1.isNotNull() & y1.isNotNull(), y1)
            .otherwise(F.year(general)))
    month = (F.when(text.isNull(), F.lit(None).cast("int"))
             .when(kind.isin("number", "date"), F.month(date))
             .when(m1.isNotNull() & y1.isNotNull(), m1)
             .otherwise(F.month(general)))
    return F.struct(year.cast("int").alias("year"), month.cast("int").alias("month"))


def launch_date(cell: Column) -> Column:
    """Launch date of a cell: serial or ISO date cells as such; text is
    tried against day-first layouts in order; '0', blank and unreadable
    text give NULL."""
    text, kind = cell["text"], cell["kind"]
    t = strip_ws(text)
    month_year = _first_date(t, LAUNCH_MONTH_FORMATS)
    month_year = F.when(F.year(month_year) >= 2069, F.add_months(month_year, -1200)).otherwise(month_year)
    parsed = F.coalesce(_first_date(t, LAUNCH_DATE_FORMATS), month_year, _first_date(t, LAUNCH_GENERAL_FORMATS))
    return (F.when(text.isNull(), F.lit(None).cast("date"))
            .when(kind == "number", serial_date(text))
            .when(kind == "date", F.try_to_date(text, "yyyy-MM-dd"))
            .when((t == "0") | (t == ""), F.lit(None).cast("date"))
            .otherwise(parsed))


def number_value(cell: Column) -> Column:
    """The cell as DECIMAL(38,18); 0 when missing or not a plain decimal;
    NULL when it is a number too large to hold (the load then fails).
    Digits past the 17th place are cut, not rounded, so that rounding or
    truncating the value later sees the number as written."""
    text = cell["text"]
    ok = text.isNotNull() & is_number_text(text)
    digits = F.regexp_replace(strip_ws(text), r"(\.[0-9]{17})[0-9]+", "$1")
    return F.when(ok, digits.try_cast("decimal(38,18)")).otherwise(F.lit(0).cast("decimal(38,18)"))


def units_value(cell: Column) -> Column:
    """Units truncated toward zero as INT (NULL when out of range)."""
    v = number_value(cell)
    whole = F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v))
    return whole.try_cast("int")


def money_value(cell: Column, precision: int) -> Column:
    """Rounded half away from zero to 2 places as DECIMAL(precision, 2)
    (NULL when out of range)."""
    return F.round(number_value(cell), 2).try_cast(f"decimal({precision},2)")


def clean_text(cell: Column) -> Column:
    """Trimmed text, NULL for missing cells and placeholder values."""
    t = strip_ws(cell["text"])
    return F.when(cell["text"].isNull() | t.isin(*TEXT_PLACEHOLDERS), F.lit(None).cast("string")).otherwise(t)


def has_channel(cell: Column) -> Column:
    """The channel cell is present and not only white space."""
    return cell["text"].isNotNull() & (F.regexp_replace(cell["text"], f"{WS_CLASS}+", "") != "")
