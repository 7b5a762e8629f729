"""Upload jobs: from raw uploaded sheets to typed, loadable sales rows.

:class:`UploadPipeline` lays out the whole load as lazy DataFrames, one per
step, so every step can be inspected on its own and the full load is one
plan per output.  The per-file decisions (header row, column mapping,
failure reasons) are small tables joined to the grid rows; the grid rows
themselves are cleaned in one wide pass, keyed by the per-file map from
field to column.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from washboard.functions.common import is_blank, strip_ws
from washboard.functions.matching import is_number_text
from washboard.operators import cleaning, headers
from washboard.operators.ordering import with_positions
from washboard.session import stored
from washboard.schema import DATA_COLUMNS, TEXT_FIELDS, TEXT_LIMITS
from washboard.sources import uploads
from washboard.sources.tables import HEADER_ALIASES, PHRASE_VECTORS, UPLOAD_FILES, UPLOAD_ROWS, read_table

# The fields a sheet column can be mapped to, in field order.
FIELDS = ["sp_cell", "city", "period", "state", "brand", "item", "drying_function", "loading", "capacity",
          "steam_funct_int", "first_activity", "sales_units", "price", "motor_type", "steam_function"]


@dataclass
class UploadInputs:
    files: DataFrame
    rows: DataFrame
    aliases: DataFrame
    vectors: DataFrame | None

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "UploadInputs":
        return cls(read_table(spark, tables_dir, UPLOAD_FILES), read_table(spark, tables_dir, UPLOAD_ROWS),
                   read_table(spark, tables_dir, HEADER_ALIASES), read_table(spark, tables_dir, PHRASE_VECTORS))


class UploadPipeline:
    """All steps of loading uploaded files, as lazy DataFrames."""

    def __init__(self, inputs: UploadInputs):
        self.inputs = inputs

    # -- files and grid ----------------------------------------------------
    @cached_property
    def routed(self) -> DataFrame:
        return uploads.route_files(self.inputs.files)

    @cached_property
    def sheets(self) -> DataFrame:
        return uploads.select_sheets(self.inputs.files)

    @cached_property
    def grid(self) -> DataFrame:
        return uploads.scan_grid(self.inputs.files, self.inputs.rows, clean=False)

    # -- header and mapping ----------------------------------------------------
    @cached_property
    def vocab(self) -> DataFrame:
        return headers.vocabulary(self.inputs.aliases, self.inputs.vectors)

    @cached_property
    def header_rows(self) -> DataFrame:
        return headers.detect_header_rows(self.grid, self.vocab)

    @cached_property
    def header_names(self) -> DataFrame:
        return headers.promote_header_names(self.grid, self.header_rows)

    @cached_property
    def scores(self) -> DataFrame:
        return headers.header_scores(self.header_names, self.vocab, self.inputs.vectors)

    @cached_property
    def column_scores(self) -> DataFrame:
        return headers.column_scores(self.header_names, self.scores)

    @cached_property
    def best(self) -> DataFrame:
        return headers.best_field(self.column_scores)

    @cached_property
    def mapping(self) -> DataFrame:
        return headers.resolve_mapping(self.best)

    @cached_property
    def missing(self) -> DataFrame:
        return headers.missing_required(self.header_rows, self.mapping)

    # -- data rows -----------------------------------------------------------
    @cached_property
    def file_maps(self) -> DataFrame:
        """Per loadable file: header row and ``map<field, col_idx>``."""
        maps = self.mapping.groupBy("file_id").agg(
            F.map_from_entries(F.collect_list(F.struct("field", "col_idx"))).alias("fmap"))
        loadable = self.header_rows.join(self.missing.select("file_id").distinct(), "file_id", "left_anti")
        return loadable.select("file_id", "header_row_idx").join(maps, "file_id")

    @cached_property
    def data_rows(self) -> DataFrame:
        """Rows below the header of loadable files, one cell per field
        (``f_<field>``; NULL cells for unmapped fields or short rows)."""
        rows = self.grid.join(self.file_maps, "file_id").filter(F.col("row_idx") > F.col("header_row_idx"))
        empty = F.struct(F.lit(None).cast("string").alias("text"), F.lit(None).cast("string").alias("kind"))

        def cell(field: str):
            idx = F.try_element_at(F.col("fmap"), F.lit(field))
            c = uploads.clean_cell(F.try_element_at(F.col("cells"), idx + 1))
            return F.when(idx.isNull(), empty).otherwise(c)

        return rows.select("file_id", "row_idx", "fmap", *[cell(f).alias(f"f_{f}") for f in FIELDS])

    @cached_property
    def mapped_long(self) -> DataFrame:
        """Data rows in long form: one row per mapped field."""
        rows = self.grid.join(self.file_maps, "file_id").filter(F.col("row_idx") > F.col("header_row_idx"))
        pairs = rows.select("file_id", "row_idx", "cells", F.explode("fmap").alias("field", "col_idx"))
        c = uploads.clean_cell(F.try_element_at(F.col("cells"), F.col("col_idx") + 1))
        return pairs.select("file_id", "row_idx", "field", c["text"].alias("text"), c["kind"].alias("kind"))

    @cached_property
    def with_period(self) -> DataFrame:
        return self.data_rows.withColumn("p", cleaning.period_parts(F.col("f_period")))

    @cached_property
    def kept(self) -> DataFrame:
        """Rows with a period and a channel."""
        return self.with_period.filter(F.col("p.year").isNotNull() & F.col("p.month").isNotNull()
                                       & cleaning.has_channel(F.col("f_sp_cell")))

    @cached_property
    def quarantined(self) -> DataFrame:
        """Rows the load drops, with the reason."""
        dropped = self.with_period.filter(~(F.col("p.year").isNotNull() & F.col("p.month").isNotNull()
                                            & cleaning.has_channel(F.col("f_sp_cell"))))
        reason = F.when(F.col("p.year").isNull() | F.col("p.month").isNull(), F.lit("no_period")) \
            .otherwise(F.lit("no_channel"))
        return dropped.select("file_id", "row_idx", reason.alias("reason"),
                              F.col("f_sp_cell.text").alias("sp_cell"), F.col("f_period.text").alias("period_text"))

    @cached_property
    def typed(self) -> DataFrame:
        """Kept rows with every field converted; ``out_of_range`` marks a
        number that does not fit its column, ``too_long`` an over-long text."""
        def mapped(field: str):
            return F.col("fmap").getItem(field).isNotNull()

        units = F.when(mapped("sales_units"), cleaning.units_value(F.col("f_sales_units"))).otherwise(F.lit(0))
        cap = F.when(mapped("capacity"), cleaning.money_value(F.col("f_capacity"), 12)) \
            .otherwise(F.lit(0).cast("decimal(12,2)"))
        price = F.when(mapped("price"), cleaning.money_value(F.col("f_price"), 15)) \
            .otherwise(F.lit(0).cast("decimal(15,2)"))
        launch = F.when(mapped("first_activity"), cleaning.launch_date(F.col("f_first_activity")))
        texts = {f: cleaning.clean_text(F.col(f"f_{f}")) for f in TEXT_FIELDS}
        out = self.kept.select(
            "file_id", "row_idx",
            F.col("f_sp_cell.text").alias("sp_cell"),
            texts["city"].alias("city"),
            F.col("p.month").alias("month"), F.col("p.year").alias("year"),
            texts["state"].alias("state"), texts["brand"].alias("brand"), texts["item"].alias("item"),
            texts["drying_function"].alias("drying_function"), texts["loading"].alias("loading"),
            cap.alias("capacity"), texts["steam_funct_int"].alias("steam_funct_int"),
            launch.alias("first_activity"), units.cast("int").alias("sales_units"), price.alias("price"),
            texts["motor_type"].alias("motor_type"), texts["steam_function"].alias("steam_function"))
        too_long = F.lit(False)
        for c, limit in TEXT_LIMITS.items():
            too_long = too_long | F.coalesce(F.length(c) > limit, F.lit(False))
        out_of_range = F.col("capacity").isNull() | F.col("sales_units").isNull() | F.col("price").isNull()
        return out.withColumn("out_of_range", out_of_range).withColumn("too_long", too_long)

    @cached_property
    def loadable(self) -> DataFrame:
        return self.typed.filter(~F.col("out_of_range"))

    @cached_property
    def numbers(self) -> DataFrame:
        return self.loadable.select("file_id", "row_idx", "capacity", "sales_units", "price")

    @cached_property
    def conformed(self) -> DataFrame:
        return self.loadable.select("file_id", "row_idx", *DATA_COLUMNS)

    @cached_property
    def lost_values(self) -> DataFrame:
        """Texts of kept rows that the load turns into 0 or a missing date, with their rows."""
        def cell(field: str, unreadable: Column) -> Column:
            text = F.col(f"f_{field}.text")
            return F.struct(F.lit(field).alias("field"), text.alias("text"), (~is_blank(text) & unreadable).alias("lost"))

        cells = [cell(f, ~is_number_text(f"f_{f}.text")) for f in ("capacity", "sales_units", "price")]
        launch = F.col("f_first_activity")
        cells.append(cell("first_activity", cleaning.launch_date(launch).isNull() & (strip_ws(launch["text"]) != "0")))
        found = self.kept.select("file_id", "row_idx", F.explode(F.array(*cells)).alias("cell"))
        return (found.where("cell.lost").groupBy("file_id", "cell.field", "cell.text")
                .agg(F.count(F.lit(1)).alias("lost_rows"), F.min("row_idx").cast("long").alias("first_row_idx")))

    # -- outcome ---------------------------------------------------------------
    @cached_property
    def audit(self) -> DataFrame:
        """One row per uploaded file: completed, failed or rejected."""
        files = self.routed.join(self.inputs.files.select("file_id", "sheet_names"), "file_id")
        has_rows = self.grid.groupBy("file_id").agg(F.lit(True).alias("has_rows"))
        order = F.array_position(F.array(*[F.lit(f) for f in FIELDS]), F.col("field"))
        missing = self.missing.groupBy("file_id").agg(
            F.sort_array(F.collect_list(F.struct(order.alias("ord"), "field"))).alias("m"))
        missing = missing.select("file_id", F.array_join(F.transform("m", lambda x: x["field"]), ", ").alias("missing"))
        per_file = self.typed.groupBy("file_id").agg(
            F.max("out_of_range").alias("oor"), F.max(F.col("too_long") & ~F.col("out_of_range")).alias("long"),
            F.count(F.lit(1)).alias("n"))
        j = (files.join(has_rows, "file_id", "left").join(missing, "file_id", "left")
             .join(per_file, "file_id", "left"))
        status = (F.when(~F.col("accepted"), F.lit("rejected"))
                  .when(F.col("missing").isNotNull(), F.lit("failed"))
                  .when(F.col("has_rows").isNull(), F.lit("failed"))
                  .when(F.coalesce(F.col("oor"), F.lit(False)), F.lit("failed"))
                  .when(F.coalesce(F.col("long"), F.lit(False)), F.lit("failed"))
                  .otherwise(F.lit("completed")))
        no_sheet = (F.col("reader") == "workbook") & F.coalesce(F.size("sheet_names") < 1, F.lit(True))
        error = (F.when(~F.col("accepted"), F.lit("Unsupported file type"))
                 .when(F.col("missing").isNotNull(),
                       F.concat(F.lit("Required column(s) not identified: "), F.col("missing")))
                 .when(F.col("has_rows").isNull() & no_sheet, F.lit("Workbook has no sheets"))
                 .when(F.col("has_rows").isNull(), F.lit("No rows to read"))
                 .when(F.coalesce(F.col("oor"), F.lit(False)), F.lit("Number out of range for its column"))
                 .when(F.coalesce(F.col("long"), F.lit(False)), F.lit("Text too long for its column")))
        return j.select("file_id", "file_name", status.alias("status"),
                        F.when(status == "completed", F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0))
                        .cast("long").alias("records_count"),
                        error.alias("error"))


def materialized_pipeline(inputs: UploadInputs) -> UploadPipeline:
    """A pipeline whose chosen grid rows and per-file decision tables (header
    row, column mapping, missing fields) are stored.

    Each step then has a short plan and reads only the columns that it needs.
    """
    p = UploadPipeline(inputs)
    # Each step is a cached property; keeping the stored copy under the same
    # name makes every later step read the stored table.
    for step in ("grid", "header_rows", "mapping", "missing", "file_maps"):
        p.__dict__[step] = stored(getattr(p, step), step)
    return p


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def _pipeline(spark: SparkSession, tables_dir: str) -> UploadPipeline:
    return UploadPipeline(UploadInputs.read(spark, tables_dir))


def _rows_pipeline(spark: SparkSession, tables_dir: str) -> UploadPipeline:
    """Pipeline for the row-level steps: per-file decisions are stored
    first, so the pass over the data rows reads them back
    instead of recomputing the header search and column matching."""
    return materialized_pipeline(UploadInputs.read(spark, tables_dir))


def route_upload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader per uploaded file by extension; other types are rejected."""
    return _pipeline(spark, tables_dir).routed


def select_workbook_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet read from each accepted workbook."""
    return _pipeline(spark, tables_dir).sheets


def scan_upload_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell grid of each accepted file with each row's position among the
    file's kept rows."""
    inputs = UploadInputs.read(spark, tables_dir)
    grid = uploads.scan_grid(inputs.files, inputs.rows)
    ranked = with_positions(grid, ["file_id"], [F.col("row_idx").asc()])
    return ranked.select("file_id", "row_idx", (F.col("position") - 1).alias("pos"), "cells")


def normalize_header_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct cell text with its normalized form."""
    rows = read_table(spark, tables_dir, UPLOAD_ROWS)
    texts = rows.select(F.explode("cells").alias("c")).select(F.col("c.text").alias("raw")) \
        .filter(F.col("raw").isNotNull()).distinct()
    return texts.select("raw", headers.normalize_header(F.col("raw")).alias("normalized"))


def detect_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header row of each read sheet."""
    return _pipeline(spark, tables_dir).header_rows


def promote_header_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names of each file and whether they may be matched."""
    return _pipeline(spark, tables_dir).header_names


def match_headers_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose normalized name equals a normalized alias."""
    cs = _pipeline(spark, tables_dir).column_scores
    return cs.filter(F.col("exact_field").isNotNull()).select(
        "file_id", "col_idx", F.col("exact_field").alias("field"), F.lit(100).alias("score"))


def match_headers_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-sort similarity of every matchable column to every field."""
    cs = _pipeline(spark, tables_dir).column_scores
    return cs.select("file_id", "col_idx", F.explode("scores").alias("s")).select(
        "file_id", "col_idx", F.col("s.field").alias("field"), F.col("s.fuzzy").alias("fuzzy"))


def match_headers_semantic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vector similarity of every matchable column to every field."""
    cs = _pipeline(spark, tables_dir).column_scores
    return cs.select("file_id", "col_idx", F.explode("scores").alias("s")).select(
        "file_id", "col_idx", F.col("s.field").alias("field"), F.col("s.semantic").alias("semantic"))


def best_field_per_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best field of each matchable column."""
    return _pipeline(spark, tables_dir).best


def resolve_column_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final column-to-field mapping of each file."""
    return _pipeline(spark, tables_dir).mapping


def missing_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required fields no column maps to, per file."""
    return _pipeline(spark, tables_dir).missing


def mapped_upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped cells of each loadable file's data rows."""
    return _rows_pipeline(spark, tables_dir).mapped_long


def convert_serial_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day serials of period and launch-date number cells as dates."""
    m = _rows_pipeline(spark, tables_dir).mapped_long
    return m.filter(F.col("field").isin("period", "first_activity") & (F.col("kind") == "number")) \
        .select("file_id", "row_idx", "field", cleaning.serial_date(F.col("text")).alias("serial_date"))


def derive_sales_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month of each data row's period cell."""
    d = _rows_pipeline(spark, tables_dir).with_period
    return d.select("file_id", "row_idx", F.col("p.year").alias("year"), F.col("p.month").alias("month"))


def drop_invalid_upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows that have a period and a channel."""
    k = _rows_pipeline(spark, tables_dir).kept
    return k.select("file_id", "row_idx", F.col("f_sp_cell.text").alias("sp_cell"),
                    F.col("p.year").alias("year"), F.col("p.month").alias("month"))


def normalize_launch_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launch date of each kept row."""
    k = _rows_pipeline(spark, tables_dir).kept
    launch = F.when(F.col("fmap").getItem("first_activity").isNotNull(), cleaning.launch_date(F.col("f_first_activity")))
    return k.select("file_id", "row_idx", launch.alias("first_activity"))


def coerce_sales_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity, units and price of each kept row (rows with a number out of
    range are left out)."""
    return _rows_pipeline(spark, tables_dir).numbers


def clean_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine descriptive text fields of each kept row, trimmed, with
    placeholder values as NULL."""
    t = _rows_pipeline(spark, tables_dir).typed
    return t.select("file_id", "row_idx", *TEXT_FIELDS)


def conform_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales rows ready to load."""
    return _rows_pipeline(spark, tables_dir).conformed


def quarantine_upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows the load drops, with the reason."""
    return _rows_pipeline(spark, tables_dir).quarantined


def list_lost_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload texts such as '7 kg' that the load turns into 0 or nothing, with the rows that hold them."""
    return _rows_pipeline(spark, tables_dir).lost_values


def upload_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of loading each uploaded file."""
    return _rows_pipeline(spark, tables_dir).audit
