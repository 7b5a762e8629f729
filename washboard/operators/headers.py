"""Header detection and column matching for uploaded sheets.

Uploads put their header row anywhere in the first rows, spell column
names many ways and add unrelated columns.  This module finds each file's
header row, names its columns and maps them to the sales table's fields:

1. the first 30 kept rows of each file are scored against the field
   aliases; the best-scoring row is the header;
2. each named column is compared with every field by exact alias match,
   token-sort string similarity and cosine similarity of text vectors;
3. confident matches (score >= 65) are kept, one column per field.

The alias vocabulary is a fixed, small table.  It is folded into a single
row (an array of fields, each with its aliases) read as a scalar subquery,
so scoring is array arithmetic inside each row instead of a join that pairs
headers with aliases.  Similarity is computed once per distinct header text and
joined back to the columns that carry it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from washboard.functions.common import WS_CLASS, strip_ws
from washboard.sources.uploads import clean_cell

HEADER_SCAN_ROWS = 30
MATCH_THRESHOLD = 65.0
FUZZY_WEIGHT, SEMANTIC_WEIGHT = 0.7, 0.3
REQUIRED_FIELDS = ["sp_cell", "period"]


# --------------------------------------------------------------------------
# Text normalization and similarity
# --------------------------------------------------------------------------

def normalize_header(c: Column) -> Column:
    """Trim, lower-case, turn newline, '_', '-' and '.' into spaces, then
    replace each pair of spaces by one space, once (no second trim)."""
    return F.regexp_replace(F.translate(F.lower(strip_ws(c)), "\n_-.", "    "), "  ", " ")


def token_sort(c: Column) -> Column:
    """Words split on white space, sorted by code point, joined by one space."""
    return F.array_join(F.array_sort(F.filter(F.split(c, f"{WS_CLASS}+", -1), lambda t: t != "")), " ")


def lcs_length(a: Column, b: Column) -> Column:
    """Length of the longest common character subsequence, by the classic
    dynamic program over one row of the table at a time (nested
    ``aggregate``; runs in the JVM)."""
    nb = F.length(b)

    def row(prev: Column, ch: Column) -> Column:
        def cell(cur: Column, j: Column) -> Column:
            v = F.when(ch == F.substr(b, j, F.lit(1)), F.element_at(prev, j) + 1) \
                .otherwise(F.greatest(F.element_at(prev, j + 1), F.element_at(cur, -1)))
            return F.concat(cur, F.array(v))
        return F.aggregate(F.sequence(F.lit(1), nb), F.array(F.lit(0)), cell)

    lcs = F.aggregate(F.split(a, ""), F.array_repeat(F.lit(0), nb + 1), row, lambda r: F.element_at(r, -1))
    return F.when((F.length(a) == 0) | (nb == 0), F.lit(0)).otherwise(lcs)


def similarity_ratio(a: Column, b: Column) -> Column:
    """``100 * 2 * LCS / (len(a) + len(b))``; 100 when both are empty."""
    total = F.length(a) + F.length(b)
    return F.when(total == 0, F.lit(100.0)).otherwise(lcs_length(a, b) * 200.0 / total)


def cosine(u: Column, v: Column) -> Column:
    """Cosine similarity of two float vectors, computed in double; 0 when one is all zeros."""
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0),
                           lambda acc, z: acc + z)
    norms = F.sqrt(dot(u, u)) * F.sqrt(dot(v, v))
    return F.when(norms == 0, F.lit(0.0)).otherwise(dot(u, v) / norms)


# --------------------------------------------------------------------------
# Vocabulary
# --------------------------------------------------------------------------

def alias_table(aliases: DataFrame, vectors: DataFrame | None = None) -> DataFrame:
    """Aliases (repeats removed) with normalized and token-sorted forms and
    the vector of the alias as written (NULL when there is none)."""
    a = aliases.dropDuplicates(["alias"]).select("field", "field_ord", "alias")
    if vectors is not None:
        a = a.join(vectors.select(F.col("phrase").alias("alias"), "vector"), "alias", "left")
    else:
        a = a.withColumn("vector", F.lit(None).cast("array<float>"))
    norm = normalize_header(F.col("alias"))
    return a.select("field", "field_ord", "alias", norm.alias("norm"), token_sort(norm).alias("tokens"), "vector")


def vocabulary(aliases: DataFrame, vectors: DataFrame | None = None) -> DataFrame:
    """One row: ``fields`` = the fields in field order, each with its aliases."""
    a = alias_table(aliases, vectors)
    per_field = a.groupBy("field_ord", "field").agg(
        F.collect_list(F.struct("norm", "tokens", "vector")).alias("aliases"))
    return per_field.agg(F.sort_array(F.collect_list(F.struct("field_ord", "field", "aliases"))).alias("fields"))


# --------------------------------------------------------------------------
# Header rows
# --------------------------------------------------------------------------

def cell_header_score(norm: Column, fields: Column) -> Column:
    """Score of a normalized cell text: 2 if it equals an alias of the first
    field that matches at all, 1 if it only contains one (cells over 3
    characters), 0 if no field matches."""
    per_field = F.transform(fields, lambda f: (
        F.when(F.exists(f["aliases"], lambda a: a["norm"] == norm), F.lit(2))
        .when((F.length(norm) > 3) & F.exists(f["aliases"], lambda a: F.instr(norm, a["norm"]) > 0), F.lit(1))
        .otherwise(F.lit(0))))
    first = F.try_element_at(F.filter(per_field, lambda s: s > 0), F.lit(1))
    return F.when(norm.isNull() | (norm == ""), F.lit(0)).otherwise(F.coalesce(first, F.lit(0)))


def leading_rows(grid: DataFrame, n: int = HEADER_SCAN_ROWS) -> DataFrame:
    """The first ``n`` kept rows of each file with their position ``pos``.
    The row_number filter is planned as a per-group limit, so each task
    keeps at most ``n`` rows per file before the shuffle."""
    rn = F.row_number().over(Window.partitionBy("file_id").orderBy("row_idx"))
    return grid.withColumn("_rn", rn).filter(F.col("_rn") <= n).select(
        "file_id", "row_idx", (F.col("_rn") - 1).cast("long").alias("pos"), "cells")


def detect_header_rows(grid: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per file: the best-scoring of its first 30 rows (the earliest on ties).

    Cells of those rows are normalized once; each distinct normalized text is
    scored against the vocabulary once and the scores are joined back, so
    the per-cell work is a hash lookup.
    """
    first = leading_rows(grid)
    cells = first.select("file_id", "pos", "row_idx", F.posexplode("cells").alias("ci", "c")) \
        .select("file_id", "pos", "row_idx", normalize_header(clean_cell(F.col("c"))["text"]).alias("norm"))
    texts = cells.select("norm").filter(F.col("norm").isNotNull() & (F.col("norm") != "")).distinct()
    # The vocabulary (one row) is read as a scalar subquery: computed once
    # and handed to every task as a constant.
    texts = texts.withColumn("fields", vocab.select("fields").scalar())
    scored_texts = texts.select("norm", cell_header_score(F.col("norm"), F.col("fields")).alias("cell_score"))
    rows = (cells.join(scored_texts, "norm", "left")
            .groupBy("file_id", "pos", "row_idx")
            .agg(F.coalesce(F.sum("cell_score"), F.lit(0)).alias("score")))
    best = rows.groupBy("file_id").agg(
        F.max(F.struct("score", (-F.col("pos")).alias("npos"), "pos", "row_idx")).alias("b"))
    return best.select("file_id", F.col("b.pos").alias("header_pos"), F.col("b.row_idx").alias("header_row_idx"),
                       F.col("b.score").cast("int").alias("score"))


def promote_header_names(grid: DataFrame, header_rows: DataFrame) -> DataFrame:
    """Column names from each file's header row; the width is the widest
    row of the file.  Empty header cells become 'Unnamed_<i>', and such
    names are never matched."""
    widths = grid.groupBy("file_id").agg(F.max(F.size("cells")).alias("w"))
    hdr = (grid.join(header_rows.select("file_id", F.col("header_row_idx").alias("row_idx")), ["file_id", "row_idx"])
           .select("file_id", F.col("cells").alias("hcells")))
    cols = (hdr.join(widths, "file_id")
            .select("file_id", "hcells", F.explode(F.sequence(F.lit(0), F.col("w") - 1)).alias("col_idx")))
    text = clean_cell(F.try_element_at(F.col("hcells"), F.col("col_idx") + 1))["text"]
    header = F.when(text.isNull(), F.concat(F.lit("Unnamed_"), F.col("col_idx").cast("string"))).otherwise(strip_ws(text))
    return cols.select("file_id", F.col("col_idx").cast("int").alias("col_idx"), header.alias("header")) \
        .withColumn("matchable", ~F.col("header").startswith("Unnamed_"))


# --------------------------------------------------------------------------
# Column matching (computed once per distinct header text)
# --------------------------------------------------------------------------

def header_scores(headers: DataFrame, vocab: DataFrame, vectors: DataFrame | None = None) -> DataFrame:
    """Per distinct normalized header ``norm``: the exact-match field (or
    NULL) and per-field fuzzy and semantic scores as an array ``scores`` of
    ``struct(field_ord, field, fuzzy, semantic)``."""
    distinct = headers.filter("matchable").select(normalize_header(F.col("header")).alias("norm")).distinct()
    if vectors is not None:
        distinct = distinct.join(vectors.select(F.col("phrase").alias("norm"), F.col("vector").alias("hvec")),
                                 "norm", "left")
    else:
        distinct = distinct.withColumn("hvec", F.lit(None).cast("array<float>"))
    # The vocabulary (one row) is read as a scalar subquery: computed once
    # and handed to every task as a constant.
    distinct = distinct.withColumn("fields", vocab.select("fields").scalar())
    fields = F.col("fields")
    h = F.col("norm")
    htok = token_sort(h)
    exact = F.try_element_at(F.filter(fields, lambda f: F.exists(f["aliases"], lambda a: a["norm"] == h)), F.lit(1))["field"]

    def field_scores(f: Column) -> Column:
        fuzzy = F.array_max(F.transform(f["aliases"], lambda a: similarity_ratio(htok, a["tokens"])))
        sims = F.transform(F.filter(f["aliases"], lambda a: a["vector"].isNotNull()),
                           lambda a: cosine(F.col("hvec"), a["vector"]) * 100.0)
        semantic = F.when(F.col("hvec").isNull() | (F.size(sims) == 0), F.lit(0.0)).otherwise(F.array_max(sims))
        return F.struct(f["field_ord"].alias("field_ord"), f["field"].alias("field"),
                        fuzzy.cast("double").alias("fuzzy"), semantic.cast("double").alias("semantic"))

    return distinct.select("norm", exact.alias("exact_field"), F.transform(fields, field_scores).alias("scores"))


def column_scores(headers: DataFrame, scores: DataFrame) -> DataFrame:
    """Matchable columns with the scores of their normalized header."""
    cols = headers.filter("matchable").select("file_id", "col_idx", "header",
                                              normalize_header(F.col("header")).alias("norm"))
    return cols.join(scores, "norm")


def best_field(col_scores: DataFrame) -> DataFrame:
    """Each column's field: the exact match if any (score 100), else the
    field with the largest ``0.7*fuzzy + 0.3*semantic`` (earlier field on
    ties); NULL with score 0 when no score is positive."""
    finals = F.transform("scores", lambda s: F.struct(
        (s["fuzzy"] * FUZZY_WEIGHT + s["semantic"] * SEMANTIC_WEIGHT).alias("final"),
        (-s["field_ord"]).alias("nord"), s["field"].alias("field")))
    top = F.array_max(finals)
    field = F.when(F.col("exact_field").isNotNull(), F.col("exact_field")) \
        .when(top["final"] > 0, top["field"])
    score = F.when(F.col("exact_field").isNotNull(), F.lit(100.0)) \
        .when(top["final"] > 0, top["final"]).otherwise(F.lit(0.0))
    return col_scores.select("file_id", "col_idx", "header", field.alias("field"), score.cast("double").alias("score"))


def resolve_mapping(best: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Confident matches only, one column per (file, field): the highest
    score, the leftmost column on ties; a losing column gets no field."""
    ok = best.filter(F.col("field").isNotNull() & (F.col("score") >= threshold))
    rn = F.row_number().over(Window.partitionBy("file_id", "field").orderBy(F.desc("score"), F.asc("col_idx")))
    return ok.withColumn("_rn", rn).filter("_rn = 1").select("file_id", "field", "col_idx", "header", "score")


def missing_required(header_rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """(file, required field) pairs that no column maps to."""
    pairs = header_rows.select("file_id", F.explode(F.array(*[F.lit(f) for f in REQUIRED_FIELDS])).alias("field"))
    return pairs.join(mapping.select("file_id", "field"), ["file_id", "field"], "left_anti")
