"""Cleaning decoded sheets: title rows, short sheets, headers and routed targets.

Input rows are ``(path, sheet, row_index, cells)``. Per-sheet facts (first row,
row count, header) come from partial aggregations into one small row per sheet,
joined back with a checked broadcast. Nothing windows over a whole sheet, so a
sheet holding a third of all rows never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.functions.text import csv_record, normalize_header
from sheetlake.operators.joins import join_small, materialize

SHEET = ["path", "sheet"]
ROW_COLUMNS = ["path", "sheet", "row_index", "cells"]


def _non_null_cells(cells="cells"):
    return F.size(F.array_compact(F.col(cells)))


def trim_sheets(rows: DataFrame, drop_title: bool = True, min_rows: int = 2,
                keep_flags: bool = False) -> DataFrame:
    """Drop each sheet's title row, then sheets left with fewer than ``min_rows`` rows.

    The title row is a sheet's first row when it has at most one non-NULL cell; only
    that one row is ever dropped. Both steps share one per-sheet aggregate.
    ``keep_flags`` also returns ``_first_index`` and ``_titled`` per row.
    """
    summary = rows.groupBy(*SHEET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(F.col("row_index"), _non_null_cells().alias("_nn"))).alias("_first"))
    summary = summary.select(
        *SHEET, F.col("_first.row_index").alias("_first_index"),
        (F.col("_first._nn") <= 1).alias("_titled") if drop_title else F.lit(False).alias("_titled"),
        "_n")
    summary = summary.where(F.col("_n") - F.col("_titled").cast("int") >= min_rows)
    joined = join_small(rows, summary, SHEET)
    kept = joined.where(~(F.col("_titled") & (F.col("row_index") == F.col("_first_index"))))
    if keep_flags:
        return kept.select(*ROW_COLUMNS, "_first_index", "_titled")
    return kept.select(*ROW_COLUMNS)


def drop_title_rows(rows: DataFrame) -> DataFrame:
    """Remove each sheet's first row when it has at most one non-NULL cell."""
    return trim_sheets(rows, drop_title=True, min_rows=0)


def drop_short_sheets(rows: DataFrame, min_rows: int = 2) -> DataFrame:
    """Remove every row of sheets with fewer than ``min_rows`` rows."""
    return trim_sheets(rows, drop_title=False, min_rows=min_rows)


def headers(trimmed: DataFrame) -> DataFrame:
    """Each sheet's header: its row with the smallest ``row_index``."""
    first = trimmed.groupBy(*SHEET).agg(F.min(F.struct("row_index", "cells")).alias("_h"))
    return first.select(*SHEET, F.col("_h.row_index").alias("header_index"),
                        F.col("_h.cells").alias("header"))


def unique_names(names: DataFrame, key: list[str]) -> DataFrame:
    """Make ``column_name`` unique within ``key``: later repeats get ``_1``, ``_2`` and so on.

    Suffixed names that the header already has are passed over.
    """
    repeat = Window.partitionBy(*key, "column_name").orderBy("position")
    numbered = (names.withColumn("_n", F.row_number().over(repeat) - 1)
                .withColumn("_all", F.collect_set("column_name").over(Window.partitionBy(*key))))
    free = F.filter(F.transform(F.sequence(F.lit(1), F.col("_n") + F.size("_all")),
                                lambda k: F.concat("column_name", F.lit("_"), k.cast("string"))),
                    lambda name: ~F.array_contains("_all", name))
    return numbered.withColumn("column_name", F.when(F.col("_n") == 0, F.col("column_name"))
                               .otherwise(F.element_at(free, F.col("_n")))).drop("_n", "_all")


def header_names(header_rows: DataFrame, key: list[str], cells: str = "header") -> DataFrame:
    """One row per header position with the cell text and its unique column name."""
    exploded = header_rows.select(*key, F.posexplode(cells).alias("_pos", "header"))
    named = exploded.select(
        *key, (F.col("_pos") + 1).cast("int").alias("position"), "header",
        normalize_header(F.col("header")).alias("_name"))
    named = named.withColumn(
        "column_name",
        F.when(F.col("_name").isNull() | (F.col("_name") == ""),
               F.concat(F.lit("unnamed_"), F.col("position").cast("string")))
        .otherwise(F.col("_name"))).drop("_name")
    return unique_names(named, key)


def normalize_columns(trimmed: DataFrame) -> DataFrame:
    """Header positions of each sheet with their normalized, unique column names."""
    return header_names(headers(trimmed), SHEET).select(*SHEET, "position", "header",
                                                        "column_name")


def sheet_layout(trimmed: DataFrame) -> DataFrame:
    """Per sheet: header row index and column names in position order."""
    # One row per sheet, stored once and read by both branches below.
    head = materialize(headers(trimmed))
    names = header_names(head, SHEET)
    layout = names.groupBy(*SHEET).agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("_cols"))
    first = head.select(*SHEET, "header_index")
    return (layout.join(first, SHEET)
            .select(*SHEET, "header_index", F.col("_cols.column_name").alias("columns")))


def data_rows(trimmed: DataFrame) -> DataFrame:
    """Rows below each sheet's header, with the sheet's column names attached."""
    layout = sheet_layout(trimmed)
    joined = join_small(trimmed, layout, SHEET)
    return joined.where(F.col("row_index") > F.col("header_index")).select(
        *ROW_COLUMNS, "columns")


def promote_headers(trimmed: DataFrame) -> DataFrame:
    """Named cells: one row per data row and header position.

    A value is NULL when its row is shorter than the header; cells beyond the
    header's width are dropped.
    """
    rows = data_rows(trimmed)
    cells = rows.select(*SHEET, "row_index", "cells",
                        F.posexplode("columns").alias("_pos", "column_name"))
    return cells.select(*SHEET, "row_index", "column_name",
                        F.try_element_at(F.col("cells"), (F.col("_pos") + 1).cast("int"))
                        .alias("value"))


def pick_columns(rows: DataFrame, wanted: list[str]) -> DataFrame:
    """Data rows as wide rows of the ``wanted`` column names (NULL when a sheet lacks one)."""
    def value(name: str):
        pos = F.array_position(F.col("columns"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("cells"), pos)).alias(name)
    return rows.select(*SHEET, "row_index", *[value(n) for n in wanted])


def route_parts(path_col="path"):
    """``(folder, stem)`` of a raw workbook path: folder after ``raw/``; stem without extension."""
    rel = F.regexp_replace(F.col(path_col), "^raw/", "")
    folder = F.regexp_extract(rel, r"^(.*)/[^/]*$", 1)
    file_name = F.regexp_extract(rel, r"([^/]*)$", 1)
    stem = F.regexp_replace(file_name, r"\.[^.]*$", "")
    return folder, stem


def routed_target(path_col="path", sheet_col="sheet", extension: str = ""):
    """``folder/stem/sheet`` with spaces in stem and sheet as ``_``; no empty folder."""
    folder, stem = route_parts(path_col)
    tail = F.concat(F.replace(stem, F.lit(" "), F.lit("_")), F.lit("/"),
                    F.replace(F.col(sheet_col), F.lit(" "), F.lit("_")), F.lit(extension))
    return F.when(folder == "", tail).otherwise(F.concat(folder, F.lit("/"), tail))


def route_sheets(rows: DataFrame) -> DataFrame:
    """Each sheet's output target and whether another sheet routes to the same target."""
    sheets = rows.select(*SHEET).distinct().withColumn("target", routed_target())
    same = Window.partitionBy("target")
    return sheets.withColumn("collides", F.count(F.lit(1)).over(same) > 1)


def sheet_records(rows: DataFrame) -> DataFrame:
    """Each row as a CSV record at its routed target.

    When sheets share a target, the greatest ``(path, sheet)`` wins, so of two
    sheets in one workbook the later in sheet-name order is kept.
    """
    routes = rows.select(*SHEET).distinct().withColumn("target", routed_target())
    winners = routes.groupBy("target").agg(F.max(F.struct(*SHEET)).alias("_w"))
    winners = winners.select("target", F.col("_w.path").alias("path"),
                             F.col("_w.sheet").alias("sheet"))
    kept = join_small(rows, winners, SHEET)
    return kept.select("target", "row_index", csv_record(F.col("cells")).alias("record"))
