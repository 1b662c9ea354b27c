"""Audits of the staged grid: what normalization keeps, drops, repeats or cannot read.

Inputs are the labelled grid (``normalize.label_grid``) or the data rows before
deduplication (``normalize.data_rows``). Reports are aggregations keyed by sheet, file or
record key; they use partial (map-side) aggregation and joins on small aggregated sides, so
a hot workbook or a key held by a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwright.functions.grid import cell
from sheetwright.functions.periods import fortnight, year
from sheetwright.functions.serials import is_plain_serial, is_serial_number
from sheetwright.layouts import DATE_FIELDS, EMP_TYPES, Layout
from sheetwright.operators.joins import join_null_safe
from sheetwright.operators.running import running_totals
from sheetwright.operators.spread import spread
from sheetwright.plans.normalize import (EMPLOYEE_KEY, RECORD_KEY, SOURCE, employee_months,
                                         headers_and_candidates, map_fields, under_header,
                                         with_header_type)
from sheetwright.session import work_path
from sheetwright.sinks.tables import materialize

SHEET = list(SOURCE)


def _is_header() -> Column:
    return F.col("header_type").isNotNull()


def _is_data(allowed: Sequence[str]) -> Column:
    """On rows passed through ``map_fields(..., how='left')``: a payroll data row."""
    return (~_is_header() & F.col("layout_id").isNotNull()
            & F.coalesce(F.col("emp_type").isin(*allowed), F.lit(False)))


def running_header_count(labeled: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Per grid row: its header type and, per layout, the headers at or above it."""
    ids = [layout.layout_id for layout in layouts]
    flagged = labeled.select("filepath", "sheet", "row", "header_type", *[
        (F.col("header_type") == F.lit(k)).cast("long").alias(f"_h{k}") for k in ids])
    flagged = flagged.fillna(0, subset=[f"_h{k}" for k in ids])
    counted = running_totals(flagged, SHEET, "row", [f"_h{k}" for k in ids],
                             [f"row_group_{k}" for k in ids])
    return counted.select("filepath", "sheet", "row", "header_type",
                          *[F.col(f"row_group_{k}").cast("long") for k in ids])


def sheet_header_count(typed: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Per sheet, header rows of each layout anywhere in it (0 when none)."""
    return typed.groupBy(*SHEET).agg(*[
        F.count_if(F.col("header_type") == F.lit(layout.layout_id))
        .alias(f"header_count_{layout.layout_id}") for layout in layouts])


def sheet_quality_report(labeled: DataFrame, layouts: Sequence[Layout],
                         allowed: Sequence[str] = EMP_TYPES) -> DataFrame:
    """Per sheet: total, header, data and other rows, and the layout of its first header."""
    first_header = F.min(F.when(_is_header(), F.struct("row", "header_type")))
    mapped = map_fields(labeled, layouts, how="left")
    return (mapped.groupBy(*SHEET)
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(_is_header()).alias("header_rows"),
                 F.count_if(_is_data(allowed)).alias("data_rows"),
                 first_header.alias("_first"))
            .select(*SHEET, "total_rows", "header_rows", "data_rows",
                    (F.col("total_rows") - F.col("header_rows") - F.col("data_rows"))
                    .alias("other_rows"),
                    F.col("_first.header_type").cast("int").alias("layout_id")))


def unmatched_sheets(typed: DataFrame) -> DataFrame:
    """Sheets in which no row matches any layout header, with their row counts."""
    non_empty = F.exists(F.col("cells"), lambda c: c.isNotNull())
    return (typed.groupBy(*SHEET)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(non_empty).alias("non_empty_rows"),
                 F.count_if(_is_header()).alias("_headers"))
            .where(F.col("_headers") == 0).drop("_headers"))


def period_coverage_gaps(labeled: DataFrame, layouts: Sequence[Layout],
                         allowed: Sequence[str] = EMP_TYPES) -> DataFrame:
    """Sheets with a layout header but no payroll data: periods without staff."""
    mapped = map_fields(labeled, layouts, how="left")
    return (mapped.groupBy(*SHEET)
            .agg(F.count_if(_is_header()).alias("header_rows"),
                 F.count_if(_is_data(allowed)).alias("_data"))
            .where((F.col("header_rows") > 0) & (F.col("_data") == 0)).drop("_data"))


def rejected_data_rows(labeled: DataFrame, layouts: Sequence[Layout],
                       allowed: Sequence[str] = EMP_TYPES) -> DataFrame:
    """Rows under a header that look like records (a date serial) but carry an emp_type
    outside the allowed values, with why: missing, case_or_space or unknown_value."""
    cand = map_fields(under_header(labeled), layouts)
    ok = F.coalesce(F.col("emp_type").isin(*allowed), F.lit(False))
    rows = (cand.withColumn("emp_type_text", F.col("emp_type"))
            .where(~ok & is_serial_number(F.col("date_text"))))
    fixed = F.upper(F.trim(F.col("emp_type_text")))
    reason = (F.when(F.col("emp_type_text").isNull(), F.lit("missing"))
              .when(fixed.isin(*allowed), F.lit("case_or_space"))
              .otherwise(F.lit("unknown_value")))
    return rows.select("filepath", "sheet", "row", F.col("layout_id").cast("int"),
                       "emp_type_text", reason.alias("reason"))


def category_value_profile(labeled: DataFrame, layouts: Sequence[Layout],
                           domains: dict[str, Sequence[str]]) -> DataFrame:
    """Counts of every emp_type and position text under payroll headers, and whether each is
    an allowed value of its domain."""
    cand = map_fields(under_header(labeled), layouts)
    fields = ("emp_type", "position")
    stacked = cand.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("s"))
    counted = stacked.groupBy("s.field", "s.value").agg(F.count(F.lit(1)).alias("rows"))
    allowed = None
    for f in fields:
        cond = (F.col("field") == F.lit(f)) & F.col("value").isin(*domains.get(f, ()))
        allowed = cond if allowed is None else allowed | cond
    return counted.select("field", "value", "rows",
                          F.coalesce(allowed, F.lit(False)).alias("allowed"))


def repeated_records(rows: DataFrame, *fields: str) -> DataFrame:
    """What the sheets hold of each employee-day key that two or more data rows share.

    A row for each sheet, key and value of ``fields``, with its number of ``copies`` and the first
    ``row``. Each sheet is summed up where its rows are, and keys without a copy, nearly all, end
    with the one shuffle that brings copies together.
    """
    in_sheet = rows.groupBy(*SHEET, *RECORD_KEY, *fields).agg(
        F.count(F.lit(1)).alias("copies"), F.min("row").alias("row"))
    same_key = Window.partitionBy(*RECORD_KEY, "month")
    return (employee_months(in_sheet).withColumn("_all", F.sum("copies").over(same_key))
            .where(F.col("_all") >= 2).drop("_all"))


def duplicate_record_audit(rows: DataFrame) -> DataFrame:
    """Employee-day keys held by two or more data rows: copies, files and the kept copy."""
    kept = F.min(F.struct("filepath", "sheet", "row"))
    return (repeated_records(rows).groupBy(*RECORD_KEY, "month")
            .agg(F.sum("copies").alias("copies"),
                 F.count_distinct("filepath").alias("files"), kept.alias("_kept"))
            .select(*RECORD_KEY, "copies", "files", F.col("_kept.filepath").alias("kept_filepath"),
                    F.col("_kept.sheet").alias("kept_sheet")))


def conflicting_duplicates(rows: DataFrame) -> DataFrame:
    """Repeated keys whose copies disagree on emp_start, emp_type, hourly_rate or position.

    The four fields of repeated keys are unpivoted to (field, value) so a single aggregation counts
    distinct values per key and field, NULL counting as a value of its own.
    """
    fields = ("emp_start", "emp_type", "hourly_rate", "position")
    stacked = repeated_records(rows, *fields).select(*RECORD_KEY, "month", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
        for f in fields])).alias("s"))
    return (stacked.groupBy(*RECORD_KEY, "month", F.col("s.field").alias("field"))
            .agg(F.count_distinct(F.struct(F.col("s.value"))).alias("distinct_values"))
            .where(F.col("distinct_values") > 1).drop("month"))


def cross_layout_conflicts(rows: DataFrame) -> DataFrame:
    """Keys filed under two or more layouts (the same person in two units on one day)."""
    return (repeated_records(rows, "layout_id").groupBy(*RECORD_KEY, "month")
            .agg(F.count_distinct("layout_id").alias("layouts"),
                 F.count_distinct("filepath").alias("files"))
            .where(F.col("layouts") >= 2).drop("month"))


EXTRA_SUFFIX = "_extra.xlsx"


def extra_workbook_overlap(rows: DataFrame, grid_files: DataFrame) -> DataFrame:
    """For each sheet of an '_extra' workbook: its data rows, how many repeat a key held by
    its twin workbook (same path without '_extra'), and whether the twin exists at all."""
    is_extra = F.col("filepath").endswith(EXTRA_SUFFIX)
    twin = F.regexp_replace(F.col("filepath"), r"_extra\.xlsx$", ".xlsx")
    extras = rows.where(is_extra).select(*SHEET, *RECORD_KEY, twin.alias("twin"))
    twin_names = extras.select("twin").distinct()
    twin_keys = (rows.select(F.col("filepath").alias("twin"), *RECORD_KEY)
                 .join(twin_names, "twin", "left_semi").distinct()
                 .withColumn("_in_twin", F.lit(True)))
    flagged = join_null_safe(extras, twin_keys, ["twin", *RECORD_KEY], how="left")
    existing = grid_files.select(F.col("filepath").alias("twin")).distinct().withColumn(
        "twin_exists", F.lit(True))
    return (flagged.groupBy(*SHEET, "twin")
            .agg(F.count(F.lit(1)).alias("data_rows"),
                 F.count_if(F.col("_in_twin").isNotNull()).alias("in_twin"))
            .join(existing, "twin", "left")
            .select(*SHEET, "data_rows", "in_twin",
                    F.coalesce(F.col("twin_exists"), F.lit(False)).alias("twin_exists")))


def late_filed_records(rows: DataFrame) -> DataFrame:
    """Data rows whose day falls in another period than most rows of their sheet.

    A sheet's period is its most frequent (year, fortnight), ties to the earliest; rows with
    no date do not vote. ``repeated`` tells whether another data row holds the same key.
    """
    dated = (rows.where(F.col("date").isNotNull())
             .withColumn("year", year(F.col("date")))
             .withColumn("fortnight", fortnight(F.col("date"))))
    votes = dated.groupBy(*SHEET, "year", "fortnight").agg(F.count(F.lit(1)).alias("_n"))
    winner = F.min(F.struct((-F.col("_n")).alias("neg"), "year", "fortnight"))
    sheet_period = (votes.groupBy(*SHEET).agg(winner.alias("_w"))
                    .select(*SHEET, F.col("_w.year").alias("sheet_year"),
                            F.col("_w.fortnight").alias("sheet_fortnight")))
    copies = rows.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    late = (dated.join(sheet_period, SHEET)
            .where((F.col("year") != F.col("sheet_year"))
                   | (F.col("fortnight") != F.col("sheet_fortnight"))))
    return (join_null_safe(late, copies, RECORD_KEY)
            .select(*SHEET, "row", "date", F.col("sheet_year").cast("int"),
                    F.col("sheet_fortnight").cast("int"),
                    (F.col("_copies") >= 2).alias("repeated")))


def invalid_serial_cells(rows: DataFrame) -> DataFrame:
    """Date cells of data rows that are NULL or not a plain run of ASCII digits."""
    stacked = rows.select(*SHEET, "row", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}_text").alias("cell_text"))
        for f in DATE_FIELDS])).alias("s"))
    return (stacked.select(*SHEET, "row", "s.field", "s.cell_text")
            .where(~is_plain_serial(F.col("cell_text"))))


def row_id_mismatch(rows: DataFrame) -> DataFrame:
    """Data rows whose row id text is not exactly the text of (sheet row - 1)."""
    expected = (F.col("row") - 1).cast("string")
    return (rows.where(~F.coalesce(F.col("row_id") == expected, F.lit(False)))
            .select(*SHEET, "row", "row_id"))


def workbook_summary(grid: DataFrame, rows: DataFrame, records: DataFrame) -> DataFrame:
    """Per workbook: sheets, data rows, records kept, distinct employees and date range."""
    sheets = grid.groupBy("filepath").agg(F.count_distinct("sheet").alias("sheets"))
    employee = F.struct(*[F.col(c) for c in EMPLOYEE_KEY])
    data = rows.groupBy("filepath").agg(
        F.count(F.lit(1)).alias("data_rows"), F.count_distinct(employee).alias("employees"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    kept = records.groupBy("filepath").agg(F.count(F.lit(1)).alias("kept_records"))
    return (sheets.join(data, "filepath", "left").join(kept, "filepath", "left")
            .select("filepath", "sheets",
                    F.coalesce(F.col("data_rows"), F.lit(0)).alias("data_rows"),
                    F.coalesce(F.col("kept_records"), F.lit(0)).alias("kept_records"),
                    F.coalesce(F.col("employees"), F.lit(0)).alias("employees"),
                    "first_date", "last_date"))


def sheet_period_index(sheets: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Unit layout, year and fortnight parsed from workbook and sheet names by the layouts'
    naming templates; ``is_extra`` marks copies in '_extra' workbooks."""
    base0 = F.regexp_replace(F.element_at(F.split(F.col("filepath"), "/"), -1),
                             r"\.xlsx$", "")
    s = sheets.select(*SHEET).distinct().withColumn("_base0", base0)
    s = (s.withColumn("is_extra", F.col("_base0").endswith("_extra"))
         .withColumn("_base", F.regexp_replace(F.col("_base0"), "_extra$", "")))
    lid = yr = fn = None
    for layout in layouts:
        wb_re, sh_re = layout.workbook_regex(), layout.sheet_regex()
        n = F.regexp_extract(F.col("sheet"), sh_re, 1)
        hit = (F.col("_base").rlike(wb_re) & F.col("sheet").rlike(sh_re)
               & (n.try_cast("int") <= 26))
        y = F.regexp_extract(F.col("_base"), wb_re, 1).try_cast("int")
        if lid is None:
            lid, yr, fn = (F.when(hit, F.lit(layout.layout_id)), F.when(hit, y),
                           F.when(hit, n.try_cast("int")))
        else:
            lid, yr, fn = (lid.when(hit, F.lit(layout.layout_id)), yr.when(hit, y),
                           fn.when(hit, n.try_cast("int")))
    return s.select(*SHEET, "is_extra", lid.cast("int").alias("layout_id"),
                    yr.cast("int").alias("year"), fn.cast("int").alias("fortnight"))


def layout_branch_union(grid: DataFrame, layouts: Sequence[Layout],
                        allowed: Sequence[str] = EMP_TYPES) -> DataFrame:
    """Map each row through every layout with a header at or above it whose emp_type cell is
    allowed, dates kept as text, identical rows removed. Rows name their sheet, so identical ones
    are in one sheet and the grid is shuffled once."""
    typed = spread(with_header_type(headers_and_candidates(grid, layouts, allowed), layouts), SHEET)
    above = (Window.partitionBy(*SHEET).orderBy("row")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    seen = typed.withColumns({
        f"_seen_{layout.layout_id}": F.bool_or(F.col("header_type") == layout.layout_id).over(above)
        for layout in layouts})
    branches = []
    for layout in layouts:
        k = layout.layout_id
        emp = cell(F.col("cells"), layout.index_of("emp_type"))
        branches.append(F.when(F.col(f"_seen_{k}") & emp.isin(*allowed), F.lit(k)))
    exploded = (seen.withColumn("_branch", F.explode(F.array(*branches)))
                .where(F.col("_branch").isNotNull())
                .withColumn("layout_id", F.col("_branch")))
    mapped = map_fields(exploded, layouts)
    return mapped.select("filepath", "sheet", "row_id", "first_name", "last_name",
                         F.col("dob_text").alias("dob"), F.col("emp_start_text").alias("emp_start"),
                         F.col("date_text").alias("date"), "emp_type", "hourly_rate",
                         "position").distinct()


def workbook_links(rows: DataFrame) -> DataFrame:
    """Each workbook (``src``) with the smallest one (``dst``) that holds one of its employee-day keys.

    Not every pair of workbooks that share a key, which is quadratic in the copies of a key, but a
    star, linear in them. Sheets drop their repeats where their rows are, and the rest is shuffled
    once, by employee and month.
    """
    holders = employee_months(rows.select(*SHEET, *RECORD_KEY).distinct().drop("sheet"))
    smallest = F.min("filepath").over(Window.partitionBy(*RECORD_KEY, "month"))
    return holders.select(F.col("filepath").alias("src"), smallest.alias("dst")).distinct()


def workbook_copy_groups(rows: DataFrame) -> DataFrame:
    """Families of workbooks that transitively share employee-day keys.

    The links between workbooks are few and written as a table. Their connected components then
    come from iterated min-label propagation, with lineage cut by a reliable checkpoint each round.
    """
    from sheetwright.operators.components import connected_components
    edges = materialize(workbook_links(rows), work_path(rows.sparkSession, "workbook_links"))
    nodes = edges.select(F.col("src").alias("node")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("filepath"),
                                              F.col("label").alias("group_id"), "group_size")
