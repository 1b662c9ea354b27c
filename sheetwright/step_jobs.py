"""Named jobs for single building blocks, each run over the whole tables of a data folder.

``sheetwright.jobs`` holds the reports and pipelines a team schedules; the jobs here run one
operator at a time on real input (the upload listing, the staged grid, the source records),
so each step of the pipelines can be inspected, timed and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.functions import names, numbers, periods, serials
from sheetwright.functions.grid import row_signature as signature_of
from sheetwright.jobs import (_domains, _grid, _layouts, _records, _staff, _uploads,
                              export_payroll_workbooks, export_payroll_archives,
                              layout_branch_union)
from sheetwright.operators import intervals, sets
from sheetwright.plans import export, staff
from sheetwright.plans.grid_forms import lettered_to_list
from sheetwright.plans.normalize import (DATE_FIELDS, as_cells, data_rows, label_grid,
                                         map_fields, records_with_source, under_header,
                                         with_header_type)
from sheetwright.session import stable_path, work_path
from sheetwright.sinks import tables as table_sinks
from sheetwright.sinks.published import replace_table, reuse_table
from sheetwright.sources import tables as table_sources
from sheetwright.sources import uploads

AS_OF = staff.AS_OF


# ---- sources and sinks --------------------------------------------------------------------

def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook members of every uploaded zip archive (or why an archive gives none)."""
    files = _uploads(spark, data_dir).where(F.col("path").endswith(uploads.ARCHIVE_SUFFIX))
    return uploads.workbook_members(files).select(
        "filepath", F.length("content").cast("long").alias("bytes"), "error_kind")


def workbook_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose workbooks of the upload listing ('.xlsx', case-sensitive)."""
    return (_uploads(spark, data_dir).where(F.col("path").endswith(uploads.WORKBOOK_SUFFIX))
            .select("path", "modification_time", "length"))


def xlsx_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet row of every readable uploaded workbook, as all-text cells."""
    return uploads.grid_rows(uploads.scan_workbooks(uploads.workbook_members(
        _uploads(spark, data_dir))))


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row numbers the reader assigns: per sheet, the first and last ordinal and the count."""
    return (xlsx_scan(spark, data_dir).groupBy("filepath", "sheet")
            .agg(F.min("row").alias("first_row"), F.max("row").alias("last_row"),
                 F.count(F.lit(1)).alias("rows")))


def provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file and sheet every scanned row is tagged with, and how many rows each holds."""
    return xlsx_scan(spark, data_dir).groupBy("filepath", "sheet").agg(
        F.count(F.lit(1)).alias("rows"))


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged grid in a Parquet table that each run replaces."""
    return replace_table(_grid(spark, data_dir), stable_path(spark, "grid_copy", data_dir))


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged grid read with column sets merged by name across files."""
    return table_sources.read_stage(spark, f"{data_dir.rstrip('/')}/cell_grid.parquet")


def stage_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid as staged by an earlier run, if one got to its end; else staged now."""
    return reuse_table(_grid(spark, data_dir), stable_path(spark, "grid_stage", data_dir))


def ndjson_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source records written as newline-delimited JSON and read back with their schema."""
    path = work_path(spark, "staff_json")
    staff.write_ndjson(staff.conform(_staff(spark, data_dir)), path)
    return staff.read_ndjson(spark, path)


def ndjson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newline-delimited source records read with the declared schema (strict)."""
    return ndjson_sink(spark, data_dir)


def xlsx_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """All canonical records written as workbooks in one layout; the file manifest."""
    return export.clean_workbooks(_records(spark, data_dir), _layouts(spark, data_dir), 2,
                                  f"{work_path(spark, 'relayout')}/workbooks")


def archive_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_payroll_archives(spark, data_dir)


def export_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_payroll_workbooks(spark, data_dir)


# ---- grid steps ---------------------------------------------------------------------------

def row_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grid row's non-NULL cells joined by ','."""
    g = as_cells(_grid(spark, data_dir))
    return g.select("filepath", "sheet", "row", signature_of(F.col("cells")).alias("signature"))


def header_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grid row with the layout whose header it is, or NULL."""
    return with_header_type(_grid(spark, data_dir), _layouts(spark, data_dir)).select(
        "filepath", "sheet", "row", "header_type")


def data_row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll data rows: under a header, with an allowed employment type."""
    return data_rows(_grid(spark, data_dir), _layouts(spark, data_dir)).select(
        "filepath", "sheet", "row", "layout_id")


def layout_to_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows under a header with every canonical field read as text through their layout."""
    layouts = _layouts(spark, data_dir)
    mapped = map_fields(under_header(label_grid(_grid(spark, data_dir), layouts)), layouts)
    return mapped.select("filepath", "sheet", "row", "layout_id", "row_id", "first_name",
                         "last_name", *[f"{f}_text" for f in DATE_FIELDS], "emp_type",
                         "hourly_rate", "position")


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One data row per employee-day, the earliest by (filepath, sheet, row)."""
    return records_with_source(data_rows(_grid(spark, data_dir), _layouts(spark, data_dir)))


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout_branch_union(spark, data_dir)


def union_all_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged grid and the grid scanned from uploads stacked by column name."""
    return sets.combine([lettered_to_list(_grid(spark, data_dir)), xlsx_scan(spark, data_dir)])


def canonical_to_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated record rendered back into the layout of the sheet it was kept from."""
    layouts = _layouts(spark, data_dir)
    kept = records_with_source(data_rows(_grid(spark, data_dir), layouts))
    return export.render_grid(kept, layouts).select(*export.GRID_COLUMNS)


def export_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of the payroll export with row_id = sheet row - 1."""
    grid = export.export_grid(_staff(spark, data_dir), _layouts(spark, data_dir),
                              _domains(spark, data_dir))
    place = F.lit(None).cast("int")
    for layout in _layouts(spark, data_dir):
        named = F.col("filepath").rlike(layout.workbook_regex().removesuffix("$") + r"\.xlsx$")
        place = F.when(named, layout.index_of("row_id")).otherwise(place)
    return grid.where(F.col("row") > 1).select("filepath", "sheet", "row",
                                               F.get("cells", place).alias("row_id"))


def export_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facts with their categories, laid out for writing per (unit, year)."""
    return export.export_order(export.facts_for_export(_staff(spark, data_dir),
                                                       _domains(spark, data_dir)))


def period_slice(spark: SparkSession, data_dir: str, unit: str = "SYDNEY", year: int = 2024,
                 fortnight: int = 0) -> DataFrame:
    """The daily facts of one unit and period."""
    facts = export.facts_for_export(_staff(spark, data_dir), _domains(spark, data_dir))
    return export.period_slice(facts, unit, year, fortnight)


def dense_period_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (layout, year, fortnight) combination of the export, with or without rows."""
    facts = export.facts_for_export(_staff(spark, data_dir), _domains(spark, data_dir))
    return export.dense_periods(facts.withColumn(
        "layout_id", export._by_layout_unit(_layouts(spark, data_dir))))


# ---- source records and dates -------------------------------------------------------------

def assign_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.enrich_staff(_staff(spark, data_dir), _domains(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first employment start and the as-of date."""
    return intervals.date_bounds(_staff(spark, data_dir), "emp_start", AS_OF)


def calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the first employment start to the as-of date, with its period."""
    return intervals.calendar(_staff(spark, data_dir), "emp_start", AS_OF)


def interval_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid source record and day employed."""
    s = staff.load_staff(_staff(spark, data_dir)).withColumn(
        "emp_end", staff.employment_end(F.col("emp_start"), F.col("days_employed")))
    return intervals.expand_intervals(s, "emp_start", "emp_end").select(
        "record_id", "emp_start", "emp_end", "date")


def employment_end(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staff.conform(_staff(spark, data_dir))
    return s.select("record_id", "emp_start", "days_employed", staff.employment_end(
        F.col("emp_start"), F.col("days_employed")).alias("emp_end"))


def hourly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staff.conform(_staff(spark, data_dir))
    return s.select("record_id", "wage", numbers.hourly_rate(F.col("wage")).alias("hourly_rate"))


def distinct_values(spark: SparkSession, data_dir: str, col: str = "position") -> DataFrame:
    return sets.distinct_values(_records(spark, data_dir), col)


def fortnight_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recorded day with its calendar year and fortnight."""
    days = _records(spark, data_dir).select("date").where(F.col("date").isNotNull()).distinct()
    return days.select("date", periods.year(F.col("date")).alias("year"),
                       periods.fortnight(F.col("date")).alias("fortnight"))


def partition_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook and sheet names of every layout for every recorded period."""
    layouts = _layouts(spark, data_dir)
    days = (_records(spark, data_dir).where(F.col("date").isNotNull())
            .select("date").distinct())
    ids = F.explode(F.array(*[F.lit(layout.layout_id) for layout in layouts]))
    per_layout = days.withColumn("layout_id", ids)
    filepath, sheet = export.sheet_names(layouts, F.col("layout_id"), F.col("date"))
    return per_layout.select("layout_id", filepath.alias("filepath"),
                             sheet.alias("sheet")).distinct()


def split_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-name cells of data rows and the first and last names split from them."""
    layouts = _layouts(spark, data_dir)
    from sheetwright.plans.models import with_name_text
    rows = with_name_text(data_rows(_grid(spark, data_dir), layouts, keep_cells=True), layouts)
    return rows.select("filepath", "sheet", "row", "layout_id", F.col("name_text"),
                       "first_name", "last_name")


def compose_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical names written back as 'First Last' and 'Last, First'."""
    r = _records(spark, data_dir)
    return r.select("first_name", "last_name",
                    names.full_name(F.col("first_name"), F.col("last_name"),
                                    "first_space_last").alias("full_name_one"),
                    names.full_name(F.col("first_name"), F.col("last_name"),
                                    "last_comma_first").alias("full_name_two")).distinct()


def serial_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date cell of the data rows with the date it decodes to."""
    rows = data_rows(_grid(spark, data_dir), _layouts(spark, data_dir))
    stacked = rows.select("filepath", "sheet", "row", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}_text").alias("cell_text"))
        for f in DATE_FIELDS])).alias("s"))
    return stacked.select("filepath", "sheet", "row", "s.field", "s.cell_text",
                          serials.serial_to_date(F.col("s.cell_text")).alias("date"))


def date_to_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded day with its serial day number."""
    days = _records(spark, data_dir).select("date").where(F.col("date").isNotNull()).distinct()
    return days.select("date", serials.date_to_serial(F.col("date")).alias("serial"))
