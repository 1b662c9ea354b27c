"""Grid -> canonical payroll records.

The plan, all in Column expressions after the scan:

1. every grid row gets a signature (its non-NULL cells joined by ',') and, when the
   signature matches a layout's header pattern, that layout's id;
2. only header rows and rows with an allowed employment type where some layout has it go on;
   this drops junk blocks, notes and blank rows before anything is shuffled;
3. one window per sheet tells every row the nearest header at or above it; it is a data row when
   the cell which that header's layout maps to ``emp_type`` holds an allowed value exactly;
4. one projection maps cells to canonical fields for every layout at once, splits names and
   decodes serial dates;
5. one row is kept per employee-day (first_name, last_name, dob, date; NULLs equal), the copy
   with the smallest (filepath, sheet, row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwright.functions.grid import cell_columns, header_candidate, header_type, row_signature
from sheetwright.functions.names import split_name
from sheetwright.functions.serials import serial_to_date
from sheetwright.layouts import DATE_FIELDS, EMP_TYPES, Layout
from sheetwright.operators.dedupe import keep_first
from sheetwright.operators.fill_down import fill_down
from sheetwright.operators.spread import spread

SOURCE = ("filepath", "sheet")
RECORD_KEY = ("first_name", "last_name", "dob", "date")
EMPLOYEE_KEY = ("first_name", "last_name", "dob")
SOURCE_ORDER = ("filepath", "sheet", "row")
RECORD_COLUMNS = ("filepath", "sheet", "row_id", "first_name", "last_name", "dob",
                  "emp_start", "date", "emp_type", "hourly_rate", "position")
TEXT_FIELDS = ("row_id", "first_name", "last_name", "emp_type", "hourly_rate", "position")


def as_cells(grid: DataFrame) -> DataFrame:
    """Bring a grid to list form ``(filepath, sheet, row, cells)``.

    Accepts the list form itself or the wide lettered form (columns A, B, ...).
    """
    if "cells" in grid.columns:
        return grid.select("filepath", "sheet", "row", "cells")
    letters = [F.col(c) for c in cell_columns(grid.columns)]
    return grid.select("filepath", "sheet", "row", F.array(*letters).alias("cells"))


def first_filled(grid: DataFrame) -> Column:
    """A row's first cell that isn't NULL, for a grid in either form. Lettered columns are compared in
    compiled code, which is faster than a search through a list."""
    if "cells" in grid.columns:
        return F.get(F.filter(F.col("cells"), lambda c: c.isNotNull()), F.lit(0))
    return F.coalesce(*cell_columns(grid.columns))


def with_header_type(grid: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """List-form grid plus ``header_type``. Only rows whose first filled cell can open a
    header have their signature built and matched."""
    cells = F.col("cells") if "cells" in grid.columns else F.array(*cell_columns(grid.columns))
    kind = F.when(header_candidate(first_filled(grid), layouts),
                  header_type(row_signature(cells), layouts))
    return grid.select("filepath", "sheet", "row", cells.alias("cells"),
                       kind.cast("int").alias("header_type"))


def label_grid(grid: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add ``header_type`` (layout id of a header row, else NULL) and ``layout_id`` (the
    layout of the nearest header at or above the row in its sheet, else NULL)."""
    return with_layout(with_header_type(grid, layouts))


def with_layout(typed: DataFrame) -> DataFrame:
    return typed.withColumn("layout_id", fill_down(SOURCE, "row", "header_type"))


def headers_and_candidates(grid: DataFrame, layouts: Sequence[Layout],
                           allowed: Sequence[str]) -> DataFrame:
    """The grid without the rows that can be neither a header nor a data row."""
    places = {layout.index_of("emp_type") for layout in layouts} - {None}
    cells = F.col("cells") if "cells" in grid.columns else F.array(*cell_columns(grid.columns))
    keep = header_candidate(first_filled(grid), layouts)
    for place in sorted(places):
        keep = F.coalesce(F.get(cells, F.lit(place)).isin(*allowed), F.lit(False)) | keep
    return grid.where(keep)


def under_header(labeled: DataFrame) -> DataFrame:
    """Non-header rows that have a header above them."""
    return labeled.where(F.col("header_type").isNull() & F.col("layout_id").isNotNull())


def layout_table(spark, layouts: Sequence[Layout]) -> DataFrame:
    """One row per layout: the 0-based cell position of every canonical field and the name
    style. Its size is the catalog's, which ``load_layouts`` bounds, so it is broadcast."""
    rows = []
    for layout in layouts:
        style = layout.name_field_style() or "two_columns"
        name_at = layout.index_of("first_name") if style != "two_columns" else None
        rows.append((layout.layout_id, style, name_at,
                     *[layout.index_of(f) for f in TEXT_FIELDS + DATE_FIELDS]))
    schema = ("layout_id int, _style string, _p_name int, "
              + ", ".join(f"_p_{f} int" for f in TEXT_FIELDS + DATE_FIELDS))
    return spark.createDataFrame(rows, schema)


def map_fields(rows: DataFrame, layouts: Sequence[Layout], how: str = "inner") -> DataFrame:
    """Add every canonical field as text, read through the row's layout.

    The layout's field positions arrive by a broadcast join on ``layout_id``, so the id is
    evaluated once per row and each field is a single array lookup. With ``how='left'``
    rows without a layout keep NULL fields.
    """
    return fields_at(rows.join(F.broadcast(layout_table(rows.sparkSession, layouts)),
                               "layout_id", how))


def fields_at(placed: DataFrame) -> DataFrame:
    """Replace the positions that ``layout_table`` describes by the fields found there."""
    cells = F.col("cells")
    name = F.get(cells, F.col("_p_name"))
    out = placed
    for field in TEXT_FIELDS + DATE_FIELDS:
        column = field if field in TEXT_FIELDS else f"{field}_text"
        value = F.get(cells, F.col(f"_p_{field}"))
        if field in ("first_name", "last_name"):
            value = F.when(F.col("_style") == "two_columns", value)
            for style in ("last_comma_first", "first_space_last"):
                first, last = split_name(name, style)
                value = value.when(F.col("_style") == style,
                                   first if field == "first_name" else last)
        out = out.withColumn(column, value)
    return out.drop("_style", "_p_name", *[f"_p_{f}" for f in TEXT_FIELDS + DATE_FIELDS])


def data_rows(grid: DataFrame, layouts: Sequence[Layout], allowed: Sequence[str] = EMP_TYPES,
              labeled: DataFrame | None = None, keep_cells: bool = False) -> DataFrame:
    """Payroll data rows before deduplication, with their source and layout.

    Columns: filepath, sheet, row, layout_id, row_id, first_name, last_name, dob_text,
    emp_start_text, date_text, dob, emp_start, date, emp_type, hourly_rate, position.
    """
    if labeled is None:
        typed = with_header_type(headers_and_candidates(grid, layouts, allowed), layouts)
        labeled = with_layout(spread(typed, SOURCE))
    rows = map_fields(under_header(labeled), layouts).where(F.col("emp_type").isin(*allowed))
    dates = [serial_to_date(F.col(f"{f}_text")).alias(f) for f in DATE_FIELDS]
    return rows.select(
        "filepath", "sheet", "row", "layout_id", "row_id", "first_name", "last_name",
        *[f"{f}_text" for f in DATE_FIELDS], *dates, "emp_type", "hourly_rate", "position",
        *(["cells"] if keep_cells else []))


def employee_months(rows: DataFrame) -> DataFrame:
    """Bring the rows of each employee and month together, adding the ``month``.

    Windows and groupings over the record key and ``month`` then need no further shuffle. An
    employee's days in a sheet differ in little but the date, so they cross the network in a
    fraction of the space that they take when each day goes its own way.
    """
    return spread(rows.withColumn("month", F.trunc("date", "month")), [*EMPLOYEE_KEY, "month"])


def first_copies(rows: DataFrame) -> DataFrame:
    """The first copy of each employee-day by (filepath, sheet, row), where no key has very many."""
    return keep_first(employee_months(rows), [*RECORD_KEY, "month"], SOURCE_ORDER).drop("month")


def records_with_source(rows: DataFrame) -> DataFrame:
    """Deduplicate data rows to one per employee-day, keeping ``row`` and ``layout_id``.

    Each sheet first drops its own repeats, where its rows already are, so that a key which very
    many rows share is small before it comes to one task. Its copies are then in different sheets, so
    row numbers are shuffled only for those who read them.
    """
    in_sheet = keep_first(rows, [*SOURCE, *RECORD_KEY], ["row"])
    return keep_first(employee_months(in_sheet), [*RECORD_KEY, "month"], SOURCE).drop("month")


def normalize(grid: DataFrame, layouts: Sequence[Layout], allowed: Sequence[str] = EMP_TYPES,
              typed: bool = False) -> DataFrame:
    """The canonical deduplicated records of a grid.

    Columns: filepath, sheet, row_id, first_name, last_name (text), dob, emp_start, date
    (date), emp_type, hourly_rate, position (text). With ``typed`` the row id and rate are
    returned as numbers instead (see ``typed_records``).
    """
    records = records_with_source(data_rows(grid, layouts, allowed)).select(*RECORD_COLUMNS)
    if typed:
        from sheetwright.plans.workforce import typed_records
        return typed_records(records)
    return records
