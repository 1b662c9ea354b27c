"""sheetwright: turn large collections of messy payroll spreadsheets into clean tables on Spark.

The library reads workbooks (loose or inside zip archives) in parallel on executors, stages
every sheet as a headerless all-text cell grid, finds header rows among junk, maps three
differing column layouts to one canonical record, decodes names and spreadsheet serial dates,
and removes duplicate employee-days while keeping the file and sheet each record came from.
It also runs the other direction: expanding employment intervals into daily facts and
rendering them as per-unit workbooks and zip archives.

Every operator is a plain function over DataFrames or Columns, so plans compose with
``DataFrame.transform`` and Catalyst sees the whole query.
"""

from sheetwright.layouts import EMP_TYPES, Layout, load_layouts
from sheetwright.plans.normalize import data_rows, label_grid, normalize

__all__ = ["EMP_TYPES", "Layout", "load_layouts", "label_grid", "data_rows", "normalize"]
