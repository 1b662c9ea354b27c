"""Sheet layouts as data.

A layout says how one business unit writes its payroll sheet: the header labels in column
order, the canonical field held by each column, the SQL LIKE pattern that recognises the
header row, how names are written and how workbooks and sheets are named. One definition
drives both reading (grid -> records) and writing (records -> grid).

The catalog is a small configuration table. It is collected once on the driver, behind a
hard size bound, and compiled into Column expressions; no data row ever leaves the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

# The five employment types a payroll data row may carry, written exactly like this.
EMP_TYPES = ("FULL_TIME", "PART_TIME", "CASUAL", "CONTRACT", "TEMPORARY")

# Canonical record fields as they come out of a sheet, in output order.
RECORD_FIELDS = ("row_id", "first_name", "last_name", "dob", "emp_start", "date",
                 "emp_type", "hourly_rate", "position")
DATE_FIELDS = ("dob", "emp_start", "date")

# Layout field names that hold a whole name, and how that name is written.
NAME_FIELD_STYLE = {
    "full_name_one": "first_space_last",   # "First Last"
    "full_name_two": "last_comma_first",   # "Last, First"
}

# Upper bound on catalog size; a catalog is configuration, never data.
MAX_LAYOUTS = 256


@dataclass(frozen=True)
class Layout:
    layout_id: int
    unit: str
    header: tuple[str, ...]
    fields: tuple[str, ...]
    header_pattern: str
    name_style: str
    workbook_template: str
    sheet_template: str

    def index_of(self, field: str) -> int | None:
        """0-based column of a canonical field, resolving names written as one column."""
        if field in self.fields:
            return self.fields.index(field)
        if field in ("first_name", "last_name"):
            for name_field in NAME_FIELD_STYLE:
                if name_field in self.fields:
                    return self.fields.index(name_field)
        return None

    def name_field_style(self) -> str | None:
        """The style of the single name column, or None when first and last are separate."""
        for name_field, style in NAME_FIELD_STYLE.items():
            if name_field in self.fields:
                return style
        return None

    @property
    def width(self) -> int:
        return len(self.fields)

    def workbook_name(self, year: int) -> str:
        return self.workbook_template.replace("{year}", str(year))

    def sheet_name(self, n: int) -> str:
        return self.sheet_template.replace("{n}", str(n))

    def workbook_regex(self) -> str:
        """Regex matching a workbook base name built from the template, capturing the year."""
        parts = self.workbook_template.split("{year}")
        return "^" + r"(\d{4})".join(re.escape(p) for p in parts) + "$"

    def sheet_regex(self) -> str:
        """Regex matching a sheet name built from the template, capturing the fortnight."""
        parts = self.sheet_template.split("{n}")
        return "^" + r"(0|[1-9]\d?)".join(re.escape(p) for p in parts) + "$"


def load_layouts(catalog: DataFrame, max_layouts: int = MAX_LAYOUTS) -> tuple[Layout, ...]:
    """Collect the layout catalog (bounded) and return layouts ordered by id."""
    rows = catalog.orderBy("layout_id").limit(max_layouts + 1).collect()
    if len(rows) > max_layouts:
        raise ValueError(f"layout catalog holds more than {max_layouts} layouts")
    return tuple(
        Layout(
            layout_id=int(r["layout_id"]),
            unit=r["unit"],
            header=tuple(r["header"]),
            fields=tuple(r["fields"]),
            header_pattern=r["header_pattern"],
            name_style=r["name_style"],
            workbook_template=r["workbook_template"],
            sheet_template=r["sheet_template"],
        )
        for r in rows
    )


def layout_by_id(layouts: tuple[Layout, ...], layout_id: int) -> Layout:
    for layout in layouts:
        if layout.layout_id == layout_id:
            return layout
    raise KeyError(f"no layout {layout_id}")


def load_domains(domains: DataFrame, max_values: int = 4096) -> dict[str, tuple[str, ...]]:
    """Collect the category domains (bounded) as {domain: values ordered by code}."""
    rows = (domains.select("domain", "code", "value").distinct()
            .orderBy("domain", "code").limit(max_values + 1).collect())
    if len(rows) > max_values:
        raise ValueError(f"category domains hold more than {max_values} values")
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["domain"], []).append(r["value"])
    return {k: tuple(v) for k, v in out.items()}
