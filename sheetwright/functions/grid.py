"""Grid-row expressions: signatures, header recognition and field access by layout."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetwright.layouts import Layout
from sheetwright.functions.names import split_name

_LETTERS = re.compile("[A-Z]{1,3}")


def cell_columns(columns: Sequence[str]) -> list[str]:
    """The lettered columns among ``columns`` (A, B, ..., Z, AA, ...), in spreadsheet order."""
    return sorted(filter(_LETTERS.fullmatch, columns), key=lambda c: (len(c), c))


def letter(index: int) -> str:
    """0-based column index -> spreadsheet letters (0 -> A, 25 -> Z, 26 -> AA)."""
    out = ""
    n = index + 1
    while n:
        n, rem = divmod(n - 1, 26)
        out = chr(65 + rem) + out
    return out


def row_signature(cells: Column) -> Column:
    """The row's non-NULL cells joined by ','; ``array_join`` skips NULL and keeps ''."""
    return F.array_join(cells, ",")


def _literal_ends(pattern: str) -> tuple[str, str]:
    """The literal text of a LIKE pattern before its first and after its last wildcard."""
    cuts = [i for i, ch in enumerate(pattern) if ch in "%_"]
    if not cuts:
        return pattern, pattern
    return pattern[:cuts[0]], pattern[cuts[-1] + 1:]


def header_candidate(first_cell: Column, layouts: Sequence[Layout]) -> Column:
    """Whether a row can be a header at all, from its first non-NULL cell alone.

    A signature starts with its first non-NULL cell, so when a pattern's literal prefix has
    no comma the first cell must start with that prefix. Rows failing this for every layout
    (nearly all rows) never have their signature built.
    """
    tests = []
    for layout in layouts:
        prefix, _ = _literal_ends(layout.header_pattern)
        if "," in prefix or prefix == "":
            return F.lit(True)
        tests.append(first_cell.startswith(prefix))
    out = None
    for t in tests:
        out = t if out is None else out | t
    return F.coalesce(out, F.lit(False)) if out is not None else F.lit(False)


def header_type(signature: Column, layouts: Sequence[Layout]) -> Column:
    """Id of the first layout whose header pattern (SQL LIKE) the signature matches.

    A '_' wildcard keeps Spark from rewriting LIKE into plain string tests, so each pattern
    is guarded by its literal prefix and suffix: almost every row fails those cheap tests
    and never reaches the pattern match.
    """
    expr = None
    for layout in layouts:
        prefix, suffix = _literal_ends(layout.header_pattern)
        hit = (signature.startswith(prefix) & signature.endswith(suffix)
               & signature.like(layout.header_pattern))
        expr = F.when(hit, F.lit(layout.layout_id)) if expr is None else expr.when(
            hit, F.lit(layout.layout_id))
    return (expr if expr is not None else F.lit(None)).cast("int")


def cell(cells: Column, index: int | None) -> Column:
    """Cell at a 0-based index; NULL past the end of the row."""
    if index is None:
        return F.lit(None).cast("string")
    return F.get(cells, F.lit(index))


def field_by_layout(cells: Column, layout_id: Column, layouts: Sequence[Layout],
                    field: str) -> Column:
    """The text a row holds for a canonical field, given the id of the layout it sits under.

    Names written in one column are split by the layout's name style.
    """
    expr = None
    for layout in layouts:
        idx = layout.index_of(field)
        value = cell(cells, idx)
        style = layout.name_field_style() if field in ("first_name", "last_name") else None
        if style is not None:
            first, last = split_name(value, style)
            value = first if field == "first_name" else last
        cond = layout_id == F.lit(layout.layout_id)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("string")
