"""Grids of any width keep all their cells."""

from sheetwright.plans.grid_forms import lettered_to_list, list_to_lettered
from sheetwright.plans.normalize import as_cells


def test_columns_past_the_tenth_are_kept(spark):
    # Columns in the order of a text sort, as a merged schema may have them.
    names = ["A", "AA", *"BCDEFGHIJKLMNOPQRSTUVWXYZ"]
    grid = spark.createDataFrame([("f", "s", 1, *names)],
                                 "filepath string, sheet string, row long, "
                                 + ", ".join(f"{n} string" for n in names))
    want = [*"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "AA"]
    assert as_cells(grid).first()["cells"] == want
    listed = lettered_to_list(grid)
    assert listed.first()["cells"] == want
    assert list_to_lettered(listed, 27).select(grid.columns).collect() == grid.collect()
