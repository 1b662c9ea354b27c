"""A small hand-made grid with junk, repeated tables, a copied workbook and odd names."""

import datetime as dt

from sheetwright.layouts import Layout
from sheetwright.plans.normalize import normalize

H1 = ["row_id", "full_name", "dob", "emp_start", "date", "emp_type", "hourly_rate", "position"]
H2 = ["row_id", "full_name", "dob", "date", "position", "hourly_rate", "emp_start", "emp_type"]
H3 = ["first_name", "last_name", "dob", "row_id", "emp_start", "date", "position", "emp_type",
      "hourly_rate"]
LAYOUTS = [
    Layout(1, "MELBOURNE", tuple(H1), ("row_id", "full_name_two", "dob", "emp_start", "date",
                                       "emp_type", "hourly_rate", "position"),
           "row_id%position", "last_comma_first", "payroll_{year}", "period_{n}"),
    Layout(2, "SYDNEY", tuple(H2), ("row_id", "full_name_one", "dob", "date", "position",
                                    "hourly_rate", "emp_start", "emp_type"),
           "row_id%emp_type", "first_space_last", "PAY {year}", "fortnight-{n}"),
    Layout(3, "BRISBANE", tuple(H3), tuple(H3), "first_name%hourly_rate", "two_columns",
           "PAYROLL-{year}", "fn {n}"),
]

# Names, dates and junk below are made up for the test.
GRID = [
    ("data/payroll_2024.xlsx", "period_0", 1, ["1", "9f"]),
    ("data/payroll_2024.xlsx", "period_0", 2, ["2", "c4a1"]),
    ("data/payroll_2024.xlsx", "period_0", 3, H1),
    ("data/payroll_2024.xlsx", "period_0", 4, ["3", "Ng, Ada", "32874", "45292", "45292", "CASUAL", "25", "DATA_SCIENTIST"]),
    ("data/payroll_2024.xlsx", "period_0", 5, ["4", "Van Dyke, Bo", "29221", "45292", "45293", "CONTRACT", "50", "HR_COORDINATOR"]),
    ("data/payroll_2024_extra.xlsx", "period_0", 1, H1),
    ("data/payroll_2024_extra.xlsx", "period_0", 2, ["1", "Ng, Ada", "32874", "45292", "45292", "CASUAL", "25", "DATA_SCIENTIST"]),
    ("data/payroll_2024_extra.xlsx", "period_0", 3, ["2", "Van Dyke, Bo", "29221", "45292", "45293", "CONTRACT", "50", "HR_COORDINATOR"]),
    ("data/PAY 2024.xlsx", "fortnight-1", 1, H2 + [None, None]),
    ("data/PAY 2024.xlsx", "fortnight-1", 2, ["1", "Cy Oh", "36526", "45305", "PRODUCT_MANAGER", "37.5", "45305", "FULL_TIME"]),
    ("data/PAY 2024.xlsx", "fortnight-1", 3, H2),
    ("data/PAY 2024.xlsx", "fortnight-1", 4, ["3", "Cy Oh", "36526", "45305", "PRODUCT_MANAGER", "37.5", "45305", "FULL_TIME"]),
    ("data/PAY 2024.xlsx", "fortnight-1", 5, ["4"] + ["ab"] * 9),
    ("data/PAY 2024.xlsx", "fortnight-1", 6, ["5"] + ["cd"] * 9),
    ("data/PAYROLL-2024.xlsx", "fn 26", 1, H3),
    ("data/PAYROLL-2024.xlsx", "fn 26", 2, ["Di", "Poe", "25569", "1", "45655", "45657", "SALES_REPRESENTATIVE", "PART_TIME", "31.25"]),
    ("data/PAYROLL-2024.xlsx", "fn 0", 1, H3),
]

EXPECTED = {
    ("data/payroll_2024.xlsx", "period_0", "3", "Ada", "Ng", dt.date(1990, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 1), "CASUAL", "25", "DATA_SCIENTIST"),
    ("data/payroll_2024.xlsx", "period_0", "4", "Dyke,", "Van Dyke", dt.date(1980, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 2), "CONTRACT", "50", "HR_COORDINATOR"),
    ("data/PAY 2024.xlsx", "fortnight-1", "1", "Cy", "Oh", dt.date(2000, 1, 1), dt.date(2024, 1, 14), dt.date(2024, 1, 14), "FULL_TIME", "37.5", "PRODUCT_MANAGER"),
    ("data/PAYROLL-2024.xlsx", "fn 26", "1", "Di", "Poe", dt.date(1970, 1, 1), dt.date(2024, 12, 29), dt.date(2024, 12, 31), "PART_TIME", "31.25", "SALES_REPRESENTATIVE"),
}


def test_golden_grid(spark):
    grid = spark.createDataFrame(GRID, "filepath string, sheet string, row long, cells array<string>")
    got = {tuple(r) for r in normalize(grid, LAYOUTS).collect()}
    assert got == EXPECTED


def test_result_independent_of_partitioning(spark):
    grid = spark.createDataFrame(GRID, "filepath string, sheet string, row long, cells array<string>")
    for n in (1, 3, 7):
        assert {tuple(r) for r in normalize(grid.repartition(n), LAYOUTS).collect()} == EXPECTED
