"""Jobs without reference SQL, checked against brute force or their stated laws."""

import math

import duckdb

from sheetwright import jobs
from sheetwright.layouts import load_layouts
from sheetwright.plans.normalize import normalize
from sheetwright.sources.tables import read_table
from tests.conftest import data_root


def _dir(name="sf0.001"):
    return str(data_root() / name)


def test_approx_distinct_within_bounds(spark):
    d = _dir("sf0.01")
    est = {(r.year, r.fortnight): r.employees_estimate
           for r in jobs.approx_distinct_employees_by_fortnight(spark, d).collect()}
    from pyspark.sql import functions as F
    from sheetwright.plans.workforce import with_period
    recs = with_period(jobs._records(spark, d).where(F.col("date").isNotNull()))
    exact = {(r.year, r.fortnight): r.n for r in recs.groupBy("year", "fortnight").agg(
        F.count_distinct(F.struct("first_name", "last_name", "dob")).alias("n")).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_within_rank_bounds(spark):
    d = _dir()
    got = {r.position: r for r in jobs.approx_rate_quantiles_by_position(spark, d).collect()}
    from pyspark.sql import functions as F
    from sheetwright.plans.workforce import with_rate
    rates = {}
    for r in with_rate(jobs._records(spark, d)).where(F.col("rate").isNotNull()).select(
            "position", "rate").collect():
        rates.setdefault(r.position, []).append(r.rate)
    for pos, values in rates.items():
        values.sort()
        n = len(values)
        row = got[pos]
        assert row.n == n
        for p in (25, 50, 75, 90):
            exact_rank = math.ceil(p * n / 100)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[f"p{p}"]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_copy_groups_match_union_find(spark):
    d = _dir()
    got = {r.filepath: (r.group_id, r.group_size)
           for r in jobs.workbook_copy_groups(spark, d).collect()}
    rows = jobs._rows(spark, d).select("filepath", "first_name", "last_name", "dob",
                                       "date").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    holders = {}
    for r in rows:
        find(r.filepath)
        holders.setdefault((r.first_name, r.last_name, r.dob, r.date), []).append(r.filepath)
    for files in holders.values():
        for f in files[1:]:
            a, b = find(files[0]), find(f)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for f in parent:
        groups.setdefault(find(f), []).append(f)
    want = {f: (min(g), len(g)) for g in groups.values() for f in g}
    assert got == want


def test_relayout_law(spark):
    d = _dir()
    layouts = load_layouts(read_table(spark, d, "layout_catalog"))
    records = jobs._records(spark, d).where("date is not null")
    grid = jobs.relayout_records(spark, d, layout_id=3)
    back = normalize(grid, layouts)
    cols = ["first_name", "last_name", "dob", "emp_start", "date", "emp_type", "hourly_rate",
            "position"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=str) == sorted(
        map(tuple, records.select(*cols).collect()), key=str)
