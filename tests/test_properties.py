"""Normalization is unchanged by junk blocks, repeated tables, copied sheets and partitioning.

Every name, date and junk cell here is generated for the test.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sheetwright.plans.normalize import normalize
from tests.test_golden_grid import H1, H2, H3, LAYOUTS

EPOCH = dt.date(1899, 12, 30)
NAME = st.sampled_from(["Ada", "Bo", "Cy", "Di", "Ed", "Flo", "Gus"])
RECORD = st.tuples(NAME, NAME, st.integers(20000, 38000), st.integers(43000, 45600),
                   st.integers(0, 60), st.sampled_from(["CASUAL", "FULL_TIME"]),
                   st.sampled_from(["CLERK", "PILOT"]), st.integers(20, 90))


def _cells(layout_id, row_id, rec):
    first, last, dob, start, offset, emp, pos, rate = rec
    date = start + offset
    vals = {"row_id": str(row_id), "dob": str(dob), "emp_start": str(start), "date": str(date),
            "emp_type": emp, "position": pos, "hourly_rate": f"{rate}.5"}
    if layout_id == 1:
        return [vals["row_id"], f"{last}, {first}", vals["dob"], vals["emp_start"], vals["date"],
                emp, vals["hourly_rate"], pos]
    if layout_id == 2:
        return [vals["row_id"], f"{first} {last}", vals["dob"], vals["date"], pos,
                vals["hourly_rate"], vals["emp_start"], emp]
    return [first, last, vals["dob"], vals["row_id"], vals["emp_start"], vals["date"], pos, emp,
            vals["hourly_rate"]]


def _sheet(path, sheet, layout_id, recs, junk_above, junk_below, repeat):
    header = {1: H1, 2: H2, 3: H3}[layout_id]
    rows, n = [], 0
    for i in range(junk_above):
        n += 1
        rows.append((path, sheet, n, [str(n), "ab12", "cd"]))
    for _ in range(2 if repeat else 1):
        n += 1
        rows.append((path, sheet, n, list(header)))
        for rec in recs:
            n += 1
            rows.append((path, sheet, n, _cells(layout_id, n - 1, rec)))
    for i in range(junk_below):
        n += 1
        rows.append((path, sheet, n, [str(i + 1), "9f", "e0", "77"]))
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(recs=st.lists(RECORD, min_size=1, max_size=8), layout_id=st.sampled_from([1, 2, 3]),
       junk_above=st.integers(0, 4), junk_below=st.integers(0, 4), repeat=st.booleans(),
       copy=st.booleans(), parts=st.integers(1, 5))
def test_messy_sheets_normalize_to_the_clean_records(spark, recs, layout_id, junk_above,
                                                     junk_below, repeat, copy, parts):
    rows = _sheet("w/a.xlsx", "s0", layout_id, recs, junk_above, junk_below, repeat)
    if copy:
        rows += _sheet("w/a_extra.xlsx", "s0", layout_id, recs, 0, 0, False)
    grid = spark.createDataFrame(rows, "filepath string, sheet string, row long, "
                                       "cells array<string>").repartition(parts)
    got = {(r.first_name, r.last_name, r.dob, r.date): (r.filepath, r.emp_type, r.position)
           for r in normalize(grid, LAYOUTS).collect()}
    want = {}
    for first, last, dob, start, offset, emp, pos, rate in recs:
        key = (first, last, EPOCH + dt.timedelta(days=dob),
               EPOCH + dt.timedelta(days=start + offset))
        want.setdefault(key, ("w/a.xlsx", emp, pos))
    assert got == want
