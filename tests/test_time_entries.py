"""Days typed in by hand against a search through all source records."""

import re
from collections import Counter

import duckdb
import pytest

from sheetwright import jobs
from sheetwright.layouts import EMP_TYPES
from tests.conftest import data_root


def words(*names):
    text = " ".join(name for name in names if name is not None).lower()
    return sorted(filter(None, re.split(r"[\s,.]+", text)))


def one_apart(a, b):
    """Whether one character was added to, missing from or replaced in a word."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def near(a, b):
    more, less = Counter(a) - Counter(b), Counter(b) - Counter(a)
    return len(a) == len(b) and more.total() == less.total() == 1 and one_apart(*more, *less)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_entries_against_all_records(spark, name):
    folder = str(data_root() / name)
    people = duckdb.sql(f"""
        select distinct record_id, first_name, last_name, dob, emp_start,
               case when emp_start is null then null
                    else least((emp_start + coalesce(days_employed, 99999)::int)::date, date '2024-12-31') end
        from '{folder}/staff_source.parquet'""").fetchall()
    entries = duckdb.sql(f"""select entry_id, first_name, last_name, dob, date, emp_type
                             from '{folder}/time_entries.parquet' order by entry_id""").fetchall()
    by_birth = {}
    for person in people:
        by_birth.setdefault(person[3], []).append((words(*person[1:3]), person))
    want, taken = {}, set()
    for entry_id, first, last, dob, date, emp_type in entries:
        born, typed = by_birth.get(dob, []) if dob else [], words(first, last)
        found = [p for w, p in born if w == typed] or [p for w, p in born if near(w, typed)]
        if date is None or emp_type not in EMP_TYPES:
            want[entry_id] = "invalid", None
            continue
        employed = [p for p in found if p[4] and p[4] <= date <= p[5]]
        if len(employed) != 1:
            want[entry_id] = ("unknown" if not found else "ambiguous" if employed else "not_employed"), None
            continue
        day = employed[0][0], date
        want[entry_id] = ("repeated" if day in taken else "posted"), employed[0][0]
        taken.add(day)
    got = {row["entry_id"]: (row["status"], row["record_id"])
           for row in jobs.post_time_entries(spark, folder).collect()}
    assert got == want
    assert {"posted", "unknown"} <= {status for status, _ in want.values()}
