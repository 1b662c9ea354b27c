import datetime as dt

from sheetwright.plans.staff import daily_facts, load_staff, staff_interval_check

SCHEMA = ("record_id long, first_name string, last_name string, dob date, wage double, "
          "emp_start date, days_employed int")
D = dt.date


def test_interval_edges(spark):
    rows = [(1, "A", "B", D(1990, 1, 1), 52000.0, D(2024, 12, 1), 0),
            (2, "A", "B", D(1990, 1, 1), 52000.0, D(2024, 12, 1), -3),
            (3, "A", "B", D(1990, 1, 1), 52000.0, D(2024, 12, 29), None),
            (4, "A", "B", D(1990, 1, 1), 52000.0, D(2025, 2, 1), 5),
            (5, "A", "B", D(1990, 1, 1), 52000.0, D(2024, 12, 30), 10),
            (6, None, "B", D(1990, 1, 1), 52000.0, None, 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    counts = {}
    for r in daily_facts(df).collect():
        counts[r.record_id] = counts.get(r.record_id, 0) + 1
    assert counts == {1: 1, 3: 3, 5: 2}
    check = {r.record_id: (r.status, r.days) for r in staff_interval_check(df).collect()}
    assert check == {1: ("closed", 1), 2: ("empty", 0), 3: ("open", 3), 4: ("future", 0),
                     5: ("capped", 2), 6: ("no_start", 0)}
    assert daily_facts(df).where("record_id = 1").first().hourly_rate == 52000.0 / 52 / 5 / 8


def test_load_keeps_one_valid_row_per_record(spark):
    rows = [(1, "A", "B", D(1990, 1, 1), 1.0, D(2020, 1, 1), 1)] * 2 + [
        (2, "A", None, D(1990, 1, 1), 1.0, D(2020, 1, 1), 1)]
    got = load_staff(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.record_id for r in got] == [1]
