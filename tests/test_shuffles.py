"""What jobs send over the network, by the shape of their plans, and what they make of made-up rows."""

import datetime

from pyspark.sql import functions as F

from sheetwright.layouts import Layout
from sheetwright.operators import sequence
from sheetwright.plans import audit, staff
from sheetwright.plans.normalize import data_rows, normalize

FIELDS = ("row_id", "full_name_one", "dob", "emp_start", "date", "emp_type", "hourly_rate", "position")
LAYOUT = Layout(1, "SYDNEY", FIELDS, FIELDS, "row_id%position", "first_space_last", "PAY {year}", "fn {n}")
OTHER = Layout(2, "MELBOURNE", FIELDS, FIELDS, "row_id%place", "first_space_last", "pay_{year}", "p {n}")


def grid(spark, *sheets):
    """Made-up sheets: each has a header and, for every (name, day, rate), a row of cells."""
    rows = []
    for filepath, header, days in sheets:
        rows.append((filepath, "s", 1, list(header)))
        rows += [(filepath, "s", n, [str(n - 1), name, "30000", "43000", day, "CASUAL", rate, "DEVELOPER"])
                 for n, (name, day, rate) in enumerate(days, 2)]
    return spark.createDataFrame(rows, "filepath string, sheet string, row long, cells array<string>")


def shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("Exchange ", 1)[1] for line in plan.splitlines() if " Exchange " in line]


def small(spark):
    return grid(spark, ("a", FIELDS, [("Ada Ng", "45000", "10"), ("Ada Ng", "45000", "11"),
                                      ("Bo Li", "45001", "20"), (None, None, "5")]),
                ("b", (*FIELDS[:-1], "place"), [("Ada Ng", "45000", "12"), ("Bo Li", "45002", "20"),
                                                (None, None, "5")]))


def test_days_of_an_employee_travel_together(spark):
    records = normalize(small(spark), [LAYOUT, OTHER])
    sheet, month = sorted(shuffles(records), key=lambda line: "month" in line)
    assert "REPARTITION_BY_NUM" in sheet and "REPARTITION_BY_NUM" in month
    assert "date" not in month.split("month")[0]
    got = records.select("filepath", "first_name", "row_id", "hourly_rate").collect()
    assert sorted(map(tuple, got), key=str) == [
        ("a", "Ada", "1", "10"), ("a", "Bo", "3", "20"), ("a", None, "4", "5"), ("b", "Bo", "2", "20")]


def test_repeated_keys_are_found_with_one_more_shuffle(spark):
    rows = data_rows(small(spark), [LAYOUT, OTHER])
    conflicts = audit.conflicting_duplicates(rows)
    assert len(shuffles(conflicts)) == 2
    assert [(r.first_name, r.field, r.distinct_values) for r in conflicts.collect()] == [
        ("Ada", "hourly_rate", 3)]
    assert sorted((str(r.first_name), r.copies, r.files, r.kept_filepath)
                  for r in audit.duplicate_record_audit(rows).collect()) == [
        ("Ada", 3, 2, "a"), ("None", 2, 2, "a")]
    assert sorted((str(r.first_name), r.layouts, r.files)
                  for r in audit.cross_layout_conflicts(rows).collect()) == [("Ada", 2, 2), ("None", 2, 2)]


def test_workbooks_are_linked_without_shuffling_single_days(spark):
    links = audit.workbook_links(data_rows(small(spark), [LAYOUT, OTHER]))
    assert len(shuffles(links)) == 3 and not [line for line in shuffles(links) if "date" in line]
    assert sorted(map(tuple, links.collect())) == [("a", "a"), ("b", "a"), ("b", "b")]


def test_branches_shuffle_the_grid_once(spark):
    union = audit.layout_branch_union(small(spark), [LAYOUT, OTHER])
    assert len(shuffles(union)) == 1 and union.count() == 7
    assert "REPARTITION_BY_NUM" in shuffles(union)[0]


def test_numbered_rows_are_kept_as_a_packed_table(spark):
    rows = spark.range(100).withColumn("text", F.lit("the same text in every row"))
    numbered = sequence.sequence_numbers(rows, [F.col("id").desc()], "n")
    assert "ExistingRDD" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert numbered.where("n + id != 100").count() == 0
    assert len([path for path in numbered.inputFiles() if "/rows/" in path]) > 1


def facts_of(spark, people):
    day = datetime.date(2020, 1, 1)
    return spark.createDataFrame([(i, f"n{i}", "x", day, 1000.0, day, 20) for i in range(people)],
                                 staff.STAFF_SCHEMA)


def test_days_of_a_short_source_table_come_from_many_tasks(spark):
    source = facts_of(spark, 40).coalesce(1)
    for days in (staff.daily_facts(source), staff.daily_facts(staff.load_staff(source))):
        assert days.select(F.spark_partition_id()).distinct().count() > 1
    counted = staff.staff_headcount_by_fortnight(staff.daily_facts(source))
    assert not [line for line in shuffles(counted) if "date" in line]
    assert sorted(tuple(r) for r in counted.collect()) == [(2020, 0, 40, 520), (2020, 1, 40, 320)]
