"""Workforce analytics over canonical payroll records.

Every function takes the records of ``normalize`` (or ``normalize_with_source`` where the
layout of the kept copy matters) and returns a small report. An employee is
(first_name, last_name, dob) with NULLs equal, exactly as in the record key. Distinct
employee counts use ``count_distinct(struct(...))`` because a struct with NULL fields is
still a value, whereas ``count(DISTINCT a, b, c)`` would skip rows with any NULL.

Per-employee windows are bounded: record keys are unique per (employee, date), so one
employee partition holds at most one row per calendar day, however much data there is.
Reports per period or position use aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwright.functions.numbers import daily_cost, parse_double, parse_whole
from sheetwright.functions.periods import fortnight, year
from sheetwright.layouts import Layout
from sheetwright.operators.sequence import sequence_numbers
from sheetwright.plans.normalize import EMPLOYEE_KEY, RECORD_COLUMNS, RECORD_KEY

AS_OF = "2024-12-31"
PERCENTILES = (25, 50, 75, 90)


def employee() -> Column:
    return F.struct(*[F.col(c) for c in EMPLOYEE_KEY])


def distinct_employees() -> Column:
    return F.count_distinct(employee())


def with_period(records: DataFrame) -> DataFrame:
    return (records.withColumn("year", year(F.col("date")))
            .withColumn("fortnight", fortnight(F.col("date"))))


def with_rate(records: DataFrame) -> DataFrame:
    return records.withColumn("rate", parse_double(F.col("hourly_rate")))


def _by_employee_date() -> Window:
    return Window.partitionBy(*EMPLOYEE_KEY).orderBy("date")


def daily_headcount(records: DataFrame) -> DataFrame:
    """Employees on the payroll per calendar day (keys are unique, so a row count)."""
    return (records.where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.count(F.lit(1)).alias("employees")))


def headcount_by_fortnight(records: DataFrame) -> DataFrame:
    """Distinct employees and employee-days per (year, fortnight, emp_type)."""
    return (with_period(records).groupBy("year", "fortnight", "emp_type")
            .agg(distinct_employees().alias("employees"), F.count(F.lit(1)).alias("days")))


def payroll_cost_by_fortnight(records: DataFrame) -> DataFrame:
    """Eight paid hours per employee-day at the recorded rate, per period and position."""
    r = with_rate(with_period(records))
    return (r.groupBy("year", "fortnight", "position")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.coalesce(F.sum(daily_cost(F.col("rate"))), F.lit(0.0)).alias("cost"),
                 F.count_if(F.col("rate").isNull()).alias("unpriced_days")))


def employment_spells(records: DataFrame) -> DataFrame:
    """Maximal runs of consecutive recorded days per employee (gaps and islands)."""
    dated = records.where(F.col("date").isNotNull()).select(*EMPLOYEE_KEY, "date")
    island = F.date_sub(F.col("date"), F.row_number().over(_by_employee_date()).cast("int"))
    return (dated.withColumn("_island", island)
            .groupBy(*EMPLOYEE_KEY, "_island")
            .agg(F.min("date").alias("spell_start"), F.max("date").alias("spell_end"))
            .select(*EMPLOYEE_KEY, "spell_start", "spell_end",
                    (F.datediff("spell_end", "spell_start") + 1).cast("int").alias("days")))


def rate_changes(records: DataFrame) -> DataFrame:
    """Every change of an employee's rate between consecutive priced, dated records."""
    r = with_rate(records).where(F.col("date").isNotNull() & F.col("rate").isNotNull())
    prev = F.lag("rate").over(_by_employee_date())
    return (r.withColumn("previous_rate", prev)
            .where(F.col("previous_rate").isNotNull() & (F.col("previous_rate") != F.col("rate")))
            .select(*EMPLOYEE_KEY, "date", "previous_rate", F.col("rate").alias("new_rate")))


def employee_directory(records: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per employee: first and last day, days, and the latest type, position, rate."""
    latest = F.max_by(F.struct("emp_type", "position", "hourly_rate", "emp_start"), F.col("date"))
    return (records.where(F.col("date").isNotNull()).groupBy(*EMPLOYEE_KEY)
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("days"), latest.alias("_latest"))
            .select(*EMPLOYEE_KEY, "first_date", "last_date", "days",
                    F.col("_latest.emp_type").alias("emp_type"),
                    F.col("_latest.position").alias("position"),
                    F.col("_latest.hourly_rate").alias("hourly_rate"),
                    F.col("_latest.emp_start").alias("emp_start"),
                    (F.col("last_date") == F.lit(as_of).cast("date")).alias("still_employed")))


def position_mix_by_year(records: DataFrame) -> DataFrame:
    """Distinct employees per calendar year and position."""
    return (records.withColumn("year", year(F.col("date"))).groupBy("year", "position")
            .agg(distinct_employees().alias("employees")))


def emp_type_transitions(records: DataFrame) -> DataFrame:
    """Counts of employment-type changes between consecutive recorded days."""
    dated = records.where(F.col("date").isNotNull())
    moves = (dated.withColumn("from_type", F.lag("emp_type").over(_by_employee_date()))
             .where(F.col("from_type").isNotNull() & (F.col("from_type") != F.col("emp_type")))
             .withColumnRenamed("emp_type", "to_type"))
    return (moves.groupBy("from_type", "to_type")
            .agg(F.count(F.lit(1)).alias("transitions"), distinct_employees().alias("employees")))


def hires_and_leavers_by_fortnight(records: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Employees first seen (hires) and last seen before the end of data (leavers) per period."""
    spans = (records.where(F.col("date").isNotNull()).groupBy(*EMPLOYEE_KEY)
             .agg(F.min("date").alias("first"), F.max("date").alias("last")))
    hires = spans.select(year(F.col("first")).alias("year"),
                         fortnight(F.col("first")).alias("fortnight"),
                         F.lit(1).alias("h"), F.lit(0).alias("l"))
    leavers = (spans.where(F.col("last") < F.lit(as_of).cast("date"))
               .select(year(F.col("last")).alias("year"), fortnight(F.col("last")).alias("fortnight"),
                       F.lit(0).alias("h"), F.lit(1).alias("l")))
    return (hires.unionByName(leavers).groupBy("year", "fortnight")
            .agg(F.sum("h").cast("long").alias("hires"), F.sum("l").cast("long").alias("leavers")))


def top_rates_by_fortnight(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-paid employees per period by their highest rate there, ties kept.

    ``rank() <= k`` is planned with a partial WindowGroupLimit, so each map task sends at most
    the top ``k`` (plus ties) of a period through the shuffle, not the period's staff.
    """
    per_emp = (with_rate(with_period(records)).where(F.col("rate").isNotNull())
               .groupBy("year", "fortnight", *EMPLOYEE_KEY).agg(F.max("rate").alias("rate")))
    w = Window.partitionBy("year", "fortnight").orderBy(F.col("rate").desc())
    return (per_emp.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
            .select("year", "fortnight", *EMPLOYEE_KEY, "rate", F.col("rank").cast("int")))


def nearest_rank_percentiles(df: DataFrame, group: str, value: str,
                             percents: Sequence[int] = PERCENTILES) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``group``.

    pX is the smallest value v with count(values <= v) * 100 >= X * n. The values are first
    counted per (group, value) with partial aggregation, so the only window runs over
    distinct values of a group, never over its raw rows.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(
        F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    cum = (counted.withColumn("_cum", F.sum("_c").over(upto))
           .withColumn("_n", F.sum("_c").over(whole)))
    aggs = [F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(f"p{p}")
            for p in percents]
    return cum.groupBy(group).agg(F.max("_n").cast("long").alias("n"), *aggs)


def rate_percentiles_by_position(records: DataFrame) -> DataFrame:
    return nearest_rank_percentiles(with_rate(records), "position", "rate")


def approx_rate_quantiles_by_position(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and p90 per position from mergeable quantile sketches (rank error 1/accuracy)."""
    r = with_rate(records).where(F.col("rate").isNotNull())
    q = F.percentile_approx("rate", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (r.groupBy("position").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("position", "n", *[F.col("_q")[i].alias(f"p{p}")
                                       for i, p in enumerate(PERCENTILES)]))


def approx_distinct_employees_by_fortnight(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct employees per period (relative std. error ``rsd``)."""
    return (with_period(records.where(F.col("date").isNotNull()))
            .groupBy("year", "fortnight")
            .agg(F.approx_count_distinct(employee(), rsd).alias("employees_estimate")))


def namesake_candidates(records: DataFrame) -> DataFrame:
    """Name and birth-date groups whose records carry two or more employment start dates."""
    return (records.groupBy(*EMPLOYEE_KEY)
            .agg(F.count_distinct("emp_start").alias("starts"), F.count(F.lit(1)).alias("records"))
            .where(F.col("starts") >= 2))


def employee_rate_history(records: DataFrame) -> DataFrame:
    """Slowly changing history: runs of days with the same type, position and rate text."""
    dated = records.where(F.col("date").isNotNull())
    w = _by_employee_date()
    attrs = ("emp_type", "position", "hourly_rate")
    same = None
    for a in attrs:
        eq = F.col(a).eqNullSafe(F.lag(a).over(w))
        same = eq if same is None else same & eq
    changed = F.when(F.row_number().over(w) == 1, 1).when(same, 0).otherwise(1)
    runs = (dated.withColumn("_chg", changed)
            .withColumn("_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy(*EMPLOYEE_KEY, "_run")
            .agg(F.min("date").alias("valid_from"), F.max("date").alias("valid_to"),
                 F.count(F.lit(1)).alias("days"),
                 *[F.first(a).alias(a) for a in attrs])
            .drop("_run"))


def typed_records(records: DataFrame) -> DataFrame:
    """Records with ``row_id`` as bigint and ``hourly_rate`` as double, for analysis.

    Surrounding spaces are ignored; text that is not a number gives NULL, and a row id with a
    fraction is kept only when the fraction is zero ('12.0' -> 12).
    """
    return records.select(
        "filepath", "sheet", parse_whole(F.col("row_id")).alias("row_id"), "first_name",
        "last_name", "dob", "emp_start", "date", "emp_type",
        parse_double(F.col("hourly_rate")).alias("hourly_rate"), "position")


def staff_on_date(records: DataFrame, day: str = "2024-06-28") -> DataFrame:
    """The records of one day: who was on the payroll then."""
    return records.where(F.col("date") == F.lit(day).cast("date")).select(*RECORD_COLUMNS)


def row_count(records: DataFrame) -> DataFrame:
    """Records per (filepath, sheet) they were kept from, plus a total row with NULL keys."""
    return (records.groupingSets([["filepath", "sheet"], []], "filepath", "sheet")
            .agg(F.count(F.lit(1)).alias("records")))


def result_order(records: DataFrame) -> DataFrame:
    """All records with their 1-based rank by (first_name, last_name, dob, date), NULLs last."""
    order = [F.col(c).asc_nulls_last() for c in RECORD_KEY]
    return sequence_numbers(records.select(*RECORD_COLUMNS), order, "sort_rank").select(
        *RECORD_COLUMNS, "sort_rank")


def layout_units(layouts: Sequence[Layout], layout_id: Column) -> Column:
    expr = None
    for layout in layouts:
        cond = layout_id == F.lit(layout.layout_id)
        expr = F.when(cond, F.lit(layout.unit)) if expr is None else expr.when(
            cond, F.lit(layout.unit))
    return expr


def payroll_cost_by_unit_year(sourced: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Headcount, days and cost per business unit (from the layout) and year."""
    r = with_rate(sourced.where(F.col("date").isNotNull()))
    return (r.withColumn("unit", layout_units(layouts, F.col("layout_id")))
            .withColumn("year", year(F.col("date")))
            .groupBy("unit", "year")
            .agg(distinct_employees().alias("employees"), F.count(F.lit(1)).alias("days"),
                 F.coalesce(F.sum(daily_cost(F.col("rate"))), F.lit(0.0)).alias("cost")))


def dense_headcount_grid(sourced: DataFrame) -> DataFrame:
    """Headcount per (layout, year, fortnight) over every combination present, zeros kept.

    The axes are the distinct layouts, years and fortnights of the data: bounded by the
    catalog size, the calendar and 27 buckets, so expanding them is cheap whatever the
    record count.
    """
    r = with_period(sourced.where(F.col("date").isNotNull()))
    counts = r.groupBy("layout_id", "year", "fortnight").agg(
        distinct_employees().alias("employees"))
    axes = counts.agg(F.collect_set("layout_id").alias("l"), F.collect_set("year").alias("y"),
                      F.collect_set("fortnight").alias("f"))
    dense = (axes.select(F.explode("l").alias("layout_id"), "y", "f")
             .select("layout_id", F.explode("y").alias("year"), "f")
             .select("layout_id", "year", F.explode("f").alias("fortnight")))
    return (dense.join(counts, ["layout_id", "year", "fortnight"], "left")
            .select("layout_id", "year", "fortnight",
                    F.coalesce(F.col("employees"), F.lit(0)).alias("employees")))
