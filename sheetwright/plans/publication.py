"""The published payroll table: canonical records that workbooks can be taken out of again.

Beside the records the table keeps every copy of them, so that when a workbook is withdrawn the next
copy of its records can step up. Both are kept by month of the day worked. Copies of a record share
its day, so a change only rewrites the months that its workbooks have days in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwright.plans.normalize import (EMPLOYEE_KEY, RECORD_COLUMNS, RECORD_KEY, SOURCE,
                                         first_copies)
from sheetwright.sinks.published import (Part, Version, current_version, new_folder, publish_parts,
                                         read_version, write_by_period)

COPIES = ("filepath string, sheet string, row_id string, first_name string, last_name string, dob date, "
          "emp_start date, date date, emp_type string, hourly_rate string, position string, row long, leads boolean")
RECORDS = COPIES.removesuffix(", row long, leads boolean")
WITHDRAWN = "filepath string, copies long, version long"


def month(date: Column) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("undated"))


def published_records(spark: SparkSession, root: str) -> DataFrame:
    """The records as of now."""
    return read_version(spark, current_version(spark, root), RECORDS, "records")


def withdrawn_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Every withdrawal: the workbook, how many copies it held, and the version without them."""
    return read_version(spark, current_version(spark, root), WITHDRAWN, "withdrawn")


def _copies(rows: DataFrame) -> DataFrame:
    """Data rows as copies. The first of a key in its sheet ``leads``: no other one of the sheet can
    ever become the record, since workbooks come and go whole."""
    place = F.row_number().over(Window.partitionBy(*SOURCE, *RECORD_KEY).orderBy("row"))
    return rows.select(*RECORD_COLUMNS, "row", (place == 1).alias("leads"))


def _write(copies: DataFrame, root: str) -> list[Part]:
    """Write copies, and the records that they give, by month."""
    spark = copies.sparkSession
    parts = write_by_period(copies.withColumn("period", month(F.col("date"))), root, "copies",
                            near=EMPLOYEE_KEY)
    written = read_version(spark, Version(0, tuple(parts)), COPIES, "copies")
    # copies published before they had the mark may all lead
    records = first_copies(written.where("leads is not false")).select(*RECORD_COLUMNS)
    return parts + write_by_period(records.withColumn("period", month(F.col("date"))), root, "records",
                                   near=EMPLOYEE_KEY)


def publish_workbooks(rows: DataFrame, root: str) -> DataFrame:
    """Publish the records of data rows in place of all that the table held. The log of withdrawals
    stays."""
    spark = rows.sparkSession
    before = current_version(spark, root)
    log = [part for part in before.parts if part.table == "withdrawn"]
    publish_parts(spark, root, _write(_copies(rows), root) + log, before)
    return published_records(spark, root)


def _revise(spark: SparkSession, root: str, workbooks: DataFrame, filed: DataFrame | None) -> None:
    before = current_version(spark, root)
    copies = read_version(spark, before, COPIES, "copies")
    named = workbooks.select("filepath").distinct()
    gone = copies.join(named, "filepath", "left_semi")
    months = gone.select(month(F.col("date")).alias("month"))
    if filed is not None:
        filed = _copies(filed)
        months = months.union(filed.select(month(F.col("date"))))
    touched = {row["month"] for row in months.distinct().collect()}
    if not touched:
        return
    parts = [part for part in before.parts if part.period not in touched]
    if filed is None:
        log = new_folder(root)
        (gone.groupBy("filepath").agg(F.count("*").alias("copies"))
         .withColumn("version", F.lit(before.number + 1).cast("long")).write.parquet(log))
        parts.append(Part("withdrawn", "", log))
    old = Version(0, tuple(part for part in before.parts if part.period in touched))
    left = read_version(spark, old, COPIES, "copies").join(named, "filepath", "left_anti")
    publish_parts(spark, root, parts + _write(left if filed is None else left.unionByName(filed), root),
                  before)


def withdraw_workbooks(spark: SparkSession, root: str, workbooks: DataFrame) -> DataFrame:
    """Take the workbooks named in ``filepath`` out of the table. Other copies of their records take
    their place; records without another copy go. Workbooks that the table doesn't hold change
    nothing. Returns the records afterwards."""
    _revise(spark, root, workbooks, None)
    return published_records(spark, root)


def file_workbooks(rows: DataFrame, root: str) -> DataFrame:
    """Add the data rows of workbooks to the table, in place of any that it holds of them already.
    Returns the records afterwards."""
    _revise(rows.sparkSession, root, rows, rows)
    return published_records(rows.sparkSession, root)
