"""Employee source records: loading, enrichment, expansion into daily facts, and checks.

A source record says who an employee is (names, birth date), what they earn (annual wage)
and when they worked (start date plus days employed; NULL days means still employed on the
as-of date). Expanding records into one row per day employed is linear in the output:
``explode(sequence(start, end))`` inside each task, with no shuffle and no range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwright.functions.names import full_name
from sheetwright.functions.numbers import hourly_rate
from sheetwright.functions.periods import fortnight, year
from sheetwright.operators.intervals import expand_intervals

AS_OF = "2024-12-31"

STAFF_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("wage", T.DoubleType()),
    T.StructField("emp_start", T.DateType()),
    T.StructField("days_employed", T.IntegerType()),
])
STAFF_COLUMNS = tuple(f.name for f in STAFF_SCHEMA.fields)
REQUIRED = ("record_id", "first_name", "last_name", "dob", "emp_start")
CATEGORY_DOMAINS = ("department", "unit", "emp_type", "position")


def conform(df: DataFrame, schema: T.StructType = STAFF_SCHEMA) -> DataFrame:
    """Select the declared columns with their declared types (a strict cast: a value that
    does not fit fails the job instead of silently turning NULL)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_ndjson(spark, path: str, schema: T.StructType = STAFF_SCHEMA) -> DataFrame:
    """Read newline-delimited JSON records with a declared schema; malformed lines fail."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd").json(path))


def missing_fields() -> F.Column:
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])


def spread_records(staff: DataFrame) -> DataFrame:
    """Deal source records to all tasks by record id. Spark leaves a short table to one or a few tasks,
    which would then write out all the days of all records."""
    tasks = int(staff.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return staff.repartition(tasks, "record_id")


def load_staff(staff: DataFrame) -> DataFrame:
    """Valid records (every required field present), one row per record id."""
    valid = spread_records(conform(staff).where(missing_fields() == F.lit("")))
    return valid.dropDuplicates(["record_id"])


def staff_quarantine(staff: DataFrame) -> DataFrame:
    """Records missing a field the expansion needs, with the missing fields named."""
    return (conform(staff).withColumn("missing", missing_fields())
            .where(F.col("missing") != F.lit("")))


def assign_categories(staff: DataFrame, domains: dict[str, Sequence[str]],
                      salt: str = "sheetwright", key: str = "record_id") -> DataFrame:
    """Give every record a department, unit, employment type and position.

    Each value is drawn from its domain by a 64-bit hash of (salt, domain, key): about
    uniform, independent of the other columns, and the same in every run for the same key
    and salt, so repeated records get the same values.
    """
    out = staff
    for domain in CATEGORY_DOMAINS:
        values = domains[domain]
        idx = F.pmod(F.xxhash64(F.lit(salt), F.lit(domain), F.col(key)), F.lit(len(values))) + 1
        out = out.withColumn(domain, F.element_at(F.array(*[F.lit(v) for v in values]),
                                                  idx.cast("int")))
    return out


def enrich_staff(staff: DataFrame, domains: dict[str, Sequence[str]],
                 salt: str = "sheetwright") -> DataFrame:
    return assign_categories(conform(staff), domains, salt)


def write_ndjson(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, dates as yyyy-mm-dd, into a new folder."""
    (df.write.mode("errorifexists").option("dateFormat", "yyyy-MM-dd")
     .option("ignoreNullFields", "false").json(path))


def employment_end(start: F.Column, days: F.Column, as_of: str = AS_OF) -> F.Column:
    """Start plus days employed, capped at ``as_of``; NULL days means still employed."""
    return F.least(F.date_add(start, days), F.lit(as_of).cast("date"))


def daily_facts(staff: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per source row and day employed, from emp_start to emp_end inclusive. The days of a
    record are in one task, so counting them by record takes no shuffle."""
    s = spread_records(conform(staff).where(F.col("emp_start").isNotNull()))
    s = s.withColumn("emp_end", employment_end(F.col("emp_start"), F.col("days_employed"), as_of))
    expanded = expand_intervals(s, "emp_start", "emp_end")
    return expanded.select(
        "record_id", "first_name", "last_name",
        full_name(F.col("first_name"), F.col("last_name"), "first_space_last").alias("full_name_one"),
        full_name(F.col("first_name"), F.col("last_name"), "last_comma_first").alias("full_name_two"),
        "dob", hourly_rate(F.col("wage")).alias("hourly_rate"), "emp_start", "emp_end",
        F.col("date").cast("date").alias("date"),
        fortnight(F.col("date")).alias("fortnight"), year(F.col("date")).alias("year"))


def staff_source_profile(staff: DataFrame) -> DataFrame:
    """Per source column: rows, NULLs, distinct values, least and greatest value as text."""
    s = conform(staff)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in STAFF_COLUMNS:
        aggs += [F.count(c).alias(f"{c}__n"), F.count_distinct(c).alias(f"{c}__d"),
                 F.min(c).cast("string").alias(f"{c}__lo"), F.max(c).cast("string").alias(f"{c}__hi")]
    one = s.agg(*aggs)
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"),
                 (F.col("_rows") - F.col(f"{c}__n")).alias("nulls"),
                 F.col(f"{c}__d").alias("distinct"), F.col(f"{c}__lo").alias("min_text"),
                 F.col(f"{c}__hi").alias("max_text")) for c in STAFF_COLUMNS])).alias("p"))
    return stacked.select("p.*")


def staff_duplicate_records(staff: DataFrame) -> DataFrame:
    """Records sent more than once ('resent') and distinct records sharing a name and birth
    date ('same_person')."""
    s = conform(staff)
    resent = (s.groupBy("record_id")
              .agg(F.count(F.lit(1)).alias("copies"), F.first("first_name").alias("first_name"),
                   F.first("last_name").alias("last_name"), F.first("dob").alias("dob"))
              .where(F.col("copies") >= 2)
              .select(F.lit("resent").alias("kind"), "record_id", "first_name", "last_name",
                      "dob", "copies", F.lit(1).cast("long").alias("records")))
    named = s.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
                    & F.col("dob").isNotNull())
    same = (named.groupBy("first_name", "last_name", "dob")
            .agg(F.count_distinct("record_id").alias("records"),
                 F.count(F.lit(1)).alias("copies"), F.min("record_id").alias("record_id"))
            .where(F.col("records") >= 2)
            .select(F.lit("same_person").alias("kind"), "record_id", "first_name", "last_name",
                    "dob", "copies", "records"))
    return resent.unionByName(same)


def interval_status(as_of: str = AS_OF) -> F.Column:
    start, days = F.col("emp_start"), F.col("days_employed")
    limit = F.lit(as_of).cast("date")
    return (F.when(start.isNull(), "no_start").when(start > limit, "future")
            .when(days < 0, "empty").when(days.isNull(), "open")
            .when(F.date_add(start, days) > limit, "capped").otherwise("closed"))


def expected_days(as_of: str = AS_OF) -> F.Column:
    span = F.datediff(F.col("emp_end"), F.col("emp_start")) + 1
    return F.when(F.col("emp_start").isNull() | (span < 1), 0).otherwise(span).cast("int")


def staff_interval_check(staff: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per record id: its interval end, a status and the number of daily rows it yields."""
    s = conform(staff).dropDuplicates(["record_id"])
    s = s.withColumn("emp_end", employment_end(F.col("emp_start"), F.col("days_employed"), as_of))
    return s.select("record_id", "emp_start", "emp_end", interval_status(as_of).alias("status"),
                    expected_days(as_of).alias("days"))


def staff_headcount_by_fortnight(facts: DataFrame) -> DataFrame:
    """Distinct employees and distinct (record, day) pairs per period of the daily facts."""
    pairs = facts.select("record_id", "date", "year", "fortnight").distinct()
    return (pairs.groupBy("year", "fortnight")
            .agg(F.count_distinct("record_id").alias("employees"),
                 F.count(F.lit(1)).alias("days")))


def staff_record_reconciliation(valid: DataFrame, records: DataFrame,
                                as_of: str = AS_OF) -> DataFrame:
    """Days expected from each source interval against canonical records found in it."""
    v = valid.withColumn("emp_end", employment_end(F.col("emp_start"), F.col("days_employed"),
                                                   as_of))
    v = v.withColumn("expected_days", expected_days(as_of))
    key = ["first_name", "last_name", "dob"]
    src = v.select("record_id", *key, F.col("emp_start").alias("_from"),
                   F.col("emp_end").alias("_to"))
    rec = records.where(F.col("date").isNotNull()).select(*key, "date")
    found = (src.join(rec, key)
             .where((F.col("date") >= F.col("_from")) & (F.col("date") <= F.col("_to")))
             .groupBy("record_id").agg(F.count(F.lit(1)).alias("found_days")))
    return (v.select("record_id", "expected_days").join(found, "record_id", "left")
            .select("record_id", "expected_days",
                    F.coalesce(F.col("found_days"), F.lit(0)).alias("found_days"))
            .withColumn("missing_days", (F.col("expected_days") - F.col("found_days")).cast("long")))

