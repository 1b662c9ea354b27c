import datetime as dt

from pyspark.sql import functions as F

from sheetwright.functions.grid import header_type, _literal_ends
from sheetwright.functions.names import full_name, split_name
from sheetwright.functions.numbers import parse_double, parse_whole
from sheetwright.functions.periods import fortnight
from sheetwright.functions.serials import is_plain_serial, serial_to_date
from sheetwright.layouts import Layout


def _one(spark, values, expr_fn, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("x"))).collect()]


def test_serial_dates(spark):
    got = _one(spark, ["61", "25569", "45292", "45292.0", "abc", "12d", None, " 45292"],
               serial_to_date)
    assert got == [dt.date(1900, 3, 1), dt.date(1970, 1, 1), dt.date(2024, 1, 1),
                   dt.date(2024, 1, 1), None, None, None, dt.date(2024, 1, 1)]


def test_plain_serial(spark):
    assert _one(spark, ["45292", "45292.0", " 45292", None], is_plain_serial) == [
        True, False, False, False]


def test_fortnight_buckets(spark):
    days = [1, 13, 14, 363, 364, 366]
    df = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=d - 1),) for d in days],
                               "d date")
    assert [r[0] for r in df.select(fortnight(F.col("d"))).collect()] == [0, 0, 1, 25, 26, 26]


def test_name_split_rules(spark):
    df = spark.createDataFrame([("Cher",), ("Mary Ann Lee",), ("Van Dyke, Bo",)], "x string")
    first, last = split_name(F.col("x"), "first_space_last")
    assert [tuple(r) for r in df.select(first, last).collect()][:2] == [
        ("Cher", None), ("Mary", "Ann")]
    first, last = split_name(F.col("x"), "last_comma_first")
    assert tuple(df.select(first, last).collect()[2]) == ("Dyke,", "Van Dyke")


def test_full_name_propagates_null(spark):
    df = spark.createDataFrame([("Ada", "Ng"), ("Ada", None)], "f string, l string")
    got = [r[0] for r in df.select(full_name(F.col("f"), F.col("l"), "last_comma_first")).collect()]
    assert got == ["Ng, Ada", None]


def test_numbers(spark):
    assert _one(spark, [" 25.5 ", "1e2", "12d", "NaN", None], parse_double) == [
        25.5, 100.0, None, None, None]
    assert _one(spark, ["12", "12.0", "12.5", " 7 ", "x"], parse_whole) == [12, 12, None, 7, None]


def test_header_patterns_keep_like_semantics(spark):
    assert _literal_ends("row_id%position") == ("row", "position")
    layouts = [Layout(1, "U", (), (), "row_id%position", "two_columns", "", ""),
               Layout(2, "V", (), (), "row_id%emp_type", "two_columns", "", "")]
    sigs = ["row_id,a,position", "rowXid,position", "row_id,emp_type", "position", "x"]
    got = _one(spark, sigs, lambda c: header_type(c, layouts))
    assert got == [1, 1, 2, None, None]
