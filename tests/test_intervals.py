import datetime as dt
from sheetwright.operators.sets import combine, distinct_values

D = dt.date


def test_combine_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "v string, k int")
    c = spark.createDataFrame([(1,)], "k int")
    assert combine([a, b, c]).count() == 4
    assert sorted(map(tuple, combine([a, b], distinct=True).collect())) == [(1, "x"), (2, "y")]
    assert [r.k for r in distinct_values(combine([a, b, c]), "k").collect()] == [1, 2]
