import random

from pyspark.sql import functions as F

from sheetwright.operators.components import connected_components
from sheetwright.operators.fill_down import fill_down
from sheetwright.operators.running import running_totals
from sheetwright.operators.sequence import sequence_numbers


def _rows(seed=7, groups=5, n=60):
    rnd = random.Random(seed)
    out = []
    for g in range(groups):
        for r in range(1, n + 1):
            out.append((f"g{g}", r, rnd.choice([None] * 6 + [1, 2, 3])))
    return out


def test_fill_down_carries_the_last_value(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, r long, v int").repartition(3)
    want, last = [], {}
    for g, r, v in rows:
        last[g] = v if v is not None else last.get(g)
        want.append((g, r, v, last[g]))
    got = [tuple(x) for x in df.withColumn("o", fill_down(["g"], "r", "v")).collect()]
    assert sorted(got, key=lambda x: x[:2]) == want


def test_running_totals_match_python(spark):
    rows = [(g, r, 1 if v else 0) for g, r, v in _rows(3)]
    df = spark.createDataFrame(rows, "g string, r long, v long")
    got = {(x.g, x.r): x.t for x in running_totals(df, ["g"], "r", ["v"], ["t"], block_rows=5)
           .collect()}
    total = {}
    for g, r, v in sorted(rows):
        total[g] = total.get(g, 0) + v
        assert got[(g, r)] == total[g]


def test_sequence_numbers_are_consecutive(spark):
    df = spark.createDataFrame([(i % 3, f"k{i:03d}") for i in range(50)], "g int, k string")
    out = sequence_numbers(df.repartition(5), [F.col("k").asc()], "n", by=["g"]).collect()
    for g in range(3):
        ks = sorted((x.k, x.n) for x in out if x.g == g)
        assert [n for _, n in ks] == list(range(1, len(ks) + 1))


def test_components_match_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f")]
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "node string")
    got = {r.node: r.label for r in connected_components(
        nodes, spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f", "g": "g"}
