"""Shape of the physical plans that matter at scale."""

from sheetwright.layouts import load_layouts
from sheetwright.plans.normalize import normalize
from sheetwright.sources.tables import read_table
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalize_plan(spark):
    data_dir = str(data_root() / "sf0.001")
    layouts = load_layouts(read_table(spark, data_dir, "layout_catalog"))
    plan = _plan(normalize(read_table(spark, data_dir, "cell_grid"), layouts))
    # No Python anywhere once the grid is staged.
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The dedupe limits each key map-side before its exchange.
    assert plan.count("WindowGroupLimit") >= 2


def test_normalize_shuffles_the_grid_once_before_the_dedupe(spark):
    data_dir = str(data_root() / "sf0.001")
    layouts = load_layouts(read_table(spark, data_dir, "layout_catalog"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(normalize(read_table(spark, data_dir, "cell_grid"), layouts))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("FileScan") == 1 and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_name_index_reads_two_columns(spark):
    from sheetwright import jobs
    plan = _plan(jobs.sheet_period_index(spark, str(data_root() / "sf0.001")))
    assert "ReadSchema: struct<filepath:string,sheet:string>" in plan
