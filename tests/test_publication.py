"""Published tables: versions, withdrawals in any order, and writers that stop or collide."""

import pytest

from sheetwright import jobs
from sheetwright.plans import publication
from sheetwright.plans.normalize import data_rows, normalize
from sheetwright.session import work_path
from sheetwright.sinks import published
from tests.conftest import data_root


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def filed(spark):
    """Data rows of a few workbooks, with copies among them, and the records without some."""
    folder = str(data_root() / "odd")
    grid, layouts = jobs._grid(spark, folder), jobs._layouts(spark, folder)
    copies = grid.where("filepath like '%_extra.xlsx'").select("filepath").distinct().limit(3)
    names = sorted(name for row in copies.collect()
                   for name in (row[0], row[0].replace("_extra", "")))
    grid = grid.where(grid["filepath"].isin(*names)).cache()

    def without(*gone):
        return rows_of(normalize(grid.where(~grid["filepath"].isin(*gone, "")), layouts))

    rows = data_rows(grid, layouts).cache()
    return rows, sorted(r[0] for r in rows.select("filepath").distinct().collect()), without


def named(spark, *paths):
    return spark.createDataFrame([(path,) for path in paths], "filepath string")


def test_withdrawing_equals_never_having_had_the_workbooks(spark, filed):
    rows, names, without = filed
    root = work_path(spark, "published")
    assert rows_of(publication.publish_workbooks(rows, root)) == without()
    one, two = names[0], names[-1]
    first = published.current_version(spark, root)
    assert rows_of(publication.withdraw_workbooks(spark, root, named(spark, two, two))) == without(two)
    assert rows_of(publication.withdraw_workbooks(spark, root, named(spark, one))) == without(one, two)
    assert rows_of(publication.withdraw_workbooks(spark, root, named(spark, two, "unknown"))) == without(
        one, two)
    log = publication.withdrawn_workbooks(spark, root).collect()
    assert sorted(row["filepath"] for row in log) == [one, two]

    again = rows.where(rows["filepath"].isin(one, two))
    assert rows_of(publication.file_workbooks(again, root)) == without()
    assert rows_of(publication.file_workbooks(again, root)) == without()
    # a reader that began earlier still has its version
    assert rows_of(published.read_version(spark, first, publication.RECORDS, "records")) == without()


def test_only_touched_months_are_rewritten(spark, filed):
    rows, names, _ = filed
    root = work_path(spark, "published")
    publication.publish_workbooks(rows, root)
    before = set(published.current_version(spark, root).parts)
    months = {r[0] for r in rows.where(rows["filepath"] == names[0])
              .select(publication.month(rows["date"])).distinct().collect()}
    publication.withdraw_workbooks(spark, root, named(spark, names[0]))
    after = set(published.current_version(spark, root).parts)
    assert {part.period for part in before - after} == months
    assert {part for part in before if part.period not in months} <= after


def test_withdrawing_everything_leaves_an_empty_table(spark, filed):
    rows, names, _ = filed
    root = work_path(spark, "published")
    publication.publish_workbooks(rows, root)
    assert publication.withdraw_workbooks(spark, root, named(spark, *names)).count() == 0
    assert publication.published_records(spark, root).columns[0] == "filepath"


def test_a_table_is_replaced_at_once(spark):
    root = work_path(spark, "replaced")
    published.replace_table(spark.range(3), root)
    # a writer that stopped before its list was complete
    spark.range(9).write.parquet(f"{root}/data/half")
    spark.range(9).write.parquet(f"{root}/versions/_temporary/version=0000000009-x")
    before = published.current_version(spark, root)
    assert [part.table for part in before.parts] == ["data"]
    assert sorted(r[0] for r in published.replace_table(spark.range(5, 7), root).collect()) == [5, 6]
    with pytest.raises(published.ChangedMeanwhile):
        published.publish_parts(spark, root, [], before)
    latest = published.current_version(spark, root)
    assert sorted(r[0] for r in published.read_version(spark, latest, "id long").collect()) == [5, 6]
