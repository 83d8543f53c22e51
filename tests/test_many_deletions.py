"""Deleted keys are not broadcast, however small their files are."""

from sluice.schemas import LONG, STRING, record
from sluice.storage.incremental import KeyedTable
from tests.helpers import assert_rows, executed_plan


def test_many_deletions_in_small_files_are_not_broadcast(spark, tmp_path):
    schema = record(broker=STRING, stock=LONG, day=LONG, value=LONG)
    table = KeyedTable(spark, str(tmp_path), schema, ["broker", "stock", "day"])
    df = spark.range(0, 120_000, numPartitions=1).selectExpr(
        "'B' AS broker",
        "nullif(id div 100, 1) AS stock",
        "id % 100 AS day",
        "id AS value",
    )
    table.rewrite(0, df.limit(0), df)
    table.rewrite(1, df.filter("value >= 2"), df.filter("value = 150"))
    delete_files = tmp_path.glob("batch=1/change=delete/*.parquet")
    assert sum(file.stat().st_size for file in delete_files) < 100_000

    anti_joins = [
        line for line in executed_plan(table.read()).splitlines() if "LeftAnti" in line
    ]
    assert anti_joins and all("SortMergeJoin" in line for line in anti_joins)
    assert_rows(table.read(), [("B", 0, 0, 0), ("B", 0, 1, 1), ("B", None, 50, 150)])
