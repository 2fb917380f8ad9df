"""Small operators on rows built here, odd rows included."""

from __future__ import annotations

from lumberyard.functions.times import reformat_time
from lumberyard.operators import cells as C
from lumberyard.operators import keyed

CELL_SCHEMA = "row_key string, family string, qualifier string, version bigint, value string"


def test_puts_and_deletes_from_tables(spark):
    cells = spark.createDataFrame(
        [("r1", "cf", "q", 1, "a"), ("r1", "cf", "q", 2, "b"), ("r1", "cf", "q", 2, "b"), ("r2", "cf", "q", 5, None)],
        CELL_SCHEMA)
    puts = spark.createDataFrame([("r1", "cf", "q", 2, "B"), ("r1", "cf", "q", 3, "c")], CELL_SCHEMA)
    got = sorted(tuple(r) for r in C.apply_puts(cells, puts).collect())
    assert got == [("r1", "cf", "q", 1, "a"), ("r1", "cf", "q", 2, "B"), ("r1", "cf", "q", 3, "c"),
                   ("r2", "cf", "q", 5, None)]
    keys = spark.createDataFrame([("r1", "cf", "q"), ("r1", "cf", "q"), ("r2", "cf", "q")],
                                 "row_key string, family string, qualifier string")
    got = sorted(tuple(r) for r in C.delete_newest_of(cells, keys).collect())
    assert got == [("r1", "cf", "q", 1, "a")]
    assert C.rowkey_matches(cells, "2$").count() == 1


def test_reformat_time(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("2019-11-30 15:16:17",), ("bad",)], "t string")
    got = df.select(reformat_time(F.col("t"), "yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm:ss").alias("a"),
                    reformat_time(F.col("t"), "yyyy-MM-dd HH:mm:ss", "epoch_ms").alias("b")).collect()
    assert got[0].a == "2019/11/30 15:16:17" and got[0].b == "1575126977000"
    assert got[1].a is None and got[1].b is None


def test_rekey(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("1 p c u 7",)], "line string")
    parts = F.split("line", " ")
    got = keyed.rekey(df, {"province": F.get(parts, 1), "ad": F.get(parts, 4)}, constant="one").collect()
    assert [tuple(r) for r in got] == [("p", "7", 1)]


def test_work_dir_is_stable_and_under_the_checkpoint_folder(spark):
    from lumberyard.session import new_run_dir, work_dir
    first = work_dir(spark)
    assert first == work_dir(spark)
    assert new_run_dir(spark, "x").startswith(first + "/x-")


def test_written_cells_prune_by_key(spark):
    from lumberyard.session import new_run_dir
    rows = [(f"{k:04d}", "cf", "q", 1, "v") for k in range(2000)]
    path = new_run_dir(spark, "cells")
    C.write_cells(spark.createDataFrame(rows, CELL_SCHEMA).repartition(4), path)
    scan = C.rowkey_range(spark.read.parquet(path), "0100", "0110")
    assert sorted(r.row_key for r in scan.collect()) == [f"{k:04d}" for k in range(100, 110)]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(row_key,0100)" in plan
