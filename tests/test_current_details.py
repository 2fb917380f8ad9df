"""The table of newest details per key, fed out of order; the records are made up."""

from __future__ import annotations

import datetime as dt
import json

from lumberyard.streaming import jobs
from lumberyard.streaming.sources import file_stream

SCHEMA = "topic string, partition int, offset bigint, value string, timestamp timestamp"


def record(partition: int, offset: int, second: int, flag: str = "Y", **detail):
    return ("ob_detail", partition, offset, json.dumps({"ob_test": flag, "detail": detail}), dt.datetime(2024, 3, 1, 0, 0, second))


def test_the_newest_record_replaces_older_ones_in_any_order(spark, tmp_path):
    source, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")
    first = [record(0, 5, 9, rowKey="k", name=" new ", age="3"), record(1, 1, 2, rowKey="tie", name="low"),
             record(0, 7, 1, rowKey=" k", uuid="u"), record(0, 8, 1, "N", rowKey="no"), record(0, 9, 1, name="keyless")]
    # Late and repeated records, a tie by time that the partition decides, and one by offset.
    second = [record(3, 9, 8, rowKey="k", name="old", uuid="old"), record(2, 0, 2, rowKey="tie", name="high"),
              record(0, 7, 1, rowKey=" k", uuid="u"), record(0, 8, 1, rowKey=" k", age="\t4")]
    want = [{(" k", None, None, "u", 7), ("k", "new", "3", None, 5), ("tie", "low", None, None, 1)},
            {(" k", None, "4", None, 8), ("k", "new", "3", None, 5), ("tie", "high", None, None, 0)}]
    # The third run reads all records once more.
    for rows, expected in zip([first, second, first + second], [*want, want[1]]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query = jobs.current_details(file_stream(spark, source, SCHEMA), checkpoint, available_now=True)
        query.awaitTermination()
        table = jobs.read_current_details(spark, checkpoint).collect()
        assert len(table) == 3 and {(r["row_key"], r["name"], r["age"], r["uuid"], r["offset"]) for r in table} == expected
