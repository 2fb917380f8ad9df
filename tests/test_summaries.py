"""Estimates from summaries against exact counts and ranks."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from lumberyard.operators import applog as ops
from lumberyard.plans import applog
from lumberyard.sources.tables import read_table
from lumberyard.session import new_run_dir


def test_rolling_devices_are_close_to_exact_counts(spark, sf_dir):
    devices = defaultdict(set)
    for day, mid in ops.line_devices(applog._kept_lines(spark, sf_dir)).distinct().collect():
        devices[day].add(mid)
    got = {r["log_date"]: r for r in applog.rolling_active_devices(spark, sf_dir).collect()}
    assert got.keys() == devices.keys()
    for day, row in got.items():
        for days, estimate in ((7, row["devices_7d"]), (30, row["devices_30d"])):
            exact = len(set().union(*[devices.get(day - dt.timedelta(i), set()) for i in range(days)]))
            assert abs(estimate - exact) <= 0.1 * exact


def test_a_day_is_added_without_the_lines_of_others(spark, sf_dir_regular):
    lines = read_table(spark, sf_dir_regular, "app_log").select("line_id", "log_date", "line")
    path = new_run_dir(spark, "sketches_test")
    for days in ("log_date <= '2024-03-10'", "log_date > '2024-03-10'", "log_date = '2024-03-05'"):
        applog.add_device_sketches(lines.where(days), path)
    parts = applog.summaries.rolling_active_devices(spark.read.schema(applog.SKETCH_SCHEMA).parquet(path))
    assert {tuple(r) for r in parts.collect()} == {tuple(r) for r in applog.rolling_active_devices(spark, sf_dir_regular).collect()}


def test_loading_times_are_within_one_point_of_rank(spark, sf_dir):
    exact = defaultdict(list)
    base = applog.event_base_frame(spark, sf_dir).select("line_id", "log_date", "vn", "nw").dropDuplicates(["line_id"])
    loads = applog.loading_event_table(spark, sf_dir).where("action = '2' AND loading_time RLIKE '^[0-9]{1,18}$'")
    for row in loads.join(base, "line_id").select("vn", "nw", "loading_time").collect():
        exact[row["vn"], row["nw"]].append(int(row["loading_time"]))
    got = {(r["vn"], r["nw"]): r for r in applog.loading_time_percentiles(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    for key, times in exact.items():
        row, n = got[key], len(times)
        assert row["loads"] == n and row["slowest"] == max(times) and row["p50"] <= row["p90"] <= row["p99"] <= row["slowest"]
        for share, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert sum(t < row[name] for t in times) <= (share + 0.01) * n
            assert sum(t <= row[name] for t in times) >= (share - 0.01) * n
