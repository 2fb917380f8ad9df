"""Physical-plan checks: the plans the jobs rely on at scale."""

from __future__ import annotations

from lumberyard.plans import clicks, ledger, telemetry


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_ads_limits_each_province_before_the_shuffle(spark, sf_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(clicks.top_ads_per_province(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") >= 2, plan


def test_key_range_reaches_the_scan(spark, sf_dir):
    plan = plan_of(ledger.rowkey_range_scan(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(row_key), GreaterThanOrEqual(row_key,03), LessThan(row_key,05202401)]" in plan, plan


def test_salted_scan_does_not_shuffle_telemetry(spark, sf_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(telemetry.salted_range_scan(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan, plan


def test_cell_update_is_one_shuffle(spark, sf_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in (ledger.copy_column, ledger.put_cells, ledger.get_versions, ledger.delete_latest_version):
            plan = plan_of(job(spark, sf_dir))
            assert plan.count("Exchange hashpartitioning") == 1, (job.__name__, plan)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_ledger_pivot_is_one_aggregation_shuffle(spark, sf_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(ledger.ledger_cells_to_rows(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1, plan


def test_hot_device_distinct_count_spreads_by_user(spark, sf_dir):
    """On a wide scan (no spreading), the first shuffle is on (day, device, user)."""
    from lumberyard.operators import applog
    from lumberyard.sources.tables import read_table
    lines = read_table(spark, sf_dir, "app_log").select("line_id", "log_date", "line")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(applog.device_daily_starts(applog.start_log_rows(applog.clean_and_route(lines))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning(" in line]
    assert any("log_date" in e and "mid" in e and "uid" in e for e in exchanges), exchanges


def test_each_json_text_is_parsed_once(spark, sf_dir):
    """A filter on a parsed field must not be pushed down with the parse inlined."""
    from lumberyard.operators import applog, messages
    from lumberyard.plans import applog as jobs
    from lumberyard.sources.tables import read_table
    kept = jobs._kept_lines(spark, sf_dir)
    events = applog.explode_events(applog.event_base_rows(kept))
    expected = {
        "start": (applog.start_log_rows(kept), 1),          # the line
        "base": (applog.event_base_rows(kept), 4),          # the body, then cm; two more for rare texts
        "explode": (events, 9),                             # ... et, each element; three more for rare arrays
        "typed": (applog.event_kind_rows(events, "ad"), 10),  # ... and the element's kv
        "devices": (applog.line_devices(kept), 2),          # start or event form, one per line
        "flagged": (messages.flagged_details(read_table(spark, sf_dir, "broker_messages")), 1),
    }
    for name, (df, n) in expected.items():
        assert plan_of(df).count("from_json(") == n, name
