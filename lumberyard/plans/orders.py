"""Join and grouping jobs over customers, orders and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.operators import keyed as ops
from lumberyard.sources.tables import read_table


def left_join_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_name")
    orders = (read_table(spark, data_dir, "orders")
              .where(F.col("o_orderkey") % 10 == 0)
              .select("o_orderkey", "o_custkey", "o_orderstatus"))
    return ops.left_join(customers, orders, "c_custkey", "o_custkey") \
        .select("c_custkey", "c_name", "o_orderkey", "o_orderstatus")


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers left-joined to every tenth order."""
    return left_join_frame(spark, data_dir)


def left_join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left join, then per-customer event counts and event types.

    Both event aggregates come from one aggregation of the events table, so the
    chain adds one join, not two."""
    per_user = ops.per_key_counts_and_types(
        read_table(spark, data_dir, "events").select("user_id", "event_type"),
        "user_id", "event_type")
    base = left_join_frame(spark, data_dir)
    return (base.join(per_user, base["c_custkey"] == per_user["user_id"], "left")
            .select("c_custkey", "c_name", "o_orderkey", "o_orderstatus", "events", "event_types"))


def group_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders as [status, priority, custkey mod 10] records, grouped by the first two."""
    o = read_table(spark, data_dir, "orders")
    rec = o.select(F.array(F.col("o_orderstatus"), F.col("o_orderpriority"),
                           (F.col("o_custkey") % 10).cast("string")).alias("rec"))
    return ops.group_by_prefix(rec, "rec", 2)


# DuckDB statements of the same results, used by the tests (tables as views by name).
LEFT_JOIN_SQL = """
SELECT c.c_custkey, c.c_name, o.o_orderkey, o.o_orderstatus
FROM customer c LEFT JOIN (SELECT * FROM orders WHERE o_orderkey % 10 = 0) o
  ON c.c_custkey = o.o_custkey
"""

LEFT_JOIN_CHAIN_SQL = f"""
WITH e AS (SELECT user_id, count(*) AS events,
                  list_sort(list(DISTINCT event_type) FILTER (WHERE event_type IS NOT NULL)) AS event_types
           FROM events GROUP BY user_id)
SELECT j.c_custkey, j.c_name, j.o_orderkey, j.o_orderstatus, e.events, e.event_types
FROM ({LEFT_JOIN_SQL}) j LEFT JOIN e ON j.c_custkey = e.user_id
"""

GROUP_BY_PREFIX_SQL = """
WITH r AS (SELECT [o_orderstatus, o_orderpriority, CAST(o_custkey % 10 AS VARCHAR)] AS rec
           FROM orders
           WHERE o_orderstatus IS NOT NULL AND o_orderpriority IS NOT NULL AND o_custkey IS NOT NULL)
SELECT rec[1] || '|' || rec[2] AS prefix, list_sort(flatten(list(rec))) AS elements, count(*) AS n
FROM r GROUP BY 1
"""
