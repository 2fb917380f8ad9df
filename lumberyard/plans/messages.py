"""Batch jobs over broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumberyard.operators import messages as ops
from lumberyard.sources.tables import read_table, stored


def stamp_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values prefixed with their epoch-ms timestamp."""
    return ops.stamp(read_table(spark, data_dir, "broker_messages"))


def delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledged, failed and unknown sends per topic."""
    return ops.delivery_counts(read_table(spark, data_dir, "broker_messages"))


def repartition_topics_by_key(spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """All records republished so that those of a key sit in one partition.

    The records are written below the work folder and returned read back; with
    ``bootstrap_servers`` they are also sent to Kafka, each to its partition."""
    records = stored(ops.partitioned_by_key(read_table(spark, data_dir, "broker_messages")), "by_key")
    if bootstrap_servers:
        (records.select("topic", "partition", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).save())
    return records


# DuckDB statements of the same results, used by the tests (tables as views by name).
STAMP_MESSAGES_SQL = """
SELECT topic, partition, "offset", key,
       CAST(epoch_ms("timestamp") AS VARCHAR) || ' - - - ' || coalesce(value, 'null') AS value
FROM broker_messages
"""

DELIVERY_COUNTS_SQL = """
SELECT topic, count(*) FILTER (WHERE delivered) AS succeeded,
       count(*) FILTER (WHERE NOT delivered) AS failed,
       count(*) FILTER (WHERE delivered IS NULL) AS unknown
FROM broker_messages GROUP BY topic
"""

# Which partition a key gets is open; the rest of a republished record is fixed.
REPUBLISHED_SQL = """
SELECT DISTINCT topic || '_by_key' AS topic, key, value, partition AS source_partition, "offset" AS source_offset
FROM broker_messages
"""
