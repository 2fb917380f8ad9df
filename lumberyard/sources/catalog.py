"""Named tables in the session catalog: publish, list, check and drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace unless it exists (optionally at a shared location)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{loc}")


def publish_table(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Save ``df`` as ``namespace.name`` unless that table exists; return the table."""
    full = f"`{namespace}`.`{name}`"
    df.write.mode("ignore").format("parquet").saveAsTable(full)
    return df.sparkSession.table(full)


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    return [t.name for t in spark.catalog.listTables(namespace)]


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    return spark.catalog.tableExists(name, namespace)


def drop_table(spark: SparkSession, namespace: str, name: str) -> None:
    """Drop the table; an absent table is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
