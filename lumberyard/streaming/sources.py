"""Stream sources: Kafka topics, sockets, and folders of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumberyard.operators.messages import decode_kafka


def file_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Rows of files arriving under ``path`` with a fixed schema."""
    r = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", str(files_per_batch))
    return r.load(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Broker records with text key and value, from ``earliest`` or ``latest``."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topics)
           .option("startingOffsets", starting_offsets)
           .load())
    return decode_kafka(raw)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket (column ``value``)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
