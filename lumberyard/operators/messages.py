"""Broker message transforms: decoding, rendering, stamping, acknowledgements, flagged JSON.

Broker records have Spark's Kafka row shape (topic, partition, offset, key, value,
timestamp) with key and value already decoded to text.  The same functions work on a
Kafka stream, a file stream of the same schema, or a batch table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumberyard.functions.jsonmaps import END, ends_with_object, last_wins, object_schema, parsed_rows
from lumberyard.functions.text import jtrim


def decode_kafka(raw: DataFrame) -> DataFrame:
    """Kafka source rows (binary key and value) to text key and value."""
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"), "timestamp")


def render(messages: DataFrame) -> DataFrame:
    """``offset--key--value`` with a null key or value written as ``null``."""
    return messages.select(
        "topic", "partition", "offset",
        F.concat(F.col("offset").cast("string"), F.lit("--"), F.coalesce("key", F.lit("null")),
                 F.lit("--"), F.coalesce("value", F.lit("null"))).alias("rendered"))


def stamp(messages: DataFrame) -> DataFrame:
    """Prefix each value with its epoch-ms timestamp and `` - - - ``."""
    return messages.select(
        "topic", "partition", "offset", "key",
        F.concat(F.unix_millis("timestamp").cast("string"), F.lit(" - - - "),
                 F.coalesce("value", F.lit("null"))).alias("value"))


def delivery_counts(messages: DataFrame, ok: str = "delivered") -> DataFrame:
    """Successful, failed and unknown sends per topic."""
    d = F.col(ok)
    return messages.groupBy("topic").agg(
        F.count_if(d).alias("succeeded"), F.count_if(~d).alias("failed"),
        F.count_if(d.isNull()).alias("unknown"))


def publish_records(word_counts: DataFrame, topic: str) -> DataFrame:
    """Word counts as broker records: key = word, value = ``word:count``."""
    return word_counts.select(
        F.lit(topic).alias("topic"), F.col("word").alias("key"),
        F.concat(F.col("word"), F.lit(":"), F.col("count").cast("string")).alias("value"),
        F.lit(None).cast("int").alias("partition"))


def partitioned_by_key(messages: DataFrame, partitions: int = 3, suffix: str = "_by_key") -> DataFrame:
    """Records for new topics in which equal keys share a partition; each record once.

    The partition is a hash of the key alone; records without a key are spread by offset."""
    spread = F.when(F.col("key").isNull(), F.xxhash64("partition", "offset")).otherwise(F.xxhash64("key"))
    return (messages.dropDuplicates(["topic", "partition", "offset"])
            .select(F.concat("topic", F.lit(suffix)).alias("topic"), F.pmod(spread, F.lit(partitions)).cast("int").alias("partition"),
                    "key", "value", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset")))


def flagged_details(messages: DataFrame, flag: str = "Y", keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Records whose JSON value is an object with ``ob_test == flag`` and an object ``detail``.

    ``detail`` comes back as a text map (a repeated field keeps its last occurrence), beside
    the ``keep`` columns; unparsable values are skipped."""
    # A value with text after its object lacks the mark that follows it here.
    parsed = F.from_json(F.concat(F.lit("["), "value", F.lit(END)), object_schema("ob_test:string,detail:map<string,string>"))

    def valid(j):
        first = F.get(j, F.lit(0))
        return ends_with_object(j) & (first.getField("ob_test") == flag) & first.getField("detail").isNotNull()
    return (parsed_rows(messages, list(keep), parsed, valid, "_j")
            .select(*keep, last_wins(F.col("_j")[0]["detail"]).alias("detail")))


def details_to_cells(details: DataFrame, family: str = "cf1") -> DataFrame:
    """Each non-null detail field as a cell under ``detail.rowKey``, version = offset.

    Offsets repeat across partitions, so the record's ``partition`` is kept along;
    :func:`settled_cells` needs it."""
    return (details.where(F.col("detail").getItem("rowKey").isNotNull())
            .select(F.col("detail").getItem("rowKey").alias("row_key"), "partition", "offset",
                    F.explode("detail").alias("qualifier", "value"))
            .where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier",
                    F.col("offset").alias("version"), "value", "partition"))


def settled_cells(cells: DataFrame) -> DataFrame:
    """One value per cell and version: that of the highest partition, in any order of arrival."""
    return (cells.groupBy("row_key", "family", "qualifier", "version")
            .agg(F.max(F.struct("partition", "value")).alias("last"))
            .select("row_key", "family", "qualifier", "version", "last.value"))


def details_to_columns(details: DataFrame, fields: list[str]) -> DataFrame:
    """Trimmed detail fields looked up by name (a comma in a value shifts nothing)."""
    return details.select("partition", "offset",
                          *[jtrim(F.col("detail").getItem(f)).alias(f) for f in fields])


def newest_details(messages: DataFrame, fields: list[str]) -> DataFrame:
    """The newest flagged record (``newest``) of each ``row_key``, by timestamp, partition and offset.

    Its ``fields`` are trimmed; one that it lacks is null, whatever older records had."""
    details = flagged_details(messages, keep=("partition", "offset", "timestamp"))
    row_key = F.col("detail").getItem("rowKey")
    record = F.struct("timestamp", "partition", "offset", *[jtrim(F.col("detail").getItem(f)).alias(f) for f in fields])
    return (details.where(row_key.isNotNull()).groupBy(row_key.alias("row_key")).agg(F.max(record).alias("newest")))
