"""Streaming query builders.  Each returns the started ``StreamingQuery``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lumberyard.functions.text import split_tokens
from lumberyard.operators import applog, clicks, keyed, messages


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def _overwrite_batch(df: DataFrame, path: str, batch_id: int, partition_cols: list[str] | None = None) -> None:
    """Write one micro-batch to ``path/batch_id=<id>``, replacing an earlier attempt."""
    w = df.write.mode("overwrite")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(f"{path}/batch_id={batch_id}")


def clean_route_to_topics(lines: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Validate and route arriving log lines; append kept lines to one folder per topic.

    Each batch is written once per topic under its batch id, overwriting a replayed
    attempt, so a restart neither loses nor doubles a line."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = applog.clean_and_route(batch.select("line_id", "log_date", "line")).persist()
        try:
            for topic in (applog.TOPIC_START, applog.TOPIC_EVENT):
                _overwrite_batch(kept.where(F.col("topic") == topic).drop("topic"),
                                 f"{out_dir}/{topic}", batch_id, ["log_date"])
        finally:
            kept.unpersist()
    w = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def events_to_table(lines: DataFrame, out_dir: str, checkpoint: str,
                    available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Arriving log lines to exploded events, appended to a Parquet table by the
    exactly-once file sink (partitioned by log day)."""
    kept = applog.clean_and_route(lines.select("line_id", "log_date", "line"))
    events = applog.explode_events(applog.event_base_rows(kept))
    w = (events.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", out_dir)
         .partitionBy("log_date"))
    return _trigger(w, available_now, interval).start()


def _complete_table(agg: DataFrame, out_dir: str, checkpoint: str, transform,
                    available_now: bool, interval: str | None) -> StreamingQuery:
    """Store the whole aggregated table after every batch, in a folder of its own.

    A batch is marked as finished once its table is complete, so :func:`read_complete`
    never sees a partial table and an earlier one stays readable if a write fails."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(transform(batch), f"{out_dir}/tables", batch_id)
        _overwrite_batch(batch.sparkSession.range(1), f"{out_dir}/finished", batch_id)
    w = (agg.writeStream.outputMode("complete").foreachBatch(handle)
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, interval).start()


def read_complete(spark, out_dir: str) -> DataFrame:
    """The newest finished table of a stream that stores whole tables."""
    finished = spark.read.schema("id bigint, batch_id bigint").parquet(f"{out_dir}/finished")
    newest = finished.agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{out_dir}/tables/batch_id={newest}")


def running_top_ads(lines: DataFrame, out_dir: str, checkpoint: str, n: int = 3,
                    available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Running click counts in checkpointed state; the top-``n`` ranking is rewritten
    in full after each batch."""
    counts = clicks.click_counts(clicks.parse_click_lines(lines))
    return _complete_table(counts, out_dir, checkpoint, lambda b: clicks.rank_top_ads(b, n),
                           available_now, interval)


def running_word_count(messages_stream: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Word counts since the start of the stream; the complete table after each batch."""
    counts = keyed.token_count(messages_stream, "value", " ", "word")
    return _complete_table(counts, out_dir, checkpoint, lambda b: b, available_now, interval)


def sliding_word_count(messages_stream: DataFrame, out_dir: str, checkpoint: str,
                       size: str = "6 seconds", slide: str = "3 seconds",
                       watermark: str | None = None,
                       available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Word counts per event-time window of ``size`` sliding by ``slide``.

    The whole table is stored after each batch, so all windows stay in state for the
    life of the query and late records still count, whatever the ``watermark``."""
    src = messages_stream
    if watermark:
        src = src.withWatermark("timestamp", watermark)
    words = src.select(F.window("timestamp", size, slide).alias("w"),
                       F.explode(split_tokens(F.col("value"), " ")).alias("word"))
    counts = words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("count"))
    def shape(b: DataFrame) -> DataFrame:
        return b.select(F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "word", "count")
    return _complete_table(counts, out_dir, checkpoint, shape, available_now, interval)


def windowed_delivery_counts(messages_stream: DataFrame, out_dir: str, checkpoint: str,
                             size: str = "10 minutes", watermark: str = "15 minutes",
                             available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Succeeded and failed sends per topic and event-time window.

    Each batch stores the windows it changed; :func:`read_windowed_counts` returns the
    newest counts.  In update mode the state of a window is forgotten once the watermark
    has passed its end; records that come later still are dropped."""
    counts = (messages_stream.withWatermark("timestamp", watermark)
              .groupBy("topic", F.window("timestamp", size).alias("w"))
              .agg(F.count_if("delivered").alias("succeeded"), F.count_if(~F.col("delivered")).alias("failed"))
              .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "succeeded", "failed"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch, out_dir, batch_id)
    w = (counts.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, interval).start()


def read_windowed_counts(spark, out_dir: str) -> DataFrame:
    """Current counts of every window seen so far."""
    stored = spark.read.schema("topic string, window_start timestamp, window_end timestamp, succeeded bigint, "
                               "failed bigint, batch_id bigint").parquet(out_dir)
    newest = F.max_by(F.struct("succeeded", "failed"), "batch_id").alias("n")
    return (stored.groupBy("topic", "window_start", "window_end").agg(newest)
            .select("topic", "window_start", "window_end", "n.succeeded", "n.failed"))


def per_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
              skip_empty: bool = True, available_now: bool = False,
              interval: str | None = None) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on each batch; progress is recorded only after
    the handler returns, so a restart replays an unfinished batch (at-least-once)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if skip_empty and batch.isEmpty():
            return
        handler(batch, batch_id)
    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def batch_word_counts(batch: DataFrame) -> DataFrame:
    """Word counts within one micro-batch, labelled with the batch's UTC day."""
    return (batch.select(F.to_date("timestamp").alias("batch_day"),
                         F.explode(split_tokens(F.col("value"), " ")).alias("word"))
            .groupBy("batch_day", "word").agg(F.count(F.lit(1)).alias("count")))


def batch_sums(batch: DataFrame, value: str, ts: str) -> DataFrame:
    """Sum of ``value`` within one micro-batch, labelled with the batch's UTC day."""
    return (batch.groupBy(F.to_date(ts).alias("batch_day"))
            .agg(F.sum(value).cast("long").alias("total")))


def upsert_key(word):
    """Table key of a word: every ``[`` and ``]`` removed."""
    return F.regexp_replace(word, "[\\[\\]]", "")


def keyed_upsert_counts(messages_stream: DataFrame, table_dir: str, checkpoint: str,
                        available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Running counts per table key, upserted into a keyed table after each batch.

    Counts are kept per key in checkpointed state, so words that share a key add up.
    Update mode emits only keys whose total changed; each batch's rows are stored
    under its batch id (a replay overwrites them), and :func:`read_upserted` returns
    the newest total per key, which is a replace-or-insert by key."""
    words = keyed.tokens(messages_stream, "value", " ", "word")
    counts = words.groupBy(upsert_key(F.col("word")).alias("word")).agg(F.count(F.lit(1)).alias("count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch, table_dir, batch_id)
    w = (counts.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, interval).start()


def read_upserted(spark, table_dir: str) -> DataFrame:
    """Current keyed table: the newest stored total of each key."""
    stored = spark.read.schema("word string, count bigint, batch_id bigint").parquet(table_dir)
    return stored.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def compact_upserted(spark, table_dir: str, through_batch: int, out_dir: str) -> DataFrame:
    """Fold batches ``<= through_batch`` of a keyed table into one snapshot.

    The snapshot (newest total per key, stored under ``through_batch``) is written to
    ``out_dir``; a reader then takes the snapshot plus the later batches, so reads
    stop growing with the number of batches.  Nothing is deleted here."""
    stored = spark.read.schema("word string, count bigint, batch_id bigint").parquet(table_dir)
    snap = (stored.where(F.col("batch_id") <= through_batch)
            .groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
            .withColumn("batch_id", F.lit(through_batch).cast("bigint")))
    snap.write.mode("errorifexists").partitionBy("batch_id").parquet(out_dir)
    return spark.read.schema("word string, count bigint, batch_id bigint").parquet(out_dir)


def render_to_files(messages_stream: DataFrame, out_dir: str, checkpoint: str,
                    available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """``offset--key--value`` renderings appended by the exactly-once file sink."""
    w = (messages.render(messages_stream).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).option("path", out_dir))
    return _trigger(w, available_now, interval).start()


def flagged_to_cells(messages_stream: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Flagged detail records appended as cf1 cells (file sink, exactly-once)."""
    cells = messages.details_to_cells(messages.flagged_details(messages_stream))
    w = (cells.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", out_dir))
    return _trigger(w, available_now, interval).start()


def flagged_to_table(messages_stream: DataFrame, table: str, checkpoint: str,
                     fields: tuple[str, ...] = ("name", "age", "uuid"),
                     available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Flagged detail records appended to a catalog table as trimmed columns."""
    rows = messages.details_to_columns(messages.flagged_details(messages_stream), list(fields))
    w = rows.writeStream.option("checkpointLocation", checkpoint).format("parquet")
    w = _trigger(w, available_now, interval)
    return w.toTable(table)


def current_details(messages_stream: DataFrame, checkpoint: str, fields: tuple[str, ...] = ("name", "age", "uuid"),
                    available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Keep the newest flagged detail record per key in a table that replaces rows in place.

    The table is the query's own state below ``checkpoint``: one row per key, of which Spark
    drops replaced versions while the stream runs (``spark.sql.streaming.minBatchesToRetain``
    sets how many batches back they stay).  A batch read twice changes nothing.
    :func:`read_current_details` returns the table."""
    w = (messages.newest_details(messages_stream, list(fields)).writeStream.outputMode("update").format("noop")
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, interval).start()


def read_current_details(spark, checkpoint: str) -> DataFrame:
    """The table of :func:`current_details` as of its last finished batch."""
    state = spark.read.format("statestore").load(checkpoint)
    # Key and value are structs of one field each, named by Spark.
    key, newest = (F.col(side).getField(state.schema[side].dataType.names[0]) for side in ("key", "value"))
    return state.select(key.alias("row_key"), newest.alias("newest")).select("row_key", "newest.*")


def jdbc_append_handler(url: str, table: str, transform=None, properties: dict[str, str] | None = None):
    """A :func:`per_batch` handler appending each batch (after ``transform``) to a JDBC table."""
    from lumberyard.sources.jdbc import write_table

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_table(transform(batch) if transform else batch, url, table, "append", properties)
    return handle


def publish_stream(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                   available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Stream ``(key, value[, partition])`` records to a Kafka topic."""
    w = (records.writeStream.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, interval).start()
