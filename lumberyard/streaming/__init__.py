"""Structured Streaming jobs.

Each builder takes a streaming DataFrame (Kafka, socket or file source), applies the
same operators the batch jobs use, and starts a query with a checkpoint so that a
stopped job resumes where it left off.  Sinks are either Spark's exactly-once file
sink or ``foreachBatch`` handlers written to be idempotent per batch id (a replayed
batch overwrites its own output instead of appending a second copy).
"""
