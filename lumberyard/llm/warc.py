"""Zstandard-compressed WARC archives of web pages, written and read with Spark.

An archive (``.warc.zst``) starts with a skippable frame that holds the compression
dictionary; then comes one frame per record, so a record can be decoded alone.  Spark's
text writer stores the frames on any file system it can reach: the line separator it
puts after each frame is itself an empty skippable frame, which decoders pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.session import new_run_dir
from lumberyard.sources.tables import read_table

FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SEPARATOR = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES = 64 * 1024
SAMPLE_BYTES = 8 * 1024 * 1024
STEP_BYTES = 16 * 1024
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
                 "payload_bytes long, refers_to string, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """SHA-1 of a payload as WARC headers write it: upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _header_text(value: object) -> str:
    """A value fit for one header line: line breaks and percent signs are escaped."""
    return re.sub(r"[%\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value))


def _plain(value: str) -> str:
    return re.sub(r"%([01][0-9A-F]|25|7F)", lambda m: chr(int(m[1], 16)), value)


def record(record_id: str, url: str | None, payload: bytes, payload_digest: str, refers_to: str | None) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{_header_text(record_id)}>", "WARC-Date: 1970-01-01T00:00:00Z",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{payload_digest}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_text(url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{_header_text(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    head, gap, rest = block.partition(b"\r\n\r\n")
    if not gap:
        raise ValueError("a record's headers do not end")
    first, *lines = head.decode("utf-8").split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, rest


def parse_record(data: bytes) -> tuple:
    """Fields of a record after checking its version, lengths and payload digest."""
    version, fields, rest = _headers(data)
    length = int(fields["content-length"])
    if version != "WARC/1.1" or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} does not have the length it states")
    _, http, payload = _headers(rest[:length])
    size, kind = int(http["content-length"]), fields["warc-type"]
    stated = fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or digest(payload) != stated):
        raise ValueError(f"record {fields['warc-record-id']} has a damaged payload")

    def page(name: str) -> str | None:
        return _plain(fields[name][len("<urn:page:"):-1]) if name in fields else None

    uri = fields.get("warc-target-uri")
    return (page("warc-record-id"), kind, None if uri is None else _plain(uri), stated, size,
            page("warc-refers-to"), payload if kind == "response" else None)


def _dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary trained on the first records of an archive; a plain
    excerpt of them where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The archive of some records, frame by frame; the first holds the dictionary."""
    samples, size = [], 0
    for data in records:
        samples.append(data)
        size += len(data)
        if size >= SAMPLE_BYTES:
            break
    if not samples:
        return
    trained = _dictionary([s[:DICTIONARY_BYTES] for s in samples])
    yield DICTIONARY_MAGIC + struct.pack("<I", len(trained)) + trained
    compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained),
                                          write_checksum=True)
    while samples:
        yield compressor.compress(samples.pop(0))
    for data in records:
        yield compressor.compress(data)


def read_archive(content: bytes) -> Iterator[bytes]:
    """The records of an archive, each decoded from a frame of its own."""
    view, at, decoder = memoryview(content), 0, None
    while at < len(view):
        magic = bytes(view[at:at + 4])
        if magic == FRAME_MAGIC:
            if decoder is None:
                decoder = zstandard.ZstdDecompressor()
            # In small steps, since the decoder copies what follows the frame in each.
            frame, data = decoder.decompressobj(), []
            while not frame.eof:
                if at >= len(view):
                    raise ValueError("the archive ends inside a record")
                data.append(frame.decompress(view[at:at + STEP_BYTES]))
                at = min(at + STEP_BYTES, len(view))
            yield b"".join(data)
            at -= len(frame.unused_data)
        elif magic[1:] == DICTIONARY_MAGIC[1:] and 0x50 <= magic[0] <= 0x5F and at + 8 <= len(view):
            size = struct.unpack("<I", view[at + 4:at + 8])[0]
            if at + 8 + size > len(view):
                raise ValueError("the archive ends inside a skippable frame")
            if at == 0 and magic == DICTIONARY_MAGIC:
                trained = zstandard.ZstdCompressionDict(bytes(view[8:8 + size]))
                decoder = zstandard.ZstdDecompressor(dict_data=trained)
            at += 8 + size
        else:
            raise ValueError(f"no frame begins at byte {at}")


def write_archives(pages: DataFrame, path: str, key: str, url: str = "url", html: str = "html",
                   least_bytes: int = 0) -> None:
    """Write one record per row of ``pages``, one archive per task, below the new folder
    ``path``.

    Of records with equal payloads of at least ``least_bytes``, the one with the largest
    ``key`` is stored as a response and the others as revisits of it; smaller ones are
    all responses.  A null page has an empty payload.  Repeated rows of the winning key
    are all responses."""
    own = pages.select(F.col(key).alias("_key"), F.col(url).cast("string").alias("_url"),
                       F.coalesce(F.col(html), F.lit("")).alias("_html"))
    digests = own.where(F.octet_length("_html") >= least_bytes).select("_key", F.sha1("_html").alias("_sha"))
    kept = digests.groupBy("_sha").agg(F.max("_key").alias("_refers_to"), F.count("*").alias("_n")).where("_n > 1")
    revisits = (digests.join(kept, "_sha").where(F.col("_key") < F.col("_refers_to"))
                .select(F.col("_key").alias("_again"), "_refers_to").distinct())
    marked = (own.join(revisits, F.col("_key") == F.col("_again"), "left")
              .select(F.col("_key").cast("string"), "_url", "_html", F.col("_refers_to").cast("string")))

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page, address, text, refers_to in batch.itertuples(index=False, name=None):
                    payload = text.encode("utf-8")
                    yield record(page, address, payload, digest(payload), refers_to)

        ready, size = [], 0
        for frame in frames(records()):
            ready.append(frame)
            size += len(frame)
            if size >= SAMPLE_BYTES:
                yield pd.DataFrame({"frame": ready})
                ready, size = [], 0
        if ready:
            yield pd.DataFrame({"frame": ready})

    # The writer stores the bytes of a string as they are.
    (marked.mapInPandas(archive, "frame binary").select(F.expr("cast(frame AS string)").alias("value"))
     .write.option("lineSep", SEPARATOR).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives below ``path``, validated.  A damaged archive is an error."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                ready, size = [], 0
                for data in read_archive(content):
                    ready.append(parse_record(data))
                    size += len(data)
                    if size >= SAMPLE_BYTES:
                        yield pd.DataFrame(ready, columns=names).astype({"payload_bytes": "int64"})
                        ready, size = [], 0
                if ready:
                    yield pd.DataFrame(ready, columns=names).astype({"payload_bytes": "int64"})

    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0).select("content")
    return files.mapInPandas(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, then report each record as the archives give it back."""
    path = new_run_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path, key="page_id")
    return read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
