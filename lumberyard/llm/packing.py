"""Harmonic packing of documents into fixed-length training sequences.

Harmonic packing puts lengths into classes by the reciprocal of the capacity they
need: a bin of class k takes exactly k pieces of at most capacity / k.  Where a
document may be cut, it is cut at those reciprocals (capacity, 1/2, 1/4, ...), so that
k pieces fill a bin exactly.  The bins of a class are filled independently in many
groups; only each group's last, unfinished bin is settled between them, from counts.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from unicodedata import category, is_normalized

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lumberyard.llm.token_counts import byte_letters
from lumberyard.sources.tables import read_table, stored

MAX_WORDS, MAX_OTHERS = 300_000, 50_000
RUNS = re.compile(r"[^\W\d_]+|[\W\d_]+")
KEEP_WHOLE = re.compile("['<\u0130\u03a3]")


class WordEncoder(dict):
    """Token ids of texts, for byte-level tokenizers that drop blanks, ignore case, and
    never join words across blanks or letters with other characters.

    As a mapping, remembers the ids of words as 32-bit integers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.others: dict[str, bytes] = {}
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def whole(self, text: str) -> bytes:
        """Ids of any text, by the whole tokenizer."""
        found = self.others.get(text)
        if found is None:
            if len(self.others) >= MAX_OTHERS:
                self.others.clear()
            found = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            self.others[text] = found
        return found

    def run(self, run: str) -> bytes:
        """Ids of a run of letters, which needs no further splitting, or of others."""
        if not run.isalpha():
            return self.whole(run)
        run = run.lower()
        if not run.isascii():
            run = run.encode("utf-8").decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.model.tokenize(run)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        # Contractions, strings that may be special tokens, letters whose lower case
        # depends on their neighbours and characters that may combine stay whole.
        if KEEP_WHOLE.search(word) or not is_normalized("NFC", word):
            return self.whole(word)
        runs = RUNS.findall(word)
        # Characters newer than Python's tables may be letters and belong to the run beside them.
        if len(runs) > 1 and not word.isascii() and "Cn" in map(category, "".join(r for r in runs if not r.isalpha())):
            return self.whole(word)
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = found = b"".join(map(self.run, runs))
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_ENCODERS: dict[str, WordEncoder] = {}


def with_token_ids(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text", into: str = "ids",
                   tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text``, ended by ``end_id``, in binary column
    ``into`` (little-endian 32-bit integers).  A null or empty text has ``end_id`` alone.

    The tokenizer must drop blanks, since each word is encoded once and remembered."""
    last = int(end_id).to_bytes(4, "little")

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer)
        if path not in _ENCODERS:
            _ENCODERS[path] = WordEncoder(path)
        encoder = _ENCODERS[path]
        for batch in batches:
            texts = ["" if t is None else t for t in batch]
            yield pd.Series([encoder.encode(t) + last for t in texts], dtype=object)

    return docs.withColumn(into, encode(F.col(text)))


def _levels(capacity: int) -> list[int]:
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    return [capacity >> i for i in range(capacity.bit_length())]


def cut_points(n_tokens: Column, capacity: int) -> Column:
    """Array of (start, length) pieces of a document: full sequences first, then the
    remainder at ever smaller reciprocals of the capacity."""
    rest = n_tokens % capacity
    full = F.when(n_tokens >= capacity, F.transform(
        F.sequence(F.lit(0).cast("long"), F.floor(n_tokens / capacity) - 1),
        lambda i: F.struct((i * capacity).alias("start"), F.lit(capacity).cast("long").alias("length"))))
    parts = F.array(*[F.struct((n_tokens - n_tokens % (2 * size)).cast("long").alias("start"),
                               F.lit(size).cast("long").alias("length")) for size in _levels(capacity)[1:]])
    used = F.filter(parts, lambda p: F.floor(rest / p["length"]) % 2 == 1)
    return F.concat(F.coalesce(full, F.slice(parts, 1, 0)), used)


def cut_documents(docs: DataFrame, capacity: int = 2048, ids: str = "ids") -> DataFrame:
    """One row per piece of each document: ``start``, ``length``, the piece's own ``ids``
    and the document's ``doc_tokens``, beside the other columns.  Columns that already
    have these names are replaced."""
    kept = [c for c in docs.columns if c not in {ids, "start", "length", "doc_tokens", "piece"}]
    return (docs.withColumn("doc_tokens", (F.octet_length(ids) / 4).cast("long"))
            .select(*kept, ids, "doc_tokens", F.explode(cut_points(F.col("doc_tokens"), capacity)).alias("piece"))
            .select(*kept, F.col("piece.start").alias("start"), F.col("piece.length").alias("length"), "doc_tokens",
                    F.substring(F.col(ids), (F.col("piece.start") * 4 + 1).cast("int"),
                                (F.col("piece.length") * 4).cast("int")).alias(ids)))


def pack(pieces: DataFrame, key: str, capacity: int = 2048) -> DataFrame:
    """Place pieces into sequences: adds ``sequence_id`` and ``offset`` (the position in
    the sequence).

    ``pieces`` has ``start`` and ``length``, each length a reciprocal power of two of
    ``capacity``; it is read twice, so pass a stored table if it is costly to make.
    Every sequence is full, except that at most one of each smaller power of two
    remains at the end.  Pieces of equal length fill bins in groups dealt by ``key``
    and ``start``; an empty table gives an empty result; repeated rows are placed like
    any others."""
    spark = pieces.sparkSession
    groups = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(key, "start"), F.lit(groups)).cast("int"))
    per_bin = F.lit(capacity) / F.col("length")
    before = Window.orderBy(F.desc("length"), "_group").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy(F.desc("length"), "_group").rowsBetween(Window.unboundedPreceding,
                                                                        Window.unboundedFollowing)
    # One row per class and group: where its full bins and its left-over pieces begin.
    counted = (dealt.groupBy("length", "_group").agg(F.count("*").alias("_n"))
               .withColumn("_bins", F.floor(F.col("_n") / per_bin))
               .withColumn("_over", (F.col("_n") - F.col("_bins") * per_bin).cast("long") * F.col("length"))
               .select(F.col("length").alias("_length"), F.col("_group").alias("_of"), "_bins",
                       F.coalesce(F.sum("_bins").over(before), F.lit(0)).alias("_first_bin"),
                       F.coalesce(F.sum("_over").over(before), F.lit(0)).alias("_first_over"),
                       F.sum("_bins").over(everywhere).alias("_all_bins"),
                       F.sum("_over").over(everywhere).alias("_all_over")))
    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy(key, "start")) - 1
    placed = (dealt.withColumn("_rank", rank.cast("long"))
              .join(counted, (F.col("length") == F.col("_length")) & (F.col("_group") == F.col("_of")))
              .withColumn("_bin", F.floor(F.col("_rank") / per_bin)))
    # Left-over pieces line up by falling length, so each starts at a multiple of its own.
    over = F.col("_first_over") + (F.col("_rank") - F.col("_bins") * per_bin).cast("long") * F.col("length")
    tail = F.col("_all_over") % capacity
    within = F.col("_over_at") % capacity
    # What does not fill a sequence is split at the powers of two that make it up.
    bit = F.length(F.bin(within.bitwiseXOR(tail))) - 1
    in_tail = F.floor(F.col("_over_at") / capacity) == F.floor(F.col("_all_over") / capacity)
    last = F.floor(F.col("_over_at") / capacity) + F.when(
        in_tail, F.bit_count(F.floor(tail / F.pow(F.lit(2.0), bit + 1)))).otherwise(0)
    finished = F.col("_bin") < F.col("_bins")
    return (placed.withColumn("_over_at", over)
            .withColumn("sequence_id", F.when(finished, F.col("_first_bin") + F.col("_bin"))
                        .otherwise(F.col("_all_bins") + last).cast("long"))
            .withColumn("offset", F.when(finished, (F.col("_rank") % per_bin) * F.col("length"))
                        .when(in_tail, within % F.pow(F.lit(2.0), bit)).otherwise(within).cast("long"))
            .select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")], "sequence_id", "offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece with a
    checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = cut_documents(with_token_ids(docs, "word_bpe_49k.json", end_id=1).drop("text"))
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(stored(digests, "pieces"), key="doc_id")
