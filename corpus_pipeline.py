"""Clean a text corpus and pack it for training, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.llm import decontamination, language_id, line_dedup, near_dup, packing
from lumberyard.sources.tables import read_table, stored

#: A document is rejected if even its likeliest language is less probable than this.
LEAST_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in a language the corpus is labelled with.  Texts that are
    null, have no letter or fit no language go."""
    model = language_id.fit(docs.where(~language_id.is_held_out("doc_id")), "doc_id", "text", "lang")
    if model is None:  # nothing to learn from, so nothing to judge by
        return docs
    return (language_id.with_language(docs, model, into="_language", score="_score")
            .where((F.col("_language") != language_id.UNKNOWN) & (F.col("_score") >= LEAST_LANGUAGE_SCORE))
            .select(docs.columns))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut boilerplate lines; documents that consisted of nothing else go."""
    cleaned = line_dedup.without_boilerplate(docs, "doc_id", "source")
    return (cleaned.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dup.without_near_duplicates(docs, "doc_id")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, data_dir, "benchmark"), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences; each piece carries its token ids."""
    encoded = packing.with_token_ids(docs.select("doc_id", "text"), "word_bpe_49k.json", end_id=1).drop("text")
    return packing.pack(stored(packing.cut_documents(encoded), "pieces"), key="doc_id")


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", deduplicate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read back."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
