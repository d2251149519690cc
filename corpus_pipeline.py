"""Corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes the documents that the stage before it kept. A stage's output
is written as Parquet and read again before the next one starts, so a lost
executor costs at most the work of one stage. What a stage stored on its way
is removed once its output is there, and its input with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.bpe_codec import round_trip
from larder.llm.common import free_name, remove_folders, scratch_folders, stored, table
from larder.llm.decontaminate import decontaminate
from larder.llm.queries import held_out
from larder.llm.secret_scan import redact_secrets
from larder.llm.simhash import drop_near_duplicates
from larder.llm.tokenizer_files import vocabulary_file
from larder.llm.toxicity import toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.5; held-out labels are not used for training."""
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    judged = free_name(docs, "judged")
    scored = docs.withColumn(judged, toxicity(F.col("text"), train_toxicity(docs, labels)))
    return scored.where(F.col(judged)["score"] < 0.5).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates: the one with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without ten consecutive words of any benchmark item."""
    return decontaminate(docs, table(spark, folder, "benchmark"), remove="documents", window_words=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secret values masked and ``n_chars`` brought up to date where a text changed."""
    masked = free_name(docs, "masked")
    changed = ~F.col(masked).eqNullSafe(F.col("text"))
    new = {"text": F.col(masked)}
    if "n_chars" in docs.columns:
        length = F.char_length(masked).cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(changed, length).otherwise(F.col("n_chars"))
    return docs.withColumn(masked, redact_secrets(F.col("text"))).select(
        *[new.get(name, F.col(name)).alias(name) for name in docs.columns]
    )


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids, and whether they decode to its exact text."""
    path = vocabulary_file("byte_bpe_50k.json")
    coded = docs.select("doc_id", "text", round_trip(F.col("text"), path).alias("coded"))
    return coded.select(
        "doc_id",
        (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
        "coded.ids",
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("exact"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs, served = table(spark, folder, "documents"), []
    for name, stage in STAGES:
        with scratch_folders() as made:
            docs = stored(stage(spark, docs, folder), name)
        *helpers, output = made  # the output is stored last
        remove_folders(spark, served + helpers)
        served = [output]
    return docs
