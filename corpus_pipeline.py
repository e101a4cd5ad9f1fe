"""Clean a document corpus and pack it into training sequences.

Toxic documents go, one document of each near-duplicate group stays, benchmark text is cut out,
secrets are masked, and what is left is packed. Every stage reads the Parquet table that the one
before it wrote, so a failed run can be looked at, and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmenta.llm.decontamination import remove_benchmark_text
from segmenta.llm.packing import packed_pieces
from segmenta.llm.scratch import saved
from segmenta.llm.secret_scan import redact_secrets
from segmenta.llm.set_join import drop_near_duplicates
from segmenta.llm.toxicity import held_out, learn_lexicon, remove_toxic


def toxicity(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the lexicon learned from the labels table doesn't reject."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out())
    return remove_toxic(docs, learn_lexicon(docs, labels))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group with like sets of word shingles."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the text of the benchmark table."""
    return remove_benchmark_text(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with secrets masked."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of packed sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name)
    return docs
