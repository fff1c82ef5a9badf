"""Turns raw documents into packed training sequences.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last return the columns of ``documents``. Stages are joined by Parquet tables in
the cluster's shared folder, so each can be rerun by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm.decontaminate import drop_contaminated
from tilewise.llm.jaccard_join import drop_near_duplicates
from tilewise.llm.packing import pack
from tilewise.llm.quality import drop_low_quality
from tilewise.llm.secret_scan import redact_secrets
from tilewise.llm.storage import stored
from tilewise.llm.tokenizer import tokenizer_file
from tilewise.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are probably of low quality."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that repeat benchmark passages."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def secret_scans(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blanks out credentials; the documents stay."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, laid out in training sequences."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
