"""Scores texts for toxicity with a recurrent network trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewise.llm.decontaminate import WORD_BYTES
from tilewise.llm.recurrent import Network, trained
from tilewise.llm.storage import without
from tilewise.llm.words import text_slices
from tilewise.sources.tables import read_table

EXAMPLES = 500  # toxic documents that the network learns from, with twice as many others
THRESHOLD = 0.7


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Network | None:
    """Fits the network on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    A bounded sample is drawn by a hash of doc_id: ``examples`` toxic documents and
    twice as many others, whole texts. Only ids are shuffled to draw it. Documents
    without text, label or doc_id are left out. None if either kind is missing.
    """
    with_text = docs.where("text is not null").select("doc_id")
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").join(with_text, "doc_id", "left_semi").distinct()
    chosen = {}
    for toxic, most in ((0, 2 * examples), (1, examples)):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()
        if not part:
            return None
        chosen |= {r.doc_id: toxic for r in part}
    rows = docs.where(F.col("doc_id").isin(list(chosen))).groupBy("doc_id").agg(F.min("text").alias("text")).orderBy("doc_id").collect()
    _, whole = next(text_slices(pa.array([r.text for r in rows], pa.string()), WORD_BYTES, most=1 << 62))
    return trained(whole, np.array([chosen[r.doc_id] for r in rows]))


def with_toxicity(docs: DataFrame, network: Network | None, text: str = "text", column: str = "toxicity") -> DataFrame:
    """Adds each text's score, 0 to 1: that of its most toxic window of words.

    Null and empty texts, and all texts without a network, score 0.
    """
    without(docs, column)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            if shared.value is not None:
                for begin, part in text_slices(batch.column(batch.schema.get_field_index(text)), WORD_BYTES, most=1 << 20):
                    scores[begin : begin + len(part)] = shared.value.document_scores(part)
            yield batch.append_column(column, pa.array(scores, pa.float64()))

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    scored = with_toxicity(docs, train_toxicity(docs, labels), column="score")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
