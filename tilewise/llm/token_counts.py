"""Counts tokens of a byte-level BPE tokenizer without running its merges on most words.

Which vocabulary strings encode alone as one token is proved once per worker by
encoding each of them. Pre-tokens among them count as one; only the others go
through the tokenizer's merges, each distinct one once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewise.llm.storage import without
from tilewise.llm.tokenizer import LETTER, ODD_SPACE, UnitMemo, tokenizer_file
from tilewise.sources.tables import read_table

# White space with the characters after it: no pre-token reaches across such units.
UNIT = re.compile("[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")


class TokenCounter(UnitMemo):
    """Numbers of tokens by unit."""

    plain = re.compile(f"[ \t\n\r!-~{LETTER}]+")
    # How byte-level BPE cuts text of those characters into pre-tokens.
    pre_token = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[0-9]+| ?[^\s0-9{LETTER}]+|\s+(?!\S)|\s+")
    joined = sum

    def __init__(self, definition: str):
        super().__init__(definition)
        strings = [self.tokenizer.decode([i]) for i in range(self.tokenizer.get_vocab_size())]
        alone = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        self.whole = {s for i, (s, e) in enumerate(zip(strings, alone)) if e.ids == [i]}

    def merged(self, pre_token: str) -> int:
        return 1 if pre_token in self.whole else len(self.tokens(pre_token))

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str | None) -> int:
        """Tokens of a text; a null or empty one has none.

        Texts with special-token strings or rare kinds of white space are
        encoded whole, as units are not independent there.
        """
        if not text:
            return 0
        if ODD_SPACE.search(text) or self.special.search(text):
            return self.encoded(text)
        self.trim()
        return sum(map(self.__getitem__, UNIT.findall(text)))


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    """One for each worker process and tokenizer."""
    return TokenCounter(definition)


def with_token_counts(docs: DataFrame, definition: str, text: str = "text", column: str = "n_tokens") -> DataFrame:
    """Adds how many tokens each text has, without begin, end or other added tokens.

    ``definition`` is the content of a byte-level BPE tokenizer file. Null and
    empty texts have 0 tokens; every row is counted by itself.
    """
    without(docs, column)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            memo = counter(shared.value)
            yield batch.append_column(column, pa.array([memo.count(t.as_py()) for t in texts], pa.int64()))

    return docs.mapInArrow(count, T.StructType([*docs.schema.fields, T.StructField(column, T.LongType())]))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = with_token_counts(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
