"""Token counts of whole texts, for sizing a corpus and finding texts over a context length."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.batches import byte_runs
from precinct.llm.encoders import Vocabulary, encoder
from precinct.sources.tables import read_table

CONTEXT_TOKENS = 1024


def token_count(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """The number of tokens of ``text``; a null text counts as empty.

    Only lengths return from Python. Each Arrow batch is encoded in runs of about equal
    bytes, and a long text in chunks cut where no token can span.
    """
    vocabulary = spark.sparkContext.broadcast(Vocabulary.read(vocabulary_path))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        ids = encoder(vocabulary.value).ids
        counts = [len(ids(t)) // 4 for a, n in byte_runs(texts) for t in texts.slice(a, n).to_pylist()]
        return pa.array(np.asarray(counts, np.int64))

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``, repeated rows included."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          token_count(docs.sparkSession, F.col("text"), vocabulary_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context window."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, base_dir, "documents"), vocabulary)
