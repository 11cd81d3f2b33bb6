"""From raw documents to training tokens: each stage works on what the one before it kept.

Stages take (spark, docs, path) and return a DataFrame; all but the last return the columns of
``documents``.  Between stages the rows are written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carechain.llm import bpe, exact_dedup, language, mixing, near_dedup
from carechain.llm.jobs import TOKENIZER
from carechain.llm.sampling import remainder
from carechain.llm.sources import materialise, read_table


BATCH_ROWS = 1000   # whole texts are handed to Python in batches of this many, which bounds an executor's memory


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def recognised_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents in which no language is recognised, judged by a tenth of the labelled ones."""
    small_batches(spark)
    held_out = remainder(F.col("doc_id"), 10) == 0
    model = language.train(docs, ~held_out)
    return language.drop_unknown(docs, model, language.least_score(docs, model, held_out))


def without_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep one of each group of documents that are equal but for white space."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep one of each group of documents that share most of their five-word shingles."""
    small_batches(spark)
    return near_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    return mixing.apply_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    small_batches(spark)
    return bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", recognised_languages),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents in ``path``; every result is stored before the next stage."""
    docs = read_table(spark, path, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, path), name.replace(" ", "-"))
    return docs
