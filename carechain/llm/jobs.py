"""The corpus operators as jobs ``job(spark, path)`` over a folder of ``<table>.parquet``.

Each returns compact results (ids, counts, digests); the operators' own outputs are richer.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carechain.llm import bpe, chat, exact_dedup, language, licenses, mixing, near_dedup, pii, topk, toxicity, url_rules
from carechain.llm.sampling import remainder
from carechain.llm.sources import read_table

TOKENIZER = "word_bpe_49k.json"
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format turn rows (conv_id, turn, role, text) and digest what is read back from the output."""
    records = turns.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    read = chat.format_records(records).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, path, "documents")
    fold = remainder(F.col("doc_id"), 3)
    model = language.train(docs, fold != 1)
    return language.predict(docs, model).select("doc_id", (fold == 1).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = pii.find_personal_data(read_table(spark, path, "documents"))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, path, "documents"), words=4, percent=80)


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, fold = read_table(spark, path, "documents"), remainder(F.col("doc_id"), 5)
    model = toxicity.train(docs, read_table(spark, path, "labels"), fold != 0)
    return toxicity.score(docs, model).select("doc_id", (fold == 0).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """Words that a mix of the sources takes of every document."""
    return mixing.mix(read_table(spark, path, "documents"))


def exact_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_dedup.duplicate_groups(read_table(spark, path, "documents"))


def page_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return url_rules.judge(read_table(spark, path, "pages"), url_rules.rule_table(spark, URL_RULES))


def document_tokens(spark: SparkSession, path: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text.

    ``tokenizer_folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return bpe.tokenize(read_table(spark, path, "documents"), os.path.join(folder, TOKENIZER), digests=True)


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The ten best matches of every hundredth vector."""
    return topk.top_k(read_table(spark, path, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Licences that every document states, and how strictly they bind."""
    found = licenses.find_licenses(read_table(spark, path, "documents"))
    base = F.filter("notices", lambda n: n["base"])

    def labels(notices: str | Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    places = F.transform("base", lambda n: n["word"])
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels("base").alias("base_labels"), labels("notices").alias("labels"), F.col("strictness").alias("score"))
