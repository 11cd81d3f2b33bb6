"""Stages that keep or drop whole rows: odd ids survive, and texts of no known language go."""

import numpy as np
from pyspark.sql import functions as F

from carechain.llm import language, mixing


def test_mix_keeps_odd_rows(spark):
    # Made-up texts: null, repeated and shared ids, and columns named like those used inside.
    texts = [f"w{k} " * 400 for k in range(6)]
    rows = [(None, texts[0], "a", 1), (None, texts[1], "a", 2), (7, texts[2], "a", 3), (7, texts[3], "a", 4), (8, texts[4], "a", 5), (8, texts[4], "a", 5), (9, None, "a", 6), (9, " ", "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long")
    mixed = mixing.apply_mix(docs, weights=(1,), share=1.0)
    assert mixed.columns == docs.columns
    got = sorted(mixed.collect(), key=str)
    assert got == sorted(docs.filter("copies < 6").collect(), key=str)
    assert mixing.apply_mix(docs.filter("false")).isEmpty()


def test_unknown_languages_go(spark):
    # Made-up words: two languages that are learned, and texts that mix both letter by letter.
    random = np.random.default_rng(5)
    parts = {"xa": ["tho", "ing", "wer", "ath"], "xb": ["eau", "oir", "que", "leu"]}
    text = lambda lang: " ".join("".join(random.choice(parts[lang], 3)) for _ in range(30))
    rows = [(k, text(lang), lang) for k in range(400) for lang in [("xa", "xb")[k % 2]]]
    rows += [(1000 + k, " ".join(parts["xa"][k % 4] + " " + parts["xb"][k % 4] for _ in range(30)), None) for k in range(20)] + [(None, "12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held_out = F.col("doc_id") % 10 == 0
    model = language.train(docs, ~held_out)
    least = language.least_score(docs, model, held_out)
    assert 0.5 < least < 1
    kept = {r["doc_id"] for r in language.drop_unknown(docs, model, least).collect()}
    assert kept == set(range(400))


def test_every_held_out_text_counts_for_the_least_score(spark):
    # Made-up words; one text among many mixes both languages and so is recognised with the lowest score.
    a, b = "thoing wering ", "eauoir queleu "
    rows = [(k, (a, b)[k % 2] * 20, ("xa", "xb")[k % 2]) for k in range(3000)]
    unclear = spark.createDataFrame([(0, a * 12 + b * 8, "xa")], "doc_id long, text string, lang string")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs, F.col("doc_id") < 500)
    clear = language.least_score(docs, model, F.col("doc_id") >= 500)
    for k in range(5):   # whatever its id
        one = unclear.withColumn("doc_id", F.lit(10_000 + k).cast("long"))
        assert language.least_score(docs.unionByName(one), model, F.col("doc_id") >= 500) < clear - 0.1


def test_languages_are_learned_from_every_document(spark):
    # Made-up words: only one document in a thousand has the second word.
    docs = spark.createDataFrame([(k, "rareword" if k == 777 else "common", "xa") for k in range(1000)] + [(5000, "other", "xb")], "doc_id long, text string, lang string")
    seen = []

    class Spy(language.ByteTagger):
        def fit(self, words, labels, weights, **options):
            seen.extend(words)

    real, language.ByteTagger = language.ByteTagger, Spy
    try:
        language.train(docs, F.lit(True))
    finally:
        language.ByteTagger = real
    assert set(seen) == {b"rareword", b"common", b"other"}
