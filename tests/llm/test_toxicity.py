"""Toxicity on documents whose labels were never learnt from, and on odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from precinct.llm.toxicity import document_toxicity, fit, learn, toxicity, without_copies
from precinct.sources.tables import read_table


def test_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = read_table(spark, base, "labels").select("doc_id", "toxic")
    found = document_toxicity(spark, base)
    rows = found.join(labels, "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) >= 0.85 * len(toxic) and sum(clean) <= 0.01 * len(clean) and len(clean) > 500


def model_of_insults():
    # Made-up documents; "blorg" stands for an insult.
    rng = random.Random(5)

    def words() -> str:
        return " ".join(f"w{rng.randrange(2000)}" for _ in range(40))

    return fit([(words(), 0) for _ in range(200)] + [(f"{words()} blorg! {words()}", 1) for _ in range(60)])


def test_spans_and_odd_texts(spark, documents):
    texts = ["all is well", "well, Blorg BLORG here. you blorg", None, "", " \n ", "x" * 100_000, "blorg " * 30_000]
    rows = documents(texts).select("doc_id", toxicity(spark, F.col("text"), model_of_insults()).alias("t")).orderBy("doc_id").collect()
    assert [[(s.start, s.end) for s in r.t.spans] for r in rows[:5]] == [[], [(6, 17), (28, 33)], [], [], []]
    assert [r.t.score >= 0.5 for r in rows] == [False, True, False, False, False, False, True]
    assert all(0 <= r.t.score <= 1 for r in rows)


def test_no_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = learn(documents(["a", None]), labels)
    assert documents(["blorg"]).select(toxicity(spark, F.col("text"), model).alias("t")).first().t.score < 0.5


def test_copies_are_learnt_once():
    text = " ".join(f"w{k}" for k in range(100))
    assert without_copies([(text, 1), (text, 0), (text + " x", 1), ("other words", 1), ("", 0)]) == [(text, 1), ("other words", 1), ("", 0)]
