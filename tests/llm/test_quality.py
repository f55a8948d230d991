"""Quality scores against labels that the model never sees, and the weak-label estimates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from precinct.llm.quality import BAD, GOOD, believe, document_quality, learn, posterior, quality
from precinct.sources.tables import read_table


def test_scores_agree_with_unseen_labels(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = read_table(spark, base, "labels").select("doc_id", "quality")
    rows = document_quality(spark, base).join(labels, "doc_id").collect()
    good, bad = ([r.good for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.995 * len(good) and sum(bad) <= 0.05 * len(bad) and len(bad) > 300


def test_habits_of_labellers_are_recovered():
    rng = np.random.default_rng(4)
    truth = rng.random(40_000) < 0.8
    right = np.array([[0.7, 0.6, 0.8, 0.5], [0.95, 0.97, 0.9, 0.99]])  # of bad and of good documents
    votes = np.where(rng.random((len(truth), 4)) < right[truth.astype(int)], truth[:, None], ~truth[:, None]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    share, habits = posterior(patterns, counts.astype(float))
    assert abs(share - 0.8) < 0.03
    assert np.abs(habits[0, :, BAD] - right[0]).max() < 0.08 and np.abs(habits[1, :, GOOD] - right[1]).max() < 0.03
    assert ((believe(votes, share, habits) > 0.5) == truth).mean() > 0.9


def test_odd_texts_and_empty_tables(spark, documents, data_root):
    model = learn(read_table(spark, f"{data_root}/sf0.01", "documents"))
    texts = [None, "", " ", "!", "word", "the same " * 40_000, "A calm sentence about the sea, told twice. " * 3, "&&& " * 500]
    rows = documents(texts).select("doc_id", quality(spark, F.col("text"), model).alias("q")).orderBy("doc_id").collect()
    assert all(0 <= r.q <= 1 for r in rows) and rows[0].q == rows[1].q and rows[6].q > 0.5 > rows[7].q
    empty = learn(documents([]))
    assert documents(["a"]).select(quality(spark, F.col("text"), empty)).first()[0] == 0.5


def test_clean_texts_of_scripts_that_the_sample_lacks_are_kept(spark, documents, data_root):
    model = learn(read_table(spark, f"{data_root}/sf0.1", "documents"))
    texts = ["今天天气很好，我们一起去公园散步。孩子们在湖边喂鸭子，老人们坐在树下聊天。晚上我们回家做饭，大家都很高兴。", "春天来了。",
             "昨日は友だちと海へ行きました。風が強くて、波が高かったです。夕方には電車で家に帰り、ゆっくり休みました。",
             "هذا اليوم جميل، وذهبنا إلى الحديقة معا. هل تحب القراءة؟ نعم، أحبها كثيرا.", "आज मौसम अच्छा है। हम बगीचे में घूमने गए। बच्चे खेल रहे थे।"]
    rows = documents(texts).select("doc_id", quality(spark, F.col("text"), model).alias("q")).orderBy("doc_id").collect()
    assert all(r.q > 0.5 for r in rows), rows


def test_repeated_rows_and_columns_of_other_names(spark, documents):
    docs = documents([(1, "A calm sentence about the sea, told once. " * 3), (1, "A calm sentence about the sea, told once. " * 3), (2, "&&& ### " * 80)])
    docs = docs.withColumns({"votes": F.lit("x"), "score": F.lit(1), "count": F.lit(2)})
    rows = docs.select("doc_id", quality(spark, F.col("text"), learn(docs)).alias("q")).collect()
    assert len(rows) == 3 and len({r.q for r in rows if r.doc_id == 1}) == 1
