"""Text quality learnt without labels, from heuristics that each see one kind of fault.

Simple labellers vote on every document or abstain. Expectation-maximisation finds how
often each is right from how they agree over the whole corpus, which turns the votes on a
document into a probability. Those probabilities train a linear scorer on hashed patterns
of words, which also judges what no labeller had a rule for.
"""

from __future__ import annotations

import itertools
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.batches import byte_runs
from precinct.sources.tables import read_table

#: Documents whose word patterns the scorer learns from at most, and characters of one at most.
SAMPLE_DOCUMENTS = 4000
SAMPLE_CHARS = 20_000
BUCKETS = 512
#: Words that a short text is taken to have beside its own, all neutral.
NEUTRAL_WORDS = 5
KEPT_WORDS = 300_000

GOOD, BAD, ABSTAINS = 1, 0, 2
#: Each labeller's measure with the range it calls good and the range it calls bad.
LABELLERS = {
    "capitals among letters": ((0.0, 0.2), (0.5, 1.0)),
    "marks among characters": ((0.0, 0.06), (0.1, 1.0)),
    "words ending in several marks": ((0.0, 0.05), (0.2, 1.0)),
    "words without letters or digits": ((0.0, 0.05), (0.15, 1.0)),
    "words equal to the one before": ((0.0, 0.05), (0.2, 1.0)),
    "different words among all": ((0.3, 1.0), (0.0, 0.15)),
    "words per sentence": ((3.0, 40.0), (80.0, np.inf)),
}
SENTENCE_ENDS = (".", "!", "?", "…")
#: Closing marks of other scripts and their Latin counterparts.
LATIN_MARKS = str.maketrans({
    "。": ".", "．": ".", "।": ".", "۔": ".", "።": ".", "！": "!", "？": "?", "؟": "?", "、": ",", "，": ",", "،": ",", "；": ";", "؛": ";",
    "：": ":", "」": '"', "』": '"', "）": ")"})
#: Where scripts without blanks get them: after a mark, and after each two letters inside a run of Chinese or Japanese ones.
UNSPACED = re.compile("[。．！？、，；：」』）]+(?=[^\\s。．！？、，；：」』）])|[\u3040-\u30ff\u3400-\u9fff]{2}(?=[\u3040-\u30ff\u3400-\u9fff])")
#: Words below which every labeller abstains.
LEAST_WORDS = 20


class _Shapes(dict):
    """The hash of each word shape: its case and its first two closing marks."""

    def __missing__(self, shape: str) -> int:
        number = self[shape] = crc32(shape.encode("utf-8", "surrogatepass"))
        return number


class _Words(dict):
    """A number for each word, and what is measured of it under that number."""

    def __init__(self):
        super().__init__()
        self.facts, self.shapes = array("f"), array("q")
        self.shape_numbers = _Shapes()

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        if word.isalpha():
            letters, marks, tail, bare = len(word), 0, "", word
        else:
            letters = sum(map(str.isalpha, word))
            marks = len(word) - sum(map(str.isalnum, word))
            bare = word[:-1] if marks == 1 and not word[-1].isalnum() else word.rstrip("".join({c for c in word if not c.isalnum()}))
            tail = word[len(bare):].translate(LATIN_MARKS)
        capitals = 0 if word.islower() else sum(map(str.isupper, word))
        self.facts.extend((letters, capitals, marks, len(tail) > 1 and bare != "", marks == len(word), tail[:1] in SENTENCE_ENDS and bare != ""))
        case = "A" if capitals > 1 and capitals == letters else "a" if letters else "0" if bare else ""
        self.shapes.append(self.shape_numbers[case + tail[:2]])
        return number

    def forget(self) -> None:
        self.clear()
        del self.facts[:], self.shapes[:]


@dataclass
class _Measured:
    """One run of texts: labeller votes of each, and the hashed word patterns of all end to end."""

    votes: np.ndarray
    patterns: np.ndarray
    lengths: np.ndarray


def _measure(texts: list[str], words: _Words) -> _Measured:
    if len(words) > KEPT_WORDS:
        words.forget()
    split = [(t if t.isascii() else UNSPACED.sub(r"\g<0> ", t)).split() for t in texts]
    lengths = np.array([len(ws) for ws in split])
    ids = np.fromiter(map(words.__getitem__, itertools.chain.from_iterable(split)), np.int64, lengths.sum())
    facts, shapes = np.array(words.facts, np.float32).reshape(-1, 6), np.array(words.shapes, np.int64)
    ends = np.cumsum([0, *lengths])
    first = np.zeros(len(ids) + 1, bool)
    first[ends[:-1]] = True
    first = first[:-1]
    before = np.concatenate([[-1], ids[:-1]])
    same = (ids == before) & ~first

    def summed(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[ends])

    letters, capitals, marks, tails, bare, stops = (summed(facts[ids, k]) for k in range(6))
    n = np.maximum(lengths, 1)
    different = np.array([len(np.unique(ids[a:b])) for a, b in zip(ends[:-1], ends[1:])])
    measures = [capitals / np.maximum(letters, 1), marks / np.maximum([len(t) for t in texts], 1), tails / n, bare / n, summed(same) / n,
                different / n, n / np.maximum(stops, 1)]
    votes = np.full((len(texts), len(LABELLERS)), ABSTAINS, np.int8)
    for k, (value, (good, bad)) in enumerate(zip(measures, LABELLERS.values())):
        votes[(value >= good[0]) & (value <= good[1]), k] = GOOD
        votes[(value >= bad[0]) & (value <= bad[1]), k] = BAD
    votes[lengths < LEAST_WORDS] = ABSTAINS
    shapes = shapes[ids]
    patterns = (shapes * 31 + np.where(first, 7, np.concatenate([[0], shapes[:-1]])) * 17 + same * 7919) % BUCKETS
    return _Measured(votes, patterns, lengths)


def votes(text: Column) -> Column:
    """One digit for each labeller: 1 good, 0 bad, 2 abstains; a null text counts as empty."""
    kept = _Words()

    @F.arrow_udf("string")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array("".join(map(str, v)) for run in _text_runs(texts) for v in _measure(run, kept).votes.tolist())

    return vote(text)


def _text_runs(texts: pa.Array) -> Iterator[list[str]]:
    for a, n in byte_runs(texts):
        yield [t or "" for t in texts.slice(a, n).to_pylist()]


def posterior(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """How common good documents are, and ``[class, labeller, vote]``, each labeller's habits in each class.

    ``patterns`` holds every combination of votes that occurs and ``counts`` how many documents have
    it. The first guess is the majority of the votes, which also fixes which class is which.
    """
    good = (patterns == GOOD).sum(axis=1) + 0.5
    bad = (patterns == BAD).sum(axis=1) * 2 + 0.5  # a fault shows to few labellers
    belief = good / (good + bad)
    share, habits = 0.5, np.zeros((2, patterns.shape[1], 3))
    for _ in range(rounds):
        weights = np.stack([(1 - belief) * counts, belief * counts])
        share = float((weights[1].sum() + 1) / (counts.sum() + 2))
        for v in range(3):
            habits[:, :, v] = weights @ (patterns == v) + 0.1
        habits /= habits.sum(axis=2, keepdims=True)
        belief = believe(patterns, share, habits)
    return share, habits


def believe(patterns: np.ndarray, share: float, habits: np.ndarray) -> np.ndarray:
    """The probability that a document with each combination of votes is good."""
    # An abstention says how long a text is, not how good, so it counts for nothing.
    odds = np.log(habits[1]) - np.log(habits[0])
    odds[:, ABSTAINS] = 0
    total = np.log(share / (1 - share)) + odds[np.arange(patterns.shape[1]), patterns].sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


@dataclass
class QualityModel:
    """Weights of hashed word patterns, and what a text without words gets.

    Patterns that no text of the sample has weigh what a word of the sample weighs on average,
    so a text of an unknown kind is judged like most others and not like an empty one.
    """

    weights: np.ndarray
    bias: float

    def scores(self, measured: _Measured) -> np.ndarray:
        ends = np.cumsum([0, *measured.lengths])
        sums = np.diff(np.concatenate([[0], np.cumsum(self.weights[measured.patterns])])[ends])
        return 1 / (1 + np.exp(-np.clip(self.bias + sums / (measured.lengths + NEUTRAL_WORDS), -30, 30)))


def fit(texts: list[str], share: float, habits: np.ndarray, pull: float = 0.01) -> QualityModel:
    """A logistic scorer of hashed word patterns for the labellers' posterior probabilities."""
    if not texts:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    measured = _measure(texts, _Words())
    target = believe(measured.votes.astype(int), share, habits)
    row = np.repeat(np.arange(len(texts)), measured.lengths)
    rates = np.bincount(row * BUCKETS + measured.patterns, minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)
    rates = np.column_stack([rates / (measured.lengths + NEUTRAL_WORDS)[:, None], np.ones(len(texts))])
    weights = np.zeros(BUCKETS + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rates @ weights, -30, 30)))
        curve = (rates * (p * (1 - p))[:, None]).T @ rates + pull * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, rates.T @ (target - p) - pull * weights)
    patterns, bias = weights[:-1], float(weights[-1])
    met = np.bincount(measured.patterns, minlength=BUCKETS)
    return QualityModel(np.where(met > 0, patterns, patterns @ met / max(1, met.sum())), bias)


def learn(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """A model of ``docs``: votes are counted over every document, the scorer learns from at most ``sample``.

    The smallest hashes of ``doc_id`` choose those; texts over ``SAMPLE_CHARS`` characters are not learnt from,
    but vote and are scored whole like any other.
    """
    # One row for each combination of votes: at most 3 to the power of the number of labellers.
    rows = docs.select(votes(F.col("text")).alias("votes")).groupBy("votes").count().collect()
    if not rows:
        return fit([], 0.5, np.zeros(0))
    share, habits = posterior(np.array([[int(v) for v in r["votes"]] for r in rows]), np.array([r["count"] for r in rows], float))
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_CHARS)).join(F.broadcast(chosen), "doc_id")
    return fit([r["text"] for r in texts.orderBy("doc_id").limit(sample).collect()], share, habits)


def quality(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """The probability that a text is good.

    A null text counts as empty. An empty text has only the model's bias to go by, which is below
    one half on most corpora, so filters drop it. Equal texts score alike, repeated or not.
    """
    shared = spark.sparkContext.broadcast(model)
    kept = _Words()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(_measure(run, kept)) for run in _text_runs(texts))]))

    return score(text)


def without_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are more likely good than bad, with its columns."""
    return docs.where(quality(docs.sparkSession, F.col("text"), learn(docs)) >= 0.5)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document and whether it is good enough to train on."""
    docs = read_table(spark, base_dir, "documents")
    scored = docs.select("doc_id", quality(spark, F.col("text"), learn(docs)).alias("score"))
    return scored.withColumn("good", F.col("score") >= 0.5)
