"""Toxic spans and document scores from a chain over words, learnt from labelled documents.

Labels say only whether a document is toxic. Words and word beginnings that toxic
documents have far more often than others mark the tokens to learn from; a linear-chain
conditional random field then learns how such words look and follow each other. Its
marginal probabilities give the offending spans and, together, the document's score.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.batches import byte_runs
from precinct.llm.chain import Chain, marginals, train
from precinct.sources.tables import read_table

#: Labelled documents of each class to learn from at most, and characters of one at most.
SAMPLE_DOCUMENTS = 2000
#: Of those, the documents of each class that remain without copies and near copies at most.
DISTINCT_DOCUMENTS = 800
SAMPLE_CHARS = 20_000
#: Lengths of the word beginnings that are features.
BEGINNINGS = range(3, 9)
#: Evidence (log-likelihood ratio) that a feature belongs to toxic documents.
LEAST_EVIDENCE = 25.0
KEPT_WORDS = 400_000
EDGES = ".,;:!?\"'()[]{}*#%&$<>|-_/«»“”„…"

WORD = re.compile(r"\S+")


def word_features(word: str) -> list[str]:
    """The word without case and outer marks, and its beginnings."""
    bare = word.strip(EDGES).lower()
    return [bare + "$", *(bare[:n] for n in BEGINNINGS if n <= len(bare))] if bare else []


@dataclass
class ToxicityModel:
    """Feature weights of the chain, and how its marginals make a document's score."""

    weights: dict[str, float]
    bias: float
    chain: Chain
    document: np.ndarray


class WordScores(dict):
    """The chain's score of each word, worked out when first met."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= KEPT_WORDS:
            self.clear()
        get = self.model.weights.get
        score = self[word] = self.model.bias + sum(get(f, 0.0) for f in word_features(word))
        return score


def _word_marginals(texts: list[str], scores: WordScores) -> Iterator[np.ndarray]:
    """For each text, the probability that each of its words is toxic."""
    words = [t.split() for t in texts]
    ends = np.cumsum([0, *map(len, words)])
    first = np.zeros(ends[-1] + 1, bool)
    first[ends[:-1]] = True
    flat = np.fromiter(map(scores.__getitem__, itertools.chain.from_iterable(words)), np.float64, ends[-1])
    found, _ = marginals(flat, first[:-1], scores.model.chain)
    for a, b in zip(ends[:-1], ends[1:]):
        yield found[a:b]


def _document_facts(found: np.ndarray) -> list[float]:
    """What a score is made of: the expected toxic words, their share and the surest one."""
    total = float(found.sum())
    return [1.0, np.log1p(total), 10 * total / (len(found) + 20), float(found.max(initial=0.0))]


def without_copies(labelled: list[tuple[str, int]], most: int = DISTINCT_DOCUMENTS) -> list[tuple[str, int]]:
    """At most ``most`` pairs of each label, none of which shares most of its text with another.

    A document copied often would make all its words look typical of its label. Texts with
    an equal smallest hash of their word pairs, for any of four hashes, count as copies.
    """
    kept, seen, counts = [], set(), Counter()
    for text, label in labelled:
        words = text.split()
        pairs = np.array([crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:] or [""])] or [0], np.uint64)
        marks = {(k, int((pairs * np.uint64(2 * k + 2654435761) % np.uint64(4294967291)).min())) for k in range(0, 4000, 1000)}
        if counts[label] < most and not marks & seen:
            kept.append((text, label))
            counts[label] += 1
        seen |= marks
    return kept


def fit(labelled: list[tuple[str, int]]) -> ToxicityModel:
    """A model of ``(text, toxic)`` pairs; without both classes it scores every text low."""
    labelled = without_copies(labelled)
    toxic = np.array([y for _, y in labelled], bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel({}, 0.0, Chain.flat(), np.array([-3.0, 0, 0, 0]))
    words = [t.split() for t, _ in labelled]
    kinds: dict[str, int] = {}
    steps = np.array([kinds.setdefault(w, len(kinds)) for ws in words for w in ws] or [kinds.setdefault("", 0)], np.int64)
    lengths = np.array([len(ws) for ws in words])

    features_of = [word_features(w) for w in kinds]
    counted = [Counter(), Counter()]
    for ws, y in zip(words, toxic):
        counted[int(y)].update({f for w in set(ws) for f in features_of[kinds[w]]})
    rates = [max(1, int((toxic == y).sum())) for y in (False, True)]
    marked = {f for f, n in counted[1].items() if _evidence(n, counted[0][f], rates[1], rates[0]) >= LEAST_EVIDENCE}
    # Rare features say nothing that holds for other documents.
    known = {f: k + 1 for k, f in enumerate(f for f in counted[0] | counted[1] if counted[0][f] + counted[1][f] >= 4)}

    sets = [[0, *(known[f] for f in fs if f in known)] for fs in features_of]
    ends = np.cumsum([0, *map(len, sets)])
    # A word that clean documents use freely is not toxic for sharing its beginning with one that is.
    is_marked = np.array([any(f in marked for f in fs) and _leans(counted[1][fs[0]], counted[0][fs[0]], rates[1], rates[0])
                          for fs in features_of] or [False])
    labels = (is_marked[steps] & np.repeat(toxic, lengths)).astype(np.int64)
    first = np.zeros(len(steps) + 1, bool)
    first[np.cumsum([0, *lengths[:-1]])] = True
    weights, chain = train(steps, first[:-1], labels, np.concatenate([np.array(s) for s in sets]), ends, len(known) + 1)

    model = ToxicityModel({f: float(weights[k]) for f, k in known.items() if abs(weights[k]) > 1e-3}, float(weights[0]), chain, np.zeros(4))
    facts = np.array([_document_facts(m) for m in _word_marginals([t for t, _ in labelled], WordScores(model))])
    model.document = _logistic(facts, toxic.astype(float))
    return model


def _leans(toxic: int, clean: int, toxic_documents: int, clean_documents: int) -> bool:
    """Whether toxic documents have a feature far more often than clean ones."""
    return toxic * clean_documents > 6 * clean * toxic_documents


def _evidence(toxic: int, clean: int, toxic_documents: int, clean_documents: int) -> float:
    """Log-likelihood ratio of a feature's rates in the two classes; 0 unless it leans to toxic documents."""
    if not _leans(toxic, clean, toxic_documents, clean_documents):
        return 0.0
    rate = (toxic + clean) / (toxic_documents + clean_documents)
    return 2 * (toxic * np.log(toxic / (rate * toxic_documents)) + (clean and clean * np.log(clean / (rate * clean_documents))))


def _logistic(facts: np.ndarray, labels: np.ndarray, pull: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton's method; ``pull`` keeps the weights finite."""
    weights = np.zeros(facts.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-facts @ weights))
        slope = facts.T @ (labels - p) - pull * weights
        curve = (facts * (p * (1 - p))[:, None]).T @ facts + pull * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def spans(text: str, found: np.ndarray) -> list[dict]:
    """``start, end`` of each run of words that are more likely toxic than not."""
    out: list[dict] = []
    if found.size and found.max() >= 0.5:
        last = -2
        for k, m in enumerate(WORD.finditer(text)):
            if found[k] >= 0.5:
                if last == k - 1:
                    out[-1]["end"] = m.end()
                else:
                    out.append({"start": m.start(), "end": m.end()})
                last = k
    return out


JUDGED = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """``score`` (0 to 1) and toxic ``spans`` (character offsets) of a text; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)
    kept: list[WordScores] = []

    @F.arrow_udf("struct<score: double, spans: array<struct<start: bigint, end: bigint>>>")
    def judge(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(WordScores(shared.value))
        out = []
        for a, n in byte_runs(texts):
            run = [t or "" for t in texts.slice(a, n).to_pylist()]
            for text, found in zip(run, _word_marginals(run, kept[0])):
                score = 1 / (1 + np.exp(-float(np.dot(_document_facts(found), shared.value.document))))
                out.append({"score": score, "spans": spans(text, found)})
        return pa.array(out, JUDGED)

    return judge(text)


def held_out() -> Column:
    """Rows whose labels are never learnt from, so that they can measure a model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """A model from at most ``sample`` labelled documents of each class that are not held out.

    The smallest hashes of ``doc_id`` choose them. Texts over ``SAMPLE_CHARS`` characters are not
    learnt from; they are scored whole like any other.
    """
    usable = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = None
    for toxic in (0, 1):
        part = usable.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_CHARS))
    # The sample is bounded, so it can go to every task.
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return fit([(r["text"], int(r["toxic"])) for r in rows])


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below one half, with its columns."""
    judged = toxicity(docs.sparkSession, F.col("text"), learn(docs, labels))
    return docs.where(judged["score"] < 0.5)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was kept out of training."""
    docs = read_table(spark, base_dir, "documents")
    model = learn(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(spark, F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", F.col("t.score").alias("score"),
                         (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.spans")
