"""Spelling variants: which words of a corpus are one letter away from a much commoner one.

The vocabulary lies in bidirectional FM-indexes, which keep the range of suffixes that start
with what has been read so far and can lengthen it at either end. Two words that differ by
one letter agree on one half of the word, so one search reads the first half exactly and
goes on over the second with one error, and another does the same from the word's end.
Words that share no half never meet, which lets the vocabulary be split over many indexes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.llm.batches import byte_runs
from precinct.storage import write_checkpoint

#: Letters that make up words; only the plain capitals are lower-cased.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
PLAIN_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times commoner than a variant its form is at least.
COMMONER = 5
#: Distinct words a task counts before it hands them on.
COUNTED_WORDS = 500_000
#: Letters of the words in one index; a larger group of words is dealt over several.
INDEX_LETTERS = 100_000
#: Marks around every word, and after the last one.
END, STOP = "\0", "\1"


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` for every word of the texts that is long and common enough; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for b in batches:
            for start, n in byte_runs(b.column("text")):
                for text in b.column("text").slice(start, n).to_pylist():
                    found.update(LETTERS.findall(text or ""))
                if len(found) > COUNTED_WORDS:
                    yield lowered(found)
                    found.clear()
        yield lowered(found)

    def lowered(found: Counter[str]) -> pa.RecordBatch:
        kept = [(w, n) for w, n in found.items() if len(w) >= least_letters]
        return pa.RecordBatch.from_arrays([pa.array([w.lower() if w.isascii() else w.translate(PLAIN_LOWER) for w, _ in kept], pa.string()),
                                           pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _sorted_rotations(codes: np.ndarray) -> np.ndarray:
    """Where each rotation of ``codes`` starts, in order of the rotations."""
    rank, reach = codes.astype(np.int64), 1
    while True:
        key = rank * (len(codes) + 1) + np.roll(rank, -reach)
        order = np.argsort(key, kind="stable")
        new = np.diff(key[order], prepend=-1) != 0
        rank[order] = np.cumsum(new) - 1
        reach *= 2
        if new.all() or reach >= len(codes):
            return order


class WordIndex:
    """Suffix ranks of a set of distinct words, each with an end mark on both sides, read forwards and backwards."""

    def __init__(self, words: list[str]):
        text = np.frombuffer((END + END.join(words) + END + STOP).encode("utf-32-le"), "<u4")
        self.letters, codes = np.unique(text, return_inverse=True)
        self.size = len(codes)
        #: For both directions, the letter before each rotation with that rotation's rank, in order.
        self.steps = []
        for turned in (codes, codes[::-1]):
            order = _sorted_rotations(turned)
            before = turned[order - 1].astype(np.int64)
            self.steps.append(np.sort(before * self.size + np.arange(self.size)))
        # Read backwards, the k-th end mark from the end stands before the k-th word from the end.
        self.word_at = len(words) - np.cumsum(codes[::-1] == 0)[order]

    def codes(self, text: str) -> np.ndarray:
        """``text`` in the numbers of this index; letters that it lacks get one that matches nothing."""
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        at = np.searchsorted(self.letters, points)
        return np.where(self.letters[np.minimum(at, len(self.letters) - 1)] == points, at, len(self.letters))

    def longer(self, direction: int, low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges after one more letter, a column for each letter: where they start and how wide they are."""
        letters = np.arange(len(self.letters) + 1) * self.size
        lows = np.searchsorted(self.steps[direction], letters + low[:, None])
        return lows, np.searchsorted(self.steps[direction], letters + (low + width)[:, None]) - lows

    def next(self, low: np.ndarray, width: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges after ``letter`` at the right end."""
        lows = np.searchsorted(self.steps[1], letter * self.size + low)
        return lows, np.searchsorted(self.steps[1], letter * self.size + low + width) - lows

    def one_letter_off(self, words: list[str], side: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ``words`` and indexed words that begin with the same half and differ by one letter after it."""
        text = self.codes(END.join(words) + END)
        lengths = np.array([len(w) for w in words])
        starts, halves = np.cumsum(lengths + 1) - lengths - 1, half(lengths, side)

        # The first half is read from its last letter to the end mark before it. Ranks of the
        # other direction follow: ranges of smaller letters lie before.
        low, back, width = (np.full(len(words), v) for v in (0, 0, self.size))
        for done in range(int(halves.max(initial=-1)) + 1):
            at = np.flatnonzero(done <= halves)
            letter = np.where(done < halves[at], text[starts[at] + halves[at] - 1 - done], 0)
            lows, widths = self.longer(0, low[at], width[at])
            cell = np.arange(len(at)), letter
            back[at] += (np.cumsum(widths, axis=1) - widths)[cell]
            low[at], width[at] = lows[cell], widths[cell]

        # The second half is read to its right end; a wrong letter is put in, left out or taken for another.
        own, low, width = np.flatnonzero(width), back[width > 0], width[width > 0]
        off = tuple(np.zeros(0, np.int64) for _ in range(3))
        found = []
        place = starts + halves
        while len(own) or len(off[0]):
            letter, last = text[place[own]], place[own] == starts[own] + lengths[own]
            lows, widths = self.longer(1, low, width)
            others = widths > 0
            others[:, :2] = False  # the marks
            others[np.arange(len(own)), letter] = False
            row, wrong = np.nonzero(others)
            added = own[row], *self.next(lows[row, wrong], widths[row, wrong], letter[row])
            swapped = tuple(c[~last[row]] for c in (own[row], lows[row, wrong], widths[row, wrong]))
            # Of a run of one letter, only the last is left out: the others give the same word.
            left_out = ~last & (letter != text[np.minimum(place[own] + 1, len(text) - 1)])
            off = off[0], *self.next(off[1], off[2], text[place[off[0]]])
            ended = place == starts + lengths
            off = tuple(map(np.concatenate, zip(off, added, swapped, (own[left_out], low[left_out], width[left_out]))))
            off = tuple(c[off[2] > 0] for c in off)
            done = ended[off[0]]
            found.append((off[0][done], self.word_at[off[1][done]]))
            off = tuple(c[~done] for c in off)
            exact = ~last & (widths[np.arange(len(own)), letter] > 0)
            own, low, width = own[exact], lows[exact, letter[exact]], widths[exact, letter[exact]]
            place = place + 1
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def half(length, side: int):
    """Letters of the half that is read exactly: the first of the word (side 0) or of the word turned round (side 1)."""
    return (length + side) // 2


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS, index_letters: int = INDEX_LETTERS) -> DataFrame:
    """``word, near, near_n`` for all pairs of distinct ``words`` that differ by one letter put in, left out or changed.

    A word is looked up among those that share its first half, and again among those that
    share its last. Such groups are dealt over the indexes; one with more letters than an
    index takes is cut into parts, each of which is searched for the words of every part.
    """
    length = F.length("word")
    letters = words.agg(F.sum(length + 1)).first()[0] or 0
    shards = max(1, -(-letters // index_letters))

    def side_half(length: Column) -> Column:
        return F.floor((length + F.col("side")) / 2).cast("int")

    turned = words.select("n", F.posexplode(F.array("word", F.reverse("word"))).alias("side", "turned")).withColumn("length", F.length("turned"))
    # A word asks for its own half and is held for those of words a letter shorter or longer too.
    lengths = F.filter(F.array(F.col("length") - 1, F.col("length"), F.col("length") + 1), lambda l: l >= least_letters)
    halves = F.array_distinct(F.transform(lengths, side_half))
    roles = F.array(F.struct(F.lit(True).alias("asks"), F.array(side_half(F.col("length"))).alias("halves")), F.struct(F.lit(False).alias("asks"), halves.alias("halves")))
    posted = turned.select("side", "turned", "n", F.explode(roles).alias("r")).select("side", "turned", "n", "r.asks", F.explode("r.halves").alias("half"))
    shard = F.pmod(F.xxhash64("half", F.expr("substring(turned, 1, half)")), F.lit(shards))
    posted = write_checkpoint(posted.withColumn("shard", shard), "posted_words")

    sizes = posted.groupBy("side", "shard").agg(F.expr(f"cast(ceil(sum(length(turned) + 1) / {4 * index_letters}) as int)").alias("parts"))
    part = F.pmod(F.xxhash64("turned"), F.col("parts")).cast("int")
    dealt = posted.join(sizes, ["side", "shard"]).withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("side", "shard", F.when(F.col("asks"), F.col("other")).otherwise(F.col("part")).alias("indexed"),
                         F.when(F.col("asks"), F.col("part")).otherwise(F.col("other")).alias("asking"), "turned", "n", "asks")

    def search(group: pa.Table) -> pa.Table:
        side = group.column("side")[0].as_py()
        asks, held = (group.filter(m) for m in (group.column("asks"), pc.invert(group.column("asks"))))
        # A word may be posted for several halves of one shard.
        held = dict(zip(held.column("turned").to_pylist(), held.column("n").to_pylist()))
        words, names = asks.column("turned").to_pylist(), list(held)
        pairs = WordIndex(names).one_letter_off(words, side) if names and words else ([], [])
        return pa.table({"side": pa.array([side] * len(pairs[0]), pa.int32()), "word": pa.array([words[q] for q in pairs[0]], pa.string()),
                         "near": pa.array([names[k] for k in pairs[1]], pa.string()), "near_n": pa.array([held[names[k]] for k in pairs[1]], pa.int64())})

    found = dealt.groupBy("side", "shard", "indexed", "asking").applyInArrow(search, "side int, word string, near string, near_n long")
    back = [F.when(F.col("side") == 1, F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    return found.select(*back, "near_n").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``forms`` (``word, form``) from each word ends; no word may lead back to itself.

    Every round doubles the steps taken at once.
    """
    reached = write_checkpoint(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = write_checkpoint(reached.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word_roots")
        if after.where("moved").isEmpty():
            return after.select("word", "root")
        reached = after.select("word", "root")


def spelling_variants(docs: DataFrame, commoner: int = COMMONER) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of at least six letters that occurs five times.

    ``n_near`` counts the words one letter away. The commonest of them, the first in order
    of code points if several are, is the word's ``form`` if it is ``commoner`` times as
    common; ``root`` follows forms to the last. Only texts matter: repeated rows count again,
    null texts have no words, and an empty table gives no rows.
    """
    words = write_checkpoint(word_counts(docs), "word_counts")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= commoner * F.col("n")
    judged = write_checkpoint(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "word_forms")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
