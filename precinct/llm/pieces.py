"""Sampled segmentations of texts into the pieces of a SentencePiece model, and back.

A word can be cut into pieces in many ways. Filtering forward through the lattice of its
pieces gives each place the total weight of the ways to reach it; sampling backward from
the end then draws one segmentation with the probability that its weight deserves. Draws
depend only on the row's key and the place in its text, so a repeated run repeats them.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.batches import byte_runs
from precinct.llm.encoders import Vocabulary
from precinct.sources.tables import read_table

SPACE = "▁"
#: How much likelier pieces are preferred: 0 draws all segmentations alike, large values the best one.
SHARPNESS = 1.0
#: A longer word is cut after this many characters where no piece can span the cut, and its weights are scaled anew as often.
WORD_CHARS = 64
WORD = re.compile(" +[^ ]*")
#: Bytes of text whose words are drawn together; their tables then fit a processor's cache.
RUN_BYTES = 1 << 18
#: Factor on the weight of each character of a piece. It is the same for every segmentation of a
#: word, so it changes no draw, and keeps the totals of long words within range.
EVEN = 16.0
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PieceVocabulary:
    """The pieces of a model file, with the weight of each.

    A byte-pair model scores a piece by its rank only, so the weight follows Zipf's law:
    the piece of rank ``r`` is taken to be as frequent as ``1 / (r + 3)``. A character without a
    piece is spelled in bytes and weighs as much as the rarest piece. Pieces of spaces only are scored
    behind all others so that they merge last; their rank is their place in the file.
    """

    def __init__(self, content: bytes, sharpness: float = SHARPNESS):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        size = model.get_piece_size()
        self.text: list[bytes] = []
        self.byte_ids = [0] * 256
        self.weights = np.zeros(size)
        self.longest = 1
        beginnings: dict[int, int] = {}
        #: Characters that are neighbours in some piece.
        self.pairs: set[str] = set()
        ranked = 0
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.byte_ids[value] = i
                self.text.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                self.text.append(b"")
            else:
                self.text.append(piece.replace(SPACE, " ").encode())
                ranked += 1
                if SPACE in piece.lstrip(SPACE):
                    continue  # spans words
                rank = -model.get_score(i) if piece.strip(SPACE) else ranked - 1
                self.weights[i] = (3 + rank) ** -sharpness * EVEN ** len(piece)
                self.pairs.update(map("".join, itertools.pairwise(piece.replace(SPACE, " "))))
                self.longest = max(self.longest, len(piece))
                key = 0
                for c in piece:
                    key = (key + ord(c) + 1) * int(MULTIPLIER) % (1 << 64)
                    beginnings.setdefault(key, -1)
                beginnings[key] = i
        self.spelled_weight = (3 + size) ** -sharpness * EVEN
        keys = np.array(list(beginnings), np.uint64)
        order = np.argsort(keys)
        #: Hashes of all beginnings of pieces, and the piece that each one is, or -1.
        self.beginnings, self.pieces = np.append(keys[order], np.uint64(2 ** 64 - 1)), np.append(np.array(list(beginnings.values()), np.int32)[order], np.int32(-1))
        #: Where the hashes with each leading 20 bits start, and how many share them at most.
        self.leading = np.searchsorted(self.beginnings, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)
        self.crowd = int(np.diff(self.leading).max())

    def begins(self, keys: np.ndarray) -> np.ndarray:
        """The number of the first hash in ``beginnings`` that is not below each key."""
        near = self.leading[keys >> np.uint64(44)]
        for _ in range(self.crowd):
            near += self.beginnings[near] < keys
        return near

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` were cut from, without the space put before it."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


class _Lattices:
    """The lattices of many words as one table of arrivals.

    The places between a word's characters are nodes. A piece that ends at a node is an arrival,
    with its share of the node's total weight as a threshold below ``2 ** 32``, so one search finds
    the arrivals of any number of draws. All words are filtered forward together.
    """

    def __init__(self, words: list[str], vocabulary: PieceVocabulary):
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        place = np.arange(len(codes), dtype=np.int32) - starts[word]
        left = lengths[word] - place
        matched = np.where(codes == ord(SPACE), 0x1FFFFF, codes)  # the text's own mark is no space
        matched = np.where(codes == ord(" "), ord(SPACE), matched).astype(np.uint64) + np.uint64(1)

        at, keys, spelled = np.arange(len(codes), dtype=np.int32), np.zeros(len(codes), np.uint64), np.ones(len(codes), bool)
        found = []
        for n in range(1, vocabulary.longest + 1):
            fits = left[at] >= n
            at, keys = at[fits], (keys[fits] + matched[at[fits] + (n - 1)]) * MULTIPLIER
            near = vocabulary.begins(keys)
            fits = vocabulary.beginnings[near] == keys
            at, keys, piece = at[fits], keys[fits], vocabulary.pieces[near[fits]]
            whole = piece >= 0
            found.append((at[whole], np.full(whole.sum(), n, np.int32), piece[whole]))
            if n == 1:
                spelled[at[whole]] = False
        alone = np.flatnonzero(spelled).astype(np.int32)
        found.append((alone, np.ones(len(alone), np.int32), -1 - codes[alone].astype(np.int32)))
        at, n, symbol = (np.concatenate(c) for c in zip(*found))
        weight = np.where(symbol < 0, vocabulary.spelled_weight, vocabulary.weights[np.maximum(symbol, 0)])

        source = at + word[at]
        target = source + n
        place = place[at]
        reach = np.zeros(len(codes) + len(words))
        self.ends = starts[1:] + np.arange(len(words), dtype=np.int32)
        reach[self.ends - lengths] = 1
        longest = int(lengths.max(initial=0))
        by_place = np.argsort(place.astype(np.min_scalar_type(longest)), kind="stable").astype(np.int32)
        cuts = np.cumsum([0, *np.bincount(place, minlength=longest)])
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if k and k % WORD_CHARS == 0:
                # Divide all that ends here or later by the word's total here: no share changes, and long words stay within range.
                ahead = by_place[cuts[max(k - vocabulary.longest, 0)]:a]
                ahead = ahead[place[ahead] + n[ahead] >= k]
                total = reach[source[ahead] - place[ahead] + k]
                weight[ahead] /= total
                nodes, one = np.unique(target[ahead], return_index=True)
                reach[nodes] /= total[one]
            here = by_place[a:b]  # no two of these end at one node
            weight[here] *= reach[source[here]]
            reach[target[here]] += weight[here]

        order = np.argsort(target.astype(np.int64) * (vocabulary.longest + 1) - n)
        self.sources, target, self.symbols = source[order], target[order], symbol[order]
        shares = (weight[order] / np.maximum(reach[target], 1e-300) * 2.0 ** 32).astype(np.int64)
        opens = np.flatnonzero(np.diff(target, prepend=-1))
        so_far = np.cumsum(shares)
        so_far -= np.repeat(so_far[opens] - shares[opens], np.diff(opens, append=len(target)))
        self.thresholds = np.clip(so_far - 1, 0, (1 << 32) - 1).astype(np.uint32)
        self.thresholds[np.append(opens[1:], len(target))[:len(opens)] - 1] = (1 << 32) - 1
        self.first = np.full(len(reach), -1, np.int32)
        self.first[target[opens]] = opens

    def arrivals(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """The arrival that each 32-bit draw picks at its node."""
        chosen = self.first[nodes]
        below = np.flatnonzero(self.thresholds[chosen] < draws)
        while len(below):
            chosen[below] += 1
            below = below[self.thresholds[chosen[below]] < draws[below]]
        return chosen


def _draws(seeds: np.ndarray, step: int) -> np.ndarray:
    """Uniform 32-bit numbers for each seed and step (the finaliser of SplitMix64)."""
    with np.errstate(over="ignore"):
        z = seeds + np.uint64(0x9E3779B97F4A7C15) * np.uint64(step + 1)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(32)).astype(np.uint32)


def _words(text: str, pairs: set[str]) -> list[str]:
    """The text's words, each with the spaces before it; very long ones in parts that no piece spans."""
    words = WORD.findall(" " + text)
    return words if max(map(len, words)) <= WORD_CHARS else [p for w in words for p in _parts(w, pairs)]


def _parts(word: str, pairs: set[str]) -> Iterator[str]:
    a, b = 0, WORD_CHARS
    while b < len(word):
        if word[b - 1:b + 1] not in pairs:
            yield word[a:b]
            a, b = b, b + WORD_CHARS
        else:
            b += 1
    yield word[a:]


def sample_ids(texts: list[str], keys: np.ndarray, vocabulary: PieceVocabulary) -> list[np.ndarray]:
    """One drawn segmentation of each text, as piece ids; equal keys and texts give equal ids."""
    split = [_words(t, vocabulary.pairs) for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(w) for w in split], dtype=np.int64)]).astype(np.int64)
    distinct = list(dict.fromkeys(itertools.chain.from_iterable(split)))
    numbers = dict(zip(distinct, range(len(distinct))))
    lattices = _Lattices(distinct, vocabulary)
    node = lattices.ends[np.fromiter(map(numbers.__getitem__, itertools.chain.from_iterable(split)), np.int32, starts[-1])]
    counts = np.diff(starts)
    with np.errstate(over="ignore"):
        place = np.arange(len(node), dtype=np.uint64) - np.repeat(starts[:-1].astype(np.uint64), counts)
        seeds = np.repeat(keys.astype(np.int64).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93), counts) + place * np.uint64(0xA0761D6478BD642F)

    # Every word steps back by one piece at a time, all words together.
    alive, found, steps = np.arange(len(node), dtype=np.int32), [], np.zeros(len(node), np.int32)
    while len(alive):
        arrival = lattices.arrivals(node[alive], _draws(seeds[alive], len(found)))
        found.append((alive, lattices.symbols[arrival]))
        steps[alive] += 1
        node[alive] = lattices.sources[arrival]
        alive = alive[lattices.first[node[alive]] >= 0]
    last = np.cumsum(steps, dtype=np.int64)
    drawn = np.empty(last[-1] if len(last) else 0, np.int32)
    for step, (words_there, symbols) in enumerate(found, 1):
        drawn[last[words_there] - step] = symbols
    firsts = np.concatenate([[0], last])[starts]

    # Characters without a piece of their own become the ids of their bytes.
    size, spelled = np.ones(len(drawn), np.int32), drawn < 0
    codes, which_code = np.unique(-1 - drawn[spelled], return_inverse=True)
    spellings = [[vocabulary.byte_ids[v] for v in chr(c).encode("utf-8", "surrogatepass")] for c in codes.tolist()]
    size[spelled] = np.array([len(s) for s in spellings], np.int64)[which_code]
    flat = np.repeat(drawn, size)
    flat[np.repeat(spelled, size)] = list(itertools.chain.from_iterable(spellings[c] for c in which_code.tolist()))
    ends = np.concatenate([[0], np.cumsum(size)])[firsts]
    return [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]


def sampled_pieces(spark: SparkSession, key: Column, text: Column, vocabulary_path: str, sharpness: float = SHARPNESS) -> Column:
    """Piece ids of one segmentation of ``text``, drawn by ``key`` (a long); a null text counts as empty.

    A text begins with the space that the model puts before it, so an empty one has one piece.
    """
    vocabulary = spark.sparkContext.broadcast(Vocabulary.read(vocabulary_path))

    @F.arrow_udf("array<int>")
    def encode(keys: pa.Array, texts: pa.Array) -> pa.Array:
        pieces = _pieces(vocabulary.value, sharpness)
        out = []
        for a, n in byte_runs(texts, RUN_BYTES):
            seeds = keys.slice(a, n).to_numpy(zero_copy_only=False)
            out.extend(sample_ids([t or "" for t in texts.slice(a, n).to_pylist()], seeds, pieces))
        ends = np.cumsum([0, *map(len, out)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *out])))

    # Spark repeats a deterministic function for every column that uses its result; this one is costly.
    return encode.asNondeterministic()(F.coalesce(key, F.lit(0)).cast("long"), text)


def joined_pieces(spark: SparkSession, ids: Column, vocabulary_path: str) -> Column:
    """The text that piece ``ids`` were cut from, whichever segmentation was drawn; null for null."""
    vocabulary = spark.sparkContext.broadcast(Vocabulary.read(vocabulary_path))

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        pieces = _pieces(vocabulary.value, SHARPNESS)
        return pa.array((None if not i.is_valid else pieces.decode(i.values.to_numpy()) for i in lists), pa.string())

    return decode(ids)


@functools.lru_cache(maxsize=2)
def _pieces(vocabulary: Vocabulary, sharpness: float) -> PieceVocabulary:
    return PieceVocabulary(vocabulary.content, sharpness)


def segment(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, pieces, lossless``: a drawn segmentation of every text, and whether it gives the text back."""
    spark = docs.sparkSession
    cut = docs.select("doc_id", "text", sampled_pieces(spark, F.col("doc_id"), F.col("text"), vocabulary_path).alias("pieces"))
    back = cut.withColumn("back", joined_pieces(spark, F.col("pieces"), vocabulary_path))
    return back.select("doc_id", "pieces", (F.col("back") == F.coalesce("text", F.lit(""))).alias("lossless"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segment(read_table(spark, base_dir, "documents"), vocabulary).withColumn("n_pieces", F.size("pieces"))
