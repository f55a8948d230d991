"""Near-duplicate groups of documents by the bits of their fingerprints.

A fingerprint has a bit set where most of the text's shingle hashes have it, so texts that
share most shingles differ in few bits. Fingerprints within the maximum distance agree on
some blocks of bits, which brings them together; a table of their distances to fixed
reference fingerprints then discards most pairs, as two fingerprints can be no nearer than
any of their distances differ, and the bits themselves decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.batches import byte_runs
from precinct.operators.components import connected_components
from precinct.sources.tables import read_table
from precinct.storage import write_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Blocks of bits beyond the maximum distance: more make candidates rarer and keys more.
SPARE_BLOCKS = 3
#: Fingerprints of one key compared by one task, on average; larger groups are dealt out in pairs of parts.
PART_ROWS = 4096
TEXT_RUN = 1 << 20

ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Reference fingerprints: rows of a Hadamard matrix, any two of which differ in 32 bits.
PIVOTS = np.array([sum((bin(i & j).count("1") & 1) << j for j in range(64)) for i in range(0, 64, 4)], np.uint64)


def _word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text`` in runs of bounded size."""
    start = 0
    while len(text) - start > TEXT_RUN:
        # Cut before a word, so that none is halved; a run without blanks stays whole.
        cut = start + TEXT_RUN
        while cut < len(text) and text[cut] not in b" \t\n\r\x0b\x0c":
            cut += 1
        yield text[start:cut].split()
        start = cut
    yield text[start:].split()


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set where over half of the shingle hashes (XXH64) have it; 0 without words."""
    from xxhash import xxh64_intdigest

    ones, shingles, words = np.zeros(64, np.int64), 0, []
    for run in _word_runs(text.encode("utf-8", "surrogatepass").translate(ASCII_LOWER)):
        words = words[max(0, len(words) - shingle_words + 1):] + run
        joined = b" ".join(words)
        ends = list(accumulate(map(len, words), lambda a, n: a + 1 + n))
        starts = [0, *(e + 1 for e in ends)]
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1:])], np.uint64)
        shingles += len(hashes)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    if not shingles:
        return xxh64_intdigest(b" ".join(words), HASH_SEED) if words else 0
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a long) of every row; a null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t or "", shingle_words) for a, n in byte_runs(texts) for t in texts.slice(a, n).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.select("doc_id", of("text").alias("fingerprint"))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` with the sets of each pair ``a, b`` joined; every set's root is its smallest member."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(root, up := root[root]):
            root = up


def near_pairs(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``max_bits`` of each other inside each group."""
    distance = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((distance[:, 0], group))
    group, prints, distance = group[order], prints[order], distance[order]
    root, first = np.arange(len(group)), np.arange(len(group))
    for shift in range(1, len(group)):
        # Rows are in order of the first distance: once that differs too much, later rows do too.
        first = first[first + shift < len(group)]
        other = first + shift
        first = first[(group[first] == group[other]) & (distance[other, 0] - distance[first, 0] <= max_bits)]
        if not len(first):
            break
        a, b = first, first + shift
        near = np.abs(distance[a] - distance[b]).max(axis=1) <= max_bits
        a, b = a[near], b[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        root = _merge(root, a[near], b[near])
    linked = root != np.arange(len(root))
    return prints[linked], prints[root[linked]]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Fingerprints that differ in few bits agree on all but that many blocks, so each gets a
    key for every choice of the other blocks. A key's fingerprints meet in one task up to
    ``PART_ROWS``; beyond, every pair of parts does. A task returns no more links than it
    has rows.
    """
    cuts = [round(64 * k / (max_bits + SPARE_BLOCKS)) for k in range(max_bits + SPARE_BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = np.array([sum(c) for c in combinations(blocks, SPARE_BLOCKS)], np.uint64).view(np.int64).tolist()
    keys = prints.select("fingerprint", F.explode(F.array(*(
        F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)))).alias("key"))
    # Keys are counted before their fingerprints meet, so one that many share is dealt out from the start.
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.expr(f"(n + {PART_ROWS - 1}) div {PART_ROWS}")
    keys = keys.join(shared, "key").select("key", "fingerprint", F.pmod(F.xxhash64("fingerprint", F.lit(HASH_SEED)), parts).alias("part"),
                                           F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
    groups = keys.select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("group"), "fingerprint")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.int64), np.empty(0, np.uint64)
        for b in batches:
            group, found = (np.concatenate([h, c.to_numpy().view(h.dtype)]) for h, c in zip(held, b.columns))
            last = int(np.searchsorted(group, group[-1])) if len(group) else 0
            held = group[last:], found[last:]
            yield _links(*near_pairs(group[:last], found[:last], max_bits))
        yield _links(*near_pairs(*held, max_bits))

    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(links, "a long, b long")


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``max_bits`` differing
    bits reach, directly or through others. Texts without words have fingerprint 0 and link
    like any other; equal fingerprints are compared once, however many rows have them. An
    empty table gives no rows.
    """
    marked = write_checkpoint(fingerprints(docs, shingle_words), "fingerprints")
    distinct = write_checkpoint(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "distinct_fingerprints")
    stars = connected_components(link_fingerprints(distinct, max_bits))
    rooted = distinct.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return marked.join(rooted.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The row with the smallest ``doc_id`` of each near-duplicate group, with the columns of ``docs``."""
    dropped = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
