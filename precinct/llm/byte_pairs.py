"""Byte-level BPE ids of whole texts, each distinct word of the corpus merged once, and back.

Texts are cut into words by the vocabulary's split pattern and dealt into blocks. A block
lists its distinct words once and every text as the places of its words in that list, so
the commonest word of the corpus counts once a block however often it occurs. Words are
shuffled to the bucket of their hash, where each distinct one is merged once; its ids go
back to the blocks, which put their texts together again by place. Texts stay where their
block was written; only words and ids travel. Decoding looks ids up in the table of token
bytes.
"""

from __future__ import annotations

import base64
import functools
import itertools
import json
import os
import uuid
from collections.abc import Iterator
from pathlib import Path
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.batches import byte_runs
from precinct.sources.tables import read_table
from precinct.storage import output_path

#: How the vocabulary's texts are split into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: Bytes of text whose words make up one bucket, on average.
BUCKET_BYTES = 12 << 20


class _Places(dict):
    """The place of each word in the block's list, given when the word is first met."""

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        return place


def _planes(numbers: np.ndarray) -> bytes:
    """``numbers`` as 32-bit numbers, the lowest bytes of all first: the others are mostly zero and take little room."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def spread(flat: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` at ``places`` end to end; run ``k`` lies between ``ends[k]`` and ``ends[k + 1]``."""
    lengths = ends[places + 1] - ends[places]
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(ends[places] - before, lengths) + np.arange(lengths.sum())]


def _blocks(docs: DataFrame, buckets: int, block_bytes: int) -> DataFrame:
    """``block, doc_id, places`` for every text; ``block, bucket, places, words`` for the words of a block in each bucket."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(SPLIT_PATTERN).findall
        block, held, size, words = TaskContext.get().partitionId() << 33, [], 0, _Places()

        def closed() -> Iterator[pa.RecordBatch]:
            ids = pa.concat_arrays([i for i, _ in held])
            places = pa.array([p for _, ps in held for p in ps], pa.binary())
            yield from pa.table({"block": pa.repeat(block, len(ids)), "bucket": pa.nulls(len(ids), pa.int64()), "doc_id": ids, "places": places,
                                 "words": pa.nulls(len(ids), pa.binary())}).to_batches()
            bucket = np.fromiter((crc32(w.encode()) % buckets for w in words), np.int64, len(words))
            order = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[order], return_index=True)
            lists, names = np.split(order, starts[1:]) if len(found) else [], list(words)
            yield pa.RecordBatch.from_pydict({
                "block": pa.repeat(block, len(found)), "bucket": found, "doc_id": pa.nulls(len(found), ids.type),
                "places": pa.array([compress(_planes(l), 1) for l in lists], pa.binary()),
                "words": pa.array([compress(json.dumps([names[k] for k in l.tolist()]).encode(), 1) for l in lists], pa.binary())})

        for b in batches:
            for start, n in byte_runs(b.column("text"), min(block_bytes, 1 << 20)):
                run = b.slice(start, n)
                found = (split(t or "") for t in run.column("text").to_pylist())
                held.append((run.column("doc_id"), [_planes(np.fromiter(map(words.__getitem__, ws), np.uint32, len(ws))) for ws in found]))
                size += run.column("text").nbytes
                if size >= block_bytes:
                    yield from closed()
                    block, held, size = block + 1, [], 0
                    words.clear()
        if held:
            yield from closed()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(number, f"block long, bucket long, doc_id {kind}, places binary, words binary")


def _stored_by_block(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` written so that what is grouped by ``block`` later need not move again."""
    spark, name = rows.sparkSession, f"word_blocks_{uuid.uuid4().hex}"
    parts = max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (rows.write.bucketBy(parts, "block").options(compression="zstd", path=output_path(spark, "word_blocks")).format("parquet").saveAsTable(name))
    stored = spark.table(name)
    # The catalog forgets the name; the files stay.
    spark.sql(f"DROP TABLE {name}")
    return stored


@functools.lru_cache(maxsize=2)
def _merger(content: bytes):
    """Merges one whole word; the pattern keeps it in one piece."""
    import tiktoken

    return tiktoken.Encoding("vocabulary", pat_str=r"(?s:.+)", mergeable_ranks=_ranks(content), special_tokens={}).encode_ordinary


def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def encode(docs: DataFrame, ranks_path: str, block_bytes: int = BLOCK_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: its text's ids as little-endian unsigned 32-bit numbers.

    A null text counts as empty and gives no ids; repeated rows and repeated or null ids of
    documents each give their row. An empty table gives no rows. Strings of special tokens
    are ordinary text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())
    buckets = -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // bucket_bytes)

    def merged(lists: pa.Table) -> pa.Table:
        words, merge = _Places(), _merger(vocabulary.value)
        rows = [np.array([words[w] for w in json.loads(decompress(l))]) for l in lists.column("words").to_pylist()]
        ids = [np.asarray(merge(w), "<u4") for w in words]
        lengths, flat = np.array([*map(len, ids)]), np.concatenate(ids)
        ends = np.cumsum([0, *lengths])
        return pa.table({"block": lists.column("block"), "places": lists.column("places"),
                         "lengths": pa.array([compress(_planes(lengths[r]), 1) for r in rows], pa.binary()),
                         "ids": pa.array([compress(_planes(spread(flat, ends, r)), 1) for r in rows], pa.binary())})

    blocks = _stored_by_block(_blocks(docs, buckets, block_bytes), buckets)
    lists = blocks.where("bucket is not null").select("block", "bucket", "places", "words")
    listed = lists.groupBy("bucket").applyInArrow(merged, "block long, places binary, lengths binary, ids binary")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def assemble(texts: pa.Table, lists: pa.Table) -> pa.Table:
        places, lengths, flat = (np.concatenate([np.zeros(0, np.int64), *(_numbers(decompress(l)) for l in lists.column(c).to_pylist())]) for c in ("places", "lengths", "ids"))
        at, ends, flat = np.argsort(places), np.cumsum([0, *lengths]), flat.astype("<u4")
        ids = (spread(flat, ends, at[_numbers(p)]).tobytes() for p in texts.column("places").to_pylist())
        return pa.table({"doc_id": texts.column("doc_id"), "ids": pa.array(ids, pa.binary())})

    texts = blocks.where("bucket is null").select("block", "doc_id", "places")
    return texts.groupBy("block").cogroup(listed.groupBy("block")).applyInArrow(assemble, f"doc_id {kind}, ids binary")


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The bytes that ``ids`` of :func:`encode` stand for; null stays null.

    The table of token bytes is as large as the vocabulary, whatever the corpus, so every
    task looks tokens up in its own copy.
    """
    ranks = _ranks(Path(ranks_path).read_bytes())
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = spark.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), np.array([0, *itertools.accumulate(map(len, tokens))])))

    @F.arrow_udf("binary")
    def joined(ids: pa.Array) -> pa.Array:
        flat, ends = table.value
        return pa.array((None if i is None else spread(flat, ends, np.frombuffer(i, "<u4").astype(np.int64)).tobytes()
                         for i in ids.to_pylist()), pa.binary())

    return joined(ids)


def document_byte_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode(read_table(spark, base_dir, "documents"), ranks_path)
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(decode(spark, F.col("ids"), ranks_path), 256).alias("decoded_sha256"))
