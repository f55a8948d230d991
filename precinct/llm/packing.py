"""Packing tokenised documents into training sequences with little padding.

Bounded-space online packing: a task keeps a fixed number of open sequences, puts each
piece where it fits best and closes the fullest when none has room. What is still open
when a task ends is small, and a second pass packs those leftovers together.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.batches import byte_runs
from precinct.llm.encoders import Vocabulary, encoder
from precinct.sources.tables import read_table
from precinct.storage import write_checkpoint

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 128
SEPARATOR_ID = 0
#: Tasks of the first pass whose leftovers meet in one task of the second.
TASKS_PER_MERGE = 64

PIECE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                          ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"
BATCH_BYTES = 4 << 20

Piece = tuple[int, int, bytes, int]


class OpenSequences:
    """At most ``limit`` sequences with room left; ``close`` gets the pieces of each one finished."""

    def __init__(self, size: int, limit: int, close: Callable[[list[Piece], bool], None]):
        self.size, self.limit, self.close = size, limit, close
        self.room: list[tuple[int, int]] = []  # (free tokens, sequence), least room first
        self.pieces: dict[int, list[Piece]] = {}
        self.opened = 0

    def add(self, piece: Piece) -> None:
        need = len(piece[2]) // 4
        if need == self.size:
            return self.close([piece], False)
        best = bisect_left(self.room, (need, -1))
        if best < len(self.room):
            free, key = self.room.pop(best)
        else:
            if len(self.room) >= self.limit:
                self.close(self.pieces.pop(self.room.pop(0)[1]), False)
            free, key = self.size, self.opened
            self.opened += 1
            self.pieces[key] = []
        self.pieces[key].append(piece)
        if free > need:
            insort(self.room, (free - need, key))
        else:
            self.close(self.pieces.pop(key), False)

    def finish(self) -> None:
        for _, key in self.room:
            self.close(self.pieces.pop(key), True)
        self.room.clear()


def _packed(pieces: Iterator[Piece], size: int, limit: int, first_id: int) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    held = sequences = 0

    def close(members: list[Piece], is_open: bool) -> None:
        nonlocal held, sequences
        offset = 0
        for doc, start, ids, total in members:
            rows.append((doc, start, ids, total, first_id + sequences, offset, is_open))
            offset += len(ids) // 4
        held += 4 * offset
        sequences += 1

    def batch() -> pa.RecordBatch:
        nonlocal held
        out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE_SCHEMA)], schema=PIECE_SCHEMA)
        rows.clear()
        held = 0
        return out

    sequences_open = OpenSequences(size, limit, close)
    for piece in pieces:
        sequences_open.add(piece)
        if held >= BATCH_BYTES:
            yield batch()
    sequences_open.finish()
    if rows:
        yield batch()


def pack(docs: DataFrame, vocabulary_path: str, size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Every token of ``docs`` in exactly one piece: ``doc_id, start, ids, doc_tokens, sequence_id, offset``.

    A document is its text's token ids (none for a null text) and then the separator id.
    One longer than ``size`` fills whole sequences and leaves one shorter piece. ``ids``
    holds the piece's ids as little-endian unsigned 32-bit numbers; pieces of equal
    ``sequence_id`` follow each other by ``offset``. An empty table gives no pieces and a
    repeated row is packed again.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(Vocabulary.read(vocabulary_path))
    width = 4 * size

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(vocabulary.value).ids
        end = np.asarray([SEPARATOR_ID], "<u4").tobytes()

        def pieces() -> Iterator[Piece]:
            for b in batches:
                for a, n in byte_runs(b.column(1)):
                    for doc, text in zip(b.column(0).slice(a, n).to_pylist(), b.column(1).slice(a, n).to_pylist()):
                        all_ids = ids(text or "") + end
                        for at in range(0, len(all_ids), width):
                            yield doc, at // 4, all_ids[at:at + width], len(all_ids) // 4

        return _packed(pieces(), size, open_sequences, TaskContext.get().partitionId() << 32)

    def second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (p for b in batches for p in zip(*(c.to_pylist() for c in b.columns)))
        return _packed(pieces, size, open_sequences, (1 << 62) + (TaskContext.get().partitionId() << 32))

    packed = write_checkpoint(docs.select("doc_id", "text").mapInArrow(first_pass, PIECES), "packed_pieces")
    tasks = F.shiftright("sequence_id", 32)
    leftovers = packed.where("open").select("doc_id", "start", "ids", "doc_tokens", tasks.alias("task"))
    merges = leftovers.select(F.max("task")).first()[0]
    merges = 1 + (merges or 0) // TASKS_PER_MERGE
    # Longest first, so that short pieces fill what is left.
    merged = (leftovers.repartition(merges, "task").sortWithinPartitions(F.length("ids").desc(), "doc_id", "start")
              .drop("task").mapInArrow(second_pass, PIECES))
    return packed.where(~F.col("open")).unionByName(merged).drop("open")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return piece_positions(pack(read_table(spark, base_dir, "documents"), vocabulary))


def piece_positions(packed: DataFrame) -> DataFrame:
    """``packed`` with the ids of each piece reduced to their number and CRC-32."""
    return packed.select("doc_id", "start", F.expr("length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
