"""Ids of whole texts against the tokenizer library, and the way back to the same bytes."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from precinct.llm.byte_pairs import SPLIT_PATTERN, _ranks, decode, document_byte_pairs, encode
from precinct.sources.tables import read_table

ODD = ["", None, " ", "\n", "  two  spaces ", "a\n\n b \t c", "it's we'll DON'T 'S", "x<|endoftext|>y", "日本語 の text", "é ﬁ ½ ² Ⅳ", "🙂🙂 👩‍👩‍👧",
       "ab" * 50_000, " " * 3000 + "x", "same text", "same text", "\r\nx\r\n", "a\x1cb\x85c　d"]


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    import tiktoken

    return tiktoken.Encoding("library", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(Path(ranks_path).read_bytes()), special_tokens={})


@pytest.mark.parametrize("block_bytes, bucket_bytes", [(1, 20_000), (300, 1000), (8 << 20, 16 << 20)])
def test_ids_equal_the_library_and_decode_to_the_text(spark, documents, ranks_path, library, block_bytes, bucket_bytes):
    rng = random.Random(7)
    texts = ODD + ["".join(rng.choice(["word", "Zeit", "It's", " ", " ", "\n", "7", "é", "."]) for _ in range(rng.randrange(80))) for _ in range(200)]
    docs = documents(texts).repartition(3).withColumn("words", F.lit(1)).withColumn("block", F.lit(1))
    rows = encode(docs, ranks_path, block_bytes, bucket_bytes).withColumn("back", decode(spark, F.col("ids"), ranks_path)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.back) == (texts[r.doc_id] or "").encode()


def test_a_block_of_many_words(documents, ranks_path, library):
    text = " ".join(f"{k:x}q" for k in range(70_000))
    (row,) = encode(documents([text]), ranks_path).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)


def test_repeated_ids_and_empty_tables(documents, ranks_path):
    rows = encode(documents([(4, "a b"), (4, "a b"), (4, None)]), ranks_path).collect()
    assert sorted((r.doc_id, len(r.ids)) for r in rows) == [(4, 0), (4, 8), (4, 8)]
    assert encode(documents([]), ranks_path).count() == 0


def test_digests_of_the_documents_table(spark, small, library):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small, "documents").select("doc_id", "text").collect()}
    rows = document_byte_pairs(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
