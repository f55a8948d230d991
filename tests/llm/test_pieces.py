"""Sampled segmentations: lossless, reproducible, and drawn by their weights."""

from __future__ import annotations

import functools
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from precinct.llm.pieces import EVEN, PieceVocabulary, sample_ids, segment

PATH = str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")
ODD = ["", " ", "a", " a  b ", "▁x▁▁ y▁", "日本 語🙂", "\n\t\r", "é" * 500, "▁" * 450, "x" * 64 + "▁", "\x00\x01", "long " * 9000, "<s> </s> <0x41>"]


@functools.cache
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary(Path(PATH).read_bytes())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.characters(), st.sampled_from(" ▁aeint"))), max_size=5), st.integers(-2 ** 63, 2 ** 63 - 1))
def test_decoding_is_lossless(texts, key):
    found = sample_ids(texts, np.full(len(texts), key), vocabulary())
    assert [vocabulary().decode(i) for i in found] == texts


def test_draws_depend_on_key_and_text_only():
    texts = ["some words to be cut in many ways", "another text", "some words to be cut in many ways"] * 20
    keys = np.arange(60)
    together = sample_ids(texts, keys, vocabulary())
    alone = [sample_ids([t], np.array([k]), vocabulary())[0] for t, k in zip(texts, keys)]
    assert all(np.array_equal(a, b) for a, b in zip(together, alone))
    assert len({tuple(i.tolist()) for i in together[::3]}) > 5


@pytest.mark.parametrize("text", ["then", "        a"])
def test_frequencies_follow_the_weights(text):
    known = vocabulary()
    weights = {known.text[i].decode(errors="replace"): known.weights[i] / EVEN ** len(known.text[i]) for i in np.flatnonzero(known.weights)}

    def ways(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in weights:
                for tail, w in ways(rest[n:]):
                    yield (rest[:n], *tail), w * weights[rest[:n]]

    every = dict(ways(" " + text))
    total, drawn = sum(every.values()), 40_000
    seen = Counter(tuple(known.text[i].decode() for i in ids) for ids in sample_ids([text] * drawn, np.arange(drawn), vocabulary()))
    assert set(seen) <= set(every) and len(seen) > 3
    assert all(abs(seen[k] / drawn - w / total) < 0.012 for k, w in every.items())


def test_pieces_span_every_place_of_a_long_word():
    known, word, drawn = vocabulary(), "the" * 70, 3000
    ends = np.zeros(len(word) + 2)
    for ids in sample_ids([word] * drawn, np.arange(drawn), known):
        ends[np.cumsum([len(known.text[i]) for i in ids])] += 1 / drawn
    for phase in range(3):
        shares = ends[30 + phase:180:3]
        assert shares.max() < 1 and np.ptp(shares) < 0.08


def test_documents(documents):
    rows = segment(documents([None, *ODD]), PATH).orderBy("doc_id").collect()
    assert all(r.lossless for r in rows) and len(rows) == len(ODD) + 1 and rows[0].pieces == rows[1].pieces
    assert segment(documents([]), PATH).count() == 0
