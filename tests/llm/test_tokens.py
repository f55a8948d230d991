"""Token counts and packed sequences against the tokenizer library itself."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from precinct.llm.encoders import Vocabulary, encoder, safe_chunks
from precinct.llm.packing import OpenSequences, pack, piece_positions
from precinct.llm.token_counts import count_tokens

ODD = ["", None, " ", "\n", "  two  spaces ", " lead", "trail ", "a\n\n b \t c", "it's we'll DON'T 'S", "x<|endoftext|>y z",
       "<|endoftext|>", "日本語 の text", "é ﬁ ½ ² Ⅳ", "a b   c", "🙂🙂 👩‍👩‍👧", "12345 67.89%", "ab" * 5000, "\r\nx\r\n"]


@pytest.fixture(scope="module")
def library(vocabulary_path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_path)


@example("a \ud800")
@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(max_codepoint=0x24F), st.sampled_from(" \n'　é世<|>"), st.characters()), max_size=60))
def test_ids_equal_the_library(text):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    own = encoder(Vocabulary.read(path))
    try:
        expected = own.library.encode(text, add_special_tokens=False).ids
    except TypeError:
        # Half a surrogate pair is no text for the library, so it must be none here either.
        with pytest.raises(TypeError):
            own.ids(text)
    else:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_long_texts_split_without_changing_ids(name, monkeypatch):
    monkeypatch.setattr("precinct.llm.encoders.safe_chunks", lambda t: safe_chunks(t, 40))
    own = encoder(Vocabulary.read(str(Path(os.environ["TOKENIZER_DIR"]) / name)))
    rng = random.Random(5)
    for _ in range(50):
        text = "".join(rng.choice(["word", "It's", " ", " ", "\n", "7", "é", ".", "Zeit"]) for _ in range(120))
        whole = own.library.encode(text, add_special_tokens=False).ids if name.endswith("json") else own.library.encode(text)
        assert np.frombuffer(own.ids(text), "<u4").tolist() == whole


def test_counts(documents, vocabulary_path, library):
    rows = {r.doc_id: r for r in count_tokens(documents(ODD), vocabulary_path, limit=10).collect()}
    for k, text in enumerate(ODD):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[k].n_bytes, rows[k].n_tokens, rows[k].over_limit) == (len((text or "").encode()), want, want > 10)
    assert count_tokens(documents([]), vocabulary_path).count() == 0


def test_packing_keeps_every_id_once(documents, vocabulary_path, library):
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choice(["alpha", "beta", "of", "x1"]) for _ in range(rng.randrange(90))) for _ in range(300)]
    rows = pack(documents(texts).repartition(3), vocabulary_path, size=64, open_sequences=8).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
        assert r.doc_tokens == len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids) + 1
    for k, text in enumerate(texts):
        pieces = sorted(docs[k])
        assert [p[0] for p in pieces] == np.cumsum([0] + [len(p[1]) // 4 for p in pieces])[:-1].tolist()
        ids = np.frombuffer(b"".join(p[1] for p in pieces), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
    for members in sequences.values():
        members.sort()
        assert [m[0] for m in members] == np.cumsum([0] + [m[1] for m in members])[:-1].tolist()
        assert sum(m[1] for m in members) <= 64
    assert sum(len(r.ids) // 4 for r in rows) > 0.9 * 64 * len(sequences)
    assert piece_positions(pack(documents([]), vocabulary_path)).count() == 0


def test_open_sequences_place_best_fit_and_close_the_fullest():
    closed = []
    space = OpenSequences(10, 2, lambda members, is_open: closed.append(([len(m[2]) // 4 for m in members], is_open)))
    for n in (6, 7, 3, 10, 5, 8, 4):
        space.add((0, 0, b"\0" * 4 * n, n))
    space.finish()
    assert closed == [([7, 3], False), ([10], False), ([6], False), ([5, 4], True), ([8], True)]
