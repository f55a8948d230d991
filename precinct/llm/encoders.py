"""Exact token ids from a public tokenizer file, quick enough for a whole corpus.

A tokenizer that splits text before merging never merges across a single space between
two non-blank characters, so a text can be cut there and every word encoded on its own.
Words repeat, so each worker keeps the ids of the words it has met. Words of Latin script
that are new are merged by the quicker of two libraries over the same vocabulary; any
other word, and any text with unusual blanks, goes to the tokenizer file's own library.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np

#: Characters of a text encoded at once; a longer text is cut at safe spaces.
CHUNK_CHARS = 1 << 19
#: Words whose ids one worker keeps (about 60 MB).
KEPT_WORDS = 250_000

SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
BEYOND_LATIN = re.compile("[^\\t\\n\\r\\x20-\\x7e\\xa1-\\u024f]")

# The split pattern of byte-level BPE vocabularies, in the form that never backtracks.
BYTE_BPE_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file's content, small enough to send to every executor."""

    kind: str
    content: bytes = field(compare=False)
    digest: str

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        content = Path(path).read_bytes()
        return cls(Path(path).suffix, content, hashlib.sha256(content).hexdigest())


def safe_chunks(text: str, limit: int = CHUNK_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``limit`` characters, each but the first starting at a safe space."""
    start = 0
    while len(text) - start > limit:
        cut = SAFE_SPACE.search(text, start + limit)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class _UnusualBlanks(Exception):
    pass


class _WordIds(dict):
    """Ids (little-endian 32-bit) of each word after ``lead``, encoded when first met."""

    def __init__(self, lead: str, encode):
        super().__init__()
        self.lead, self.encode = lead, encode

    def __missing__(self, word: str) -> bytes:
        if word and (word[0].isspace() or word[-1].isspace()) or self.lead and not word:
            raise _UnusualBlanks
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self[word] = np.asarray(self.encode(self.lead + word), "<u4").tobytes()
        return ids


class ByteBpeEncoder:
    """Ids of a ``tokenizers`` JSON file, equal to the library's own for every text."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(content)
        model = json.loads(content)
        self.special = [t["content"] for t in model["added_tokens"]]
        self.quick = _byte_bpe_ranks(model)
        self.heads, self.words = _WordIds("", self._merge), _WordIds(" ", self._merge)

    def _merge(self, word: str) -> list[int]:
        if self.quick is None or BEYOND_LATIN.search(word) or any(s in word for s in self.special):
            return self.library.encode(word, add_special_tokens=False).ids
        return self.quick.encode_ordinary(word)

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        return b"".join(self._chunk(c) for c in safe_chunks(text))

    def _chunk(self, chunk: str) -> bytes:
        head, *words = chunk.split(" ")
        try:
            if self.quick is None:
                raise _UnusualBlanks
            return self.heads[head] + b"".join(map(self.words.__getitem__, words))
        except _UnusualBlanks:
            return np.asarray(self.library.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()


def _byte_bpe_ranks(model: dict):
    """A quick encoder over the same vocabulary, or None where its ids could differ."""
    split = model["pre_tokenizer"] or {}
    plain = (model["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and model["model"]["type"] == "BPE"
             and not any(model["model"].get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
             and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in model["added_tokens"]))
    if not plain:
        return None
    import tiktoken

    # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {t["content"] for t in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special}
    merged = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
    order = [ranks[bytes(byte_of[c] for c in a + b)] for a, b in merged]
    if order != sorted(order) or len(ranks) != 256 + len(order):
        return None
    return tiktoken.Encoding("vocabulary", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})


class SentencePieceEncoder:
    """Ids of a ``sentencepiece`` model file."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=content)

    def ids(self, text: str) -> bytes:
        """The ids of ``text``; a later chunk's leading space is the one the library adds itself."""
        chunks = (c if k == 0 else c[1:] for k, c in enumerate(safe_chunks(text)))
        return b"".join(np.asarray(self.library.encode(c), "<u4").tobytes() for c in chunks)


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: Vocabulary) -> ByteBpeEncoder | SentencePieceEncoder:
    """This worker's encoder for ``vocabulary``, built once."""
    return (SentencePieceEncoder if vocabulary.kind == ".model" else ByteBpeEncoder)(vocabulary.content)
