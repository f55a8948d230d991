"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from precinct.llm.spelling import WordIndex, last_forms, near_words, spelling_variants


def one_off(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def plain(texts):
    """Each word's form, root and counts, found by trying all pairs."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in found.items() if len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if one_off(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=40), st.sets(st.text("abcÿ", min_size=1, max_size=7), min_size=1, max_size=20))
def test_both_searches_find_every_word_one_letter_off(held, asked):
    held, asked, found = sorted(held), sorted(asked), set()
    for side in (0, 1):
        turn = slice(None, None, -1 if side else 1)
        pairs = WordIndex([w[turn] for w in held]).one_letter_off([w[turn] for w in asked], side)
        found |= {(asked[a], held[b]) for a, b in zip(*map(list, pairs))}
    assert found == {(a, b) for a in asked for b in held if one_off(a, b)}


def test_words_dealt_over_many_indexes(spark):
    rng = random.Random(4)
    words = {"common" + "".join(rng.choice("abc") for _ in range(rng.randrange(1, 6))) for _ in range(300)}
    words |= {"".join(rng.choice("abcd") for _ in range(rng.randrange(6, 9))) for _ in range(300)}
    table = spark.createDataFrame([(w, k) for k, w in enumerate(sorted(words))], "word string, n long")
    want = sorted((a, b, k) for a in words for k, b in enumerate(sorted(words)) if one_off(a, b))
    for letters in (60, 1000, 100_000):
        assert sorted(map(tuple, near_words(table, index_letters=letters).collect())) == want


def test_variants_of_texts(documents):
    rng = random.Random(9)
    base = ["weather", "Éclair", "striped", "stripes", "stripe", "ÉCLAIR", "straße", "notebook", "bookkeeper", "short", "über"]

    def slip(word):
        k = rng.randrange(len(word))
        return rng.choice([word, word, word, word, word[:k] + word[k + 1:], word[:k] + "e" + word[k:], word[:k] + "a" + word[k + 1:]])

    texts = [" ".join(slip(rng.choice(base)) for _ in range(200)) + "." for _ in range(60)]
    texts += ["weather striped " * 3000, None, "", "123 -- ß", "x" * 30_000 + " y", *["q" * 3000, "q" * 3001] * 5, "chaina " * 5, "chainab " * 25, "chainabc " * 125]
    rows = spelling_variants(documents(texts).repartition(4)).collect()
    want = plain(texts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == want and len(rows) == len(want) > 50
    assert want["chaina"][1] == "chainabc" and want["q" * 3000][3] == 1
    assert spelling_variants(documents([None, "few words"])).count() == spelling_variants(documents([])).count() == 0


@pytest.mark.parametrize("length", [1, 2, 9])
def test_roots_at_the_end_of_long_chains(spark, length):
    forms = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(length)], "word string, form string")
    assert {tuple(r) for r in last_forms(forms).collect()} == {(f"w{k}", f"w{length}") for k in range(length)}
