"""Fingerprints and their groups against plain loops over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from precinct.llm import simhash
from precinct.operators.components import connected_components
from precinct.llm.simhash import fingerprint, link_fingerprints, near_duplicates, without_near_duplicates


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def plain_components(prints, bits):
    root = list(range(len(prints)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bits:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(k) for k in range(len(prints))]


def test_fingerprint(monkeypatch):
    rng = random.Random(4)
    texts = ["", " \n", "One", "one TWO", "É é x b c d", "a　b c", *(" ".join(rng.choice("ab cd Éf g\th".split(" ")) for _ in range(n)) for n in range(3, 60))]
    want = [plain_fingerprint(t) for t in texts]
    assert [fingerprint(t) for t in texts] == want
    monkeypatch.setattr(simhash, "TEXT_RUN", 7)
    assert [fingerprint(t) for t in texts] == want


def test_links_connect_all_near_fingerprints(spark, monkeypatch):
    rng = random.Random(6)
    prints = [rng.getrandbits(64) for _ in range(60)] + [0]
    for _ in range(500):
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))))
    centre = rng.getrandbits(64)  # a crowd around one fingerprint
    prints += [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(300)]
    prints = sorted(set(prints))
    want = plain_components(prints, 3)
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    for part_rows in (4096, 16):
        monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
        found = {r.node: r.root for r in connected_components(link_fingerprints(table)).collect()}
        groups = {}
        for p, w in zip(prints, want):
            key = int(np.uint64(p).view(np.int64))
            groups.setdefault(w, set()).add(found.get(key, key))
        assert all(len(g) == 1 for g in groups.values()) and len(set(map(min, groups.values()))) == len(groups)


def test_documents(documents):
    rng = random.Random(8)
    base = [rng.choice("the of and to in is that for it as was with be by on not he his but at".split()) for _ in range(400)]
    near = [*base]
    near[200] = "changed"
    texts = [None, " ".join(near), "other words are here now", "", " ".join(base), " ".join(base), "  "]
    rows = near_duplicates(documents(texts)).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t or "") for t in texts]
    assert [np.int64(r.fingerprint).view(np.uint64) for r in rows] == prints
    assert [r.component_id for r in rows] == plain_components(prints, 3)
    assert sorted(r.doc_id for r in without_near_duplicates(documents(texts)).collect()) == sorted(set(plain_components(prints, 3)))
    assert near_duplicates(documents([])).count() == 0
