from __future__ import annotations

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from quayside.llm.simhash import bucket_links, keep_first_copies, near_duplicates


def _fingerprint(text, shingle):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxh64_intdigest(p.encode(), 42) for p in parts] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, distance):
    """Smallest id reachable over close fingerprints, by comparing all pairs."""
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            low = min(group[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= distance)
            changed |= low < group[a]
            group[a] = min(group[a], low)
    return group


def test_fingerprints_and_groups_match_all_pairs(documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One", "one", "ÄB cd", "a b c", "x " * 30_000]
    for _ in range(40):
        text = rng.choices(words, k=300)
        for _ in range(rng.randint(1, 4)):
            texts.append(" ".join(text))
            text = text[:-1] + [rng.choice(words)]
    rows = near_duplicates(documents(*texts), shingle=4, distance=4).collect()
    prints = {i: _fingerprint(t, 4) for i, t in enumerate(texts)}
    groups = _groups(prints, 4)
    assert sorted(map(tuple, rows)) == [(i, f"{prints[i]:016x}", groups[i]) for i in sorted(prints)]
    assert len(set(groups.values())) < len(texts) - 20


def test_large_buckets_are_linked_like_small_ones():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (60, 20), dtype=np.uint64)
    prints = np.unique(np.concatenate([centres, (centres[:, None] ^ flips).ravel()]))
    rng.shuffle(prints)
    a, b = bucket_links(np.zeros(len(prints), np.int64), prints, 4)
    group = {int(p): int(p) for p in prints}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        group[root(x)] = root(y)
    for i, x in enumerate(prints):
        near = prints[np.bitwise_count(prints ^ x) <= 4]
        assert {root(int(y)) for y in near} == {root(int(x))}
    assert len({root(int(x)) for x in prints}) == 60
    assert len(a) < len(prints)


def test_one_copy_of_each_group_stays_with_all_columns(documents):
    text = " ".join(f"word{i}" for i in range(200))
    frame = documents((3, text), (3, text), (5, text), (9, "something else"), (1, None))
    kept = keep_first_copies(frame).collect()
    assert sorted(r.doc_id for r in kept) == [1, 3, 9]
    assert kept[0].asDict().keys() == {"doc_id", "text", "lang", "shard", "score"}
    assert keep_first_copies(frame.limit(0)).collect() == []


def test_rows_without_an_id_and_texts_that_share_one(documents):
    texts = [" ".join(f"{name}{i}" for i in range(200)) for name in "abcd"]
    frame = documents((None, texts[0]), (None, texts[0]), (None, texts[1]), (4, texts[1]),
                      (7, texts[2]), (7, texts[3]), (8, texts[3]))
    kept = {(r.doc_id, r.text) for r in keep_first_copies(frame).collect()}
    assert kept == {(None, texts[0]), (4, texts[1]), (7, texts[2]), (7, texts[3])}
    assert keep_first_copies(frame).count() == 4
