from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from clusterlens.llm import near_copies as near
from clusterlens.llm.graph import components
from clusterlens.llm.words import FOLDED


def bag(words):
    n = min(5, len(words))
    return Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) if n else Counter()


def brute(docs, words):
    """Groups by comparing all pairs of texts."""
    bags = [bag(words(t)) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(bags):
        for j in range(i):
            b = bags[j]
            if a == b == Counter() or a and b and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                root[find(i)] = find(j)
    return sorted((Counter(docs[i][0] for i in range(len(docs)) if find(i) == r) for r in set(map(find, range(len(docs))))), key=repr)


def found(groups):
    out = {}
    for r in groups.collect():
        out.setdefault(r.group, Counter())[r.doc_id] += 1
    return out


def test_signature_shares_match_weighted_similarity():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    a = words[:300] + words[:5] * 40
    b = words[30:330] + words[:5] * 25
    text = [" ".join(a), " ".join(b), "", "one two"]
    scan = FOLDED.scan(pa.array(text))
    sig = near.signatures(*near.shingles(scan), 4, 4096)
    x, y = bag(a), bag(b)
    want = sum((x & y).values()) / sum((x | y).values())
    assert abs(np.mean(sig[0] == sig[1]) - want) < 0.04
    assert np.isinf(sig[2]).all() and np.isfinite(sig[[0, 1, 3]]).all() and rng


def test_groups_equal_brute_force(spark, folded):
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(3000)}"
    docs = [(1, None), (2, ""), (3, "a b"), (4, "A, b!"), (5, "a b"), (5, "a b"), (6, "b a"), (7, "z " * 60_000), (8, "z " * 60_000 + "end"), (None, "a b c d e f g")]
    for g in range(12):
        text = [word() for _ in range(rng.choice([30, 120, 300]))]
        for _ in range(rng.choice([1, 2, 12, 30])):
            copy = [word() if rng.random() < rng.choice([0, 0.005, 0.01]) else w for w in text]
            docs.append((100 + len(docs), " ".join(copy)))
    frame = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, group string, node int")
    want = brute(docs, folded)
    got = sorted(found(near.group_near_copies(frame)).values(), key=repr)
    assert got == want
    kept = near.keep_one_of_each(frame)
    assert kept.columns == frame.columns and kept.count() == len(want)
    assert near.group_near_copies(frame.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (2, 5), (5, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 60)}, 2: 2, 5: 2}
