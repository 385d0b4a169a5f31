from __future__ import annotations

import random

from clusterlens.llm import passages
from clusterlens.llm.passages import drop_repeated_passages


def brute(docs, words, window):
    first = {}
    split = [(d, words(t)) for d, t in docs]
    for d, w in split:
        for i in range(len(w) - window + 1):
            if d is not None:
                key = tuple(w[i : i + window])
                first[key] = min(first.get(key, d), d)
    out = []
    for d, w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if d is not None and first[tuple(w[i : i + window])] < d:
                gone.update(range(i, i + window))
        out.append((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


def test_equals_brute_force(spark, table, spaced):
    rng = random.Random(9)
    word = lambda: rng.choice("abcdefgh") * rng.randrange(1, 4)
    shared = [[word() for _ in range(n)] for n in (49, 50, 51, 90, 200)]
    docs = [(i, " ".join(x for _ in range(3) for x in [word(), *rng.choice(shared)[rng.randrange(3) :]])) for i in range(120)]
    docs += [(500, None), (501, ""), (None, " ".join(shared[4])), (502, "a " * 70_000), (503, "a " * 120), (503, "a " * 120), (-1, " ".join(shared[3])), (504, "é " * 49), (505, "é " * 49)]
    frame = spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, starts int")
    assert sorted(map(tuple, drop_repeated_passages(frame).collect()), key=repr) == brute(docs, spaced, 50)
    rows = [(r.doc_id, r.text) for r in table("documents").collect()]
    got = sorted(map(tuple, drop_repeated_passages(table("documents")).collect()), key=repr)
    assert got == brute(rows, spaced, 50) and any(r[2] for r in got)
    assert drop_repeated_passages(frame.limit(0)).count() == 0


def test_equal_hashes_alone_remove_nothing(spark, monkeypatch):
    # All windows get one hash here, as by chance in a very large corpus.
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(80))) for i in range(6)], "doc_id long, text string")
    monkeypatch.setattr(passages, "signed", lambda hashes: hashes.view("int64") * 0)
    monkeypatch.setattr(passages.bits, "may_hold", lambda bitmap, hashes: hashes == hashes)
    found = drop_repeated_passages(docs).collect()
    assert len(found) == 6 and not any(r.n_removed for r in found)


def test_common_passages_are_found_in_every_chunk(spark, monkeypatch, spaced):
    monkeypatch.setattr(passages, "CHUNK_TEXTS", 5)
    monkeypatch.setattr(passages, "SHARD_WORDS", 40)
    rng = random.Random(2)
    shared = [[f"s{k}x{j}" for j in range(70)] for k in range(5)]
    rows = [(i, " ".join([f"d{i}", *rng.choice(shared), f"e{i}", *rng.choice(shared)[rng.randrange(30) :]])) for i in range(60)]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == brute(rows, spaced, 50)
