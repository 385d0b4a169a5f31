"""The jobs on a data folder, against plain recomputation from its tables."""

from __future__ import annotations

import hashlib
import math
import os
import struct
import zlib

import pytest

from clusterlens.llm import queries


@pytest.fixture(scope="module")
def texts(table):
    return {r.doc_id: r.text or "" for r in table("documents").collect()}


def test_license_scan(spark, small_dir, texts, folded):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    got = {r.doc_id: r for r in queries.license_scan(spark, small_dir).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        words, r = folded(text), got[doc_id]
        found = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in found]
        labels = {label for _, label in found}
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels)))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_token_file(spark, small_dir, texts):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, want = 0, []
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert sorted(map(tuple, queries.token_file(spark, small_dir).select("doc_id", "start", "n_tokens", "ids_crc32").collect())) == want


def test_source_mix(spark, small_dir, texts, spaced):
    got = queries.source_mix(spark, small_dir).collect()
    taken: dict = {}
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        assert r["size"] == len(spaced(texts[r.doc_id])) and r.taken in (0, r["size"], 2 * r["size"])
        taken.setdefault((r.source_size, r.target), []).append(r.taken)
    assert abs(sum(t for _, t in taken) - 1.5 * sum(s for s, _ in taken)) < 1
    assert all(abs(sum(t) - target) <= max(2, 0.05 * target) for (_, target), t in taken.items())


def test_quality_scores(spark, small_dir, texts):
    got = queries.quality_scores(spark, small_dir).collect()
    assert {r.doc_id: r.held_out for r in got} == {d: zlib.crc32(str(d).encode()) % 3 == 1 for d in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_shard_layout(spark, small_dir, texts):
    got = queries.shard_layout(spark, small_dir).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in got} == {d: (len(t.encode()) + 8, zlib.crc32(t.encode())) for d, t in texts.items()}
    slots: dict = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_nearest_vectors(spark, small_dir, table):
    rows = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in table("embeddings").collect() if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    want = []
    for q in rows:
        if q % 100 == 0:
            best = sorted((-sum(a * b for a, b in zip(rows[q], x)), v) for v, x in rows.items() if v != q)[:10]
            want += [(q, i, v, -s) for i, (s, v) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, small_dir).collect())) == sorted(want)


def test_benchmark_contamination(spark, small_dir, texts, table, folded):
    windows: dict = {}
    for r in table("benchmark").collect():
        words = folded(r.text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(r.item_id))
    sizes, want = {len(w) for w in windows}, {}
    for doc_id, text in texts.items():
        words, hit, items = folded(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        want[doc_id] = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    assert {r.doc_id: tuple(r)[1:6] for r in queries.benchmark_contamination(spark, small_dir).collect()} == want
