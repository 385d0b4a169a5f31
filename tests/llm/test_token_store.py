from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from clusterlens.llm import token_store as store


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_codes_give_back_every_id():
    rng = np.random.default_rng(1)
    for ids in ([], [0], [255, 256, 65535, 65536, 2**32 - 1], rng.integers(0, 50_000, 3_000), rng.integers(0, 200, 1_025)):
        codes = store.Codes(store.encode_ids(np.array(ids, np.uint32)))
        assert codes.all().tolist() == list(ids) == [codes[i] for i in range(len(codes))]


def test_parts_encode_like_whole_texts(tokenizer, table):
    rng = random.Random(2)
    signs = ["a", "B", "s", "t", "é", "é", "'", "'s", "'re", "don't", ".", "!!", "9", "12", " ", "\n", " ", "…", "ß", "漢字", "🙂", "<|endoftext|>", "_", "\x00", "İ", "Σ", "\x1c"]
    texts = [None, "", *("".join(rng.choices(signs, k=rng.randrange(1, 30))) for _ in range(3_000)), *(r.text for r in table("documents").collect())]
    column = pa.array(texts, pa.string())
    cache = store.WordCache(tokenizer)
    for part in (column.slice(0, 1500), column.slice(1500), column):
        ids, n = cache.encode(part)
        want, m = store.encode_texts(tokenizer, part)
        assert n.tolist() == m.tolist() and ids.tolist() == want.tolist()


@pytest.mark.parametrize("by_word", [True, False])
def test_store_keeps_documents_in_order(spark, tokenizer, table, tmp_path, by_word, monkeypatch):
    extra = spark.createDataFrame([(None, "no id", "x"), (5_000, None, "x"), (5_001, "", "x"), (5_001, "again", "x"), (5_001, "again", "x"), (-3, "first " * 300_000, "x")], "doc_id long, text string, start string")
    docs = table("documents").selectExpr("doc_id", "text", "lang as start").union(extra)
    store.write_tokens(docs, str(tmp_path / "s"), tokenizer, 2, by_word)
    rows = store.read_documents(spark, str(tmp_path / "s")).orderBy("start").collect()
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()))
    encoder, start, want = store._tokenizer(tokenizer), 0, []
    for known, doc, text in texts:
        ids = np.array([*encoder.encode(text, add_special_tokens=False).ids, 2], "<u4")
        want.append((doc if known else None, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.n_tokens, r.ids_crc32)) for r in rows)
    assert [r.doc_id for r in rows] == [x[0] for x in want]
    for r in rows:
        assert r.start == start
        start += r.n_tokens
    assert store.token_at(spark, str(tmp_path / "s"), start - 1) == 2
    with pytest.raises(IndexError):
        store.token_at(spark, str(tmp_path / "s"), start)


def test_empty_table(spark, tokenizer, tmp_path):
    store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "e"), tokenizer, 2)
    assert store.read_documents(spark, str(tmp_path / "e")).count() == 0
