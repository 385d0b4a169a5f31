from __future__ import annotations

import os
import random

import pytest

from clusterlens.llm.line_dedup import drop_repeated_lines, find_repeated_lines
from clusterlens.llm.queries import repeated_lines
from clusterlens.storage import checkpoint_root


def brute(docs, words):
    """Every line against every earlier one."""
    lines = [(d, i, frozenset(words(line))) for d, text in sorted(docs) for i, line in enumerate((text or "").split("\n"))]
    out = []
    for k, (doc, i, mine) in enumerate(lines):
        if mine and any(5 * len(mine & x) >= 4 * len(mine | x) for _, _, x in lines[:k]):
            out.append((doc, i))
    return sorted(out)


def test_equals_brute_force(spark, folded):
    rng = random.Random(11)
    base = [[f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 5, 12, 40]))] for _ in range(25)]
    docs = []
    for d in range(150):
        lines = [" ".join(f"v{rng.randrange(10_000)}" if rng.random() < rng.choice([0, 0.05, 0.15]) else w for w in rng.choice(base)) for _ in range(rng.randrange(6))]
        docs.append((d, "\n".join(lines) + rng.choice(["", "\n", "\n\n."])))
    docs += [(900, None), (901, ""), (902, "\n\n\n"), (903, "a b c\nA, B! c\na b"), (904, "q r s " * 40_000 + "\nq r s")]
    frame = spark.createDataFrame([(*x, "y", 3) for x in docs], "doc_id long, text string, node string, n int")
    want = brute(docs, folded)
    got = sorted((r.doc_id, r.line) for r in find_repeated_lines(frame).collect())
    assert got == want and len(want) > 100
    gone, texts = set(want), dict(docs)
    for r in drop_repeated_lines(frame).collect():
        kept = None if texts[r.doc_id] is None else "\n".join(x for i, x in enumerate(texts[r.doc_id].split("\n")) if (r.doc_id, i) not in gone)
        assert r.text == kept and r.node == "y"
    assert find_repeated_lines(frame.limit(0)).count() == 0


def test_short_lines_go_when_their_words_recur(spark):
    docs = [(1, "Share\nRead more\n\n--"), (2, "Read\nshare!\nmore, READ more\n\n--"), (3, "Read more now\nread less\nread")]
    found = find_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted((r.doc_id, r.line) for r in found.collect()) == [(2, 1), (2, 2), (3, 2)]


def test_equals_brute_force_on_tables(table, folded):
    docs = table("documents")
    got = sorted((r.doc_id, r.line) for r in find_repeated_lines(docs).collect())
    assert got == brute([(r.doc_id, r.text) for r in docs.collect()], folded)


def test_summary_keeps_texts_without_or_with_equal_ids_apart(spark, tmp_path):
    docs = [(None, "a b c\na b c"), (None, "d e f"), (7, "g h i\nj k l\nJ k l"), (7, "m n o"), (8, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(((r.doc_id, r.n_lines, r.n_removed, r.removed_lines) for r in repeated_lines(spark, str(tmp_path)).collect()), key=repr)
    assert got == sorted([(None, 2, 1, [1]), (None, 1, 0, None), (7, 3, 1, [2]), (7, 1, 0, None), (8, 0, 0, None)], key=repr)


def _bytes_below(folder):
    return sum(os.path.getsize(os.path.join(root, name)) for root, _, names in os.walk(folder) for name in names)


def test_writes_less_than_it_reads_where_lines_share_words_but_are_not_alike(spark):
    rng = random.Random(5)
    docs = []
    for d in range(0, 2000, 4):
        lines = [[f"w{rng.randrange(100_000)}" for _ in range(40)] for _ in range(12)]
        # Four documents keep three quarters of the same words each.
        docs += [(d + i, "\n".join(" ".join(w if rng.random() < 0.75 else f"w{rng.randrange(100_000)}" for w in line) for line in lines)) for i in range(4)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    root = checkpoint_root(spark).removeprefix("file:")
    before = _bytes_below(root)
    assert find_repeated_lines(frame).count() < 100
    assert _bytes_below(root) - before < sum(len(text) for _, text in docs)


def test_refuses_low_thresholds(spark):
    frame = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    with pytest.raises(ValueError, match="threshold"):
        find_repeated_lines(frame, threshold=0.6)
