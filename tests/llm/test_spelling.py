from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from clusterlens.llm import queries, spelling


def brute_words(docs):
    total = Counter()
    for name, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m.group().lower(), run)
            code = zlib.crc32(f"{name}:{run}".encode())
            if code % 97 == 0:
                run = run[: code % len(run)] + run[code % len(run) + 1 :]
            total[run] += 1
    return {w: n for w, n in total.items() if len(w) >= 5 and n >= 3}


def brute_groups(words):
    shorter = lambda w: {w[:i] + w[i + 1 :] for i in range(len(w))}
    holes = {}
    for w in words:
        for i in range(len(w)):
            holes.setdefault((w[:i], w[i + 1 :]), set()).add(w)
    near = {w: {x for i in range(len(w)) for x in holes[w[:i], w[i + 1 :]]} - {w} for w in words}
    for w in words:
        for x in shorter(w) & words.keys():
            near[w].add(x)
            near[x].add(w)
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = []
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None))
    return sorted(out)


def test_variants_of_a_corpus_equal_brute_force(spark, tmp_path, small_dir):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcé÷") for _ in range(rng.choice([4, 5, 5, 6, 7]))) for _ in range(300)]
    docs = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(300)], k=400)), 7) for i in range(40)]
    docs += [(100, None, 1), (101, "", 1), (102, "Ab1cdefghI-ABCDEFGHI " * 5, 1), (103, ("x" * 3_000 + " ") * 3, 1), (103, ("x" * 2_999 + " ") * 3, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, n int").write.parquet(str(tmp_path / "documents.parquet"))
    for folder in (str(tmp_path), small_dir):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        expected = brute_groups(brute_words(rows))
        assert sorted(map(tuple, queries.spelling_variants(spark, folder).collect())) == expected
        assert any(form for _, form, *_ in expected)


def test_large_blocks_are_searched_in_tiles(spark, monkeypatch):
    # All words share their first half, and many their second.
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 64)
    rng = random.Random(5)
    words = {"same" + "".join(rng.choice("abc") for _ in range(rng.choice([3, 4, 5]))): rng.randrange(1, 9) for _ in range(900)}
    found = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect())) == brute_groups(words)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
