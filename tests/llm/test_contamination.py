from __future__ import annotations

from clusterlens.llm.contamination import drop_contaminated, find_contamination

DOCS = "doc_id long, text string, item_id string, hash int"


def brute(docs, items, words, window=10):
    out = []
    for doc, text, *_ in docs:
        mine, hit, found = words(text), set(), set()
        for item, other in items:
            theirs = words(other)
            n = min(window, len(theirs))
            windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
            for i in range(len(mine) - n + 1):
                if tuple(mine[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        out.append((doc, len(mine), len(hit), tuple(sorted(found))))
    return sorted(out, key=repr)


def test_equals_brute_force(spark, folded):
    w = [f"w{i}" for i in range(40)]
    items = [(1, " ".join(w[:30])), (12, "Short ITEM here"), (3, None), (4, ""), (5, " ".join(w[5:20])), (6, "a a a a a a a a a a a a"), (7, "é"), (1, " ".join(w[:30]))]
    docs = [
        (1, "x y " + ", ".join(w[3:14]).upper() + " z", None, 1),
        (2, " ".join(w[3:12]), "q", 1),
        (3, None, None, None),
        (4, "", None, 2),
        (5, "a " * 30 + "short item HERE short item", None, 2),
        (6, "p " * 50_000 + " ".join(w) + " é " + "é" * 3_000_000, None, 2),
        (7, " ".join(w[:10] + w[9:19] + w[20:40]), None, 2),
        (7, " ".join(w[:10] + w[9:19] + w[20:40]), None, 2),
        (7, "other text", None, 2),
        (None, " ".join(w[10:20]), None, 2),
    ]
    got = find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(((r[0], r[1], r[2], tuple(r[3])) for r in got.collect()), key=repr) == brute(docs, items, folded)


def test_equals_brute_force_on_tables(table, folded):
    docs = [(r.doc_id, r.text) for r in table("documents").collect()]
    items = [(r.item_id, r.text) for r in table("benchmark").collect()]
    got = find_contamination(table("documents"), table("benchmark")).collect()
    want = brute(docs, items, folded)
    assert sorted(((r[0], r[1], r[2], tuple(r[3])) for r in got), key=repr) == want
    assert any(r[2] for r in want)


def test_empty_tables_and_filter(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 1), (2, "d", "x", 1)], DOCS)
    items = spark.createDataFrame([(1, "b C")], "item_id long, text string")
    assert find_contamination(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in find_contamination(docs, items.limit(0)).collect()} == {0}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]


def test_filter_judges_texts_without_or_with_equal_ids_apart(spark):
    docs = [(None, "a b c", "x", 1), (None, "d", "x", 2), (None, None, "x", 3), (7, "b c", "x", 4), (7, "e", "x", 5)]
    items = spark.createDataFrame([(1, "b C")], "item_id long, text string")
    assert sorted(r["hash"] for r in drop_contaminated(spark.createDataFrame(docs, DOCS), items).collect()) == [2, 3, 5]
