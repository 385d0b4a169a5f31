from __future__ import annotations

import random

from clusterlens.llm import mixing


def targets(sizes, weights=(3, 1, 2), share=1.5, cap=2.0):
    """Targets by source, sharing the excess out again until no source is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    fixed, total = {}, share * sum(sizes.values())
    while len(fixed) < len(names):
        rest = [s for s in names if s not in fixed]
        rate = (total - sum(fixed.values())) / sum(weight[s] for s in rest)
        above = [s for s in rest if weight[s] * rate > cap * sizes[s]]
        if not above:
            return fixed | {s: weight[s] * rate for s in rest}
        fixed |= {s: cap * sizes[s] for s in above}
    return fixed


def check(docs, words, source_of):
    got = mixing.plan_mix(docs).collect()
    sizes, taken, most, known = {}, {}, {}, {}
    for r in docs.collect():
        n = len(words(r.text))
        sizes[r.source] = sizes.get(r.source, 0) + n
        most[r.source] = max(most.get(r.source, 0), n)
    want = targets(sizes)
    for r in got:
        s = source_of[r.doc_id]
        assert r.source_size == sizes[s] and abs(r.target - want[s]) < 1e-6 * (1 + want[s]) and 0 <= r.copies <= 2
        taken[s] = taken.get(s, 0) + r.copies * r["size"]
    for s in sizes:
        assert abs(taken[s] - want[s]) <= max(2, min(most[s], want[s] / 20)), (s, taken[s], want[s])
    assert len(got) == docs.count()
    return sorted(map(str, got))


def test_every_source_meets_its_target(spark, table, spaced):
    docs = table("documents")
    first = check(docs, spaced, {r.doc_id: r.source for r in docs.collect()})
    assert first == check(docs.repartition(5), spaced, {r.doc_id: r.source for r in docs.collect()})
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "é", "Z", None, "hot", "hot", "hot"]), "w " * rng.choice([0, 1, 5, 40, 3000 if i == 7 else 9]), i) for i in range(12_000)]
    rows += [(100_000 + i, "only null", None, 1) for i in range(3)]
    odd = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    check(odd, spaced, {r[0]: r[1] for r in rows})
    assert mixing.plan_mix(odd.limit(0)).count() == 0


def test_blocks_keep_words_and_documents():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 1, 2, 50, rng.randrange(1000)]) for _ in range(60)]
        share = rng.random()
        out = mixing._settle(sizes, [share] * 60, rng, False)
        assert sum(0 < x < 1 for x in out) <= 2 and all(0 <= x <= 1 for x in out)
        assert abs(sum(out) - 60 * share) < 1e-6 and abs(sum(a * b for a, b in zip(out, sizes)) - share * sum(sizes)) < 1e-4


def test_mix_repeats_rows_with_all_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 5), (1, "a b", "x", 5), (2, None, None, None), (3, "c " * 10, "y", 1)], "doc_id long, text string, source string, copies int")
    got = mixing.mix(docs)
    assert got.columns == docs.columns
    plan = mixing.plan_mix(docs)
    assert got.count() == sum(r.copies for r in plan.collect())


def test_mix_is_the_same_for_any_partitioning(table):
    docs = table("documents")
    taken = lambda d: sorted(r.doc_id for r in mixing.mix(d).select("doc_id").collect())
    assert taken(docs) == taken(docs.repartition(7, "n_chars"))
