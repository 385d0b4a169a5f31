from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from clusterlens.llm import collocations, queries


def brute(rows, least=100, top=2000):
    count, total = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                count.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = set()
        for longer, n in found.items():
            for k in range(2, len(longer)):
                inside |= {p for i in range(len(longer) - k + 1) if n >= f[p := longer[i : i + k]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(6)
    words = ["a", "B", "c-1", "É", " ", "long" * 9, *[f"w{i}" for i in range(30)]]
    fixed = ["new york city hall is", "as well as", "a a a a a a"]
    rows = []
    for i in range(300):
        text = "".join(x + rng.choice([" ", " ", " ", "\t ", ", ", "\n"]) for _ in range(120) for x in [rng.choice(words) if rng.random() < 0.8 else rng.choice(fixed)])
        rows.append((rng.choice(["en", "en", "fr", None]), text, i))
    rows += [("en", None, 1), ("fr", "", 1), ("xx", "a", 1), ("en", "the end" + " word" * 70_000, 2)]
    frame = spark.createDataFrame(rows, "lang string, text string, phrase int")
    found = sorted(map(tuple, collocations.find_collocations(frame).collect()))
    assert found == brute([r[:2] for r in rows]) and len(found) > 20
    few = sorted(map(tuple, collocations.find_collocations(frame, top=3).collect()))
    assert few == brute([r[:2] for r in rows], top=3)
    assert collocations.find_collocations(frame.limit(0)).count() == 0


def test_query_on_documents(spark, small_dir):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    found = sorted(map(tuple, queries.phrase_collocations(spark, small_dir).collect()))
    assert found == brute(rows) and found


@pytest.mark.parametrize("most", [1, 7, 1 << 18])
def test_stripes_are_merged_alike_in_portions_of_any_size(most):
    rng = random.Random(5)
    want, stripes = Counter(), []
    for prefix in ("a", "b c", "é"):
        for part in (0, 1):
            for _ in range(6):
                stripe = {f"{part}w{rng.randrange(9)} ": rng.randrange(1, 9) for _ in range(rng.randrange(1, 12))}
                stripes.append(("en", prefix, part, "".join(stripe), list(stripe.values())))
                want.update({f"{prefix} {word[:-1]}": n for word, n in stripe.items()})
    schema = pa.schema([("lang", pa.string()), ("prefix", pa.string()), ("part", pa.int32()), ("next", pa.string()), ("counts", pa.list_(pa.int64()))])
    batches = [pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in stripes[i : i + 10]], schema) for i in range(0, len(stripes) + 10, 10)]
    got = [row for batch in collocations._merge(10, most)(iter(batches)) for row in batch.to_pylist()]
    assert sorted((r["phrase"], r["n"]) for r in got) == sorted((p, n) for p, n in want.items() if n >= 10)
