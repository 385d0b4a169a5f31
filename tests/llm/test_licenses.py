from __future__ import annotations

from clusterlens.llm.licenses import NOTICES, PHRASES, Template, find_licenses


def test_phrases_stand_where_a_plain_search_finds_them(spark, table, folded):
    long = "x " * 70_000 + "cc by nc " * 3 + "é" * 2_000_000
    rows = [(1, None), (2, ""), (3, "Under THE mit License; under the-MIT license"), (4, long), (5, "cc by nc cc by nc"), (5, "cc by nc cc by nc"), (None, "Apache License, Version 2.0"), (6, "by nc")]
    docs = table("documents").select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")).selectExpr("*", "'a' as hash", "1 as template")
    got = sorted(((r.doc_id, r.n_words, tuple((s.template, s.start) for s in r.spans if s.template < 3)) for r in find_licenses(docs).collect()), key=repr)
    want, phrases = [], [folded(t.text) for t in PHRASES]
    for r in docs.collect():
        words = folded(r.text)
        want.append((r.doc_id, len(words), tuple((k, i) for k, p in enumerate(phrases) for i in range(len(words)) if words[i : i + len(p)] == p)))
    assert got == sorted(want, key=repr)


def test_altered_notices_are_found_and_other_words_are_not(spark):
    mit = next(t for t in NOTICES if t.text.startswith("Permission is hereby"))
    words = mit.text.split()
    changed = "intro " * 9 + " ".join(w for i, w in enumerate(words) if i not in (12, 30)) + " and more"
    docs = spark.createDataFrame([(1, changed), (2, " ".join(words[::-1])), (3, " ".join(words[:12]))], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_licenses(docs).collect()}
    assert len(got[1]) == 1 and got[1][0].start == 9 and 0.6 <= got[1][0].score < 1
    assert got[2] == [] and got[3] == []
    assert find_licenses(docs.limit(0)).count() == 0
    own = find_licenses(docs, (Template("own", "intro intro intro", True),)).collect()
    assert sum(len(r.spans) for r in own) == 7


def test_licenses_with_nearly_the_same_words_are_told_apart(spark):
    header = "This library is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version 3"
    docs = spark.createDataFrame([(i, header.format(x)) for i, x in enumerate(["General", "Lesser General", "Affero General"])], "doc_id long, text string")
    named = {r.doc_id: [(PHRASES + NOTICES)[s.template].label for s in r.spans] for r in find_licenses(docs).collect()}
    assert named == {0: ["gpl"], 1: ["lgpl"], 2: ["agpl"]}
