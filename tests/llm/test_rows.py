from __future__ import annotations

import pytest

from clusterlens.llm import contamination, line_dedup, mixing, near_copies, quality, sharding
from clusterlens.llm.rows import without
from clusterlens.storage import materialize


def test_listed_rows_go_or_stay_once(spark):
    docs = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (1, "b", 3), (None, "a", 4), (None, None, 5), (2, None, 6)], "doc_id long, text string, id int")
    keys = {(r.doc_id, r.text): r.k for r in docs.selectExpr("doc_id", "text", "xxhash64(text) k").collect()}
    listed = spark.createDataFrame([(1, keys[1, "a"], True), (None, keys[None, "a"], False), (2, keys[2, None], False), (7, 7, False)], "doc_id long, text_key long, once boolean")
    got = sorted(without(docs, materialize(listed, "listed")).collect(), key=repr)
    assert [r.id for r in got if r.text != "a"] == [3, 5] and len(got) == 3


WORDS = "one two three four five six seven eight nine ten eleven twelve"


@pytest.mark.parametrize("stage", [
    lambda d, s: quality.keep_good(d, s.createDataFrame([(1, 1)], "doc_id long, quality int")),
    lambda d, s: near_copies.keep_one_of_each(d),
    lambda d, s: contamination.drop_contaminated(d, s.createDataFrame([("x", "other words " * 9), (None, None)], "item_id string, text string")),
    lambda d, s: mixing.mix(d),
    lambda d, s: line_dedup.drop_repeated_lines(d),
    lambda d, s: sharding.assign_shards(d, 3, ["source"]).drop("curve", "shard", "slot"),
], ids=["quality", "near copies", "contamination", "mix", "lines", "shards"])
def test_any_column_names_nulls_and_empty_tables(spark, stage):
    names = ["_score", "_text", "_rank", "_part", "_place", "_row", "_copy", "_copies", "_id", "_lines", "id", "key", "row", "n", "copies", "part", "before", "once", "gone", "text_key", "place", "size"]
    rows = [(i, t, s, *range(i, i + len(names))) for i, (t, s) in enumerate([(WORDS, "a"), (None, "a"), ("", None), (WORDS * 3 + " end", "b"), ("x " * 40_000, "b")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    for frame in (docs, docs.unionByName(docs), docs.limit(0)):
        got = stage(frame, spark)
        assert got.columns == docs.columns
        for r in got.collect():
            assert list(r)[3:] == list(range(r.doc_id, r.doc_id + len(names)))
