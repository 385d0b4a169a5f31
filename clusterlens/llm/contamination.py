"""Benchmark decontamination by winnowing.

Training documents that hold a passage of a benchmark item must be found even
if only a few words are shared. Of every window of consecutive word k-grams the
least hash is kept as a fingerprint, on both sides; a shared passage of
``window`` words therefore always shares a fingerprint. Fingerprints are joined,
and each hit is extended word by word, so that only passages that are really
equal count.

Items shorter than ``window`` words count as one passage of all their words and
are fingerprinted whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.llm import bits
from clusterlens.llm.rows import without
from clusterlens.llm.words import FOLDED, pieces, signed, winnow
from clusterlens.storage import materialize, settle

_ITEM = "item_id string, need int, seed int, hash long, lead int, context string"
_DOC = "doc_id long, text_key long, n_words long, hash long, at long, lead int, context string"
_HIT = "doc_id long, text_key long, item_id string, start long, stop long"


def _context(words, at: int, seed: int, reach: int) -> tuple[int, str]:
    """The words around a fingerprint that can belong to a passage holding it."""
    text = words.text[at]
    low, high = max(words.first[text], at - reach), min(words.first[text + 1], at + seed + reach)
    return at - low, words.phrase(low, high)


def item_fingerprints(items: DataFrame, window: int = 10, seed: int = 5, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of benchmark items, each with the words around it."""

    def scan(batches):
        for batch in pieces(batches, "text"):
            words, rows = FOLDED.scan(batch.column("text")), []
            ids = batch.column("item_id")
            long = words.counts >= window
            hashes, inside = words.grams(seed)
            for at in np.flatnonzero(winnow(hashes, inside, window - seed + 1) & long[words.text]):
                rows.append((ids[words.text[at]].as_py(), window, seed, signed(hashes)[at], *_context(words, at, seed, window - seed)))
            for n in range(1, window):
                if (short := np.flatnonzero(words.counts == n)).size:
                    hashes, _ = words.grams(n)
                    for text in short:
                        at = words.first[text]
                        rows.append((ids[text].as_py(), n, n, signed(hashes)[at], *_context(words, at, n, 0)))
            yield _batch(rows, _ITEM)

    return items.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).alias("text")).mapInArrow(scan, _ITEM)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    fields = [part.split() for part in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _scan_documents(docs: DataFrame, bitmap, seeds: list[tuple[int, int]]) -> DataFrame:
    """One row per document, and one per fingerprint that an item may share."""

    def scan(batches):
        for batch in pieces(batches, "text"):
            words = FOLDED.scan(batch.column("text"))
            names = ["doc_id", "text_key", "n_words", "hash", "at", "lead", "context"]
            ids, keys = batch.column("doc_id"), batch.column("text_key")
            none = [pa.nulls(batch.num_rows, t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.string())]
            yield pa.RecordBatch.from_arrays([ids, keys, pa.array(words.counts, pa.int64()), *none], names)
            for seed, need in seeds:
                hashes, inside = words.grams(seed)
                kept = np.flatnonzero(winnow(hashes, inside, need - seed + 1))
                kept = kept[bits.may_hold(bitmap.value, hashes[kept])]
                for low in range(0, len(kept), 20_000):
                    found = kept[low : low + 20_000]
                    text = pa.array(words.text[found])
                    around = [_context(words, at, seed, need - seed) for at in found]
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(text), keys.take(text), pa.nulls(len(found), pa.int64()), pa.array(signed(hashes)[found]),
                            pa.array(found - words.first[words.text[found]], pa.int64()),
                            pa.array([x[0] for x in around], pa.int32()), pa.array([x[1] for x in around], pa.string()),
                        ],
                        names,
                    )

    return docs.mapInArrow(scan, _DOC)


def shared_run(mine: list[str], lead: int, theirs: list[str], their_lead: int, seed: int) -> tuple[int, int]:
    """How many equal words reach left and right of a fingerprint's start; (0, 0) if the fingerprint itself differs."""
    if mine[lead : lead + seed] != theirs[their_lead : their_lead + seed]:
        return 0, 0
    left, right = 0, seed
    while left < min(lead, their_lead) and mine[lead - left - 1] == theirs[their_lead - left - 1]:
        left += 1
    while lead + right < len(mine) and their_lead + right < len(theirs) and mine[lead + right] == theirs[their_lead + right]:
        right += 1
    return left, right


def _extend(batches):
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            left, right = shared_run(r["context"].split(" "), r["lead"], r["item_context"].split(" "), r["item_lead"], r["seed"])
            if left + right >= r["need"]:
                rows.append((r["doc_id"], r["text_key"], r["item_id"], r["at"] - left, r["at"] + right))
        yield _batch(rows, _HIT)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, seed: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its words, the words inside passages of items, and those items.

    Returns ``doc_id, n_words, n_hit, items`` (distinct item ids as strings,
    sorted) and ``text_key`` (Spark's xxhash64 of the text) with one row per input row. Null and empty texts have no words;
    rows that repeat an id and text each get the same result; rows with the same
    id and other texts are judged apart. Items without an id still mark words
    but are not listed. Other columns are ignored.
    """
    spark = docs.sparkSession
    prints = materialize(item_fingerprints(items, window, seed), "item_fingerprints")
    seeds = sorted((r["seed"], r["need"]) for r in prints.select("seed", "need").distinct().collect())
    bitmap = spark.sparkContext.broadcast(bits.build(prints, "hash"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    scanned = materialize(_scan_documents(texts, bitmap, seeds), "document_fingerprints")
    theirs = prints.select("hash", "item_id", "need", "seed", F.col("lead").alias("item_lead"), F.col("context").alias("item_context")).distinct()
    hits = scanned.where("hash is not null").drop("n_words").join(theirs, "hash").mapInArrow(_extend, _HIT)
    span = F.when(F.col("stop").isNotNull(), F.struct("start", "stop"))
    rows = scanned.where("hash is null").select("doc_id", "text_key", "n_words").unionByName(hits, allowMissingColumns=True)
    found = rows.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"), F.count("n_words").alias("copies"),
        F.sort_array(F.collect_set(span)).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["stop"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0).cast("long"), s["stop"] - F.greatest(acc["end"], s["start"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    each = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "items", "text_key", each.alias("copy")).drop("copy")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no passage with any item, with all their columns.

    Null and empty texts stay. Rows without an id, or with the same id and other texts, are judged apart;
    repeated rows go or stay together. Other columns may have any names.
    """
    dirty = settle(lambda: find_contamination(docs, items, window).where("n_hit > 0").select("doc_id", "text_key", F.lit(False).alias("once")).distinct(), "contaminated")
    return without(docs, dirty)
