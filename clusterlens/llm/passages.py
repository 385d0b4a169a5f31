"""Removal of long passages that an earlier document already holds.

A passage is a run of windows of consecutive words. Word k-grams that are least in
their neighbourhood serve as fingerprints: a window can only recur if its
fingerprint does, so only such windows are hashed into a table that tells which
document has each one first. That document's words confirm the passage.

The confirmed passages are dealt to shards by their document, and each shard compiles
its own into an Aho-Corasick automaton. Every document that repeats something streams
through the shards of the documents it repeats. Hits are extended word by word, so a word
only goes if the words themselves recur, not just their hashes.
"""

from __future__ import annotations

from bisect import bisect_left

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.llm import bits
from clusterlens.llm.rows import may_be_in
from clusterlens.llm.words import SPACED, pieces, signed, window_least, winnow
from clusterlens.storage import materialize

SHARD_WORDS, CHUNK_TEXTS = 200_000, 20_000


def _repeated_windows(texts: DataFrame, window: int, gram: int) -> tuple[DataFrame, int]:
    """Per text with recurring windows: the ``owners`` that hold them first, and where those start that it ``owned`` first itself.

    Also returns how many different windows recur.
    """
    width = window - gram + 1

    def prints(batches):
        for batch in pieces(batches, "text"):
            words = SPACED.scan(batch.column("text"))
            hashes, inside = words.grams(gram)
            kept = np.flatnonzero(winnow(hashes, inside, width))
            yield pa.RecordBatch.from_arrays([pa.array(signed(hashes)[kept]), batch.column("doc_id").take(pa.array(words.text[kept]))], ["hash", "doc_id"])

    known = texts.where("doc_id is not null")
    shared = known.mapInArrow(prints, "hash long, doc_id long").groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    bitmap = texts.sparkSession.sparkContext.broadcast(bits.build(shared.select("hash"), "hash"))

    def windows(batches):
        for batch in pieces(batches, "text"):
            words = SPACED.scan(batch.column("text"))
            hashes, inside = words.grams(gram)
            least = window_least(hashes, inside, width)
            hashes, inside = words.grams(window)
            kept = np.flatnonzero(inside & bits.may_hold(bitmap.value, least))
            text = words.text[kept]
            row = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hashes)[kept]), batch.column("doc_id").take(row), batch.column("text_key").take(row), pa.array((kept - words.first[text]).astype(np.int32))],
                ["hash", "doc_id", "text_key", "start"],
            )

    found = materialize(known.mapInArrow(windows, "hash long, doc_id long, text_key long, start int"), "windows")
    first = found.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    first = materialize(first.drop("last"), "first_windows")
    first_one = F.col("first") == F.col("doc_id")
    owners = found.join(first, "hash").groupBy("doc_id", "text_key").agg(F.collect_set(F.when(~first_one, F.col("first"))).alias("owners"), F.collect_set(F.when(first_one, F.col("start"))).alias("owned"))
    return materialize(owners, "window_owners"), first.count()


def _passages(window: int):
    """The words of the owned windows of each text, overlapping ones together."""

    def run(batches):
        for batch in pieces(batches, "text"):
            words, owner, found = SPACED.scan(batch.column("text")), [], []
            for i, low in enumerate(words.first[:-1]):
                starts = np.sort(batch.column("owned")[i].values.to_numpy())
                cut = np.flatnonzero(np.diff(starts) > 1)
                for a, b in zip(starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]):
                    owner.append(batch.column("doc_id")[i].as_py())
                    found.append(words.phrase(low + a, low + b + window))
            yield pa.RecordBatch.from_arrays([pa.array(owner, pa.int64()), pa.array(found, pa.string())], ["doc_id", "text"])

    return run


class Passages:
    """Confirmed passages of a shard, ready to be found in texts.

    Passages are cut into blocks of half a window, so every window of one holds a whole block.
    """

    def __init__(self, passages: list[tuple[int, str]], window: int):
        self.window, self.block = window, (window + 1) // 2
        self.words = [text.split(" ") for _, text in passages]
        places: dict[str, list[tuple[int, int, int]]] = {}
        for i, words in enumerate(self.words):
            for at in range(0, len(words) - self.block + 1, self.block):
                places.setdefault(" ".join(words[at : at + self.block]), []).append((passages[i][0], i, at))
        self.automaton = ahocorasick.Automaton()
        for block, found in places.items():
            self.automaton.add_word(f" {block} ", sorted(found))
        self.automaton.make_automaton()

    def runs(self, doc_id: int, words: list[str]) -> list[tuple[int, int]]:
        """Runs of ``window`` words or more that a passage of a smaller id holds too."""
        if len(words) < self.window:
            return []
        text = f" {' '.join(words)} "
        first = np.cumsum([0] + [len(w) + 1 for w in words]).tolist()  # of the space before each word
        known = np.zeros(len(words) + 1, bool)  # windows that are found already, by their start
        out = []
        for last, places in self.automaton.iter(text):
            at = bisect_left(first, last) - self.block
            low, high = max(0, at + self.block - self.window), min(at, len(words) - self.window) + 1
            for owner, i, place in places:
                if owner >= doc_id or known[low:high].all():
                    break
                theirs = self.words[i]
                left, right = 0, self.block
                while left < min(at, place) and words[at - left - 1] == theirs[place - left - 1]:
                    left += 1
                while at + right < len(words) and place + right < len(theirs) and words[at + right] == theirs[place + right]:
                    right += 1
                if left + right >= self.window:
                    known[at - left : at + right - self.window + 1] = True
                    out.append((at - left, at + right))
        return out


def _locate(window: int):
    """Repeated runs of each text; the passages of a shard arrive before its texts."""

    def run(batches):
        shard, held, ready = None, [], None
        for batch in batches:
            rows, spans = [], []
            columns = [batch.column(c) for c in ("shard", "chunk", "doc_id", "row", "text")]
            for number, chunk, doc_id, row, text in zip(*[c.to_pylist() for c in columns[:4]], columns[4]):
                if shard != (number, chunk):
                    shard, held, ready = (number, chunk), [], None
                if row is None:
                    held.append((doc_id, text.as_py()))
                    continue
                ready = ready or Passages(held, window)
                words = SPACED.scan(pa.array([text.as_py()]))
                found = ready.runs(doc_id, words.phrase(0, len(words.starts)).split(" ") if len(words.starts) else [])
                rows.append(row)
                spans.append([x for run in found for x in run])
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(spans, pa.list_(pa.int32()))], ["row", "spans"])

    return run


def _repeated_runs(marked: DataFrame, shards: int, window: int) -> DataFrame:
    """``row, spans``: starts and stops, in turn, of what each text repeats."""
    shard = lambda c: F.pmod(F.xxhash64(c), F.lit(shards)).cast("int")
    wanted = marked.where(F.size("owners") > 0).select(F.explode(F.array_distinct(F.transform("owners", shard))).alias("shard"), "doc_id", "row", "text")
    # Very common passages draw many texts to one shard; their tasks each get a copy of the shard's passages.
    chunks = materialize(wanted.groupBy("shard").agg(F.ceil(F.count("*") / CHUNK_TEXTS).cast("int").alias("chunks")), "passage_shards")
    texts = wanted.join(chunks, "shard").select("shard", F.pmod("row", "chunks").cast("int").alias("chunk"), "doc_id", "row", "text")
    owned = marked.where(F.size("owned") > 0).select("doc_id", "text", "owned").mapInArrow(_passages(window), "doc_id long, text string")
    passages = owned.withColumn("shard", shard("doc_id")).join(chunks, "shard")
    passages = passages.select("shard", F.explode(F.expr("sequence(0, chunks - 1)")).alias("chunk"), "doc_id", F.lit(None).cast("long").alias("row"), "text")
    tasks = int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = passages.union(texts).repartition(tasks, "shard", "chunk").sortWithinPartitions("shard", "chunk", "row")  # nulls come first
    found = dealt.mapInArrow(_locate(window), "row long, spans array<int>")
    return materialize(found.groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans")), "repeated_runs")


def _cut(batches):
    for batch in pieces(batches, "text"):
        words = SPACED.scan(batch.column("text"))
        kept, removed = [], []
        for i, low, high in zip(range(batch.num_rows), words.first[:-1], words.first[1:]):
            spans = batch.column("spans")[i]
            if not spans.is_valid or not len(spans):
                kept.append(b" ".join(_whole(words, low, high)))
                removed.append(0)
                continue
            edge, ends = np.zeros(high - low + 1, np.int64), spans.values.to_numpy()
            np.add.at(edge, ends[::2], 1)
            np.add.at(edge, ends[1::2], -1)
            stay = np.flatnonzero(np.cumsum(edge[:-1]) == 0) + low
            kept.append(b" ".join([words.data[a:b].tobytes() for a, b in zip(words.starts[stay], words.ends[stay])]))
            removed.append(int(high - low - len(stay)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def drop_repeated_passages(docs: DataFrame, window: int = 50, gram: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the passages of ``window`` words that also start in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, kept`` (remaining words joined by
    single spaces), one row per input row. Passages are judged on the input.
    Null and empty texts have no words. Documents without an id lose nothing and
    take nothing from others; rows with the same id never remove each other's
    words. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    owners, recurring = _repeated_windows(texts, window, gram)
    # Texts that share nothing stay where they are.
    suspect = may_be_in(owners.select(F.xxhash64("doc_id", "text_key").alias("key")), F.xxhash64("doc_id", "text_key"))
    marked = materialize(texts.where(suspect).join(owners, ["doc_id", "text_key"], "left").withColumn("row", F.monotonically_increasing_id()), "marked_texts")
    runs = _repeated_runs(marked, 1 + recurring // SHARD_WORDS, window)
    none = F.lit(None).cast("array<int>").alias("spans")
    both = marked.join(runs, "row", "left").select("doc_id", "text", "spans").union(texts.where(~suspect).select("doc_id", "text", none))
    return both.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")


def _whole(words, low: int, high: int) -> list[bytes]:
    return words.data[words.starts[low] : words.ends[high - 1]].tobytes().split() if high > low else []
