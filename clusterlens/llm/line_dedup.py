"""Removal of lines that repeat earlier lines, exactly or nearly.

A line is the set of its words; two lines are alike if the Jaccard index of
their sets reaches a threshold. An exact set-similarity join finds them: words
are ordered by rarity, lines meet on the rarest of their word links, sizes,
places of shared links and short sketches are checked, and only then whole sets are
compared. A line goes if any earlier line, kept or not, is like it.

Links are many times as many as lines, so they are shuffled once, in narrow rows, and
only those that several different lines have. Texts are read again instead of storing their links.

A link is two words that follow each other in a line's order of rarity. Single
words, even rare ones, come back in more and more lines as a corpus grows; links
hardly do. Sets of n and m words that differ in d words and share o have at
least o - d - 1 links in common, because every differing word parts the shared
ones in one place at most. That number is above zero for thresholds over 2/3 and
lines of three words or more. Shorter lines can only be like lines of the same
words there, which the hash of the whole set finds, so they need no links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.llm import bits, set_join
from clusterlens.llm.rows import may_be_in
from clusterlens.llm.words import FOLDED, Words, distinct, mix, pieces, signed, text_bytes
from clusterlens.storage import materialize

_U = np.uint64


_HASH_BITS, _RANK_BITS, _LINE_BITS = 37, 7, 20
#: Lines that share a link with more lines than this are compared with a few of them first.
_CROWD = 32
_SKETCH = ["sketch1", "sketch2"]
#: Rows of links that a task compares at a time, and rows that it passes on at a time.
_LINK_ROWS = 100_000
#: Bytes of text that a task takes apart at a time; its words take twenty times as much memory.
_TEXT_BYTES = 1 << 20


class _Lines:
    """The distinct words of each line of some texts, rarest first.

    A word is known by its rarity and 37 bits of its hash, which is the same
    number in every task, so one sort puts the words of 2**20 lines in order.
    """

    def __init__(self, batch: pa.RecordBatch, ranks: np.ndarray | None = None):
        data, at = text_bytes(batch.column("text"))
        starts = distinct(np.concatenate([at[:-1], np.flatnonzero(data == 10) + 1])) if len(at) > 1 else np.zeros(0, np.int64)
        # A break at the very end of a text opens no further line; an empty text has one empty line.
        words: Words = FOLDED.scan_bytes(data, np.append(starts, len(data)))
        self.bucket = (words.hashes % _U(set_join.BUCKETS)).view(np.int64)
        member = words.hashes >> _U(64 - _HASH_BITS)
        if ranks is not None:
            member |= ranks[self.bucket]
        bits_of = _U(_HASH_BITS + _RANK_BITS)
        runs = []
        for low in range(0, len(starts), 1 << _LINE_BITS):
            first, last = words.first[low], words.first[min(low + (1 << _LINE_BITS), len(starts))]
            keys = distinct((words.text[first:last] - low).astype(_U) << bits_of | member[first:last])
            runs.append((keys & _U((1 << int(bits_of)) - 1), (keys >> bits_of).astype(np.int64) + low))
        self.member = np.concatenate([np.zeros(0, _U), *[m for m, _ in runs]])
        self.line = np.concatenate([np.zeros(0, np.int64), *[line for _, line in runs]])
        self.n = np.bincount(self.line, minlength=len(starts))
        self.first = np.cumsum(self.n) - self.n
        self.text = np.searchsorted(at, starts, "right") - 1
        self.number = np.arange(len(starts)) - np.searchsorted(starts, at[self.text]) if len(starts) else starts
        # The key does not depend on rarity, so that it can be taken before that is known.
        sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(self.member & _U((1 << _HASH_BITS) - 1)), dtype=_U)])
        # The least and greatest whole hash tell one or two words apart by all 64 bits.
        full, ends = np.flatnonzero(self.n), np.zeros((2, len(starts)), _U)
        if len(full):
            for end, pick in zip(ends, (np.minimum, np.maximum)):
                end[full] = pick.reduceat(words.hashes, words.first[full])
        self.key = mix(sums[self.first + self.n] - sums[self.first] + self.n.astype(_U) + mix(mix(ends[0]) + ends[1]))
        # A hash of the line's place, by which the first of equal lines is known again.
        own = np.minimum(self.text, batch.num_rows - 1)  # the end of the last text may count as one more, empty line
        doc, text = (batch.column(c).fill_null(-1).to_numpy().view(_U)[own] for c in ("doc_id", "text_key"))
        self.spot = mix(self.key + mix(doc + mix(text + self.number.astype(_U))))

    def sketches(self, rows: np.ndarray) -> np.ndarray:
        """Which of 128 slots hold an odd number of a line's words. Lines that differ in d words differ in d slots at most."""
        out = np.zeros((len(_SKETCH), len(self.n)), _U)
        full = np.flatnonzero(self.n)
        bit, part = _U(1) << (self.member & _U(63)), (self.member >> _U(6)) % _U(len(_SKETCH))
        for i in range(len(_SKETCH) if len(full) else 0):
            out[i, full] = np.bitwise_xor.reduceat(np.where(part == _U(i), bit, _U(0)), self.first[full])
        return out[:, rows]

    def heads(self, rows: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first links of some lines, one of which every similar line of other words has among its own: row, place and hash."""
        n = self.n[rows]
        shared = np.ceil(n * (2 * threshold - 1) - 1e-9).astype(np.int64) - 1
        sizes = np.where(n < 3, 0, n - np.maximum(shared, 1))
        at = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        word = np.repeat(self.first[rows], sizes) + at
        return np.repeat(np.arange(len(rows)), sizes), at, mix(mix(self.member[word]) + self.member[word + 1])


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(signed(values)))


def _read_lines(texts: DataFrame) -> tuple[DataFrame, Broadcast, int]:
    """Every line that has words, with the hash of its word set; how common words are; and the number of all words.

    How common a word is comes in steps of a third of a doubling, placed above the bits of its hash.
    """
    names = ["doc_id", "text_key", "line", "node", "spot", "bucket", "n"]

    def scan(batches):
        total = np.zeros(set_join.BUCKETS, np.int64)
        for batch in pieces(batches, "text", _TEXT_BYTES):
            lines = _Lines(batch)
            np.add.at(total, lines.bucket, 1)
            rows = np.flatnonzero(lines.n)
            text, none = pa.array(lines.text[rows]), pa.nulls(len(rows), pa.int64())
            found = [batch.column("doc_id").take(text), batch.column("text_key").take(text), *[pa.array(x[rows]) for x in (lines.number, signed(lines.key), signed(lines.spot))]]
            yield pa.RecordBatch.from_arrays([*found, none, none], names)
        found = np.flatnonzero(total)
        for low in range(0, len(found), _LINK_ROWS):
            some = found[low : low + _LINK_ROWS]
            yield pa.RecordBatch.from_arrays([*[pa.nulls(len(some), pa.int64())] * 5, pa.array(some), pa.array(total[some])], names)

    read = materialize(texts.mapInArrow(scan, ", ".join(f"{c} long" for c in names)), "lines")
    common = set_join.rarity(read.where("bucket is not null").select("bucket", "n"))
    ranks = np.minimum(3 * np.log2(common + 1), (1 << _RANK_BITS) - 1).astype(_U) << _U(_HASH_BITS)
    return read.where("bucket is null").drop("bucket", "n"), texts.sparkSession.sparkContext.broadcast(ranks), int(common.sum())


def _shared_links(texts: DataFrame, sets: DataFrame, ranks: Broadcast, parts: int, threshold: float) -> DataFrame:
    """``link, node, doc_id, line, size`` and a sketch for the first links that several sets have.

    ``size`` holds the number of a line's words above 32 bits for the link's place. Of equal lines the first
    one counts; others may slip through.
    """
    share = texts.sparkSession.sparkContext.broadcast
    again = sets.where("again").select(F.col("node").alias("key"))
    # The second bitmap must also hold the lines that the first one takes for repeated ones.
    repeated, firsts = share(bits.build(again, "key")), share(bits.build(sets.where(may_be_in(again, F.col("node"))), "spot"))

    def links(batch):
        lines = _Lines(batch, ranks.value)
        rows = np.flatnonzero((lines.n > 2) & (~bits.may_hold(repeated.value, lines.key) | bits.may_hold(firsts.value, lines.spot)))
        return lines, rows, *lines.heads(rows, threshold)

    def pack(batches):
        for batch in pieces(batches, "text", _TEXT_BYTES):
            yield bits.packed(links(batch)[-1], parts)

    bitmap = share(bits.recurring(texts.mapInArrow(pack, "part long, hashes binary"), parts))
    names = ["link", "node", "doc_id", "line", "size", *_SKETCH]

    def unfold(batches):
        for batch in pieces(batches, "text", _TEXT_BYTES):
            lines, rows, row, at, link = links(batch)
            kept = bits.may_hold(bitmap.value, link)
            row, at, link = row[kept], at[kept], link[kept]
            own = rows[row]
            columns = [signed(link), signed(lines.key)[own], batch.column("doc_id").take(pa.array(lines.text[own])), lines.number[own], lines.n[own] << 32 | at]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in [*columns, *[signed(x)[row] for x in lines.sketches(rows)]]], names)

    return texts.mapInArrow(unfold, ", ".join(f"{c} long" for c in names))


def _may_be_alike(n, m, at, other_at, apart, threshold: float, least, greatest):
    """Whether lines of n and m words can be alike that share a link at these places and differ in so many slots.

    The first link that similar sets share has enough links after it in both. Works on columns and on arrays.
    """
    sizes = least(n, m) >= greatest(n, m) * threshold - 1e-9
    places = least(n - at, m - other_at) >= (n + m) * ((2 * threshold - 1) / (1 + threshold)) - 1e-9
    return sizes & places & (apart <= (n + m) * ((1 - threshold) / (1 + threshold)) + 1e-9)


def _meetings(shared: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``node, other`` of lines that share a link and may be alike, and all rows of crowded links, where ``other`` is null.

    Rows come in order of their links, so a task holds only a few of them at a time, however common a link is.
    """
    names = shared.columns

    def compare(rows, fresh):
        link, size = rows[names.index("link")], rows[names.index("size")]
        n, at = size >> 32, size & 0xFFFFFFFF
        node, sketch = rows[names.index("node")], [rows[names.index(c)].view(_U) for c in _SKETCH]
        i = np.arange(max(fresh, 1), len(link))
        for back in range(1, _CROWD + 1):
            i = i[i >= back]
            i = i[link[i] == link[i - back]]
            if not len(i):
                break
            j = i - back
            apart = sum(np.bitwise_count(x[i] ^ x[j]).astype(np.int64) for x in sketch)
            kept = _may_be_alike(n[i], n[j], at[i], at[j], apart, threshold, np.minimum, np.maximum) & (node[i] != node[j])
            yield node[i[kept]], node[j[kept]]

    def crowded(link):
        late = np.zeros(len(link) + 1, np.int64)
        late[_CROWD + 1 :] = np.cumsum(link[_CROWD:] == link[:-_CROWD])
        return late[np.minimum(np.arange(len(link)) + _CROWD + 1, len(link))] > late[:-1]

    def run(batches):
        held, seen, settled = [np.zeros(0, np.int64)] * len(names), 0, 0
        for rows, last in _gathered(batches, names):
            rows = [np.concatenate(x) for x in zip(held, rows)]
            pairs = list(compare(rows, seen))
            a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*pairs) if pairs else ((), ())))
            yield pa.RecordBatch.from_arrays([pa.array(a) if c == "node" else pa.nulls(len(a), pa.int64()) for c in names] + [pa.array(b)], [*names, "other"])
            # Whether a link is crowded shows some rows later.
            known = len(rows[0]) if last else max(settled, len(rows[0]) - _CROWD)
            if len(rows[0]) > _CROWD:
                found = settled + np.flatnonzero(crowded(rows[0])[settled:known])
                yield pa.RecordBatch.from_arrays([*[pa.array(x[found]) for x in rows], pa.nulls(len(found), pa.int64())], [*names, "other"])
            start = max(0, len(rows[0]) - 2 * _CROWD)
            held, seen, settled = [x[start:] for x in rows], len(rows[0]) - start, known - start

    ordered = shared.repartition("link").sortWithinPartitions("link")
    return materialize(ordered.mapInArrow(run, ", ".join(f"{c} long" for c in [*names, "other"])), "line_meetings")


def _gathered(batches, names: list[str]):
    """The columns of many small batches at a time, and whether they are the last ones. A null id becomes the least number."""
    held, n = [], 0

    def columns():
        table = pa.Table.from_batches(held)
        return [table.column(c).combine_chunks().fill_null(-(1 << 63)).to_numpy() for c in names]

    for batch in batches:
        if n >= _LINK_ROWS:
            yield columns(), False
            held, n = [], 0
        held.append(batch)
        n += batch.num_rows
    if held:
        yield columns(), True


def _alike(pairs: DataFrame, sets: DataFrame, texts: DataFrame, ranks: Broadcast, threshold: float) -> DataFrame:
    """The later ``node`` of every pair ``node, other`` whose word sets are alike."""
    pairs = materialize(pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct(), "line_pairs")
    wanted = materialize(sets.join(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), "node", "left_semi").select("node", "place"), "paired_lines")
    share = texts.sparkSession.sparkContext.broadcast
    bitmap, holders = share(bits.build(wanted, "node")), share(bits.build(wanted.select(F.col("place.text_key").alias("key")), "key"))

    def scan(batches):
        # Texts are chosen here and not by a function of their own, which would need a second Python worker for each task.
        chosen = (b.filter(pa.array(bits.may_hold(holders.value, b.column("text_key").to_numpy().view(_U)))) for b in batches)
        for batch in pieces(chosen, "text", _TEXT_BYTES):
            lines = _Lines(batch, ranks.value)
            _, rows = np.unique(lines.key, return_index=True)
            rows = rows[bits.may_hold(bitmap.value, lines.key[rows]) & (lines.n[rows] > 0)]
            taken = np.repeat(lines.first[rows] - (np.cumsum(lines.n[rows]) - lines.n[rows]), lines.n[rows]) + np.arange(int(lines.n[rows].sum()))
            yield pa.RecordBatch.from_arrays([pa.array(signed(lines.key)[rows]), _lists(lines.member[taken], lines.n[rows])], ["node", "words"])

    found = texts.mapInArrow(scan, "node long, words array<long>").join(wanted, "node")
    held = materialize(found.groupBy("node").agg(F.first("place").alias("place"), F.first("words").alias("words")), "line_sets")
    side = lambda x: held.select(F.col("node").alias(x), F.col("place").alias(f"{x}_place"), F.col("words").alias(f"{x}_words"))
    both = F.size(F.array_intersect("a_words", "b_words"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    alike = joined.where(both >= threshold * (F.size("a_words") + F.size("b_words") - both) - 1e-9)
    return materialize(alike.select(F.when(F.col("a_place") < F.col("b_place"), F.col("b")).otherwise(F.col("a")).alias("node")).distinct(), "repeated_sets")


def _crowd_pairs(a: DataFrame, b: DataFrame, threshold: float) -> DataFrame:
    """Lines of ``a`` with those of ``b`` that share a link, are not later and may be alike."""
    n, at = (lambda x: F.shiftright(f"{x}.size", 32)), (lambda x: F.col(f"{x}.size").bitwiseAND(F.lit(0xFFFFFFFF)))
    apart = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in _SKETCH), F.lit(0))
    place = lambda x: F.struct(f"{x}.doc_id", f"{x}.line")
    near = (F.col("a.link") == F.col("b.link")) & (F.col("a.node") != F.col("b.node")) & (place("b") <= place("a"))
    near &= _may_be_alike(n("a"), n("b"), at("a"), at("b"), apart, threshold, F.least, F.greatest)
    return a.alias("a").join(b.alias("b"), near).select("a.node", F.col("b.node").alias("other"))


def find_repeated_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines that are like an earlier line: ``doc_id, text_key, line`` (from 0 in its text).

    Lines are ordered by document id (null first) and line number. Lines without
    words always stay, and so does everything in null and empty texts. ``threshold`` must be above 2/3. Rows that repeat an id and text count as one document.
    ``text_key`` is Spark's xxhash64 of the text. Other columns are ignored.
    """
    if not 2 / 3 < threshold <= 1:
        raise ValueError(f"threshold must be above 2/3 and at most 1, got {threshold}")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    lines, ranks, n_words = _read_lines(texts)
    place = F.struct("doc_id", "line", "text_key")
    first = F.min(F.struct(place.alias("place"), "spot")).alias("first")
    sets = materialize(lines.groupBy("node").agg(first, (F.count("*") > 1).alias("again")).select("node", "first.*", "again"), "line_heads")
    met = _meetings(_shared_links(texts, sets, ranks, bits.parts_for(n_words), threshold), threshold)
    pairs, crowded = met.where("other is not null").select("node", "other"), met.where("other is null").drop("other")
    # Where many lines share a link, a few stand for all others there: the earliest of each of 16 classes.
    leads = crowded.groupBy("link", F.pmod("node", F.lit(16))).agg(F.min(F.struct("doc_id", "line", "node", "size", *_SKETCH)).alias("lead"))
    gone = _alike(pairs.union(_crowd_pairs(crowded, leads.select("link", "lead.*"), threshold)), sets, texts, ranks, threshold)
    # There, all lines but those found so far meet every earlier line.
    more = _alike(_crowd_pairs(crowded.join(gone, "node", "left_anti"), crowded, threshold), sets, texts, ranks, threshold)
    gone = gone.union(more).distinct().withColumn("gone", F.lit(True))
    listed = sets.join(gone, "node", "left").where("again or gone").select("node", F.col("place").alias("first"), "gone")
    found = lines.join(listed, "node").where(F.col("gone").isNotNull() | (F.col("first") < place))
    return found.select("doc_id", "text_key", "line").distinct()


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without their repeated lines, all other columns unchanged, whatever their names.

    Null and empty texts stay as they are; of repeated rows each loses the same lines.
    """
    found = find_repeated_lines(docs, threshold).groupBy("doc_id", "text_key").agg(F.collect_list("line").alias("gone"))
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    joined = packed.join(found, packed["id"].eqNullSafe(found["doc_id"]) & (packed["key"] == found["text_key"]), "left")
    # The set of numbers is sorted out once per text, by position.
    kept = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("gone", i.cast("long")))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
