"""Phrases whose words attract each other, by stripes.

A stripe holds, for one prefix, a counter of the words that follow it. Every task
builds the stripes of its texts, and equal prefixes' stripes are merged element by element.
The merged ones give all that phrases are judged by: a phrase's count is
the counter its prefix keeps for the last word, and the largest counter of its own stripe
tells whether a longer phrase takes up all its places.

Prefixes grow by a word a round. A phrase can only be common if its words
without the first, and without the last, are; so each round counts among phrases that
the last one left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.llm import bits
from clusterlens.llm.words import Splitter, mix, pieces, run_hashes
from clusterlens.storage import materialize

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORDS = Splitter(b" \t" + _BREAKS, True)
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(_BREAKS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STRIPE = "lang string, prefix string, part int, next string, counts array<long>"
_NAMES = ["lang", "prefix", "part", "next", "counts"]
_PARTS = 64  # of the stripe of a very common prefix
_U = np.uint64


def _phrase_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of the k words from each word on; 0 for the last k - 1."""
    out = np.zeros(len(hashes), _U)
    if len(hashes) >= k:
        out[: len(hashes) - k + 1] = mix(run_hashes(hashes, k) + _U(k))
    return out


class _Pieces:
    """The words of some texts, in lower case with one space after each, and the piece that each lies in."""

    def __init__(self, column: pa.Array):
        words = _WORDS.scan(column)
        self.hashes, self.text = words.hashes, words.text
        breaks = np.cumsum(_IS_BREAK[words.data], dtype=np.int64)
        self.piece = (breaks[words.starts] if len(words.starts) else breaks[:0]) + words.text
        kept = np.append(_WORDS.inside[words.data], False)
        data = np.append(_LOWER[words.data], np.uint8(32))
        if len(words.ends):
            # Words of two texts may touch; a space goes in after every word, whatever comes next.
            edge = np.zeros(len(data), np.int64)
            edge[words.ends] = 1
            sizes = words.ends - words.starts + 1
            self.starts = np.cumsum(sizes) - sizes
            self.ends = self.starts + sizes
            self.data = np.full(int(self.ends[-1]), 32, np.uint8)
            place = np.flatnonzero(kept)
            self.data[np.arange(len(place)) + np.cumsum(edge)[place]] = data[place]
        else:
            self.starts = self.ends = np.zeros(0, np.int64)
            self.data = np.zeros(0, np.uint8)

    def strings(self, first: np.ndarray, k: int, space: bool = False) -> pa.Array:
        """The k words from each of ``first`` on; ``space`` keeps the one after them."""
        low, sizes = self.starts[first], self.ends[first + k - 1] - self.starts[first] - (0 if space else 1)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], sizes)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[at]))


def _text_of(strings: pa.Array, stops: np.ndarray) -> pa.Array:
    """Consecutive strings joined up to each of ``stops``."""
    strings = strings.combine_chunks() if isinstance(strings, pa.ChunkedArray) else strings
    _, offsets, data = pa.concat_arrays([strings.cast(pa.large_string())]).buffers()
    ends = np.frombuffer(offsets, np.int64)[np.concatenate([[0], stops])] if len(strings) else np.zeros(len(stops) + 1, np.int64)
    return pa.LargeStringArray.from_buffers(len(stops), pa.py_buffer(ends.copy()), data if data is not None else pa.py_buffer(b""))


def _stripes(words: pa.Table) -> pa.RecordBatch:
    """Stripes of ``lang, prefix, part, next`` (with a space after each), one for every lang, prefix and part."""
    counted = words.group_by(["lang", "prefix", "part", "next"], use_threads=False).aggregate([([], "count_all")])
    keys = [counted[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "prefix")] + [counted["part"].to_numpy()]
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    first = np.flatnonzero(new)
    stops = np.append(first[1:], len(order))
    heads = counted.take(pa.array(order[first]))
    counts = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], stops]) if len(first) else [0], pa.int32()), pa.array(counted["count_all"].to_numpy()[order]))
    return pa.RecordBatch.from_arrays(
        [*[heads[c].combine_chunks().cast(t) for c, t in (("lang", pa.string()), ("prefix", pa.string()), ("part", pa.int32()))], _text_of(counted["next"].take(pa.array(order)), stops if len(first) else stops[:0]).cast(pa.string()), counts],
        _NAMES,
    )


def _portions(batches, most: int):
    """Cut batches of stripes so that each holds at most ``most`` counters, or one stripe."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("counts")).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + most, "right")))
            # Taking rows copies them, so that no portion refers to the whole batch.
            yield batch.take(pa.array(np.arange(row, stop)))
            row = stop


def _merge(least: int, most: int = 1 << 18):
    """Add up the stripes of one key, which arrive one after the other, and keep counters of ``least`` or more.

    Stripes of common prefixes are long and arrive together, so ``most`` counters are unfolded at a time.
    """

    def finish(table: pa.Table) -> pa.RecordBatch:
        table = table.filter(pc.greater_equal(table["n"], least))
        phrase = pc.binary_join_element_wise(table["prefix"].cast(pa.large_string()), pc.utf8_rtrim(table["next"], " "), pa.scalar(" ", pa.large_string()))
        columns = [table["lang"], table["prefix"], phrase, table["n"]]
        return pa.RecordBatch.from_arrays([c.combine_chunks().cast(t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64()))], ["lang", "prefix", "phrase", "n"])

    def run(batches):
        held = None
        for batch in _portions(batches, most):
            row = pc.list_parent_indices(batch.column("counts"))
            _, offsets, data = pa.concat_arrays([batch.column("next").cast(pa.large_string())]).buffers()
            text = np.frombuffer(data, np.uint8)[: np.frombuffer(offsets, np.int64)[batch.num_rows]]
            ends = np.concatenate([[0], np.flatnonzero(text == 32) + 1]).astype(np.int64)
            following = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), data)
            each = pa.table([*[batch.column(c).take(row) for c in ("lang", "prefix", "part")], following, batch.column("counts").flatten()], ["lang", "prefix", "part", "next", "n"])
            if held is not None:
                each = pa.concat_tables([held, each])
            each = each.group_by(["lang", "prefix", "part", "next"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["lang", "prefix", "part", "next", "n"])
            last = batch.slice(batch.num_rows - 1)
            open_one = pc.and_(pc.and_(pc.equal(each["prefix"], last["prefix"][0]), pc.equal(each["lang"], last["lang"][0])), pc.equal(each["part"], last["part"][0]))
            held = each.filter(open_one)
            yield finish(each.filter(pc.invert(open_one)))
        if held is not None:
            yield finish(held)

    return run


def _known(phrases: DataFrame, k: int):
    """A bitmap of phrases of k words, for texts in any language."""

    def hashes(batches):
        for batch in batches:
            words = _WORDS.scan(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(_phrase_hashes(words.hashes, k)[words.first[:-1]].view(np.int64))], ["hash"])

    found = materialize(phrases.select("phrase").mapInArrow(hashes, "hash long"), "phrase_hashes")
    return phrases.sparkSession.sparkContext.broadcast(bits.build(found, "hash"))


def _common_words(texts: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, n`` of single words; the row of a language with an empty phrase counts all its words."""

    def count(batches):
        for batch in pieces(batches, "text"):
            found = _Pieces(batch.column("text"))
            table = pa.table([batch.column("lang").take(pa.array(found.text)), found.strings(np.arange(len(found.text)), 1)], ["lang", "phrase"])
            counted = table.group_by(["lang", "phrase"], use_threads=False).aggregate([([], "count_all")])
            total = table.group_by(["lang"], use_threads=False).aggregate([([], "count_all")])
            for part, phrase in ((counted, counted["phrase"]), (total, pa.array([""] * len(total), pa.large_string()))):
                for found_batch in pa.table([part["lang"], phrase.cast(pa.string()), part["count_all"]], ["lang", "phrase", "n"]).to_batches():
                    yield found_batch

    counts = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return materialize(counts.where((F.col("n") >= least) | (F.col("phrase") == "")), "common_words")


def _longer(texts: DataFrame, known: DataFrame, k: int, least: int, hot: list[str]) -> DataFrame:
    """``lang, prefix, phrase, n``: common phrases of k + 1 words, given the common ones of k."""
    bitmap = _known(known, k)
    # Stripes of these prefixes may hold a good part of all words, so they are cut by the following word.
    wide = np.sort(_phrase_hashes_of(hot, k))

    def build(batches):
        for batch in pieces(batches, "text"):
            found = _Pieces(batch.column("text"))
            hashes = _phrase_hashes(found.hashes, k)
            common = bits.may_hold(bitmap.value, hashes)
            first = np.flatnonzero(common[:-k] & common[1 : len(common) - k + 1] & (found.piece[:-k] == found.piece[k:])) if len(common) > k else np.zeros(0, np.int64)
            part = np.where(np.isin(hashes[first], wide), (found.hashes[first + k] % _U(_PARTS)).astype(np.int32), np.int32(0))
            yield _stripes(pa.table([batch.column("lang").take(pa.array(found.text[first])), found.strings(first, k), pa.array(part), found.strings(first + k, 1, space=True)], ["lang", "prefix", "part", "next"]))

    shuffles = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["lang", "prefix", "part"]
    dealt = texts.mapInArrow(build, _STRIPE).repartition(shuffles, *keys).sortWithinPartitions(*keys)
    return materialize(dealt.mapInArrow(_merge(least), "lang string, prefix string, phrase string, n long"), "phrases")


def _phrase_hashes_of(phrases: list[str], k: int) -> np.ndarray:
    words = _WORDS.scan(pa.array(phrases, pa.string()))
    return _phrase_hashes(words.hashes, k)[words.first[:-1]] if phrases else np.zeros(0, _U)


def count_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Common phrases (``lang, words, prefix, phrase, n``) of 1 to ``longest`` words, and ``lang, total`` words."""
    counts = _common_words(texts, least)
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    known = counts.where("phrase <> ''")
    every = known.select("lang", F.lit(1).alias("words"), F.lit(None).cast("string").alias("prefix"), "phrase", "n")
    share = (totals.agg(F.sum("total")).first()[0] or 0) // 1000 + 1
    for k in range(1, longest):
        # At most a thousand prefixes can each make up a thousandth of all words.
        hot = [r["phrase"] for r in known.where(F.col("n") >= share).select("phrase").distinct().collect()]
        known = _longer(texts, known, k, least, hot)
        every = every.unionByName(known.withColumn("words", F.lit(k + 1)))
    return every, totals


def find_collocations(
    docs: DataFrame, longest: int = 5, least: int = 100, subsumed: int = 100, top: int = 2000, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language by the attraction of their words.

    Texts are cut at punctuation marks and line ends, and phrases lie within a piece. Of the ways to cut a phrase
    in two, the one with the least score counts: floor(1000 * a * n / (l * r)), with the counts a of the phrase, l and r of
    its parts, and n of all words; ties go to the shorter first part. Phrases of two to ``longest`` words with a of
    ``least`` or more take part; those of which ``subsumed`` percent lie in one longer phrase are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``. A null language is ``und``; null and
    empty texts have no words; repeated rows count each time. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    every, totals = count_phrases(texts, longest, least)
    phrases = every.where("words > 1")
    rest = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    # Whatever longer phrase holds this one, one with a single word more holds it at least as often.
    wider = phrases.where("words > 2").select("lang", F.explode(F.array("prefix", rest)).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    open_ones = phrases.join(wider, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("most") < subsumed * F.col("n"), F.lit(True)))
    cuts = open_ones.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("parts", F.lit(1), F.col("k")), " ").alias("first"), F.expr("array_join(slice(parts, k + 1, size(parts) - k), ' ')").alias("second"))
    part = lambda name, count: every.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("second", "r"), ["lang", "second"]).join(F.broadcast(totals.withColumnRenamed("total", "n")), "lang")
    # Products of two counts pass 64 bits; decimals of 38 digits hold them exactly.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    least_cut = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    best = scored.groupBy("lang", "phrase", "a", "n").agg(least_cut).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
