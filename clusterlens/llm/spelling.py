"""Grouping of spelling variants by a bit-sliced position index.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. A vocabulary is indexed as one bitset per position and letter: bit w
says that word w has the letter there. Reading another word letter by letter,
and combining its letters' bitsets with those of shifted positions, carries the set of
words met without an error and the sets of words met with one, for 64 words a
machine word.

Near words share their first or second half, so the vocabulary is dealt to
blocks by halves, and every block is searched on its own. The work then grows with
the vocabulary, not with its square.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.words import text_bytes
from clusterlens.storage import materialize

BLOCK_WORDS = 4_096
_HELD_WORDS = 300_000
_U = np.uint64


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3, drop_every: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word, n`` for runs of Latin letters, A to Z in lower case, that are long and common enough.

    With ``drop_every``, a run loses one letter in the documents where the crc32
    of ``<id>:<run>`` is divisible by it: the letter at crc32 modulo length. Null
    and empty texts have no words, a null id counts as an empty one, repeated rows count each time. Other
    columns are ignored.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def count(batches):
        held: Counter[str] = Counter()
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            for name, low, high in zip(batch.column("doc_id").to_pylist(), at[:-1], at[1:]):
                found = Counter(runs.findall(data[low:high].tobytes().lower().decode("utf-8", "replace")))  # bytes.lower() leaves all but A to Z
                if drop_every:
                    start = zlib.crc32(f"{'' if name is None else name}:".encode())
                    for run, n in list(found.items()):
                        code = zlib.crc32(run.encode(), start)
                        if code % drop_every == 0:
                            del found[run]
                            place = code % len(run)
                            held[run[:place] + run[place + 1 :]] += n
                held.update(found)
                if len(held) > _HELD_WORDS:
                    yield _counts(held)
                    held = Counter()
        yield _counts(held)

    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    total = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return total.where((F.length("word") >= least_letters) & (F.col("n") >= least_count))


def _counts(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points of the words, one row each, 0 after their ends."""
    sizes = np.array([len(w) for w in words])
    out = np.zeros((len(words), width), np.uint32)
    out[np.repeat(np.arange(len(words)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return out


class PositionIndex:
    """Bitsets over words of ``length`` or ``length + 1`` letters, by position and letter."""

    def __init__(self, words: list[str], length: int):
        self.length = length
        codes = _letters(words, length + 1)
        self.alphabet = np.unique(codes)
        word = np.arange(len(words))
        bit, cell = _U(1) << (word % 64).astype(_U), word // 64
        # One more row and letter stay empty, for letters and places that no word has.
        self.bits = np.zeros((length + 2, len(self.alphabet) + 1, -(-len(words) // 64)), _U)
        for place in range(length + 1):
            np.bitwise_or.at(self.bits[place], (np.searchsorted(self.alphabet, codes[:, place]), cell), bit)
        self.every = np.bitwise_or.reduce(self.bits[0], axis=0)
        self.longer = np.zeros_like(self.every)
        np.bitwise_or.at(self.longer, cell, np.where(codes[:, length] > 0, bit, _U(0)))

    def near(self, words: list[str], same_start: bool) -> np.ndarray:
        """Per word, all of one length, the bitset of indexed words with one error, the shorter of both having ``length`` letters.

        Only words that share their first half with it, or only those that do not.
        """
        size = len(words[0])
        codes = _letters(words, size)
        slot = np.searchsorted(self.alphabet, codes)
        slot[self.alphabet[np.minimum(slot, len(self.alphabet) - 1)] != codes] = len(self.alphabet)
        exact = np.broadcast_to(self.every, (len(words), len(self.every)))
        replaced, shifted, alike = np.zeros_like(exact), np.zeros_like(exact), exact
        for i in range(size):
            if i == self.length // 2:
                alike = exact
            here = self.bits[i][slot[:, i]]
            if size == self.length:
                replaced = (replaced & here) | (exact & ~here)
                shifted = (shifted | exact) & self.bits[i + 1][slot[:, i]]  # one more letter in the indexed word
            else:
                shifted = (shifted & self.bits[i - 1][slot[:, i]] if i else shifted) | exact  # one letter less there
            exact = exact & here
        if size == self.length:
            found = (replaced & ~self.longer) | ((shifted | exact) & self.longer)
        else:
            found = shifted & ~self.longer
        return found & (alike if same_start else ~alike)


def _search(block: pd.DataFrame) -> pd.DataFrame:
    """For each asking word of a block: how many near words it holds, and the most common of them."""
    length, side = int(block["length"].iloc[0]), int(block["side"].iloc[0])
    held = block[block["held"]].sort_values(["n", "word"], ascending=[False, True], key=lambda c: c if c.name == "n" else c.map(lambda w: w.encode()))
    asks, out = block[block["asks"]], []
    if len(held) and len(asks):
        index = PositionIndex(held["word"].tolist(), length)
        names, counts = held["word"].to_numpy(), held["n"].to_numpy()
        for _, same in asks.groupby(asks["word"].str.len()):
            for low in range(0, len(same), 512):
                words = same["word"].iloc[low : low + 512].tolist()
                # A pair that shares both halves is only counted where the first ones meet.
                found = index.near(words, same_start=side == 0)
                n_near = np.bitwise_count(found).sum(1)
                rows = np.flatnonzero(n_near)
                cell = (found[rows] != 0).argmax(1)
                lowest = found[rows, cell]
                best = cell * 64 + np.bitwise_count((lowest & (~lowest + _U(1))) - _U(1))
                out.append(pd.DataFrame({"word": np.array(words, object)[rows], "n_near": n_near[rows].astype(np.int64), "near_n": counts[best], "near": names[best]}))
    return pd.concat(out) if out else pd.DataFrame({"word": [], "n_near": [], "near_n": [], "near": []}).astype({"word": str, "n_near": "int64", "near_n": "int64", "near": str})


def find_near(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n`` for each word with near words: how many, and the most common one.

    ``words`` has distinct ``word`` of two letters or more and its count ``n``. Ties go to the word that
    comes first by code points.
    """
    # A pair belongs to the length of its shorter word, so every word also looks among those one letter shorter.
    size = F.length("word")
    placed = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where("length > 0")
    placed = placed.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    half = F.expr("length div 2").cast("int")
    key = F.when(F.col("side") == 0, F.substring("word", F.lit(1), half)).otherwise(F.expr("right(word, length - cast(length div 2 as int))"))
    # Long words need larger bitsets and go to smaller blocks.
    room = F.greatest(F.lit(64), F.least(F.lit(BLOCK_WORDS), F.expr("4000000 div length")))
    sizes = placed.groupBy("length", "side").agg(F.count("*").alias("total"))
    placed = placed.join(sizes, ["length", "side"]).withColumn("block", F.pmod(F.xxhash64(key), F.ceil(F.col("total") / room)))
    placed = materialize(placed.withColumn("room", room).drop("total"), "spelling_blocks")
    # Halves that very many words share make large blocks; these are cut into tiles of askers and held words.
    names = ["length", "side", "block"]
    large = placed.groupBy(*names).agg(F.count("*").alias("size"), F.first("room").alias("most")).where("size > 4 * most").select(*names, F.ceil(F.col("size") / F.col("most")).cast("int").alias("cuts"))
    tiled = placed.join(large, names, "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    tiled = tiled.withColumn("own", F.pmod(F.xxhash64("word", F.lit(1)), F.col("cuts")).cast("int")).withColumn("other", F.explode(F.expr("sequence(0, cuts - 1)")))
    both = F.col("own") == F.col("other")
    asking = F.struct(F.col("own").alias("row"), F.col("other").alias("column"), F.lit(True).alias("asks"), both.alias("held"))
    holding = F.struct(F.col("other").alias("row"), F.col("own").alias("column"), F.lit(False).alias("asks"), F.lit(True).alias("held"))
    tiled = tiled.select(*names, "word", "n", F.explode(F.when(both, F.array(asking)).otherwise(F.array(asking, holding))).alias("tile")).select(*names, "word", "n", "tile.*")
    found = tiled.groupBy(*names, "row", "column").applyInPandas(_search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def _follow(forms: DataFrame) -> DataFrame:
    """``word, root``: where the steps from ``word`` to ``form`` end. Every round doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The form that each word is probably a variant of, and the root that forms lead to.

    ``words`` has distinct ``word`` and its count ``n``. A word's form is its most common near word, if that is
    at least ``times`` (2 or more) as common as the word; its root is the end of the chain of forms, or the word itself.
    Returns ``word, form, root, n, n_near, form_n``, one row per word.
    """
    near = find_near(words)
    known = words.join(near, "word", "left")
    better = F.col("near_n") >= times * F.col("n")
    known = known.select("word", F.when(better, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(better, F.col("near_n")).alias("form_n"))
    known = materialize(known, "spelling_forms")
    roots = _follow(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
