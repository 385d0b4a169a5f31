"""Near-copy groups by BagMinHash.

A document is the multiset of its five-word shingles; the similarity of two
documents is the weighted Jaccard index of their multisets. Each shingle owns
Poisson processes of points over time, one per doubling of its weight. A
document sees the points below its weights, and each register of its
signature keeps the first point that falls into it. Two documents share a register's
point with a probability equal to their similarity.

Signatures are cut into bands. Documents that share a band are compared
exactly: first with single documents of the band, which joins up groups of any
size in linear work. Members that are still in different groups then go through
an exact search for similar sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm import bits, set_join
from clusterlens.llm.graph import components
from clusterlens.llm.rows import without
from clusterlens.llm.words import FOLDED, Words, mix, pieces, signed
from clusterlens.storage import materialize, settle

SHINGLE = 5
_U = np.uint64
_STEP, _LEVEL = _U(0x9E3779B97F4A7C15), _U(0xD6E8FEB86659FD93)
_HASH_BITS = 44


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of its occurrences for every distinct shingle, in order.

    Texts of fewer words are one shingle.
    """
    hashes, inside = words.grams(SHINGLE)
    for n in range(1, SHINGLE):
        short = words.first[:-1][words.counts == n]
        if len(short):
            hashes[short], inside[short] = words.grams(n)[0][short], True
    keys = (words.text[inside].astype(_U) << _U(_HASH_BITS)) | (hashes[inside] >> _U(64 - _HASH_BITS))
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> _U(_HASH_BITS)).astype(np.int64), keys & _U((1 << _HASH_BITS) - 1), counts


def signatures(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """BagMinHash signatures, ``n_texts`` x ``registers``; infinite where a text has no shingles."""
    out = np.full((n_texts, registers), np.inf)
    weight = np.bincount(text, counts, n_texts)
    until = (math.log(registers) + 2) / np.maximum(weight, 1)
    left = np.flatnonzero(weight > 0)
    while len(left):
        wanted = np.zeros(n_texts, bool)
        wanted[left] = True
        for level in range(int(counts.max()).bit_length() + 1):
            # Weights from 0 to 1, 1 to 2, 2 to 4, 4 to 8 and so on.
            low, width = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
            own = np.flatnonzero(wanted[text] & (counts > low))
            if not len(own):
                break
            state, at = mix(hashes[own] * _STEP + _U(level * int(_LEVEL) % (1 << 64))), np.zeros(len(own))
            while len(own):
                state = mix(state + _STEP)
                at = at - np.log(((state >> _U(11)) + _U(1)) * 2.0**-53) / (registers * width)
                on = at < until[text[own]]
                own, state, at = own[on], state[on], at[on]
                place = mix(state ^ _LEVEL)
                seen = low + (place & _U(0xFFFFFFFF)) * (width * 2.0**-32) < counts[own]
                slot = ((place >> _U(32)) * _U(registers)) >> _U(32)
                np.minimum.at(out, (text[own][seen], slot[seen].astype(np.int64)), at[seen])
        left = left[np.isinf(out[left]).any(axis=1)]
        out[left] = np.inf
        until[left] *= 2
    return out


def _band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    rows = signature.view(_U).reshape(len(signature), bands, -1)
    out = np.broadcast_to(np.arange(1, bands + 1, dtype=_U) * _LEVEL, rows.shape[:2])
    for i in range(rows.shape[2]):
        out = mix(out + rows[:, :, i])
    return out


def _keys(words: Words) -> np.ndarray:
    """A hash of each text's whole word sequence."""
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(words.hashes + place.astype(_U) * _STEP), dtype=_U)])
    return mix(sums[words.first[1:]] - sums[words.first[:-1]] + words.counts.astype(_U))


def _similar(threshold: float):
    """Keep pairs whose multisets have at least this weighted Jaccard index."""

    def compare(batches):
        for batch in batches:
            kept = []
            for i in range(batch.num_rows):
                a, b = (np.frombuffer(batch.column(c)[i].as_buffer(), _U) for c in ("a_bag", "b_bag"))
                if min(len(a), len(b)) >= threshold * max(len(a), len(b)):
                    both = np.concatenate([a, b])
                    both.sort()
                    common = int((both[1:] == both[:-1]).sum())
                    if common >= threshold * (len(both) - common):
                        kept.append(i)
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    return compare


def _bags(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node, bag`` of the wanted nodes: one hash for each occurrence of a shingle."""
    bitmap = texts.sparkSession.sparkContext.broadcast(bits.build(wanted, "node"))

    def scan(batches):
        for batch in pieces(batches, "text"):
            words = FOLDED.scan(batch.column("text"))
            nodes = _keys(words)
            use = bits.may_hold(bitmap.value, nodes) & (words.counts > 0)
            text, hashes, counts = shingles(words)
            of = use[text]
            text, hashes, counts = text[of], hashes[of], counts[of]
            again = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
            each, owner = mix(np.repeat(hashes, counts) + again.astype(_U) * _STEP), np.repeat(text, counts)
            cut = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            rows = np.flatnonzero(use)
            yield pa.RecordBatch.from_arrays([pa.array(signed(nodes)[rows]), pa.array([each[cut[i] : cut[i + 1]].tobytes() for i in rows], pa.binary())], ["node", "bag"])

    found = texts.select("text").mapInArrow(scan, "node long, bag binary").join(wanted, "node", "left_semi")
    return materialize(found.groupBy("node").agg(F.first("bag").alias("bag")), "bags")


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a, b``) of nodes that are similar enough, by their whole multisets."""
    pairs = materialize(pairs.distinct(), "pairs")
    if pairs.isEmpty():
        return pairs
    bags = _bags(texts, pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
    side = lambda name: bags.select(F.col("node").alias(name), F.col("bag").alias(f"{name}_bag"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return materialize(joined.mapInArrow(_similar(threshold), "a long, b long"), "similar")


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _near_size(a: str, b: str, threshold: float) -> Column:
    """Whether texts of so many words can be similar at all."""
    shingles_of = lambda n: F.greatest(F.lit(1), F.col(n) - (SHINGLE - 1))
    return F.least(shingles_of(a), shingles_of(b)) >= threshold * F.greatest(shingles_of(a), shingles_of(b))


def _strays(shared: DataFrame, names: DataFrame | None, order: Column) -> DataFrame:
    """Members of each band that are not in the group of its lead, the member greatest by ``order``.

    ``reach`` may be used in ``order``: how many members a node's bands have in
    all. It is greatest for texts in the middle of a large group.
    """
    if names is None:
        placed = shared.withColumn("own", F.col("node"))
    else:
        placed = shared.join(names, "node", "left").withColumn("own", F.coalesce("component", "node")).drop("component")
    reach = shared.groupBy("node").agg(F.sum("n").alias("reach"))
    placed = materialize(placed.join(reach, "node"), "placed")
    leads = placed.groupBy("band").agg(F.max_by(F.struct(F.col("node").alias("lead"), F.col("own").alias("home"), F.col("size").alias("lead_size")), order).alias("first"))
    leads = materialize(leads.select("band", "first.*"), "band_leads")
    return placed.join(leads, "band").where("own <> home").select("band", "node", "own", "size", "lead", "home", "lead_size")


def group_near_copies(docs: DataFrame, threshold: float = 0.8, bands: int = 28, rows: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into a group of texts linked by similarity ``threshold`` or more.

    Returns ``doc_id, text_key, n_words, text_class, group`` with one row per input row.
    Texts with the same words in the same order are one ``text_class``. ``group`` is the least class of the
    texts linked directly or through others. Texts without words, null included, are
    grouped with each other only. Case and punctuation do not count. Repeated rows appear as
    often as in the input; other columns are ignored.
    """

    def scan(batches):
        for batch in pieces(batches, "text"):
            words = FOLDED.scan(batch.column("text"))
            found = _band_hashes(signatures(*shingles(words), batch.num_rows, bands * rows), bands)
            offsets = pa.array(np.arange(0, bands * batch.num_rows + 1, bands), pa.int32())
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(words.counts, pa.int64()), pa.array(signed(_keys(words)))]
            lists = pa.ListArray.from_arrays(offsets, pa.array(signed(found.reshape(-1))))
            yield pa.RecordBatch.from_arrays([*columns, lists], ["doc_id", "text_key", "n_words", "text_class", "bands"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    signed_docs = materialize(texts.mapInArrow(scan, f"doc_id {kind}, text_key long, n_words long, text_class long, bands array<long>"), "signatures")
    distinct = signed_docs.where("n_words > 0").groupBy("text_class").agg(F.first("bands").alias("bands"), F.first("n_words").alias("size"))
    members = materialize(distinct.select(F.col("text_class").alias("node"), "size", F.explode("bands").alias("band")), "band_members")

    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(members.join(materialize(sizes, "band_sizes"), "band"), "shared_bands")
    links = names = None
    for order in (F.xxhash64("node", "band"), F.struct("reach", "node")):
        strays = _strays(shared, names, order).where(_near_size("size", "lead_size", threshold))
        found = _verified(strays.select(*_pair("node", "lead")), texts, threshold)
        links = found if links is None else links.union(found)
        names = components(links)

    # Bands that still hold several groups: an exact search among their members finds what is left.
    apart = _strays(shared, names, order).select("band").distinct()
    nodes = materialize(shared.join(apart, "band", "left_semi").select("node").distinct(), "apart")
    bags = _bags(texts, nodes).join(names, "node", "left").withColumn("own", F.coalesce("component", "node"))
    heads = materialize(set_join.prefix_rows(bags, threshold, ["node", "own"]), "prefixes")
    near = (F.col("a.member") == F.col("b.member")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.own") != F.col("b.own"))
    met = heads.alias("a").join(heads.alias("b"), near & set_join.may_match(threshold)).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    names = components(links.union(_verified(met, texts, threshold)))
    groups = names.select(F.col("node").alias("text_class"), F.col("component").alias("group"))
    return signed_docs.drop("bands").join(groups, "text_class", "left").withColumn("group", F.coalesce("group", "text_class"))


def _spare_rows(docs: DataFrame, threshold: float) -> DataFrame:
    """The rows that near-copy groups can do without, and those that repeat the one to keep (``once``)."""
    groups = group_near_copies(docs, threshold)
    first = groups.groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("keep")).select(F.col("keep.doc_id").alias("id"), F.col("keep.text_key").alias("key"), F.lit(True).alias("once"))
    each = groups.groupBy("doc_id", "text_key").agg(F.count("*").alias("n"))
    marked = each.join(first, each["doc_id"].eqNullSafe(first["id"]) & (each["text_key"] == first["key"]), "left")
    return marked.where("once is null or n > 1").select("doc_id", "text_key", F.coalesce("once", F.lit(False)).alias("once"))


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of every near-copy group, the one with the least id, with all columns.

    A null id counts as the least. Texts without words, null and empty ones included, are copies of each other. Of
    rows that repeat an id and text one stays. Other columns may have any names.
    """
    return without(docs, settle(lambda: _spare_rows(docs, threshold), "spare_copies"))
