"""A token corpus in directly addressable codes.

Token ids are cut into chunks of 8 bits. Level 0 holds the lowest chunk of every
id; a bitmap marks the ids that go on in level 1, and so forth. A directory of
bit counts gives an id's place in the next level, so any token can be read
without decoding its neighbours, while common (small) ids need fewer bytes.

The store is a folder with two Parquet tables: ``segments`` (coded ids of
consecutive documents, with their ids and lengths) and ``directory`` (where
each segment starts in the whole corpus). Spark's own writer commits them, so
a lost executor leaves no partial files behind.
"""

from __future__ import annotations

import functools
import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterlens.llm.words import Splitter, Words, pieces, text_bytes

SEGMENT_TOKENS = 1 << 18
CACHED_WORDS = 1 << 20
_BLOCK = 512  # bits per directory entry
_SEGMENT = "part int, seq int, doc_ids array<{kind}>, lengths array<long>, n_tokens long, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """Token ids (unsigned, up to 32 bits) as directly addressable codes."""
    rest, levels = np.asarray(ids, np.uint32), []
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (_BLOCK // 8)))
        ones = np.bitwise_count(bits.reshape(-1, _BLOCK // 8)).sum(1, dtype=np.uint32)
        ranks = np.cumsum(ones, dtype=np.uint32) - ones
        levels.append(struct.pack("<Q", len(rest)) + rest.astype(np.uint8).tobytes() + bits.tobytes() + ranks.tobytes())
        rest = rest[more] >> np.uint32(8)
        if not len(rest):
            return struct.pack("<B", len(levels)) + b"".join(levels)


class Codes:
    """Reads codes made by ``encode_ids`` without unpacking them."""

    def __init__(self, data: bytes):
        at, self.levels = 1, []
        for _ in range(data[0]):
            (n,) = struct.unpack_from("<Q", data, at)
            blocks = -(-n // _BLOCK)
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            bits = np.frombuffer(data, np.uint8, blocks * _BLOCK // 8, at + 8 + n)
            ranks = np.frombuffer(data, np.uint32, blocks, at + 8 + n + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += 8 + n + len(bits) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """One token id: a step per level, each counting the bits of one block at most."""
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // _BLOCK
            low = int.from_bytes(bits[block * _BLOCK // 8 : (i >> 3) + 1].tobytes(), "little")
            i = int(ranks[block]) + (low & ((1 << i % _BLOCK) - 1)).bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id, in order."""
        value = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            more = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            here = chunks.astype(np.uint32)
            here[more] |= value << np.uint32(8)
            value = here
        return value


@functools.cache
def _tokenizer(path: str):
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def encode_texts(path: str, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after the other, and how many each has."""
    found = [np.array(e.ids, np.uint32) for e in _tokenizer(path).encode_batch_fast(column.fill_null("").to_pylist(), add_special_tokens=False)]
    return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], np.int64)


class _Parts(Splitter):
    """Cuts texts where a tokenizer without white space cuts them anyway.

    That is at white space and between an ASCII letter and another ASCII
    character, but never after an apostrophe, which may begin a contraction.
    """

    def __init__(self):
        super().__init__(b" \t\n\x0b\x0c\r", True)
        self.kind = np.full(256, 3, np.uint8)
        self.kind[128:] = 0
        self.kind[ord("'")] = 2
        self.kind[[*range(65, 91), *range(97, 123)]] = 1

    def edges(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside, kind = self.inside[data], self.kind[data]
        new = np.ones(len(data), bool)
        new[1:] = ~inside[:-1] | (kind[:-1] == 1) & (kind[1:] > 1) | (kind[:-1] == 3) & (kind[1:] == 1)
        new[at[:-1][at[:-1] < len(data)]] = True
        starts = np.flatnonzero(new & inside)
        stops = np.append(new | ~inside, True)
        return starts, np.flatnonzero(stops[1:] & inside) + 1


_PARTS = _Parts()


class WordCache:
    """Encodes texts part by part and remembers the ids of parts seen before.

    Gives what ``encode_texts`` gives for tokenizers that lower-case, drop white
    space and never join letters with other characters. Texts that name a
    special token are encoded whole. Holds at most ``CACHED_WORDS`` parts
    between batches.
    """

    def __init__(self, path: str):
        self.path = path
        self.special = [t.content for t in _tokenizer(path).get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.keys, self.at, self.n, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        column = column.fill_null("")
        whole = functools.reduce(pc.or_, [pc.match_substring(column, s) for s in self.special], pa.array(np.zeros(len(column), bool)))
        if pc.any(whole).as_py():
            flags = whole.to_numpy(zero_copy_only=False)
            runs = np.flatnonzero(np.diff(flags, prepend=~flags[:1]))
            both = [(encode_texts(self.path, part) if flags[a] else self._parts(part)) for a, b in zip(runs, [*runs[1:], len(flags)]) for part in [column.slice(a, b - a)]]
            return np.concatenate([x[0] for x in both]), np.concatenate([x[1] for x in both])
        return self._parts(column)

    def _parts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _PARTS.scan(column)
        keys, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        near = place < len(self.keys)
        known[near] = self.keys[place[near]] == keys[near]
        if not known.all():
            self._learn(words, keys[~known], first[~known])
            place = np.searchsorted(self.keys, keys) if known.any() or len(self.keys) != len(keys) else np.arange(len(keys))
        at, n = self.at[place][which], self.n[place][which]
        ends = np.cumsum(n)
        ids = self.ids[np.repeat(at - (ends - n), n) + np.arange(int(n.sum()))]
        totals = np.concatenate([[0], ends])
        if len(self.keys) > CACHED_WORDS:
            self._clear()
        return ids, totals[words.first[1:]] - totals[words.first[:-1]]

    def _learn(self, words: Words, keys: np.ndarray, first: np.ndarray) -> None:
        found = []
        for low in range(0, len(first), 20_000):
            parts = [words.data[words.starts[i] : words.ends[i]].tobytes().decode() for i in first[low : low + 20_000]]
            found += [e.ids for e in _tokenizer(self.path).encode_batch_fast(parts, add_special_tokens=False)]
        n = np.fromiter(map(len, found), np.int64, len(found))
        at = len(self.ids) + np.cumsum(n) - n
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(n.sum()))])
        keys, at, n = np.concatenate([self.keys, keys]), np.concatenate([self.at, at]), np.concatenate([self.n, n])
        order = np.argsort(keys, kind="stable")
        self.keys, self.at, self.n = keys[order], at[order], n[order]


@functools.cache
def _cache(path: str) -> WordCache:
    return WordCache(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, by_word: bool = False, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them to a new store at ``path``, in ascending id order.

    Every document ends with ``end_id``, so null and empty texts have one token.
    Null ids come first; rows with the same id follow each other in the order of
    their texts' hashes. ``tokenizer`` is a file every executor can read.
    ``by_word`` allows ``WordCache`` for tokenizers that fulfil its conditions.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches):
        from pyspark import TaskContext

        part, seq, encoder = TaskContext.get().partitionId(), 0, _cache(tokenizer).encode if by_word else functools.partial(encode_texts, tokenizer)
        ids, lengths, tokens, size = [], [], [], 0

        def segment():
            columns = [[part], [seq], [[x for a in ids for x in a.to_pylist()]], [np.concatenate(lengths)], [size], [encode_ids(np.concatenate(tokens))]]
            kinds = [pa.int32(), pa.int32(), pa.list_(ids[0].type), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["part", "seq", "doc_ids", "lengths", "n_tokens", "codes"])

        for batch in pieces(batches, "text", 1 << 20):
            found, n = encoder(batch.column("text"))
            out = np.insert(found, np.cumsum(n), np.uint32(end_id))
            ids, lengths, tokens, size = [*ids, batch.column("doc_id")], [*lengths, n + 1], [*tokens, out], size + len(out)
            if size >= SEGMENT_TOKENS:
                yield segment()
                seq, ids, lengths, tokens, size = seq + 1, [], [], [], 0
        if ids:
            yield segment()

    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = texts.repartitionByRange(shuffles, *order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, _SEGMENT.format(kind=kind)).write.parquet(f"{path}/segments")
    sizes = spark.read.parquet(f"{path}/segments").select("part", "seq", "n_tokens")
    earlier = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))  # one row per partition
    before = parts.select("part", earlier(Window.orderBy("part")).alias("before"))
    inner = sizes.withColumn("inner", earlier(Window.partitionBy("part").orderBy("seq")))
    inner.join(before, "part").select("part", "seq", (F.col("before") + F.col("inner")).alias("start"), "n_tokens").write.parquet(f"{path}/directory")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id, start`` (tokens before it), ``n_tokens, ids_crc32``.

    The checksum covers the ids as little-endian 32-bit integers.
    """
    segments = spark.read.parquet(f"{path}/segments")
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                start, lengths = batch.column("start")[row].as_py(), batch.column("lengths")[row].values.to_numpy()
                ids, stops = Codes(batch.column("codes")[row].as_py()).all().astype("<u4", copy=False), np.cumsum(lengths)
                crc = [zlib.crc32(ids[b - n : b]) for b, n in zip(stops, lengths)]
                columns = [batch.column("doc_ids")[row].values, pa.array(start + stops - lengths), pa.array(lengths), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = segments.drop("n_tokens").join(spark.read.parquet(f"{path}/directory").select("part", "seq", "start"), ["part", "seq"])
    return placed.mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def token_at(spark: SparkSession, path: str, position: int) -> int:
    """The token at one place of the whole corpus; reads a single segment."""
    at = spark.read.parquet(f"{path}/directory").where((F.col("start") <= position) & (F.col("start") + F.col("n_tokens") > position)).first()
    if position < 0 or at is None:
        raise IndexError(position)
    row = spark.read.parquet(f"{path}/segments").where((F.col("part") == at["part"]) & (F.col("seq") == at["seq"])).select("codes").first()
    return Codes(bytes(row["codes"]))[position - at["start"]]
