"""A bitmap of hashes, small enough to send to every task.

It answers "may this hash be in the table?" so that tasks drop most rows before
a shuffle. Its size is fixed (8 MB), whatever the table's size; the fuller it
is, the more rows pass, and the exact join that follows stays right.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26
_MASK = np.uint64((1 << BITS) - 1)


def build(hashes: DataFrame, column: str) -> np.ndarray:
    """Bitmap of a long column; at most 2**20 words of 64 bits come to the driver."""
    slot = F.col(column).bitwiseAND(F.lit((1 << BITS) - 1))
    one = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    words = hashes.where(F.col(column).isNotNull()).groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITS - 6), np.int64)
    bitmap[words["at"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def packed(hashes: np.ndarray, parts: int) -> pa.RecordBatch:
    """Hashes for ``recurring``: a row for each of the 2**parts ranges of the bitmap, with 32 bits of every hash in it.

    Of equal hashes two are kept, which is enough to tell that they recur.
    """
    low = np.uint64(BITS - parts)
    # The range comes first, then the slot in it, then other bits that tell apart hashes with one slot.
    keys = (hashes & _MASK) << np.uint64(32 - BITS + parts) | (hashes >> np.uint64(BITS)) & np.uint64((1 << 32 - int(low)) - 1)
    keys.sort()
    keys = keys[np.append([True, True], keys[2:] != keys[:-2])[: len(keys)]]
    part = (keys >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    sizes = np.diff(np.append(first, len(keys)))
    offsets = np.concatenate([np.zeros(1, np.int32), np.cumsum(4 * sizes, dtype=np.int32)])
    data = pa.py_buffer(keys.astype(np.uint32))
    return pa.RecordBatch.from_arrays([pa.array(part[first]), pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), data])], ["part", "hashes"])


def recurring(rows: DataFrame, parts: int) -> np.ndarray:
    """Bitmap of the hashes that occur more than once in the rows of ``packed``.

    Two different hashes may count as one that recurs; none that does is missed.
    """

    def find(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["hashes"]])
        keys.sort()
        slots = keys[1:][keys[1:] == keys[:-1]] >> np.uint32(32 - BITS + parts)
        held = np.zeros(1 << (BITS - parts), bool)
        held[slots] = True
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(held, bitorder="little").tobytes()], pa.binary())})

    found = rows.groupBy("part").applyInArrow(find, "part long, bits binary").toArrow()
    bitmap = np.zeros((1 << parts, 1 << (BITS - parts - 3)), np.uint8)
    for part, held in zip(found["part"].to_pylist(), found["bits"]):
        bitmap[part] = np.frombuffer(held.as_buffer(), np.uint8)
    return bitmap.reshape(-1).view(np.uint64)


def parts_for(hashes: int) -> int:
    """How many bits of ranges ``packed`` needs so that none holds much over a million of so many hashes."""
    return min(max(6, (hashes >> 20).bit_length()), BITS - 6)


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & _MASK
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
