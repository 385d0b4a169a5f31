"""Words of whole texts as numpy arrays, for use inside Spark tasks.

A word is a run of bytes outside a set of ASCII delimiters, so it can be found
on the UTF-8 bytes of an Arrow column without decoding them. Every word gets a
64-bit hash; runs of k words get a hash built from the word hashes. Texts of
any length work: hashing goes through the bytes in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_GRAM = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting is far faster here than the hashing in ``np.unique``."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, _U), np.full(n - 1, base, _U)]))


_POW = _powers(_BASE, BLOCK)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), BLOCK)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row starts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def pieces(batches, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(at, at[row] + max_bytes, "right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop


class Words:
    """Words of some texts: ``starts``/``ends`` (bytes), ``hashes``, and ``first`` (text -> its first word)."""

    def __init__(self, data: np.ndarray, at: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, fold: bool):
        self.data, self.starts, self.ends, self.hashes, self.fold = data, starts, ends, hashes, fold
        self.first = np.searchsorted(starts, at)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the k words from each word on, and whether they lie in one text.

        Both arrays have one entry per word; the last k - 1 are not valid.
        """
        n = len(self.hashes)
        inside = np.zeros(n, bool)
        out = np.zeros(n, _U)
        if n < k:
            return out, inside
        inside[: n - k + 1] = self.text[: n - k + 1] == self.text[k - 1 :]
        out[: n - k + 1] = mix(run_hashes(self.hashes, k) + _U(k))
        return out, inside

    def phrase(self, start: int, stop: int) -> str:
        """Words ``start`` to ``stop`` joined by single spaces."""
        raw = [self.data[a:b].tobytes() for a, b in zip(self.starts[start:stop], self.ends[start:stop])]
        joined = b" ".join(raw)
        return (joined.lower() if self.fold else joined).decode("utf-8", "replace")


def run_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """Polynomial hash of every k consecutive values, by doubling the length."""
    n = len(values) - k + 1
    total, done, span, length = np.zeros(n, _U), 0, values, 1
    while length <= k:
        if k & length:
            total += span[done : done + n] * _U(pow(_GRAM, done, 1 << 64))
            done += length
        if 2 * length <= k:
            span = span[:-length] + span[length:] * _U(pow(_GRAM, length, 1 << 64))
        length *= 2
    return total


class Splitter:
    """Finds words: runs of bytes that are no ``delimiters``; ``fold`` lower-cases A-Z."""

    def __init__(self, delimiters: bytes, fold: bool):
        values = mix(np.arange(1, 257, dtype=_U) * _U(_GRAM))
        if fold:
            values[65:91] = values[97:123]
        self.inside = np.ones(256, bool)
        self.inside[list(delimiters)] = False
        values[~self.inside] = 0
        self.values, self.fold = values, fold

    def edges(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = self.inside[data]
        full = at[:-1] < at[1:]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        before[at[:-1][full]] = False
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        after[at[1:][full] - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def count(self, column: pa.Array) -> np.ndarray:
        """Number of words of each text."""
        data, at = text_bytes(column)
        return np.diff(np.searchsorted(self.edges(data, at)[0], at))

    def scan(self, column: pa.Array) -> Words:
        return self.scan_bytes(*text_bytes(column))

    def scan_bytes(self, data: np.ndarray, at: np.ndarray) -> Words:
        starts, ends = self.edges(data, at)
        hashes, i = np.zeros(len(starts), _U), 0
        while i < len(starts):
            low = int(starts[i])
            j = int(np.searchsorted(ends, low + BLOCK, "right"))
            if j <= i:  # one word longer than a block
                hashes[i] = self._long(data[low : int(ends[i])])
                i += 1
                continue
            high, begin = int(ends[j - 1]), starts[i:j] - low
            sums = np.add.reduceat(self.values[data[low:high]] * _POW[: high - low], begin)
            hashes[i:j] = sums * _INVERSE[begin]
            i = j
        return Words(data, at, starts, ends, mix(hashes), self.fold)

    def _long(self, word: np.ndarray) -> int:
        total = 0
        for low in range(0, len(word), BLOCK):
            part = self.values[word[low : low + BLOCK]]
            total += int((part * _POW[: len(part)]).sum()) * pow(_BASE, low, 1 << 64)
        return _U(total % (1 << 64))


#: Letters, digits and everything outside ASCII, without regard to the case of A-Z.
FOLDED = Splitter(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), True)
#: Everything between white space.
SPACED = Splitter(b" \t\n\x0b\x0c\r", False)


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as the signed integers that Spark stores."""
    return values.view(np.int64)


def window_least(hashes: np.ndarray, inside: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` consecutive hashes from each one on; those not ``inside`` a text do not count."""
    if not len(hashes):
        return np.zeros(0, _U)
    top = np.where(inside, hashes, _U(0xFFFFFFFFFFFFFFFF))
    return _sliding(np.concatenate([top, np.full(width - 1, 0xFFFFFFFFFFFFFFFF, _U)]), width, np.minimum)


def winnow(hashes: np.ndarray, inside: np.ndarray, width: int) -> np.ndarray:
    """Which hashes are least in some window of ``width`` consecutive ones.

    Every window that lies in one text has at least one; ties are all kept.
    """
    if not len(hashes):
        return np.zeros(0, bool)
    least = window_least(hashes, inside, width)
    return inside & (_sliding(np.concatenate([np.zeros(width - 1, _U), least]), width, np.maximum) == hashes)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values
