"""Whole columns of text as numpy arrays: words, word hashes and word windows.

Inside a Spark task a text column arrives as Arrow batches.  These helpers look
at the bytes of many texts at once instead of looping over words in Python.  A
word is a run of characters other than space and the controls tab to carriage
return; all of these are single bytes in UTF-8, so bytes can be split safely.

Hashes are 64 bits wide.  Words of up to eight bytes hash without collisions;
longer words and windows collide with probability 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a single longer text is still taken whole.
BLOCK_BYTES = 4 << 20

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_KEEP = np.array([0] + [(1 << (8 * n)) - 1 for n in range(1, 9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit reaches every output bit."""
    x = (x ^ (x >> _SHIFT)) * _ODD2
    x = (x ^ (x >> _SHIFT)) * _ODD2
    return x ^ (x >> _SHIFT)


@dataclass
class Block:
    """Some consecutive texts: row numbers ``first`` to ``first + n`` of their batch."""

    first: int
    data: np.ndarray  # bytes of all texts, one after the other
    offsets: np.ndarray  # n + 1 byte positions

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``limit`` bytes; a null counts as an empty text."""
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = part.cast(pa.large_string())
        if part.null_count:
            part = part.fill_null("")
        if not len(part):
            continue
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(part):
            end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            end = min(max(end, at + 1), len(part))
            yield Block(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
            at = end


@dataclass
class Spans:
    """Stretches of bytes in a block; text ``i`` owns stretches ``owner[i]`` to ``owner[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.owner)

    def texts(self) -> np.ndarray:
        """The text number of each stretch."""
        return np.repeat(np.arange(len(self.owner) - 1), self.counts())


def spans(block: Block, inside: np.ndarray) -> Spans:
    """Runs of bytes marked ``inside``, never reaching over the end of a text."""
    n = len(inside)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = block.offsets[(block.offsets > 0) & (block.offsets < n)]
    first[cuts] |= inside[cuts]
    last[cuts - 1] |= inside[cuts - 1]
    start = np.flatnonzero(first)
    return Spans(start, np.flatnonzero(last) + 1, np.searchsorted(start, block.offsets))


def words(block: Block) -> Spans:
    return spans(block, IS_WORD[block.data])


def lines(block: Block) -> Spans:
    """The non-empty lines of each text, without their line breaks."""
    return spans(block, block.data != 0x0A)


def hashes(data: np.ndarray, found: Spans) -> np.ndarray:
    """A 64-bit hash of the bytes of each stretch."""
    if not len(found.start):
        return np.zeros(0, dtype=np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    length = found.end - found.start
    out = mix((eight[found.start] & _KEEP[np.minimum(length, 8)]))
    more, at = np.flatnonzero(length > 8), 8
    while len(more):
        part = eight[found.start[more] + at] & _KEEP[np.minimum(length[more] - at, 8)]
        out[more] = mix(out[more] * _ODD + part + np.uint64(at))
        at += 8
        more = more[length[more] > at]
    return out


def windows(hashed: np.ndarray, found: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words and the number of the word each window starts with."""
    n = len(hashed) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashed[:n].copy()
    for k in range(1, size):
        total ^= total >> _SHIFT
        total *= _ODD
        total += hashed[k : n + k]
    end = np.repeat(found.owner[1:], found.counts())[:n]
    start = np.flatnonzero(np.arange(n) + size <= end)
    return mix(total[start]), start


def per_text(values: np.ndarray, block: Block) -> np.ndarray:
    """Sum a value per byte over each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[block.offsets[1:]] - total[block.offsets[:-1]]


def covered(start: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words beginning at one of ``start``."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, np.minimum(start + size, n), -1)
    return np.cumsum(change[:-1]) > 0


def within(hashed: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Make hashes of different texts differ, to count repeats inside each text alone."""
    return hashed ^ mix(texts.astype(np.uint64) + _ODD)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return is_in(keys, again)


def is_in(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which keys are among the sorted, distinct values."""
    if not len(ordered):
        return np.zeros(len(keys), dtype=bool)
    at = np.searchsorted(ordered, keys)
    at[at == len(ordered)] = 0
    return ordered[at] == keys
