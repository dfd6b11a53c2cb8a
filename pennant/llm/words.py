"""Words and their hashes for whole Arrow text columns, computed on the UTF-8 bytes with numpy.

Tasks receive documents in Arrow batches. Working on the bytes of many texts at
once keeps the cost at a few nanoseconds a byte, and batches are cut into parts
of about half a megabyte of text so that memory stays bounded; a longer text is a
part of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PART_BYTES = 1 << 19
_C = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _C)


def powers(n: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """The first ``n`` powers of an odd base, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _table(separators: str) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[[ord(c) for c in separators]] = 0
    table[0] = 0
    return table


# Words between white space: runs of anything but space and \t to \r. No UTF-8 text holds
# the byte 255, so it can stand for NUL, which is no separator here.
SPACED = _table(" \t\n\v\f\r")
SPACED[0] = 255
# Lines that are not empty, taken as they are.
LINES = _table("\n")
LINES[0] = 255
# Words of letters and digits: ASCII folded to lower case, everything beyond ASCII kept.
FOLDED = _table("".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                                  *range(0x7B, 0x80)])))
FOLDED[0x41:0x5B] = FOLDED[0x61:0x7B]


class Texts:
    """The bytes of a text column and where each text starts and ends; null is empty."""

    def __init__(self, column: pa.Array):
        wide = pa.types.is_large_string(column.type)
        column = column.fill_null("")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
        bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
        if data is None or not len(column):
            self.data, bounds = np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
        else:
            self.data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1


def parts(batches: Iterator[pa.RecordBatch], column: str = "text",
          limit: int = PART_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        whole, start = Texts(batch.column(column)), 0
        while start < len(whole):
            end = int(np.searchsorted(whole.bounds, whole.bounds[start] + limit, "right")) - 1
            end = min(max(end, start + 1), len(whole))
            part = batch.slice(start, end - start)
            yield part, Texts(part.column(column))
            start = end


class Words:
    """All words of some texts: byte positions, 64-bit hash and each text's range of words."""

    def __init__(self, texts: Texts, table: np.ndarray):
        code = table[texts.data]
        inside = code != 0
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = texts.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(code))]
        starts[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)
        self.texts = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = np.empty(0, np.uint64)
        if len(self.starts):
            lengths = self.ends - self.starts
            first = np.cumsum(lengths) - lengths
            code = code[inside]
            place = np.arange(len(code)) - np.repeat(first, lengths)
            values = _BYTE[code] * powers(int(lengths.max()))[place]
            self.hashes = mix(np.add.reduceat(values, first))

    def __len__(self) -> int:
        return len(self.starts)

    def places(self) -> np.ndarray:
        """Each word's number within its text, from 0."""
        return np.arange(len(self)) - self.bounds[self.texts]

    def shingles(self, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words and the word each starts at.

        A text of fewer words has one shingle, made of all its words.
        """
        n = len(self)
        total = self.hashes.copy()
        for k in range(1, size):
            total *= _C
            if k < n:
                same = self.texts[k:] == self.texts[:n - k]
                total[:n - k] += np.where(same, self.hashes[k:], np.uint64(0))
        place = self.places()
        keep = np.flatnonzero((place == 0) | (place + size <= self.counts[self.texts]))
        return mix(total[keep]), keep
