"""Words and lines of Arrow text columns as flat NumPy arrays.

The text operators read documents in Arrow batches.  A chunk of documents is
one byte buffer with offsets; words, lines and their 64-bit hashes are found
for the whole chunk at once, without a Python object per word.  A word is a
run of bytes other than space and the control characters 0x09 to 0x0D.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of uint64 values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_chunks(batches, column: str = "text", chunk_bytes: int = CHUNK_BYTES):
    """Cut Arrow batches into runs of rows with about ``chunk_bytes`` of text.

    Yields ``(rows, data, offsets)``.  A longer text forms a chunk of its own,
    so memory follows the longest text, not the batch size.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        data, offsets = flat_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield (
                batch.slice(start, end - start),
                data[offsets[start]:offsets[end]],
                offsets[start:end + 1] - offsets[start],
            )
            start = end


class Spans:
    """Words or lines of a chunk: byte ranges and the first span of each row."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends = starts, ends
        self.first = np.searchsorted(starts, offsets)
        self.first[-1] = len(starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row index of each span."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> Spans:
    word = np.ones(256, bool)
    word[list(SEPARATORS)] = False
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return Spans(starts, ends, offsets)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Pieces of each row between newlines, without an empty last piece."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets[:-1]] = True
    starts[breaks + 1] = True
    starts = np.flatnonzero(starts[:-1])
    row_end = offsets[np.searchsorted(offsets, starts, side="right")]
    next_break = np.append(breaks, len(data))[np.searchsorted(breaks, starts)]
    return Spans(starts, np.minimum(row_end, next_break), offsets)


class SpanHasher:
    """64-bit polynomial hashes of byte ranges, from one running sum.

    Powers of an odd base are invertible modulo 2^64, so the hash of any range
    is a difference of two running sums times a power.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
        self.up = self.down = np.ones(1, np.uint64)
        self.sums = np.zeros(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) < n:
            up = np.full(n, self.BASE, np.uint64)
            down = np.full(n, pow(self.BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)

    def load(self, data: np.ndarray) -> None:
        self._grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.down[:len(data)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.up[starts] + np.uint64(1))


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Spans]:
    """Lower-case bytes, and the words in them without punctuation around them.

    A word of punctuation alone keeps its first or last byte.
    """
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    plain = np.zeros(256, bool)
    plain[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
    data = lower[data]
    words = word_spans(data, offsets)
    for _ in range(4):
        words.ends = words.ends - ((words.ends - words.starts > 1) & ~plain[data[words.ends - 1]])
    for _ in range(2):
        words.starts = words.starts + ((words.ends - words.starts > 1) & ~plain[data[words.starts]])
    return data, words


def windows(hashes: np.ndarray, spans: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` consecutive words within a row, and the
    index of each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.zeros(n, np.uint64)
    for i in range(size):
        joined = joined * np.uint64(0xA0761D6478BD642F) + hashes[i:i + n]
    last = np.repeat(spans.first[1:], spans.counts)[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    return mix(joined[at]), at


def row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum per row of values given for each byte or span."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
