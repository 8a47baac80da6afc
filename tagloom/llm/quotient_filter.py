"""Counting quotient filters over packed word-id n-grams.

An n-gram's word ids are packed into one number, which an invertible permutation
scatters evenly.  Its high bits, the quotient, name a slot; the remainder is
kept in full, so a filter counts without errors and gives its n-grams back.
Filters are sorted by quotient and remainder, so two of them merge like lists,
and a range of quotients is a shard that can be merged apart from the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tagloom.llm.arrow_text import mix

ROUNDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


class Filter(NamedTuple):
    """Sorted entries: slot, remainder and count of each distinct n-gram."""

    quotients: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray


def counted(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray | None = None) -> Filter:
    """A filter of entries in any order; the counts of equal entries add up."""
    order = np.lexsort((remainders, quotients))
    quotients, remainders = quotients[order], remainders[order]
    if counts is not None:
        counts = counts[order]
    n = len(order)
    del order
    first = np.ones(n, bool)
    first[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
    at = np.flatnonzero(first)
    if counts is None:
        sums = np.diff(np.append(at, n))
    else:
        sums = np.add.reduceat(counts.astype(np.int64), at) if len(at) else np.zeros(0, np.int64)
    return Filter(quotients[at], remainders[at], sums)


def merged(filters: list[Filter]) -> Filter:
    return counted(*(np.concatenate(column) for column in zip(*filters)))


def _smallest(values: np.ndarray) -> bytes:
    """Unsigned integers in the narrowest type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max()))).tobytes()


def _numbers(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}")


def planes(values: np.ndarray) -> bytes:
    """All lowest bytes, then all next ones, and so on: unused high bytes become
    runs of zeros, which the compression of shuffles and files removes."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).reshape(-1)


def packed(entries: Filter) -> tuple[bytes, bytes, bytes, bytes]:
    """Occupied slots, entries per slot, remainders and counts of a filter."""
    slots, runs = np.unique(entries.quotients, return_counts=True)
    return slots.tobytes(), runs.astype(np.uint32).tobytes(), planes(entries.remainders), _smallest(entries.counts)


def unpacked(slots: bytes, runs: bytes, remainders: bytes, counts: bytes) -> Filter:
    remainders = from_planes(remainders, np.uint64)
    quotients = np.repeat(np.frombuffer(slots, np.uint64), np.frombuffer(runs, np.uint32))
    return Filter(quotients, remainders, _numbers(counts, len(remainders)))


@dataclass(frozen=True)
class Layout:
    """How numbers of two halves with ``half`` bits become slots and remainders.

    The quotient is the high ``slot_bits`` of the permuted number, and its first
    ``shard_bits`` choose the shard.
    """

    half: int
    slot_bits: int
    shard_bits: int

    @classmethod
    def of(cls, half: int, shard_bits: int) -> Layout:
        slot_bits = max(2 * half - 64, shard_bits, 16)
        if not slot_bits <= half <= 63:
            raise ValueError(f"numbers of 2 x {half} bits do not fit {1 << shard_bits} shards")
        return cls(half, slot_bits, shard_bits)

    def _mixed(self, half: np.ndarray, constant: int) -> np.ndarray:
        return mix(half + np.uint64(constant)) & np.uint64((1 << self.half) - 1)

    def split(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Quotients and remainders of numbers with high half a and low half b."""
        for constant in ROUNDS:
            a, b = b, a ^ self._mixed(b, constant)
        kept = self.half - self.slot_bits
        return a >> np.uint64(kept), ((a & np.uint64((1 << kept) - 1)) << np.uint64(self.half)) | b

    def join(self, quotients: np.ndarray, remainders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The halves that :meth:`split` was given."""
        a = (quotients << np.uint64(self.half - self.slot_bits)) | (remainders >> np.uint64(self.half))
        b = remainders & np.uint64((1 << self.half) - 1)
        for constant in reversed(ROUNDS):
            a, b = b ^ self._mixed(a, constant), a
        return a, b

    def shards(self, entries: Filter):
        """The parts of a filter by shard, as ``(shard, filter)``."""
        shard = entries.quotients >> np.uint64(self.slot_bits - self.shard_bits)
        first = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(shard) else []
        for start, end in zip(first, [*first[1:], len(shard)]):
            yield int(shard[start]), Filter(*(column[start:end] for column in entries))
