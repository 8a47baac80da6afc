"""ProbMinHash signatures of weighted sets, for a chunk of sets at once.

Each element sends a Poisson process of arrivals, at a rate equal to its
weight, to random registers; a register keeps the element that reaches it
first.  Two signatures agree in a register with the probability Jaccard
similarity of the sets.  An element stops as soon as its next arrival is later
than every register of its set, so long sets cost little more than one draw
per element.
"""

from __future__ import annotations

import numpy as np

from tagloom.llm.arrow_text import SpanHasher, mix, windows, word_spans

DRAW = np.uint64(0x9E3779B97F4A7C15)
PLACE = np.uint64(0xD6E8FEB86659FD93)


def shingles(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher, size: int):
    """Rows, hashes and counts of the distinct word runs of each row.

    A row with fewer than ``size`` words has one shingle, all its words; a row
    without words has none.
    """
    hasher.load(data)
    words = word_spans(data, offsets)
    hashes = hasher.ranges(words.starts, words.ends)
    runs, at = windows(hashes, words, size)
    rows = words.rows()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = []
        for row in short:
            joined = 0
            for h in hashes[words.first[row]:words.first[row + 1]].tolist():
                joined = (joined * 0xA0761D6478BD642F + h) & 0xFFFFFFFFFFFFFFFF
            whole.append(joined)
        runs = np.append(runs, mix(np.array(whole, np.uint64) + np.uint64(1)))
        rows = np.append(rows, short)
    order = np.lexsort((runs, rows))
    rows, runs = rows[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    return rows[first], runs[first], np.diff(np.append(first, len(runs)))


def signatures(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_rows: int, registers: int) -> np.ndarray:
    """The element in each register, as an array (n_rows, registers).

    Rows without elements keep zeros.
    """
    times = np.full(n_rows * registers, np.inf)
    owners = np.zeros(n_rows * registers, np.uint64)
    clock, drawn = np.zeros(len(rows)), 0
    while len(rows):
        points = int(min(64, max(1, 65_536 // len(rows))))
        numbers = np.arange(drawn, drawn + points, dtype=np.uint64) * DRAW
        random = mix(elements[:, None] + numbers)
        gaps = -np.log((random >> np.uint64(11)).astype(float) * 2.0 ** -53 + 2.0 ** -54) / weights[:, None]
        arrivals = clock[:, None] + np.cumsum(gaps, axis=1)
        place = ((mix(random ^ PLACE) >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)
        cells = rows[:, None] * registers + place.astype(np.int64)
        early = arrivals < times[cells]
        cell, time = cells[early], arrivals[early]
        np.minimum.at(times, cell, time)
        won = times[cell] == time
        owners[cell[won]] = np.broadcast_to(elements[:, None], cells.shape)[early][won]
        clock, drawn = arrivals[:, -1], drawn + points
        going = clock < times.reshape(n_rows, registers).max(axis=1)[rows]
        rows, elements, weights, clock = rows[going], elements[going], weights[going], clock[going]
    return owners.reshape(n_rows, registers)


def band_keys(owners: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of registers, different for equal content in other bands."""
    n_rows, registers = owners.shape
    parts = owners.reshape(n_rows, bands, registers // bands)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * DRAW, (n_rows, bands))
    for i in range(parts.shape[2]):
        keys = mix(keys + parts[:, :, i])
    return keys
