"""Measurements of whole texts: word, symbol, line and repetition counts.

Both the rule ledger and the quality classifier read documents through these.
All counts of a chunk of documents are found together on its bytes.
"""

from __future__ import annotations

import numpy as np

from tagloom.llm.arrow_text import SpanHasher, line_spans, mix, row_sums, windows, word_spans

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


def _seen_before(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does it occur earlier in its row, and anywhere else in it?"""
    if len(hashes) == 0:
        return np.zeros(0, bool), np.zeros(0, bool)
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier = np.zeros(len(keys), bool)
    shared = np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    return earlier, shared


def _is(*characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    for c in characters:
        table[[ord(x) for x in c]] = True
    return table


def measure(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> dict[str, np.ndarray]:
    """Counts per row of a chunk, as int64 arrays.

    ``n_repeat_words`` counts the words inside any run of eight words that
    occurs twice or more in the same text; ``n_dup_lines`` the lines with a
    word that equal an earlier line.
    """
    hasher.load(data)
    words = word_spans(data, offsets)
    hashes = hasher.ranges(words.starts, words.ends)
    word_rows = words.rows()
    code_point = (data & 0xC0) != 0x80
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum(code_point, out=points[1:])
    length = points[words.ends] - points[words.starts]

    runs, at = windows(hashes, words, REPEAT_WINDOW)
    _, shared = _seen_before(word_rows[at], runs)
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, at[shared], 1)
    np.add.at(cover, at[shared] + REPEAT_WINDOW, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    lines = line_spans(data, offsets)
    inside = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_rows = lines.rows()
    earlier, _ = _seen_before(line_rows[inside], hasher.ranges(lines.starts, lines.ends)[inside])
    duplicate = np.zeros(len(lines.starts), bool)
    duplicate[inside] = earlier

    word_earlier, _ = _seen_before(word_rows, hashes)
    first_byte = data[words.starts] if len(data) else np.zeros(0, np.uint8)
    last_byte = data[words.ends - 1] if len(data) else np.zeros(0, np.uint8)
    same_as_last = np.zeros(len(hashes), bool)
    same_as_last[1:] = (hashes[1:] == hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
    letters_like = _is("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
    letters_like[0x80:] = True
    letter_bytes = np.zeros(len(data) + 1, np.int64)
    np.cumsum(letters_like[data], out=letter_bytes[1:])
    rows = len(offsets) - 1
    cells = np.repeat(np.arange(rows, dtype=np.int64) * 256, np.diff(offsets)) + data
    histogram = np.bincount(cells, minlength=rows * 256).reshape(rows, 256)
    per_byte = lambda table: histogram[:, table].sum(axis=1)
    per_word = lambda flags: row_sums(flags, words.first)
    return {
        "n_words": words.counts,
        "word_chars": per_word(length),
        "n_symbols": per_byte(_is(SYMBOLS)),
        "n_dup_lines": row_sums(duplicate, lines.first),
        "n_repeat_words": per_word(repeated),
        "n_lines": row_sums(inside, lines.first),
        "n_chars": per_byte(np.arange(256) & 0xC0 != 0x80),
        "n_upper": per_byte(_is("ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        "n_lower": per_byte(_is("abcdefghijklmnopqrstuvwxyz")),
        "n_digits": per_byte(_is("0123456789")),
        "n_stops": per_byte(_is(".?")),
        "n_exclaims": per_byte(_is("!")),
        "n_commas": per_byte(_is(",;:")),
        "n_non_ascii": per_byte(np.arange(256) >= 0xC0),
        "n_letterless_words": per_word(letter_bytes[words.ends] == letter_bytes[words.starts]),
        "n_stuttered_words": per_word(same_as_last),
        "n_known_words": per_word(word_earlier),
        "n_long_words": per_word(length > 20),
        "n_short_words": per_word(length <= 3),
        "n_capitalised": per_word(_is("ABCDEFGHIJKLMNOPQRSTUVWXYZ")[first_byte]),
        "n_odd_endings": per_word(_is("#*$%&|<>!=~^_+")[last_byte]),
    }
