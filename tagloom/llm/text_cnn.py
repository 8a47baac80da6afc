"""A convolutional text classifier with hashed word embeddings, in NumPy.

A word is the sum of the embeddings of its own hash and of the hashes of its
first bytes, so inflected forms share most of their vector.  Filters of one to
three words slide over the whole text, and the strongest answer of each filter
decides, wherever in the text it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tagloom.llm.arrow_text import SpanHasher, plain_words

BUCKETS = 1 << 17
PREFIXES = (3, 4, 5, 6)
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8


def word_buckets(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word (whole, then prefixes) and each row's first word.

    Case and punctuation around a word do not count.
    """
    data, words = plain_words(data, offsets)
    hasher.load(data)
    starts, ends = words.starts, words.ends
    hashes = [hasher.ranges(starts, ends)]
    hashes += [hasher.ranges(starts, np.minimum(starts + size, ends)) + np.uint64(size) for size in PREFIXES]
    return np.stack([h >> np.uint64(47) for h in hashes], axis=1).astype(np.int32), words.first


@dataclass
class TextCNN:
    embedding: np.ndarray  # (BUCKETS, DIMENSIONS)
    filters: list[np.ndarray]  # per width: (width, DIMENSIONS, FILTERS)
    bias: np.ndarray  # (widths, FILTERS)
    weights: np.ndarray  # (widths, FILTERS)
    offset: float

    def vectors(self, buckets: np.ndarray) -> np.ndarray:
        x = self.embedding[buckets[:, 0]]
        for column in range(1, buckets.shape[1]):
            x = x + self.embedding[buckets[:, column]]
        return x

    def pooled(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest answer of each filter per row, and the word it starts at.

        Rows without words answer 0.  Filters wider than what is left of a row
        see nothing beyond its end.
        """
        rows, n = len(first) - 1, len(x)
        best = np.zeros((rows, len(WIDTHS), FILTERS), np.float32)
        where = np.full(best.shape, -1)
        filled = np.flatnonzero(np.diff(first))
        if n == 0:
            return best, where
        left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
        row_of = np.repeat(np.arange(len(filled)), np.diff(first)[filled])
        for w, kernel in enumerate(self.filters):
            answer = x @ kernel[0] + self.bias[w]
            for k in range(1, len(kernel)):
                answer[:-k] += (x[k:] @ kernel[k]) * (left[:-k, None] > k)
            top = np.maximum.reduceat(answer, first[filled], axis=0)
            best[filled, w] = np.maximum(top, 0)
            hits, f = np.nonzero((answer == top[row_of]) & (answer > 0))
            where[filled[row_of[hits]], w, f] = hits
        return best, where

    def log_odds(self, buckets: np.ndarray, first: np.ndarray, most_words: int = 200_000) -> np.ndarray:
        """One value per row, found for runs of rows with about ``most_words``."""
        found, start = [np.zeros(0)], 0
        while start < len(first) - 1:
            end = int(np.searchsorted(first, first[start] + most_words, side="right")) - 1
            end = min(max(end, start + 1), len(first) - 1)
            best, _ = self.pooled(self.vectors(buckets[first[start]:first[end]]), first[start:end + 1] - first[start])
            found.append((best * self.weights).sum(axis=(1, 2)) + self.offset)
            start = end
        return np.concatenate(found)


def words_by_label(buckets: np.ndarray, first: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per bucket, how many rows with label 1 and with label 0 contain it."""
    row_of = np.repeat(np.arange(len(labels)), np.diff(first)) * BUCKETS
    ones, zeros = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for column in buckets.T:
        cells = np.unique(row_of + column)
        own = labels[cells // BUCKETS]
        ones += np.bincount(cells % BUCKETS, own, BUCKETS)
        zeros += np.bincount(cells % BUCKETS, 1 - own, BUCKETS)
    return ones, zeros


def untrained(ones: np.ndarray, zeros: np.ndarray, n_ones: int, n_zeros: int, seed: int = 7) -> tuple[TextCNN, np.random.Generator]:
    """A model to start from, and the random numbers to train it with.

    The first dimension of the embeddings starts from how often words occur
    with each label, which lets a few hundred labelled rows suffice.
    """
    random = np.random.default_rng(seed)
    model = TextCNN(
        (random.normal(0, 0.02, (BUCKETS, DIMENSIONS))).astype(np.float32),
        [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros((len(WIDTHS), FILTERS), np.float32),
        np.full((len(WIDTHS), FILTERS), 0.1, np.float32),
        -2.0,
    )
    # A cautious log-odds of label 1 for the rows that contain a word.
    ones, zeros, share = ones + 0.5, zeros + 0.5, (n_ones + 1) / (n_zeros + 1)
    model.embedding[:, 0] = 0.3 * np.maximum(np.log(ones / zeros / share) - 1.5 * np.sqrt(1 / ones + 1 / zeros), 0)
    for kernel in model.filters:
        kernel[:, 0] = np.abs(kernel[:, 0]) + 0.5 / len(kernel)
    return model, random


def as_rows(model: TextCNN) -> np.ndarray:
    """All values of a model in rows of ``DIMENSIONS``, the embeddings first."""
    rest = [*(k.ravel() for k in model.filters), model.bias.ravel(), model.weights.ravel(), np.full(DIMENSIONS, model.offset)]
    return np.vstack([model.embedding, np.concatenate(rest).reshape(-1, DIMENSIONS)])


def from_rows(rows: np.ndarray) -> TextCNN:
    rest, parts = rows[BUCKETS:].ravel(), []
    for shape in [*((w, DIMENSIONS, FILTERS) for w in WIDTHS), *2 * [(len(WIDTHS), FILTERS)]]:
        size = int(np.prod(shape))
        parts.append(rest[:size].reshape(shape).astype(np.float32))
        rest = rest[size:]
    return TextCNN(rows[:BUCKETS].astype(np.float32), parts[:-2], *parts[-2:], float(rest[0]))


def train(
    model: TextCNN, random: np.random.Generator, buckets: np.ndarray, first: np.ndarray, labels: np.ndarray,
    held_back: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01,
) -> TextCNN:
    """Train ``model`` further with Adam; rows marked ``held_back`` only choose
    the best epoch."""
    train = np.flatnonzero(~held_back)

    def part(rows):
        sizes = np.diff(first)[rows]
        own_first = np.append(0, np.cumsum(sizes))
        at = np.repeat(first[rows] - own_first[:-1], sizes) + np.arange(own_first[-1])
        return buckets[at], own_first, labels[rows]

    params = [*model.filters, model.bias, model.weights]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    best_loss, best, step = np.inf, None, 0
    checks = part(np.flatnonzero(held_back) if 0 < labels[held_back].sum() < held_back.sum() else train)
    for _ in range(epochs):
        for chosen in np.array_split(random.permutation(train), max(1, len(train) // batch)):
            ids, own_first, y = part(chosen)
            x = model.vectors(ids)
            pooled, where = model.pooled(x, own_first)
            z = (pooled * model.weights).sum(axis=(1, 2)) + model.offset
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
            grads = [np.zeros_like(p) for p in params]
            grads[-1][:] = (error[:, None, None] * pooled).sum(axis=0)
            back = (error[:, None, None] * model.weights * (where >= 0)).astype(np.float32)
            grads[-2][:] = back.sum(axis=0)
            touched, moves = [], []
            for w, kernel in enumerate(model.filters):
                row, f = np.nonzero(where[:, w] >= 0)
                start, g = where[row, w, f], back[row, w, f]
                for k in range(len(kernel)):
                    inside = start + k < own_first[row + 1]
                    at, ff, gg = start[inside] + k, f[inside], g[inside]
                    np.add.at(grads[w][k].T, ff, gg[:, None] * x[at])
                    touched.append(at)
                    moves.append(gg[:, None] * kernel[k][:, ff].T)
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                g = g + 1e-4 * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-6)
            model.offset -= float(10 * rate * error.sum())
            at, move = np.concatenate(touched), np.concatenate(moves)
            for column in range(ids.shape[1]):
                np.subtract.at(model.embedding, ids[at, column], rate * move)
        z = model.log_odds(checks[0], checks[1])
        loss = np.mean(np.logaddexp(0, np.where(checks[2] == 1, -z, z)))
        if loss < best_loss:
            best_loss = loss
            best = (model.embedding.copy(), [k.copy() for k in model.filters], model.bias.copy(),
                    model.weights.copy(), model.offset)
    return TextCNN(*best)


def fit(buckets: np.ndarray, first: np.ndarray, labels: np.ndarray, held_back: np.ndarray, **settings) -> TextCNN:
    """A model of rows that fit in memory; see :func:`train` for ``settings``."""
    kept = np.flatnonzero(~held_back)
    own_first = np.append(0, np.cumsum(np.diff(first)[kept]))
    ones = labels[kept].sum()
    words = words_by_label(buckets[np.repeat(~held_back, np.diff(first))], own_first, labels[kept])
    model, random = untrained(*words, ones, len(kept) - ones)
    if ones in (0, len(kept)):
        model.weights[:] = 0
        model.offset = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        return model
    return train(model, random, buckets, first, labels, held_back, **settings)
