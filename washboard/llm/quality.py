"""Document quality from a factorisation machine over words and text structure.

A text is a sparse vector: hashed words, weighted by how often they occur, and
structure measures (repetition, capitals, symbols, line shape), each cut into
ranges.  The machine adds a weight per feature and, for every pair of features,
the product of their short factor vectors.  The sum over all pairs equals half of
(square of the sum - sum of the squares) per factor, so scoring takes time linear
in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washboard.llm.labelled import fitted, training_sample
from washboard.llm.tokens import slices, split_words

WORD_BUCKETS = 1 << 15
RANGES = 16
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,'-" for b in range(256)])
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


@dataclass
class Features:
    """Sparse rows: ``first[i]:first[i + 1]`` are the columns and values of text i."""

    column: np.ndarray
    value: np.ndarray
    first: np.ndarray


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum the values of each text along the first axis; 0 for texts without any."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def measures(texts: pa.Array) -> tuple[np.ndarray, Features]:
    """The structure measures of each text, and its words as sparse features."""
    words = split_words(texts)
    n, counts = words.n_texts, np.maximum(words.counts, 1)
    size = np.maximum(np.diff(words.text_start), 1)
    hashes, text_of = words.hashes(), words.text_of()
    order = np.lexsort((hashes, text_of))
    hashes_in_order = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes_in_order[1:] != hashes_in_order[:-1]) | (text_of[1:] != text_of[:-1])
    kinds = np.searchsorted(np.flatnonzero(new), words.first)
    repeated = np.zeros(len(hashes))
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    length = words.end - words.start
    last = words.data[words.end - 1] if len(length) else np.zeros(0, np.uint8)
    by_byte = lambda table: _sums(table[words.data].astype(np.float32), words.text_start)
    per_word = lambda values: _sums(values.astype(float), words.first) / counts
    structure = np.stack([
        np.log1p(words.counts), np.log1p(size), np.diff(kinds) / counts, per_word(repeated),
        per_word(length), per_word(length == 1), per_word(_SYMBOL[last]), per_word(_UPPER[words.data[words.start]]),
        by_byte(_UPPER) / size, by_byte(_SYMBOL) / size, by_byte(_DIGIT) / size,
        by_byte(np.arange(256) == 10) / counts,
        np.log1p(_sums(repeated, words.first)), np.log1p(_sums(_SYMBOL[last].astype(float), words.first)),
        np.log1p(by_byte(_UPPER)),
    ], axis=1)
    times = np.diff(np.append(np.flatnonzero(new), len(order)))
    value = np.log1p(times)
    norm = np.sqrt(_sums(value ** 2, kinds))
    value = value / np.repeat(np.maximum(norm, 1e-9), np.diff(kinds))
    return structure, Features((hashes_in_order[new] % np.uint64(WORD_BUCKETS)).astype(np.int64), value, kinds)


@dataclass
class QualityModel:
    """``edges``: the range limits of each structure measure, ``bias``, ``weights``: one
    number per feature, ``factors``: one short vector per feature."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def features(self, texts: pa.Array) -> Features:
        structure, words = measures(texts)
        n, m = structure.shape
        ranges = np.stack([np.searchsorted(e, structure[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)
        ranges += WORD_BUCKETS + np.arange(m) * RANGES
        at = np.repeat(words.first[1:], m)
        return Features(np.insert(words.column, at, ranges.ravel()), np.insert(words.value, at, 1 / np.sqrt(m)),
                        words.first + np.arange(n + 1) * m)

    def margins(self, rows: Features) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of each row, and its sum of factors."""
        x = rows.value[:, None]
        v = self.factors[rows.column]
        total = _sums(v * x, rows.first)
        squares = _sums((v * x) ** 2, rows.first)
        linear = _sums(self.weights[rows.column] * rows.value, rows.first)
        return self.bias + linear + 0.5 * (total ** 2 - squares).sum(axis=1), total

    def score(self, texts: pa.Array) -> np.ndarray:
        parts = [self.margins(self.features(part.column(0)))[0]
                 for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])])]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *parts]), -700, 700)))


def fit(table: pa.Table, factors: int = 8, passes: int = 30, batch: int = 256, decay: float = 1e-4) -> QualityModel:
    """Train on texts with 0/1 labels.  With one label only, every text gets about its share."""
    label = table["label"].to_numpy().astype(float)
    rng = np.random.default_rng(7)
    parts = [measures(p.column(0))[0] for p in slices(table.to_batches())]
    steps = np.linspace(0, 1, RANGES + 1)[1:-1]
    m = measures(pa.array([""]))[0].shape[1]
    edges = np.quantile(np.concatenate(parts), steps, axis=0).T if parts else np.zeros((m, RANGES - 1))
    width = WORD_BUCKETS + m * RANGES
    rate = (label.sum() + 1) / (len(label) + 2)
    model = QualityModel(edges, float(np.log(rate / (1 - rate))), np.zeros(width), rng.normal(0, 0.05, (width, factors)))
    if not parts or label.min() == label.max():
        model.factors[:] = 0
        return model
    rows = [model.features(p.column(0)) for p in slices(table.to_batches())]
    column, value = np.concatenate([r.column for r in rows]), np.concatenate([r.value for r in rows])
    first = np.append(0, np.cumsum(np.concatenate([np.diff(r.first) for r in rows])))
    seen = [np.full(width, 1e-8), np.full((width, factors), 1e-8)]
    for _ in range(passes):
        for chosen in _batches(rng.permutation(len(label)), batch):
            spans = np.diff(first)[chosen]
            at = np.repeat(first[chosen] - np.append(0, np.cumsum(spans)[:-1]), spans) + np.arange(spans.sum())
            part = Features(column[at], value[at], np.append(0, np.cumsum(spans)))
            margin, total = model.margins(part)
            error = np.repeat(label[chosen] - 1 / (1 + np.exp(-np.clip(margin, -50, 50))), spans)
            model.bias += 0.01 * error[part.first[:-1]].mean()
            used, back = np.unique(part.column, return_inverse=True)
            x = part.value
            v = model.factors[part.column]
            slope = (error * x)[:, None] * (np.repeat(total, spans, axis=0) - v * x[:, None])
            for values, past, change in ((model.weights, seen[0], (error * x)[:, None]), (model.factors, seen[1], slope)):
                g = np.stack([np.bincount(back, c, len(used)) for c in change.T], axis=1) / len(chosen)
                g = g.reshape(len(used), *values.shape[1:]) - decay * values[used]
                past[used] += g * g
                values[used] += 0.1 * g / np.sqrt(past[used])
    return model


def _batches(order: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (order[i:i + size] for i in range(0, len(order), size))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> QualityModel:
    """Fit a model on at most about ``max_rows`` labelled documents."""
    return fitted(training_sample(docs, labels, "quality", max_rows), fit)


def quality(text: Column, model: QualityModel) -> Column:
    """The chance, from 0 to 1, that a text is of good quality.  A null text counts as empty."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return scored(text)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score of every row of ``docs``; other columns are ignored."""
    return docs.select("doc_id", quality(F.col("text"), model).alias("score"))
