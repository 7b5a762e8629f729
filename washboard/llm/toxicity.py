"""Toxic spans and document scores from a linear-chain conditional random field.

Every word is in one of two states, clean or toxic.  The evidence for a word is its
own spelling and its first letters; the state of its neighbours counts too.  Labels
mark whole documents, so the words to learn from are labelled first: a word of a
toxic document is toxic if its spelling or beginning occurs in toxic documents far
too often for chance.

Most words carry no evidence.  Between two words that do, the field's messages are
passed on by a power of the transition matrix, which gives the same marginals as
walking through every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washboard.llm.labelled import fitted, training_sample
from washboard.llm.tokens import NOT_LETTER, Words, slices, split_words

PREFIXES = (4, 5, 6, 1 << 30)  # bytes of a word that are looked up; the last stands for the whole word
SEGMENT = 16
RESULT = "struct<score:double,spans:array<struct<start:int,end:int>>>"


@dataclass
class ToxicityModel:
    """``features``: sorted hashes of known spellings and beginnings, ``weights``: their
    evidence for the toxic state, ``steps``: potentials of a step from state to state."""

    features: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def __post_init__(self):
        self._maybe = np.zeros(1 << 16, dtype=bool)
        self._maybe[self.features & np.uint64(0xFFFF)] = True

    def evidence(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The words that have a known feature, and the sum of their features' weights."""
        total = np.zeros(len(words.start))
        hit = np.zeros(len(words.start), dtype=bool)
        for hashes in words.hashes(*PREFIXES):
            at = np.flatnonzero(self._maybe[hashes & np.uint64(0xFFFF)])
            place = np.searchsorted(self.features, hashes[at])
            place[place == len(self.features)] = 0
            known = self.features[place] == hashes[at]
            total[at[known]] += self.weights[place[known]]
            hit[at[known]] = True
        at = np.flatnonzero(hit)
        return at, total[at]

    def marginals(self, places: np.ndarray, evidence: np.ndarray, n_words: int) -> np.ndarray:
        """Each given word's probability of being toxic, by the forward-backward algorithm.

        ``places`` are the word numbers in a text of ``n_words``; other words have no evidence.
        """
        gaps = _matrix_powers(self.steps, np.diff(places, prepend=-1, append=n_words - 1))
        emitted = np.stack([np.ones(len(evidence)), np.exp(np.minimum(evidence, 50))], axis=1)
        forward = np.zeros((len(places), 2))
        state = np.array([1.0, 0.0])
        for i, e in enumerate(emitted):
            state = state @ gaps[i] * e
            state /= state.sum()
            forward[i] = state
        after = gaps[-1].sum(axis=1)
        out = np.zeros(len(places))
        for i in range(len(places) - 1, -1, -1):
            both = forward[i] * after
            out[i] = both[1] / both.sum()
            after = gaps[i] @ (emitted[i] * after)
            after /= after.sum()
        return out


def _matrix_powers(m: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    """m to each power, up to a positive factor."""
    values, vectors = np.linalg.eig(m)
    values, vectors = values.real, vectors.real
    scaled = (values / values.max())[None, :] ** exponents[:, None]
    return np.clip((vectors[None] * scaled[:, None, :]) @ np.linalg.inv(vectors), 0, None)


def marking_features(table: pa.Table) -> np.ndarray:
    """The sorted hashes of the spellings and beginnings that mark toxic documents.

    A feature counts if the documents that hold it are toxic so often that, by chance,
    less than one feature of the whole sample would be.  Copies of a toxic document
    would lend that weight to any rare word in it, so the test is then repeated on
    the different words that follow the feature, which copies share.
    """
    toxic = table["label"].to_numpy().astype(bool)
    found = []
    for words, text_of in _parts(table):
        for hashes in words.hashes(*PREFIXES):
            found.append(_tally(hashes, text_of, toxic[text_of]))
    if not found:
        return np.zeros(0, np.uint64)
    feature, back = np.unique(np.concatenate([f for f, _, _ in found]), return_inverse=True)
    in_toxic, total = (np.bincount(back, np.concatenate([f[i] for f in found]), len(feature)) for i in (1, 2))
    rate, bar = toxic.mean(), np.log(max(len(feature), 2))
    feature = feature[_marks(in_toxic, total, rate, bar)]
    if not len(feature):
        return feature

    uses = []
    for words, text_of in _parts(table):
        following = np.append(words.hashes()[1:], np.uint64(0))
        for hashes in words.hashes(*PREFIXES):
            place = np.minimum(np.searchsorted(feature, hashes), len(feature) - 1)
            known = feature[place] == hashes
            uses.append(np.stack([place[known].astype(np.uint64), following[known],
                                  toxic[text_of[known]].astype(np.uint64)], axis=1))
    uses = np.unique(np.concatenate(uses), axis=0)
    place = uses[:, 0].astype(np.int64)
    in_toxic, total = np.bincount(place, uses[:, 2], len(feature)), np.bincount(place, minlength=len(feature))
    return feature[_marks(in_toxic, total, rate, bar)]


def _parts(table: pa.Table) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of a few texts at a time, with each word's row in the table."""
    at = 0
    for part in slices(table.to_batches()):
        words = split_words(part.column(0), lower=True, breaks=NOT_LETTER)
        yield words, words.text_of() + at
        at += words.n_texts


def _tally(feature: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each feature, the number of toxic texts that hold it, and of all texts that do."""
    order = np.lexsort((text, feature))
    feature, text, toxic = feature[order], text[order], toxic[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (feature[1:] != feature[:-1]) | (text[1:] != text[:-1])
    feature, back = np.unique(feature[new], return_inverse=True)
    return feature, np.bincount(back, toxic[new], len(feature)), np.bincount(back, minlength=len(feature))


def _marks(in_toxic: np.ndarray, total: np.ndarray, rate: float, bar: float) -> np.ndarray:
    """Where toxic texts hold over nine tenths of the uses, with a log-likelihood gain above ``bar``."""
    rate = np.clip(rate, 1e-9, 1 - 1e-9)
    share = np.clip(in_toxic / np.maximum(total, 1), 1e-12, 1 - 1e-12)
    gain = total * (share * np.log(share / rate) + (1 - share) * np.log((1 - share) / (1 - rate)))
    return (share > 0.9) & (gain > bar)


def labelled_segments(table: pa.Table, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the texts into segments of 16 words, labelled word by word.

    Returns each word's features as places in ``features`` (its length stands for none),
    each word's state, and how often the segment occurs.  Segments without features
    are all alike and come as one.
    """
    none = len(features)
    held, states, blanks = [np.full((1, SEGMENT, len(PREFIXES)), none)], [np.zeros((1, SEGMENT), int)], 1
    toxic = table["label"].to_numpy().astype(bool)
    for words, text_of in _parts(table):
        n = len(words.start) // SEGMENT * SEGMENT
        hashes = np.stack(words.hashes(*PREFIXES), axis=1)[:n]
        place = np.minimum(np.searchsorted(features, hashes), none - 1)
        place[features[place] != hashes] = none
        state = ((place < none).any(axis=1) & toxic[text_of[:n]]).astype(int).reshape(-1, SEGMENT)
        place = place.reshape(-1, SEGMENT, len(PREFIXES))
        some = (place < none).any(axis=(1, 2))
        held.append(place[some])
        states.append(state[some])
        blanks += int((~some).sum())
    times = np.ones(sum(map(len, held)))
    times[0] = blanks
    return np.concatenate(held), np.concatenate(states), times


def fit(table: pa.Table, rounds: int = 300, decay: float = 1e-3) -> ToxicityModel:
    """Train on texts with 0/1 labels.  Without toxic texts, nothing is ever found toxic.

    Gradient steps raise the likelihood of the states that ``labelled_segments`` gives.
    """
    features = marking_features(table)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), np.array([[1.0, 1e-6], [1.0, 1e-6]]))
    held, state, times = labelled_segments(table, features)
    weights, steps = np.zeros(len(features) + 1), np.array([[0.0, -3.0], [0.0, -3.0]])
    moments = [np.zeros_like(x) for x in (weights, weights, steps, steps)]
    for r in range(1, rounds + 1):
        d_weights, d_steps = _gradient(weights, steps, held, state, times)
        d_weights[-1] = 0  # the place that stands for no feature
        d_steps[:, 0] = 0
        for x, g, m, v in ((weights, d_weights - decay * weights, *moments[:2]), (steps, d_steps, *moments[2:])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x += 0.1 * (m / (1 - 0.9 ** r)) / (np.sqrt(v / (1 - 0.99 ** r)) + 1e-9)
    return ToxicityModel(features, weights[:-1], np.exp(steps))


def _gradient(weights, steps, held, state, times) -> tuple[np.ndarray, np.ndarray]:
    """How the log-likelihood of the segments' states changes with the parameters."""
    emitted = np.exp(np.stack([np.zeros(held.shape[:2]), np.minimum(weights[held].sum(axis=2), 50)], axis=2))
    m, n = np.exp(steps), held.shape[1]
    forward, backward = np.zeros_like(emitted), np.ones_like(emitted)
    before = np.tile([1.0, 0.0], (len(held), 1))
    for t in range(n):
        before = before @ m * emitted[:, t]
        before /= before.sum(axis=1, keepdims=True)
        forward[:, t] = before
    for t in range(n - 2, -1, -1):
        after = (emitted[:, t + 1] * backward[:, t + 1]) @ m.T
        backward[:, t] = after / after.sum(axis=1, keepdims=True)
    both = forward * backward
    expected = (both / both.sum(axis=2, keepdims=True))[:, :, 1]
    gap = (state - expected) * times[:, None]
    d_weights = np.bincount(held.ravel(), weights=np.repeat(gap.ravel(), held.shape[2]), minlength=len(weights))
    start = np.tile([1.0, 0.0], (len(held), 1, 1))
    left = np.concatenate([start, forward[:, :-1]], axis=1)
    pair = left[:, :, :, None] * m * (emitted * backward)[:, :, None, :]
    pair /= pair.sum(axis=(2, 3), keepdims=True)
    was = np.concatenate([np.zeros((len(state), 1), int), state[:, :-1]], axis=1)
    seen = np.bincount((2 * was + state).ravel(), weights=np.repeat(times, n), minlength=4).reshape(2, 2)
    return d_weights, seen - (pair * times[:, None, None, None]).sum(axis=(0, 1))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> ToxicityModel:
    """Fit a model on at most about ``max_rows`` labelled documents."""
    return fitted(training_sample(docs, labels, "toxic", max_rows), fit)


def toxicity(text: Column, model: ToxicityModel, span_level: float = 0.5) -> Column:
    """The toxicity of a text: ``score`` from 0 to 1 and the character offsets of toxic ``spans``.

    The score is the chance that any word is toxic, from the words' marginals.  A span
    joins neighbouring words whose marginal reaches ``span_level``.  Null, empty and
    wordless texts score 0 and have no spans.
    """
    @F.arrow_udf(RESULT)
    def scored(texts: pa.Array) -> pa.Array:
        rows = []
        for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            words = split_words(part.column(0), lower=True, breaks=NOT_LETTER)
            at, evidence = model.evidence(words)
            bounds = np.searchsorted(at, words.first)
            for i in range(words.n_texts):
                a, b = bounds[i], bounds[i + 1]
                rows.append(_score_text(model, words, i, at[a:b], evidence[a:b], span_level) if b > a
                            else {"score": 0.0, "spans": []})
        return pa.array(rows, pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32())])))]))

    return scored(text)


def _score_text(model: ToxicityModel, words: Words, i: int, at: np.ndarray, evidence: np.ndarray,
                span_level: float) -> dict:
    first = words.first[i]
    p = model.marginals(at - first, evidence, int(words.first[i + 1] - first))
    spans: list[list[int]] = []
    last = -2
    for word in at[p >= span_level]:
        if word == last + 1:
            spans[-1][1] = words.end[word]
        else:
            spans.append([words.start[word], words.end[word]])
        last = word
    begin = words.text_start[i]
    chars = lambda to: int(np.count_nonzero(words.data[begin:to] & 0xC0 != 0x80))
    return {"score": float(1 - np.prod(1 - p)), "spans": [{"start": chars(a), "end": chars(b)} for a, b in spans]}


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and spans of every row of ``docs``; other columns are ignored."""
    return (docs.select("doc_id", toxicity(F.col("text"), model).alias("found"))
            .select("doc_id", "found.score", "found.spans"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, level: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``level``, with their columns."""
    return docs.where(toxicity(F.col("text"), model)["score"] < level)
