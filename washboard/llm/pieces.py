"""SentencePiece encoding and decoding of whole Arrow batches with NumPy.

The text is cut between characters that no piece holds side by side.  Every different
chunk is segmented once.  Hashes of all its substrings are looked up among the sorted
piece hashes.  Chunks of equal length then advance together.  With a unigram model they
go on by one character at a time and keep the best total score so far and the piece that
gave it.  With a BPE model each of them joins its best pair of neighbours at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from washboard.llm.tokens import _powers, mix, slices

MARK = "▁"  # stands for a space in pieces
LITERAL_MARK = 0x110000  # above all characters: a mark that the text itself holds
UNKNOWN_PENALTY = 10.0
SLICE_BYTES = 4 << 20
MATRIX_CHARS = 200_000  # characters that are segmented at once
LONG_CHUNK = 48  # characters from which a chunk's pairs are kept in a heap
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _sums(codes: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any substring follows."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(codes)), out=sums[1:])
    return sums


def _take(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places first[0], first[0] + 1, ... (count[0] of them), first[1], ..."""
    done = np.cumsum(count) - count
    return np.repeat(first - done, count) + np.arange(count.sum())


def _pairs(codes: np.ndarray) -> np.ndarray:
    """A number below 2**20 for every two neighbouring characters."""
    return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(12)


def best_widths(score: np.ndarray) -> np.ndarray:
    """The segmentation with the best total score, by dynamic programming.

    ``score`` is that of ``Pieces.candidates``.  Returns the width of the piece that starts
    at each character of each chunk, or 0.  Of equal totals, the shortest last piece wins.
    """
    _, n, length = score.shape
    best, width = np.zeros((length + 1, n)), np.zeros((length + 1, n), np.int32)
    rows = np.arange(n)
    for end in range(1, length + 1):
        reach = min(end, len(score))
        total = best[end - reach:end][::-1] + score[:reach, :, end - 1]
        pick = total.argmax(axis=0)
        best[end], width[end] = total[pick, rows], pick + 1
    at, out = np.full(n, length), np.zeros((n, length), np.int32)
    while len(rows):
        size = width[at[rows], rows]
        at[rows] -= size
        out[rows, at[rows]] = size
        rows = rows[at[rows] > 0]
    return out


def merged_widths(score: np.ndarray) -> np.ndarray:
    """The segmentation by BPE merges, as ``best_widths`` returns it.

    Starting from single characters, every chunk joins the two neighbours that make its
    best-scored piece, of equal ones the first, until no two make a piece.
    """
    widest, n, length = score.shape

    def joint(row: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        fits = size <= widest
        size = np.where(fits, size, 1)
        return np.where(fits, score[size - 1, row, start + size - 1], -np.inf)

    width = np.ones((n, length + 1), np.int32)
    width[:, length] = widest  # nothing can be joined with the end
    before = np.ones((n, length + 1), np.int32)  # the width of the piece that ends here
    pair = np.full((n, length), -np.inf, np.float32)
    if widest > 1:
        pair[:, :-1] = score[1, :, 1:]
    rows = np.arange(n)
    while True:
        at = pair[rows].argmax(axis=1)
        more = pair[rows, at] > -np.inf
        rows, at = rows[more], at[more]
        if not len(rows):
            return width[:, :length]
        second = at + width[rows, at]
        end = second + width[rows, second]
        width[rows, at] = before[rows, end] = end - at
        width[rows, second], pair[rows, second] = 0, -np.inf
        pair[rows, at] = joint(rows, at, end - at + width[rows, end])
        inner = at > 0
        row, at, end = rows[inner], at[inner], end[inner]
        left = at - before[row, at]
        pair[row, left] = joint(row, left, end - left)


def merged_widths_of_one(score: np.ndarray) -> np.ndarray:
    """As ``merged_widths`` for one chunk, in a time that hardly grows faster than its length."""
    widest, length = score.shape
    width, before = [1] * length + [widest], [1] * (length + 1)
    start = np.flatnonzero(score[1, 1:] > -np.inf) if widest > 1 else np.zeros(0, np.int64)
    pairs = [(-s, i, i + 2) for s, i in zip(score[1, start + 1].tolist(), start.tolist())] if len(start) else []
    heapify(pairs)

    def add(first: int, end: int) -> None:
        if end - first <= widest and (value := float(score[end - first - 1, end - 1])) > -np.inf:
            heappush(pairs, (-value, first, end))

    while pairs:
        _, at, end = heappop(pairs)
        second = at + width[at]
        if not width[at] or second >= length or second + width[second] != end:
            continue  # one of the two has been joined with another piece
        width[at] = before[end] = end - at
        width[second] = 0
        add(at, end + width[end])
        if at:
            add(at - before[at], end)
    return np.array(width[:length], np.int32)


@dataclass
class Pieces:
    """A vocabulary.  ``keys`` are the sorted hashes of the ordinary pieces, ``ids`` and
    ``scores`` belong to them; ``shown`` holds every id's bytes in decoded text.
    ``joined`` tells for each of the ``_pairs`` whether a piece may hold it, and
    ``merges`` whether the scores are the ranks of a BPE model."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    unknown_id: int
    shown: list[bytes]
    joined: np.ndarray
    merges: bool

    def __post_init__(self):
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self.keys & np.uint64((1 << 20) - 1)] = True
        self._unknown = float(self.scores.min(initial=0)) - UNKNOWN_PENALTY
        self._sizes = np.array([len(s) for s in self.shown])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(self.shown), np.uint8)

    def candidates(self, codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The score and id of the piece of each width that ends at each character of each chunk.

        Both have the shape (width - 1, chunk, character).  An unknown character alone
        has the id -1.
        """
        n, widest = len(codes) // length, min(self.longest, length)
        score = np.full((widest, n, length), -np.inf, np.float32)
        found = np.full((widest, n, length), -1, np.int32)
        score[0] = self._unknown
        place = np.arange(n)[:, None] * length + np.arange(length + 1)
        sums, scale = _sums(codes)[place], _powers(_INVERSE, len(codes) + 1)[place]
        for w in range(1, widest + 1):
            key = mix((sums[:, w:] - sums[:, :-w]) * scale[:, :-w])
            row, end = np.nonzero(self._maybe[key & np.uint64((1 << 20) - 1)])
            key = key[row, end]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[place] == key
            row, end, place = row[known], end[known] + w - 1, place[known]
            score[w - 1, row, end], found[w - 1, row, end] = self.scores[place], self.ids[place]
        return score, found

    def segment(self, codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of chunks of one length, laid end to end.

        Returns all ids, chunk by chunk, and the number of ids of each chunk.
        """
        score, found = self.candidates(codes, length)
        if not self.merges:
            width = best_widths(score)
        elif length < LONG_CHUNK:
            width = merged_widths(score)
        else:
            width = np.array([merged_widths_of_one(score[:, i]) for i in range(score.shape[1])])
        row, start = np.nonzero(width)
        size = width[row, start]
        ids = found[size - 1, row, start + size - 1]
        times, unknown = np.ones(len(ids), np.int64), np.flatnonzero(ids < 0)
        if len(unknown):
            shown = [self._unknown_ids(c) for c in codes[row[unknown] * length + start[unknown]].tolist()]
            times[unknown] = [len(x) for x in shown]
            ids = np.repeat(ids, times)
            ids[ids < 0] = np.concatenate(shown)
        return ids, np.bincount(row, times, len(width)).astype(np.int64)

    def _unknown_ids(self, code: int) -> list[int]:
        """The byte pieces of a character, or the unknown piece where the vocabulary has none."""
        ids = self.byte_ids[list((MARK if code == LITERAL_MARK else chr(code)).encode())]
        return ids.tolist() if ids.min() >= 0 else [self.unknown_id]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the n + 1 offsets of the texts in it."""
        strings = [" " + t if t else "" for t in texts.to_pylist()]
        bounds = np.append(0, np.cumsum([len(t) for t in strings]))
        codes = _codes("".join(strings)).copy()
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(strings) + 1, np.int64)
        codes[codes == ord(MARK)] = LITERAL_MARK
        codes[codes == 32] = ord(MARK)
        cut = np.ones(len(codes), bool)
        cut[1:] = ~self.joined[_pairs(codes)]
        cut[bounds[:-1][bounds[:-1] < len(codes)]] = True
        start = np.flatnonzero(cut)
        length = np.diff(np.append(start, len(codes)))
        sums = _sums(codes)
        key = mix((sums[start + length] - sums[start]) * _powers(_INVERSE, len(codes))[start])
        _, one, chunk = np.unique(key, return_index=True, return_inverse=True)

        ids, counts, order = [], np.zeros(len(one), np.int64), []
        by_length = np.argsort(length[one], kind="stable")
        edges = np.flatnonzero(np.diff(length[one][by_length], prepend=-1))
        for alike in np.split(by_length, edges[1:]):
            size = int(length[one[alike[0]]])
            for at in range(0, len(alike), per := max(1, MATRIX_CHARS // size)):
                rows = alike[at:at + per]
                found, counts[rows] = self.segment(codes[_take(start[one[rows]], length[one[rows]])], size)
                ids.append(found)
                order.append(rows)
        ids, order = np.concatenate(ids), np.concatenate(order)
        first = np.zeros(len(one), np.int64)
        first[order] = np.cumsum(counts[order]) - counts[order]
        out = ids[_take(first[chunk], counts[chunk])]
        upto = np.append(0, np.cumsum(counts[chunk]))
        return out, upto[np.searchsorted(start, bounds)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts of ids laid out as ``encode`` returns them."""
        sizes = self._sizes[ids]
        data = self._bytes[_take(self._starts[ids], sizes)]
        upto = np.append(0, np.cumsum(sizes))[first]
        raw = data.tobytes()
        return pa.array([raw[a + 1 if raw[a:a + 1] == b" " else a:b].decode("utf-8", "replace")
                         for a, b in zip(upto[:-1], upto[1:])], pa.string())


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file.

    A model whose scores are all whole numbers is a BPE model: it scores its pieces by
    rank, 0, -1, -2 ...  Others are unigram models, with log-probabilities.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    texts = [model.id_to_piece(i) for i in range(size)]
    byte_ids = np.full(256, -1)
    ordinary, shown = [], []
    for i, text in enumerate(texts):
        if model.is_byte(i):
            byte_ids[int(text[3:5], 16)] = i
            shown.append(bytes([int(text[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            shown.append("⁇".encode() if model.is_unknown(i) else b"")
        else:
            ordinary.append(i)
            shown.append(text.replace(MARK, " ").encode())
    scores = np.array([model.get_score(i) for i in ordinary])
    joined = np.zeros(1 << 20, bool)
    for i in ordinary:
        joined[_pairs(_codes(texts[i]))] = True
    keys = np.array([mix(_sums(_codes(texts[i]))[-1:])[0] for i in ordinary], np.uint64)
    order = np.argsort(keys)
    return Pieces(keys[order], np.array(ordinary, np.int32)[order], scores[order],
                  max((len(texts[i]) for i in ordinary), default=1), byte_ids, model.unk_id(), shown,
                  joined, bool((scores == np.round(scores)).all()))


def encode(text: Column, pieces: Pieces) -> Column:
    """The piece ids of a text.

    The ids are those that the SentencePiece library gives, except that a "▁" in the text
    isn't taken for a space.  The text isn't normalised.  Characters without a piece
    become byte pieces, so decoding gives the very same text.  Null and empty texts have
    no ids.
    """
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.list_(pa.int32()))]
        for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])], max_bytes=SLICE_BYTES):
            ids, first = pieces.encode(part.column(0))
            out.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32())))
        return pa.concat_arrays(out)

    return encoded(text)


def decode(ids: Column, pieces: Pieces) -> Column:
    """The text of piece ids.  Null and empty lists give an empty text."""
    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        out = [pa.array([], pa.string())]
        for at in range(0, len(lists), 500):
            part = lists.slice(at, 500)
            counts = np.nan_to_num(part.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            out.append(pieces.decode(part.flatten().to_numpy(), np.append(0, np.cumsum(counts))))
        return pa.concat_arrays(out)

    return decoded(ids)
