"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, a space and the text.  Each cut is a sparse matrix of
tokens by bytes; a run of bytes that neither tokenizer cuts is one column.  The product of
one matrix with the other transposed, row by row, has an entry for every two tokens that
share bytes: a link.  Where tokens of both end at the same byte, a group of tokens ends.

No token goes on past a space between two words, so every different chunk between such
spaces is cut and aligned once for a whole slice of texts.  How many documents hold a link
between two ids is known only corpus-wide: each slice lists its different pairs of ids once,
and the summed counts are joined back to these lists.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washboard.llm.blocks import _expand, _squeeze
from washboard.llm.pieces import MARK, _take
from washboard.llm.storage import stored
from washboard.llm.tokens import slices, text_bytes

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# How a byte-level vocabulary of this kind cuts a text before it merges bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 6 << 20
BATCH = 20_000  # chunks that are cut and aligned at once
TEXTS_AT_ONCE = 200  # texts that are split into chunks at once
FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_shared"]
DOCUMENT = f"struct<doc_id:bigint,{','.join(f'{name}:bigint' for name in FIGURES)},groups_sha256:string,n_chunks:bigint>"
SLICE = f"slice bigint, documents array<{DOCUMENT}>, pairs array<bigint>, holders array<int>, chunks binary, linked binary, links binary"
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_shared bigint, n_best bigint, "
           "count_sum bigint, groups_sha256 string")


@dataclass
class Ones:
    """A sparse matrix of ones by compressed rows: ``columns[first[i]:first[i + 1]]`` are row i's."""

    first: np.ndarray
    columns: np.ndarray
    width: int

    @staticmethod
    def runs(first: np.ndarray) -> Ones:
        """Row i holds the columns from first[i] to first[i + 1]."""
        return Ones(first, np.arange(first[-1]), int(first[-1]))

    def transposed(self) -> Ones:
        rows = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        order = np.argsort(self.columns, kind="stable")
        return Ones(np.append(0, np.cumsum(np.bincount(self.columns, minlength=self.width))), rows[order], len(self.first) - 1)


def product(left: Ones, right: Ones) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of left x right as rows, columns and values, in order.

    Row i is the sum of those rows of ``right`` that row i of ``left`` names.
    """
    sizes = np.diff(right.first)[left.columns]
    columns = right.columns[_take(right.first[left.columns], sizes)]
    rows = np.repeat(np.repeat(np.arange(len(left.first) - 1), np.diff(left.first)), sizes)
    entries, values = np.unique(rows * right.width + columns, return_counts=True)
    return entries // right.width, entries % right.width, values


class Cutter:
    """A tokenizer: ``ids`` cuts a list of texts, ``sizes`` and ``data`` hold every id's bytes."""

    def __init__(self, ids: Callable[[list[str]], list[list[int]]], shown: list[bytes]):
        self.ids = ids
        self.sizes = np.array([len(s) for s in shown])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(shown), np.uint8)

    def cut(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        found = self.ids(texts)
        return np.fromiter(chain.from_iterable(found), np.int64), np.array([len(x) for x in found], np.int64)


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters for themselves, those from U+0100 on for the other bytes in order."""
    plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=2)
def byte_level(vocabulary: str) -> Cutter:
    """A byte-level BPE tokenizer from the text of its JSON file; a space goes before every text.

    Ids follow the order of the merges, so they serve as ranks.  Special tokens are left out:
    in a text their names are plain text.
    """
    from tiktoken import Encoding

    values = byte_values()
    tokens = json.loads(vocabulary)
    special = {t["content"] for t in tokens["added_tokens"]}
    ranks = {bytes(values[c] for c in token): i for token, i in tokens["model"]["vocab"].items() if token not in special}
    encode = Encoding("byte level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    shown = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        shown[i] = token
    return Cutter(lambda texts: [encode(" " + t) for t in texts], shown)


@lru_cache(maxsize=2)
def piece_level(model: bytes) -> Cutter:
    """A SentencePiece tokenizer from the bytes of its model file, which adds the space itself."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    shown = [bytes([int(text[3:5], 16)]) if pieces.is_byte(i) else text.replace(MARK, " ").encode()
             for i, text in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
    return Cutter(lambda texts: pieces.encode(texts, num_threads=1), shown)


def restored(cutter: Cutter, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text's tokens, joined, are its bytes ``data[offsets[i]:offsets[i + 1]]``."""
    sizes = cutter.sizes[ids]
    upto = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
    length = np.diff(upto)
    fits = length == np.diff(offsets)
    joined = cutter.data[_take(cutter.starts[ids], sizes)]
    same = joined[_take(upto[:-1][fits], length[fits])] == data[_take(offsets[:-1][fits], length[fits])]
    wrong = np.bincount(np.repeat(np.flatnonzero(fits), length[fits]), ~same, len(counts))
    return fits & (wrong == 0)


def written_groups(ids: tuple[np.ndarray, np.ndarray], group: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Groups as ``a1,a2|b1;a3|b2,b3;`` in one array of bytes, and the place at which each ends."""
    side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
    number, place = np.concatenate(ids), np.concatenate(group) * 2 + side
    order = np.argsort(place, kind="stable")
    number, place = number[order], place[order]
    last = np.append(place[1:] != place[:-1], True)
    digits = np.char.str_len(texts := np.arange(number.max(initial=0) + 1).astype("S"))
    table = np.frombuffer(texts.tobytes(), np.uint8)
    sizes = digits[number] + 1
    out = table[np.minimum(_take(number * texts.itemsize, sizes), len(table) - 1)].copy()
    ends = np.cumsum(sizes)
    out[ends - 1] = np.where(last, np.where(place % 2, ord(";"), ord("|")), ord(","))
    return out, ends[last & (place % 2 == 1)]


@dataclass
class Aligned:
    """Some texts' FIGURES by name, written groups and links.  ``good`` tells which texts both
    tokenizers restore; others have no tokens.  ``pairs`` are the links' ids, text by text."""

    good: np.ndarray
    figures: dict[str, np.ndarray]
    groups: list[bytes]
    pairs: np.ndarray


def align(texts: list[str], first: Cutter, second: Cutter) -> Aligned:
    """Cut every text, with a space before it, by both tokenizers and find what overlaps."""
    data, offsets = text_bytes(pa.array([" " + t for t in texts], pa.large_string()))
    cut = [(c, *c.cut(texts)) for c in (first, second)]
    good = np.logical_and(*(restored(*x, data, offsets) for x in cut))
    of_text = [np.repeat(np.arange(len(texts)), counts) for _, _, counts in cut]
    ids = [i[good[t]] for (_, i, _), t in zip(cut, of_text)]
    of_text = [t[good[t]] for t in of_text]
    ends = [np.cumsum(c.sizes[i]) for (c, _, _), i in zip(cut, ids)]

    is_end = np.zeros((2, len(data) + 1), bool)
    is_end[0, ends[0]] = is_end[1, ends[1]] = True
    edges = np.flatnonzero(is_end.any(axis=0))
    bytes_of = [Ones.runs(np.append(0, np.searchsorted(edges, e) + 1)) for e in ends]
    a, b, _ = product(bytes_of[0], bytes_of[1].transposed())

    common = np.flatnonzero(is_end.all(axis=0))
    group = [np.searchsorted(common, e) for e in ends]
    group_text = of_text[0][np.searchsorted(ends[0], common)]
    # The sum over a product of group matrices, which needn't be laid out for it.
    shared = np.bincount(group[0], minlength=len(common)) * np.bincount(group[1], minlength=len(common))
    count = lambda x, weights=None: np.bincount(x, weights, len(texts)).astype(np.int64)
    figures = [count(of_text[0]), count(of_text[1]), count(group_text), count(of_text[0][a]), count(group_text, shared)]
    written, upto = written_groups(ids, group)
    upto = np.append(0, upto)[np.append(0, np.cumsum(figures[2]))].tolist()
    written = written.tobytes()
    return Aligned(good, dict(zip(FIGURES, figures)), [written[s:e] for s, e in zip(upto, upto[1:])], ids[0][a] << 32 | ids[1][b])


def align_batches(texts: list[str], first: Cutter, second: Cutter) -> Aligned:
    """As ``align``, a batch of texts at a time: the byte matrices take many times the room of the texts."""
    parts = [align(texts[at:at + BATCH], first, second) for at in range(0, max(len(texts), 1), BATCH)]
    joined = lambda get: np.concatenate([get(p) for p in parts])
    return Aligned(joined(lambda p: p.good), {name: joined(lambda p: p.figures[name]) for name in FIGURES},
                   list(chain.from_iterable(p.groups for p in parts)), joined(lambda p: p.pairs))


def chunked(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different chunks of all texts, the texts as chunk numbers, and how many each text has."""
    counts, parts = [], [pa.array([], pa.large_string())]
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        cut = [BETWEEN_WORDS.split(t) if t else [] for t in texts[at:at + TEXTS_AT_ONCE]]
        counts += map(len, cut)
        parts.append(pa.array(chain.from_iterable(cut), pa.large_string()))
    chunks = pa.concat_arrays(parts).dictionary_encode()
    return chunks.dictionary.to_pylist(), chunks.indices.to_numpy().astype(np.int64), np.array(counts, np.int64)


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The different numbers in order; sorting beats the hash table that NumPy takes for this."""
    numbers = np.sort(numbers)
    return numbers[np.append(True, numbers[1:] != numbers[:-1])[:len(numbers)]]


def packed(numbers: np.ndarray) -> bytes:
    return _squeeze(np.zeros(0, np.uint64), numbers.astype("<u4"))[1]


def unpacked(column: pa.ChunkedArray) -> np.ndarray:
    return _expand(column[0].as_py(), "<u4")


def aligned_documents(docs: DataFrame, first_vocabulary: str, second_model: bytes) -> DataFrame:
    """Figures on the alignment of every document's tokens; see ``ALIGNED``.

    n_a and n_b count its tokens, n_groups the groups and n_links the pairs of tokens that
    overlap; n_shared are the pairs of tokens in one group.  The count of two ids is the
    number of documents in which they overlap.  ``count_sum`` adds it up over the links, and
    ``n_best`` counts links for which no other id has a higher count with the same first id.
    Null and empty texts have no tokens, nor have texts that either tokenizer doesn't restore.
    Repeated rows count, and return, each for itself; other columns are ignored.
    """
    def aligned_slice(part: pa.RecordBatch, number: int, first: Cutter, second: Cutter) -> pa.RecordBatch:
        texts, chunk, counts = chunked(part.column("text").to_pylist())
        found = align_batches(texts, first, second)
        of_text = np.repeat(np.arange(len(counts)), counts)
        good = np.bincount(of_text, ~found.good[chunk], len(counts)) == 0
        chunk, of_text, counts = chunk[good[of_text]], of_text[good[of_text]], counts * good
        stop = np.cumsum(counts)
        groups = (b"".join(map(found.groups.__getitem__, chunk[s:e].tolist()))[:-1] for s, e in zip(stop - counts, stop))
        columns = {"doc_id": part.column("doc_id")}
        columns |= {name: pa.array(np.bincount(of_text, x[chunk], len(counts)).astype(np.int64)) for name, x in found.figures.items()}
        columns |= {"groups_sha256": pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups], pa.string()), "n_chunks": pa.array(counts)}

        pairs, link = np.unique(found.pairs, return_inverse=True)
        linked = found.figures["n_links"]
        held = distinct(of_text * len(linked) + chunk)
        text, held = held // max(len(linked), 1), held % max(len(linked), 1)
        held = distinct(np.repeat(text, linked[held]) * len(pairs) + link[_take((np.cumsum(linked) - linked)[held], linked[held])])
        holders = np.bincount(held % max(len(pairs), 1), minlength=len(pairs)).astype(np.int32)
        whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
        row = {"slice": pa.array([number]), "documents": whole(pa.StructArray.from_arrays(list(columns.values()), list(columns))),
               "pairs": whole(pa.array(pairs)), "holders": whole(pa.array(holders)),
               "chunks": pa.array([packed(chunk)]), "linked": pa.array([packed(linked)]), "links": pa.array([packed(link)])}
        return pa.RecordBatch.from_arrays(list(row.values()), list(row))

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level(first_vocabulary), piece_level(second_model)
        number = TaskContext.get().partitionId() << 32
        for i, part in enumerate(slices(batches, max_bytes=SLICE_BYTES)):
            yield aligned_slice(part, number + i, first, second)

    def counted(own: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, linked, link = (unpacked(own[name]) for name in ("chunks", "linked", "links"))
        order = np.argsort(answers["pair"].to_numpy())
        documents = own["documents"].combine_chunks().flatten()
        text = np.repeat(np.arange(len(documents)), documents.field("n_chunks").to_numpy())

        def total(name: str) -> pa.Array:
            of_chunk = np.bincount(np.repeat(np.arange(len(linked)), linked), answers[name].to_numpy()[order][link], len(linked))
            return pa.array(np.bincount(text, of_chunk[chunk], len(documents)).astype(np.int64))

        columns = {name: documents.field(name) for name in ("doc_id", *FIGURES, "groups_sha256")}
        columns |= {"n_best": total("best"), "count_sum": total("count")}
        return pa.table({name.split()[0]: columns[name.split()[0]] for name in ALIGNED.split(", ")})

    cut = stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(tokenized, SLICE), "aligned-slices")
    listed = cut.select("slice", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("holders").alias("holders"))))
    listed = listed.toDF("slice", "pair", "holders")
    counts = listed.groupBy("pair").agg(F.sum("holders").alias("count")).withColumn("first", F.shiftright("pair", 32))
    highest = counts.groupBy("first").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "first").select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    answers = listed.select("slice", "pair").join(known, "pair")
    return cut.drop("pairs", "holders").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(counted, ALIGNED)
