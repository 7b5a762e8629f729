"""Removal of long passages that earlier documents hold too.

The suffixes of all texts, taken word by word, form a suffix tree.  A passage of
``min_words`` words occurs twice if the tree has an inner node that deep on its path.
Only those nodes matter here, so the tree is cut at that depth and built in two steps:

1. A suffix can only share ``min_words`` words with another if both share a prefix
   chosen from them by content: the word run of ``RUN`` words with the smallest hash.
   Suffixes whose chosen run occurs in one document only are leaves near the root and
   are dropped.
2. The others are dealt into groups of bounded size by the hash of their first
   ``min_words`` words, which names the node.  Each group finds the smallest document
   below each node.

A path is held as its hash.  Sending the words instead would take fifty times the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washboard.llm.blocks import PACKED, document_blocks, exchange, pack, updated
from washboard.llm.tokens import Words, range_hash, running_hash, split_words

RUN = 8
NO_ID = np.iinfo(np.int64).max  # a document without an id comes after all others
SEVERAL = np.iinfo(np.int64).min
RESULT = ("doc_id bigint, text_hash bigint, n_words bigint, n_removed bigint, kept string, "
          "spans array<struct<start:bigint,end:bigint>>")


def suffix_paths(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes with at least ``min_words`` words: the word each starts at, the hash of its
    first ``min_words`` words, and the smallest hash of a shorter run among these."""
    n = len(words.start)
    start = np.arange(max(n - min_words + 1, 0))
    text_of = words.text_of()
    start = start[text_of[start] == text_of[start + min_words - 1]]
    if not len(start):
        return start, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    sums = running_hash(words.hashes())
    run = min(RUN, min_words)
    at = np.arange(n - run + 1)
    low, width, wanted = range_hash(sums, at, at + run), 1, min_words - run + 1
    while 2 * width <= wanted:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    return start, range_hash(sums, start, start + min_words), np.minimum(low[start], low[start + wanted - width])


def smallest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, with the smallest and the largest id of each."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(first):
        return keys, ids, ids
    return keys[first], np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)


def _lowest(which: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    out = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(out, which, ids)
    return out


def _only(which: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """The one document that has the key, or ``SEVERAL``."""
    low = _lowest(which, ids, n)
    low[which[ids != low[which]]] = SEVERAL
    return low


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find and cut passages that a document with a smaller doc_id holds too.

    A word goes if it lies in a run of ``min_words`` words of one document whose very
    words also follow each other in a document with a smaller doc_id.  All runs are
    judged on the input, not on what is left.  Words are kept apart by white space and
    compared as they are.  Returns, per row of ``docs`` (doc_id, text): doc_id, text_hash
    (the text's XXH64 hash), n_words, n_removed, kept (the other words, joined by single spaces) and spans (word numbers,
    from 0, of the removed passages, the end not included).

    Null and empty texts have no words.  Rows with one doc_id never cut each other.  A
    null doc_id counts as larger than all others.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))
    blocks, bins = document_blocks(docs, "text_hash")

    def suffixes(table: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(table["text"].combine_chunks())
        start, path, run = suffix_paths(words, min_words)
        ids = table["doc_id"].fill_null(int(NO_ID)).to_numpy()
        return words, start, path, run, ids[words.text_of()[start]]

    def own_runs(run: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        new = np.ones(len(run), bool)
        new[1:] = (run[1:] != run[:-1]) | (ids[1:] != ids[:-1])
        keys, low, high = smallest(run[new], ids[new])
        return keys, np.where(low == high, low, SEVERAL)

    def list_runs(table: pa.Table) -> pa.Table:
        _, _, _, run, ids = suffixes(table)
        return pack(table["block"][0].as_py(), *own_runs(run, ids), bins)

    def list_nodes(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pack(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), bins)
        _, _, path, run, ids = suffixes(table)
        keys, owner = own_runs(run, ids)
        shared = keys[updated(keys, owner, answers) == SEVERAL]
        inner = np.isin(run, shared)
        keys, low, _ = smallest(path[inner], ids[inner])
        return pack(table["block"][0].as_py(), keys, low, bins)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        words, start, path, _, ids = suffixes(table)
        keys, low, _ = smallest(path, ids)
        low = updated(keys, low, answers)
        gone = start[low[np.searchsorted(keys, path)] < ids] if len(keys) else start
        change = np.zeros(len(words.start) + min_words + 1, np.int64)
        change[gone] += 1
        change[gone + min_words] -= 1
        return _without(table, words, np.cumsum(change)[:len(words.start)] > 0)

    runs = exchange(blocks.groupBy("block").applyInArrow(list_runs, PACKED), "<i8", _only)
    nodes = blocks.groupBy("block").cogroup(runs.groupBy("block")).applyInArrow(list_nodes, PACKED)
    first = exchange(nodes, "<i8", _lowest)
    return blocks.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(cut, RESULT)


def _without(table: pa.Table, words: Words, gone: np.ndarray) -> pa.Table:
    """The result rows for texts whose marked words are removed."""
    data = words.data.tobytes()
    kept, spans = [], []
    for a, b, begin, end in zip(words.first[:-1], words.first[1:], words.text_start[:-1], words.text_start[1:]):
        part = gone[a:b]
        edges = np.flatnonzero(np.diff(part, prepend=False, append=False)).reshape(-1, 2)
        spans.append([{"start": int(s), "end": int(e)} for s, e in edges])
        if not len(edges):
            kept.append(b" ".join(data[begin:end].split()).decode())
            continue
        inner = edges.ravel().tolist()
        pieces = [data[words.start[a + s]:words.end[a + e - 1]] for s, e in zip([0, *inner[1::2]], [*inner[::2], b - a])
                  if e > s]
        kept.append(b" ".join(b" ".join(pieces).split()).decode())
    removed = np.append(0, np.cumsum(gone))
    return pa.table({"doc_id": table["doc_id"], "text_hash": table["text_hash"], "n_words": words.counts, "n_removed": np.diff(removed[words.first]),
                     "kept": pa.array(kept, pa.string()),
                     "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})


def drop_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without passages that an earlier document holds too.

    Texts that lose nothing stay as they are.  Documents that lose every word go.  The
    others keep their columns; ``n_chars``, if there is such a column, is set anew.
    """
    found = (repeated_passages(docs, min_words).where("n_removed > 0").dropDuplicates(["doc_id", "text_hash"])
             .select("doc_id", "text_hash", "kept", (F.col("n_removed") < F.col("n_words")).alias("some_left")))
    rows = docs.select(F.struct("*").alias("row"))
    same = (rows["row"]["doc_id"].eqNullSafe(found["doc_id"])) & (F.xxhash64(rows["row"]["text"]) == found["text_hash"])
    changed = {"text": F.coalesce("kept", F.col("row")["text"])}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("kept").isNotNull(), F.char_length("kept").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("row")["n_chars"])
    return (rows.join(found, same, "left").where("some_left is null or some_left")
            .select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns)))
