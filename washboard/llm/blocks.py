"""Exchange of facts about hashed keys between blocks of documents.

Corpus-wide facts, such as how often an n-gram occurs, are too many to send to every
task.  Documents are therefore dealt into blocks of bounded size.  Each block lists its
different keys once, packed in arrays and sorted into bins by hash.  A bin gathers what
all blocks say of its keys and answers each block, and only where others know more than
the block itself.  So a frequent key costs one entry per block, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
KEYS_PER_BIN = 1 << 20
PACKED = "block int, bin int, keys binary, facts binary"


def document_blocks(docs: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """doc_id, text and ``columns`` with each row's block, and the number of bins for its keys.

    A block has about 4 MB of text, or one longer text.  The block follows from the
    doc_id, so the same document is in the same block in every pass.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(size // BLOCK_BYTES + 1))
    return docs.select("doc_id", "text", *columns, block.cast("int").alias("block")), size // 6 // KEYS_PER_BIN + 1


def pack(block: int, keys: np.ndarray, facts: np.ndarray, bins: int) -> pa.Table:
    """One row per bin with the sorted ``keys`` that belong to it; ``facts`` go with them."""
    upto = np.searchsorted(keys, _bin_edges(bins))
    rows = [(b, *_squeeze(keys[a:e], facts[a:e])) for b, (a, e) in enumerate(zip(upto[:-1], upto[1:])) if e > a]
    return pa.table({"block": pa.array([block] * len(rows), pa.int32()), "bin": pa.array([r[0] for r in rows], pa.int32()),
                     "keys": pa.array([r[1] for r in rows], pa.binary()),
                     "facts": pa.array([r[2] for r in rows], pa.binary())})


def _bin_edges(bins: int) -> np.ndarray:
    """Equal parts of the range of hashes; the last edge is above all keys but the very largest."""
    return np.array([min((b << 64) // bins, (1 << 64) - 1) for b in range(bins + 1)], np.uint64)


def _squeeze(keys: np.ndarray, facts: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted keys as their differences, and facts; both with equal bytes of the numbers
    side by side, where leading zeros take no room."""
    planes = lambda x: np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T).tobytes()
    return tuple(len(x).to_bytes(4, "little") + pa.compress(planes(x), codec="zstd", asbytes=True)
                 for x in (np.diff(keys, prepend=np.uint64(0)), facts))


def _expand(packed: bytes, kind: str) -> np.ndarray:
    n, size = int.from_bytes(packed[:4], "little"), np.dtype(kind).itemsize
    if not n:
        return np.zeros(0, kind)
    planes = pa.decompress(packed[4:], n * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, n).T).view(kind).ravel()


def unpack(table: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys and facts of packed rows, and how many keys each row has."""
    keys = [np.cumsum(_expand(k.as_py(), "<u8"), dtype=np.uint64) for k in table["keys"]]
    facts = [_expand(f.as_py(), kind) for f in table["facts"]]
    return (np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, kind), *facts]),
            np.array([len(k) for k in keys], np.int64))


def exchange(packed: DataFrame, kind: str, combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
             by_place: bool = False) -> DataFrame:
    """Answer every block's packed rows with what all blocks together know of the keys.

    ``combine(which, facts, n)`` returns the joint fact of each of the n keys, ``which``
    being the key's number of every fact.  A block gets no answer for keys whose joint
    fact is its own.  With ``by_place``, answers name keys by their place in the packed
    row, which takes far less room and suits blocks that still know all keys they packed.
    """
    def answer(table: pa.Table) -> pa.Table:
        keys, facts, counts = unpack(table, kind)
        unique, which = np.unique(keys, return_inverse=True)
        joint = combine(which, facts, len(unique)).astype(kind)[which]
        news = joint != facts
        upto = np.append(0, np.cumsum(counts))
        parts = [(a + np.flatnonzero(news[a:b])) for a, b in zip(upto[:-1], upto[1:])]
        packed = [_squeeze((p - a).astype(np.uint64) if by_place else keys[p], joint[p]) for p, a in zip(parts, upto)]
        return pa.table({"block": table["block"], "bin": table["bin"], "keys": pa.array([k for k, _ in packed], pa.binary()),
                         "facts": pa.array([f for _, f in packed], pa.binary())})

    return packed.groupBy("bin").applyInArrow(answer, PACKED)


def updated(keys: np.ndarray, facts: np.ndarray, answers: pa.Table, bins: int | None = None) -> np.ndarray:
    """The facts of a block's sorted ``keys`` after the bins' answers.

    ``bins`` is given for answers by place; ``keys`` are then all keys that the block packed.
    """
    news, values, counts = unpack(answers, facts.dtype.str)
    facts = facts.copy()
    if bins is None:
        facts[np.searchsorted(keys, news)] = values
    else:
        first = np.searchsorted(keys, _bin_edges(bins))[answers["bin"].to_numpy()]
        facts[np.repeat(first, counts) + news.astype(np.int64)] = values
    return facts
