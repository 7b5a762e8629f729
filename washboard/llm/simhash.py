"""Near-copies found by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits.  It is cut into ``max_bits // 2 + 1`` segments, so of two
fingerprints within ``max_bits`` some segment differs by one bit at most.  Every
fingerprint is listed once per bit with all of that bit's segment but the bit itself.
Two segments that differ by one bit at most are equal in at least one such listing,
so an equality grouping brings the two fingerprints together, and their distance is
then checked in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washboard.llm.components import connected_components, forest
from washboard.llm.storage import group_starts, stored, whole_groups
from washboard.llm.tokens import text_bytes

BITS = 64
HASH_SEED = 42
# Groups above this size are searched by masks, whose work grows with the size, not its square.
PAIRWISE_SIZE = 20_000


def text_simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one text; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    join, digest = b" ".join, xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.array([digest(join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text's word shingles as a BIGINT with the same 64 bits.

    A-Z count as a-z.  Repeated shingles count as often as they occur.  A text with
    fewer words than a shingle has one shingle of all its words.  A bit is 1 if it is
    set in over half the shingles' XXH64 values.  Null and wordless texts give 0.
    """
    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        data = memoryview(data)
        out = [text_simhash(bytes(data[a:b]), shingle_words) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array(np.array(out, dtype=np.uint64).view(np.int64))

    return fingerprint(text)


def _listings(max_bits: int) -> list[int]:
    """One mask per bit: the bit's segment without the bit, as a signed number."""
    segments = np.array_split(np.arange(BITS), max_bits // 2 + 1)
    masks = [sum(1 << int(b) for b in segment if b != bit) for segment in segments for bit in segment]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_pairs(group: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one group within ``max_bits``, reduced to a forest.

    ``group`` is sorted.  Every pair within reach ends up in one tree.
    """
    sizes = np.bincount(group)
    large = sizes[group] > PAIRWISE_SIZE
    a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    left, shift = np.flatnonzero(~large), 1
    while True:
        left = left[left + shift < len(group)]
        left = left[group[left + shift] == group[left]]
        if not len(left):
            break
        near = np.bitwise_count(bits[left] ^ bits[left + shift]) <= max_bits
        a.append(bits[left[near]])
        b.append(bits[left[near] + shift])
        shift += 1
        if sum(map(len, a)) > 1_000_000:
            x, y = forest(np.concatenate(a), np.concatenate(b))
            a, b = [x], [y]
    for g in np.unique(group[large]):
        x, y = _close_in_large(bits[group == g], max_bits)
        a.append(x)
        b.append(y)
    return forest(np.concatenate(a), np.concatenate(b))


def _close_in_large(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``close_pairs`` for one large group, in time linear in its size.

    Fingerprints that are equal once ``max_bits`` bits are left out lie within reach of
    each other, so each such set is linked as a chain, for every choice of bits.
    """
    varying = np.bitwise_or.reduce(bits ^ bits[0])
    places = [i for i in range(BITS) if int(varying) >> i & 1]
    a, b = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    for chosen in combinations(places, min(max_bits, len(places))):
        rest = bits & np.uint64(~sum(1 << i for i in chosen) & (1 << BITS) - 1)
        order = np.argsort(rest)
        same = rest[order][1:] == rest[order][:-1]
        a, b = forest(np.concatenate([a, bits[order][1:][same]]), np.concatenate([b, bits[order][:-1][same]]))
    return a, b


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` bits at most.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id,
    bits (BIGINT) and component_id, the smallest doc_id of the group, one row per
    input row.  Documents without words share the fingerprint 0.  An empty table
    gives an empty result.  A null doc_id is kept and never names a group that has
    another member.

    Equal fingerprints are merged before the search, so thousands of exact copies
    cost as much as one.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("bits")), "simhash")
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    listed = nodes.select("bits", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m))
                                                         for m in _listings(max_bits)))).alias("place", "rest"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["place", "rest"]):
            new = group_starts(table, ["place", "rest"])
            single = new & np.append(new[1:], True)
            group = np.cumsum(new)[~single]
            a, b = close_pairs(group, table["bits"].to_numpy().view(np.uint64)[~single], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

    links = (listed.repartition("place", "rest").sortWithinPartitions("place", "rest")
             .mapInArrow(link, "a bigint, b bigint"))
    roots = connected_components(links).toDF("bits", "root")
    grouped = nodes.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(smallest, "root").select("bits", "component_id")
    return prints.join(groups, "bits").select("doc_id", "bits", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-copy group: the one with the smallest doc_id."""
    groups = near_copy_groups(docs, shingle_words, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
