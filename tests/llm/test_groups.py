"""Near-copies, repeated passages and nearest vectors against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from made_up import documents, empty

from washboard.llm import neighbours, repeats, simhash
from washboard.llm.components import connected_components, forest


def groups_of(nodes, links):
    """The smallest member of each node's group, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copy_groups(spark):
    docs = documents(spark)
    got = simhash.near_copy_groups(docs).collect()
    assert len(got) == docs.count()
    texts = [(r.doc_id, plain_simhash(r.text)) for r in docs.collect()]
    assert sorted((r.doc_id or -1, r.bits % (1 << 64)) for r in got) == sorted((i or -1, b) for i, b in texts)
    bits = sorted({b for _, b in texts})
    label = groups_of(bits, [(a, b) for a in bits for b in bits if a < b and (a ^ b).bit_count() <= 2])
    smallest = {g: min((i for i, b in texts if label[b] == g and i is not None), default=None) for g in set(label.values())}
    assert all(r.component_id == smallest[label[r.bits % (1 << 64)]] for r in got)
    assert len(smallest) < len(bits)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in smallest.values()}
    assert simhash.near_copy_groups(empty(spark)).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_large_groups_find_the_same_links(monkeypatch, max_bits):
    rng = random.Random(max_bits)
    one = rng.getrandbits(64)
    bits = {b ^ sum(1 << i for i in rng.sample(range(12), rng.randint(0, 4))) for b in (one, one ^ 0xF << 40)
            for _ in range(40)}
    bits = np.array(sorted(bits), np.uint64)
    group = np.zeros(len(bits), int)
    expected = groups_of(bits.tolist(), [(int(a), int(b)) for a in bits for b in bits
                                         if a < b and (int(a) ^ int(b)).bit_count() <= max_bits])
    for size in (10_000, 1):
        monkeypatch.setattr(simhash, "PAIRWISE_SIZE", size)
        a, b = simhash.close_pairs(group, bits, max_bits)
        assert groups_of(bits.tolist(), list(zip(a.tolist(), b.tolist()))) == expected


def test_masks_bring_every_close_pair_together():
    rng = random.Random(1)
    for max_bits in (1, 2, 3, 4, 7):
        masks = simhash._listings(max_bits)
        assert len(masks) == 64
        for _ in range(200):
            difference = sum(1 << i for i in rng.sample(range(64), max_bits))
            assert any(difference & m % (1 << 64) == 0 for m in masks)


def test_connected_components(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    loose = [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    links = chain + star + loose + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    real = [(a, b) for a, b in links if a is not None]
    label = groups_of({x for link in real for x in link}, real)
    assert got == {n: g for n, g in label.items() if n != g}
    node, root = forest(*(np.array(x) for x in zip(*real)))
    assert dict(zip(node.tolist(), root.tolist())) == got
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


@pytest.mark.parametrize("min_words", [5, 50])
def test_repeated_passages(spark, min_words):
    docs = documents(spark)
    got = repeats.repeated_passages(docs, min_words).collect()
    rows = [(r.doc_id if r.doc_id is not None else 1 << 62, (r.text or "").encode().split()) for r in docs.collect()]
    first = {}
    for i, words in rows:
        for p in range(len(words) - min_words + 1):
            key = tuple(words[p:p + min_words])
            first[key] = min(first.get(key, i), i)
    expected = []
    for i, words in rows:
        gone = set()
        for p in range(len(words) - min_words + 1):
            if first[tuple(words[p:p + min_words])] < i:
                gone |= set(range(p, p + min_words))
        expected.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    found = [(r.doc_id if r.doc_id is not None else 1 << 62, r.n_words, r.n_removed, r.kept) for r in got]
    assert sorted(found) == sorted(expected)
    assert sum(e[2] for e in expected) > 0
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got)
    assert repeats.repeated_passages(empty(spark)).count() == 0


def test_drop_repeats_keeps_other_documents(spark):
    docs = documents(spark)
    left = repeats.drop_repeats(docs)
    assert left.columns == docs.columns
    whole = {r.doc_id for r in repeats.repeated_passages(docs).where("n_removed = 0").collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.text == texts[r.doc_id] for r in left.collect() if r.doc_id in whole)
    assert all(r.n_chars == len(r.text or "") for r in left.collect())


def test_nearest(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATES_PER_BLOCK", 70)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 20)
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in rng.integers(-9, 9, (200, 6)) * rng.choice([0.1, 1, 50], (200, 1))]
    vectors[10] = vectors[11] = vectors[12] = vectors[0]
    rows = [(i * 2, v) for i, v in enumerate(vectors)]
    odd = [(1001, None), (1003, []), (1005, [0.0] * 6), (1007, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1009, [float("nan")] * 6),
           (1011, [float("inf")] + [0.0] * 5), (1013, [1.0, 2.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "id bigint, vector array<double>")
    got = {}
    for r in neighbours.nearest(table, table.where("id % 3 = 0 or id > 1000"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    usable = [(i, v) for i, v in rows if any(v)]
    for i, v in usable:
        if i % 3 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i)[:7]
            assert [(k, j) for k, j, _ in got.pop(i)] == [(k, j) for k, (_, j) in enumerate(best, 1)]
    assert not got
    assert neighbours.nearest(table.limit(0), table).count() == 0
