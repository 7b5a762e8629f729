"""Token alignment against a plain walk over both token lists."""

from __future__ import annotations

import collections
import hashlib
import os
import tracemalloc

import numpy as np
import pytest
from made_up import documents, empty

from washboard.llm import alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def spans(texts):
    at = 0
    for number, text in texts:
        yield number, at, at + len(text)
        at += len(text)


def expected(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    values = alignment.byte_values()
    found, counts = [], collections.Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(values[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            found.append(None)
            continue
        a, b = list(spans(a)), list(spans(b))
        links = [(i, j) for i, s, e in a for j, u, v in b if s < v and u < e]
        counts.update(set(links))
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        inside = [[",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b)] for low, high in zip([0, *ends], ends)]
        shared = sum((x.count(",") + 1) * (y.count(",") + 1) for x, y in inside)
        found.append((len(a), len(b), len(ends), len(links), shared, links, ";".join("|".join(g) for g in inside)))
    highest = collections.Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    for f in found:
        yield (0,) * 7 + ("",) if f is None else (*f[:5], sum(counts[x] == highest[x[0]] for x in f[5]), sum(counts[x] for x in f[5]),
                                                  hashlib.sha256(f[6].encode()).hexdigest())


def test_alignment(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "BATCH", 7)
    odd = ["a  b", " ", "  x ", "\n\n", "🎉🎉 naïve", "the▁end", "<0x41> <s> <|endoftext|>", "日本語のテキスト", "a" * 300, "tab\tend "]
    docs = documents(spark).where("doc_id != 1004 or doc_id is null").select("doc_id", "text", "source")
    docs = docs.unionByName(spark.createDataFrame([(3000 + i, t, "s") for i, t in enumerate(odd)], docs.schema))
    rows = docs.collect()
    got = [tuple(r) for r in alignment.aligned_documents(docs, *files).collect()]
    want = [(r.doc_id, *e) for r, e in zip(rows, expected([r.text for r in rows], files))]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(w[1] == 0 for w in want) >= 3 and alignment.aligned_documents(empty(spark), *files).count() == 0


def test_memory_of_many_chunks(files, monkeypatch):
    monkeypatch.setattr(alignment, "BATCH", 2000)
    cutters = alignment.byte_level(files[0]), alignment.piece_level(files[1])

    def peak(count):
        texts = [f"made-up{i}word" for i in range(count)]
        tracemalloc.start()
        found = alignment.align_batches(texts, *cutters)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found.good.all() and len(found.groups) == len(found.figures["n_a"]) == count
        return most

    peak(10)
    assert peak(16_000) < 4 * peak(2000)


def test_product_by_rows():
    rng = np.random.default_rng(1)
    left, right = rng.random((7, 5)) < 0.4, rng.random((5, 6)) < 0.4
    sparse = lambda m: alignment.Ones(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1], m.shape[1])
    rows, columns, values = alignment.product(sparse(left), sparse(right))
    whole = np.zeros((7, 6), int)
    whole[rows, columns] = values
    assert (whole == left.astype(int) @ right.astype(int)).all()
    turned = sparse(left).transposed()
    assert (turned.columns == np.nonzero(left.T)[1]).all() and turned.width == 7
