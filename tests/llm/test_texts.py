"""Scores, fingerprints, mixing, encoding and archives against plain calculations."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import struct
import zlib

import pyarrow as pa
import pytest
import sentencepiece
from made_up import documents, empty, sentence
from pyspark.sql import functions as F

from washboard.llm import backoff, merkle, mixing, pieces, quality, toxicity, warc
from washboard.llm.labelled import held_out


def test_backoff_scores(spark):
    docs = documents(spark)
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 7 == 2
    texts = [(r.doc_id, (r.text or "").encode().lower().split() + [None]) for r in docs.collect()]
    one, two = collections.Counter(), collections.Counter()
    for i, words in texts:
        if not held(i):
            one.update(words)
            two.update(zip([None] + words, words))
    n, v = sum(one.values()), len(one)
    expected = []
    for i, words in texts:
        root = [(one[w] + 1) / (n + v + 1) for w in words]
        full = [0.25 * two[a, b] / one[a] + 0.75 * p if one[a] else p for a, b, p in zip([None] + words, words, root)]
        expected.append((i or -1, held(i), len(words), sum(w in one for w in words), n,
                         round(sum(map(math.log10, root)), 6), round(sum(map(math.log10, full)), 6)))
    got = [(r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6))
           for r in backoff.score_documents(docs).collect()]
    assert len(got) == len(expected)
    for a, b in zip(sorted(got), sorted(expected)):
        assert a == pytest.approx(b, abs=1e-5)
    assert backoff.score_documents(empty(spark)).count() == 0


def test_fingerprints_tell_equal_texts_and_locate_edits(spark):
    docs = documents(spark)
    found = docs.select("text", merkle.fingerprint(F.col("text")).alias("f")).collect()
    by_text = {r.text or "": r.f for r in found}
    assert all(r.f == by_text[r.text or ""] for r in found)
    assert len(set(by_text.values())) == len(by_text)
    rng = random.Random(4)
    lines = [sentence(rng, 40) for _ in range(30)]
    old = "\n".join(lines)
    lines[17] = lines[17].replace(" ", " new ", 1)
    a, b, c = merkle.fingerprints(pa.array([old, "\n".join(lines), sentence(rng, 900)]))
    assert merkle.changed_paragraphs(a, b) == [17]
    near = spark.createDataFrame([(a, a), (a, b), (a, c)], "a string, b string").select(merkle.likeness(F.col("a"), F.col("b")))
    same, edited, other = (r[0] for r in near.collect())
    assert same == 1 and 0.9 < edited < 1 and other < 0.1


def test_edited_documents_follow_descending_ids(spark):
    docs = documents(spark).dropDuplicates(["doc_id"])
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is None, -(r.doc_id or 0)))
    got = {r.doc_id: r.edited for r in merkle.edited_documents(docs).collect()}
    assert len(got) == len(rows)
    for row, after in zip(rows, rows[1:] + rows[:1]):
        text, cut = row.text or "", len(row.text or "") // 3
        assert got[row.doc_id] == text[:len(text) - cut] + (after.text or "")[:cut]
    assert merkle.edited_documents(empty(spark)).count() == 0


def test_mix_meets_targets(spark):
    docs = documents(spark)
    for share, block in ((1.5, 64), (1.5, 4096), (0.3, 100)):
        planned, parts = mixing.mix(docs, share=share, block_words=block)
        rows = mixing.words_taken(planned, parts).collect()
        sizes = collections.Counter()
        for i, source, text in {(r.doc_id, r.source, r.text) for r in docs.collect()}:
            sizes[source] += len((text or "").encode().split())
        order = sorted(sizes, key=lambda s: (s is None, s))
        weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
        target, open_, left = {}, set(order), share * sum(sizes.values())
        while True:
            level = left / max(sum(weight[s] for s in open_), 1)
            full = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
            if not full:
                break
            target |= {s: 2 * sizes[s] for s in full}
            left -= sum(2 * sizes[s] for s in full)
            open_ -= full
        target |= {s: weight[s] * level for s in open_}
        for s in order:
            own = [r for r in rows if r.source == s]
            assert own[0].target == pytest.approx(target[s])
            assert abs(sum(r.taken for r in own) - target[s]) <= 1
        assert all(r.taken <= 2 * r.size for r in rows)
        again = mixing.words_taken(*mixing.mix(docs, share=share, block_words=block)).collect()
        assert sorted(map(repr, rows)) == sorted(map(repr, again))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert all(r.n_chars == len(r.text) for r in mixed.collect())
    assert mixing.mixed_documents(empty(spark)).count() == 0


def test_mixed_documents_follow_the_schedule(spark):
    docs = documents(spark).where("doc_id < 1000").dropDuplicates(["doc_id"])
    _, parts = mixing.mix(docs, block_words=100)
    rows = sorted(parts.collect(), key=lambda r: (r.slot, r.place))
    begun, expected = set(), []
    for r in rows:
        if (r.doc_id, r.repeat) not in begun:
            begun.add((r.doc_id, r.repeat))
            expected.append(r.doc_id)
    assert [r.doc_id for r in mixing.mixed_documents(docs, block_words=100).collect()] == expected
    slots = {r.doc_id: (r.first_slot, r.last_slot) for r in mixing.words_taken(*mixing.mix(docs, block_words=100)).collect()}
    for i in set(expected):
        own = [r.slot for r in rows if r.doc_id == i]
        assert slots[i] == (min(own), max(own))


def unigram_model(vocabulary: dict[str, float]) -> bytes:
    """A SentencePiece model file with the given pieces and byte pieces, written field by field."""
    def field(number, value):
        if isinstance(value, bytes):
            size, out = len(value), b""
            while size > 127:
                out, size = out + bytes([size & 127 | 128]), size >> 7
            return bytes([number << 3 | 2]) + out + bytes([size]) + value
        return bytes([number << 3 | 5]) + struct.pack("<f", value) if isinstance(value, float) else bytes([number << 3, value])

    piece = lambda text, score, kind: field(1, field(1, text.encode()) + field(2, float(score)) + field(3, kind))
    out = piece("<unk>", 0, 2) + piece("<s>", 0, 3) + piece("</s>", 0, 3)
    out += b"".join(piece(f"<0x{b:02X}>", 0, 6) for b in range(256))
    out += b"".join(piece(t, s, 1) for t, s in vocabulary.items())
    trainer = field(3, 1) + bytes([35 << 3 & 127 | 128, 35 << 3 >> 7, 1])  # unigram, byte fallback
    return out + field(2, trainer) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))


def test_pieces_match_the_reference_library(tmp_path):
    rng = random.Random(8)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(60)] + ["  two  spaces ", "a\nb", "x" * 300, "né 日本", ""]
    grams = {t[i:i + n].replace(" ", "▁") for t in texts for i in range(0, len(t), 3) for n in (1, 2, 3, 5)}
    vocabulary = {g: -rng.uniform(3, 14) for g in sorted(grams | {"▁"}) if "▁" not in g[1:] and "\n" not in g and g}
    path = tmp_path / "unigram.model"
    path.write_bytes(unigram_model(vocabulary))
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    ids, first = pieces.load_pieces(str(path)).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == expected


def test_merges_match_the_reference_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(9)
    # Made-up texts: words, odd spacing, runs of one character and pieces strung together.
    texts = ["ther", "  two  spaces ", "a\n\n b\t1234,5", "né 日本 🎉", "", " " * 37 + "x", "x" * 300, "=" * 500, "ab" * 200]
    texts += [sentence(rng, rng.randint(1, 60)) for _ in range(60)]
    for separator in ("", " ", "   "):
        texts += [separator.join(library.id_to_piece(rng.randrange(259, 32000)) for _ in range(rng.randint(1, 40))).replace("▁", " ")
                  for _ in range(200)]
    ids, first = pieces.load_pieces(path).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == library.encode(texts)


def test_pieces_restore_every_text(spark):
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = documents(spark).select("text", pieces.encode(F.col("text"), vocabulary).alias("ids"))
    rows = docs.select("text", "ids", pieces.decode(F.col("ids"), vocabulary).alias("back")).collect()
    assert all(r.back == (r.text or "") and bool(r.ids) == bool(r.text) for r in rows)


def labelled(spark, n=900):
    """Made-up texts.  Toxic ones hold a made-up insult, poor ones repeat a word."""
    rng = random.Random(6)
    rows = []
    for i in range(n):
        words = sentence(rng, rng.randint(20, 80)).split()
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.7)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Grubhead!", "grubheads", "you zonkbrain,"]))
        if not good:
            words[5:5] = [words[0]] * 30
        rows.append((i, " ".join(words), toxic, good))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, quality int")
    return table.select("doc_id", "text"), table.drop("text")


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_on_held_out_texts(spark, module, label):
    docs, labels = labelled(spark)
    model = module.train(docs, labels)
    scores = module.score_documents(docs, model).join(labels, "doc_id").where(held_out(F.col("doc_id"))).collect()
    right = [(r.score >= 0.5) == (r[label] == 1) for r in scores]
    assert len(right) > 200 and sum(right) / len(right) > 0.97
    odd = module.score_documents(documents(spark), model).collect()
    assert len(odd) == documents(spark).count() and all(0 <= r.score <= 1 for r in odd)
    nothing = module.train(docs.limit(0), labels)
    assert all(0 <= r.score <= 1 for r in module.score_documents(docs.limit(5), nothing).collect())
    assert module.score_documents(empty(spark), model).count() == 0


def test_toxic_spans_are_character_offsets(spark):
    docs, labels = labelled(spark)
    model = toxicity.train(docs, labels)
    text = "Früh é said: what a grubhead he is"  # made up for the test
    row = toxicity.score_documents(spark.createDataFrame([(1, text)], "doc_id int, text string"), model).first()
    assert [text[s.start:s.end] for s in row.spans] == ["grubhead"]
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_marginals_match_enumeration():
    import itertools

    import numpy as np
    model = toxicity.ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([[1.0, 0.2], [0.7, 0.5]]))
    n, places, evidence = 7, np.array([1, 2, 5]), np.array([1.5, -0.3, 2.0])
    weight = {}
    for states in itertools.product((0, 1), repeat=n):
        w = math.exp(sum(e for p, e in zip(places, evidence) if states[p]))
        for a, b in zip((0, *states), states):
            w *= model.steps[a, b]
        weight[states] = w
    total = sum(weight.values())
    expected = [sum(w for s, w in weight.items() if s[p]) / total for p in places]
    assert model.marginals(places, evidence, n) == pytest.approx(expected)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "<p>é WARC/1.1\r\n\r\nx</p>"), (2, None, None), (5, "http://b c/", ""), (4, "u", "same"),
             (3, "u", "same"), (9, "v", "same"), (None, "w", "lost"), (6, "x", "y" * 100_000)]
    table = spark.createDataFrame([(*p, "k") for p in pages], "page_id bigint, url string, html string, digest string")
    path = str(tmp_path / "warc")
    warc.write_captures(table, path, min_revisit_bytes=1)
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    got = {int(c.metadata[0].fields["page-id"]): c for c in captures}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 9]
    for i, _, html in pages[:-2] + pages[-1:]:
        main = got[i].main
        revisit = html == "same" and i != 3
        assert main.type == ("revisit" if revisit else "response")
        assert bytes(main.payload) == (b"" if revisit else (html or "").encode())
        assert len(got[i].requests) == 1
        assert main.refers_to == (got[3].capture_id if revisit else None)
    warc.write_captures(table.limit(0), path + "2")
    assert warc.assemble_captures(warc.read_records(spark, path + "2")).count() == 0


def test_records_compressed_one_by_one_are_read():
    import gzip

    records = warc.capture_records(7, "http://a/", b"page", None, "2024-01-01T00:00:00Z")
    packed = b"".join(gzip.compress(r + warc.END) for r in records)
    assert [r["type"] for r in warc.parse_records(packed)] == ["request", "response", "metadata"]
    assert [r["payload"] for r in warc.parse_records(packed)][1] == b"page"
    assert next(warc.parse_records(packed))["payload_digest"] == warc.base32_sha1(hashlib.sha1().digest()[:0])
