"""Benchmark passages in documents against a search of every position."""

from __future__ import annotations

import random
import re
import string

from made_up import documents, empty, sentence
from pyspark.sql import functions as F

from washboard.llm import leaks

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def cut(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(texts, items, window):
    windows = {}
    for i, text in items:
        words = cut(text)
        for a in range(max(len(words) - window + 1, 1) if words else 0):
            windows.setdefault(tuple(words[a:a + window]), set()).add(i)
    for text in texts:
        words, hit, ids = cut(text), set(), set()
        for n in {len(w) for w in windows}:
            for a in range(len(words) - n + 1):
                if found := windows.get(tuple(words[a:a + n])):
                    hit.update(range(a, a + n))
                    ids |= found - {None}
        yield len(words), len(hit), sorted(ids)


def test_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(8)
    docs = documents(spark)
    texts = [r.text for r in docs.collect() if r.text]
    items = [(1, sentence(rng, 30)), (2, "The  of-AND"), (3, None), (4, " .,"), (5, "x" * 40 + " " + sentence(rng, 12)), (None, "Word word"), (2, "The of and")]
    items += [(10 + i, " ".join(rng.choice(texts).split()[3:3 + n])) for i, n in enumerate((4, 10, 11, 25, 60, 60))]
    extra = [(2000, items[0][1].upper()), (2001, "no. " + items[0][1].replace(" ", "\n-- ") + " É end"), (2002, "the of"),
             (2003, (items[0][1] + " ") * 40), (2004, items[0][1][:-1]), (2005, "\x00the of\x00and")]
    docs = docs.select("doc_id", "text", "source", "block").unionByName(
        spark.createDataFrame([(i, t, "s", "b") for i, t in extra], "doc_id bigint, text string, source string, block string"))
    bench = spark.createDataFrame([(i, t, "other") for i, t in items], "item_id bigint, text string, word string")
    rows = docs.collect()
    for window in (10, 3):
        found = leaks.find_passages(docs, bench, window).withColumn("n_hit", leaks.words_hit(F.col("hits"))).collect()
        got = sorted((r.doc_id or -1, r.n_words, r.n_hit, sorted(r.item_ids)) for r in found)
        want = sorted((r.doc_id or -1, *e) for r, e in zip(rows, expected([r.text for r in rows], items, window)))
        assert got == want and sum(g[2] > 0 for g in got) > 6


def test_empty_tables(spark):
    bench = spark.createDataFrame([(1, "some words")], "item_id bigint, text string")
    assert leaks.find_passages(empty(spark), bench).count() == 0
    rows = leaks.find_passages(documents(spark), bench.where("false")).collect()
    assert rows and not any(r.hits or r.item_ids for r in rows)


def test_only_spark_functions_run(spark, capsys):
    leaks.find_passages(documents(spark), documents(spark).selectExpr("doc_id item_id", "text")).explain()
    assert "Python" not in capsys.readouterr().out
