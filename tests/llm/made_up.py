"""Small made-up tables for the corpus tests, with the odd rows that real ones have."""

from __future__ import annotations

import random

COLUMNS = "doc_id bigint, text string, source string, n_chars bigint, score string, block string, size string, _id string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the of and to in a is that it was").strip() if rng.random() < 0.4 else
                    "".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(3, 8))) for _ in range(n))


def documents(spark, n: int = 60, seed: int = 3):
    """Made-up documents with copies, near-copies and shared passages; the columns after
    ``n_chars`` have names that operators use inside."""
    rng = random.Random(seed)
    shared = sentence(rng, 70)
    rows = []
    for i in range(n):
        text = sentence(rng, rng.randint(1, 300))
        if i % 5 == 1:
            text = text + " " + shared + "\n" + sentence(rng, 20)
        if i % 7 == 3:
            text = rows[rng.randrange(len(rows))][1]
        if i % 11 == 6 and rows[-1][1]:
            text = rows[-1][1] + " more"
        rows.append((i * 3, text, f"s{i % 4}"))
    rows += [(1001, None, "s1"), (1002, "", None), (1003, " \n\t ", "s2"), (1004, "word " * 3000, "s0"),
             (1005, "É▁ 日本 🎉\n\n\nx", "é"), (None, shared, "s0"), rows[1], rows[1]]
    rng.shuffle(rows)
    return spark.createDataFrame([(i, t, s, len(t or ""), "x", "y", "z", "w") for i, t, s in rows], COLUMNS)


def empty(spark):
    return spark.createDataFrame([], COLUMNS)
