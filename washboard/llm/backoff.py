"""Log-probabilities of texts from a word-pair model held as a weighted automaton.

The automaton has a root and a state for every word of the training texts.  A state has
an arc for every word that followed it there, and a failure arc to the root for all
others.  One walk through a text from left to right carries the state and adds up the
arcs' log-probabilities.

An arc's probability mixes the share of the pair among the first word's uses with the
word's own probability, so a state's arcs and failures add up to one.  The root gives
every word its add-one share of all training words, and what is left to unknown words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washboard.llm.blocks import PACKED, document_blocks, exchange, pack, unpack, updated
from washboard.llm.tokens import mix, slices, split_words

END = np.uint64(0x5DEECE66D)  # stands for the end of a text, and for what comes before its first word
PAIR = np.uint64(0xA0761D6478BD642F)
STRIDE = 256  # words that one walk covers; a longer text is covered by several
PAIR_SHARE = 0.25
FOLDS, HELD_OUT_FOLD = 7, 2
RESULT = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, with an end after each text, and where each text begins."""
    words = split_words(texts, lower=True)
    return np.insert(words.hashes(), words.first[1:], END), words.first + np.arange(words.n_texts + 1)


def pair_hash(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(state * PAIR + word)


def before(word: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The word before each word; the end sign before a text's first."""
    out = np.append(END, word[:-1])
    out[first[:-1]] = END
    return out


def counted(keys: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, at = np.unique(keys, return_inverse=True)
    return unique, np.bincount(at, weight, len(unique)).astype("<u4")


@dataclass
class Automaton:
    """``grams``: the sorted hashes of known words and pairs, ``counts``: how often each
    occurs in the training texts, which have ``total`` words, ``kinds`` of them different."""

    grams: np.ndarray
    counts: np.ndarray
    total: int
    kinds: int

    def count(self, gram: np.ndarray) -> np.ndarray:
        if not len(self.grams):
            return np.zeros(len(gram), np.int64)
        place = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        return np.where(self.grams[place] == gram, self.counts[place], 0).astype(np.int64)

    def walk(self, word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: known words, and the log10 probability by the root alone and by the automaton."""
        uses = self.count(word)
        root = (uses + 1) / (self.total + self.kinds + 1)
        state_uses = self.count(before(word, first))

        # A state depends on the word before only, so a long text can be walked in several places at once.
        sizes = np.diff(first)
        strides = -(-sizes // STRIDE)
        text = np.repeat(np.arange(len(sizes)), strides)
        number = np.arange(len(text)) - np.repeat(np.cumsum(strides) - strides, strides)
        at = first[text] + number * STRIDE
        left = np.minimum(first[text + 1] - at, STRIDE)
        order = np.argsort(-left, kind="stable")
        at, left, text = at[order], left[order], text[order]
        state = before(word, first)[at]
        total = np.zeros(len(at))
        for step in range(int(left.max(initial=0))):
            n = int(np.searchsorted(-left, -step))  # walks that aren't over
            now = at[:n] + step
            arc = self.count(pair_hash(state[:n], word[now]))
            known = state_uses[now]
            chance = np.where(known > 0, PAIR_SHARE * arc / np.maximum(known, 1) + (1 - PAIR_SHARE) * root[now], root[now])
            total[:n] += np.log10(chance)
            state[:n] = word[now]
        by_text = lambda values, owner: np.bincount(owner, values, len(sizes))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        return by_text(uses > 0, owner).astype(np.int64), by_text(np.log10(root), owner), by_text(total, text)


def training_size(docs: DataFrame) -> tuple[int, int]:
    """The number of words, ends included, and of different words in the rows that aren't held out."""
    _, bins = document_blocks(docs)

    def words(batches):
        for batch in batches:
            found = [tokens(part.column(0))[0] for part in slices([batch])]
            if found:
                found = [np.unique(f, return_counts=True) for f in found]
                keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
                yield from pack(0, keys, np.bincount(at, np.concatenate([n for _, n in found])).astype("<u4"),
                                bins).to_batches()

    def size(table: pa.Table) -> pa.Table:
        keys, uses, _ = unpack(table, "<u4")
        return pa.table({"uses": [int(uses.sum(dtype=np.int64))], "kinds": [len(np.unique(keys))]})

    packed = docs.where("not held_out").select("text").mapInArrow(words, PACKED)
    total = packed.groupBy("bin").applyInArrow(size, "uses bigint, kinds bigint").agg(F.sum("uses"), F.sum("kinds")).first()
    return total[0] or 0, total[1] or 0


def held_out(docs: DataFrame) -> DataFrame:
    """Add ``held_out``: the seventh of the rows, by id, that the model doesn't learn from."""
    key = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return docs.select("doc_id", "text", (key % FOLDS == HELD_OUT_FOLD).alias("held_out"))


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model of those that aren't held out.

    A-Z count as a-z.  Returns doc_id, held_out, n_tokens (words and the end), n_known
    (of them, those in training texts), train_tokens (all words the model has seen),
    base_score (log10 probability by single words) and score (by the whole model).
    Null and empty texts have an end only.  No count is cut off or left out.
    """
    docs = held_out(docs)
    total, kinds = training_size(docs)
    blocks, bins = document_blocks(docs, "held_out")

    def grams(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        word, first = tokens(table["text"].combine_chunks())
        learnt = np.repeat(~table["held_out"].to_numpy(), np.diff(first))
        return word, first, *counted(np.concatenate([word, pair_hash(before(word, first), word)]), np.tile(learnt, 2))

    def count(table: pa.Table) -> pa.Table:
        _, _, keys, counts = grams(table)
        return pack(table["block"][0].as_py(), keys, counts, bins)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        word, first, keys, counts = grams(table)
        counts = updated(keys, counts, answers, bins)
        known, base, full = Automaton(keys, counts, total, kinds).walk(word, first)
        return pa.table({"doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": np.diff(first),
                         "n_known": known, "train_tokens": np.full(len(known), total), "base_score": base, "score": full})

    answers = exchange(blocks.groupBy("block").applyInArrow(count, PACKED), "<u4",
                       lambda which, counts, n: np.bincount(which, counts, n), by_place=True)
    blocks = blocks.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, RESULT)
