"""Merkle trees of documents as short texts that can be compared without the documents.

A document has sections, a section has paragraphs (lines), a paragraph has phrases of a
few words.  Every node's digest covers its children's digests, so two documents are equal
if their roots are, and a changed word changes only the branch above it.  Phrases and
long sections end where the hash of their last part says so.  An insertion therefore
moves no boundary behind it.

A fingerprint is the root in 32 hexadecimal digits and then all other nodes, children
before parents, in four characters each: a phrase by its digest, a paragraph by ``;`` and
its digest, a section by ``/`` and its digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washboard.llm.tokens import byte_hash, mix, range_hash, running_hash, slices, split_words, text_bytes

ROOT_CHARS = 32
WORDS_PER_PHRASE = 4
LONGEST_PHRASE = 16  # counted from the line's start, for lines that repeat one word
PARAGRAPHS_PER_SECTION = 8
_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"
_PAIRS = np.frombuffer(bytes(c for a in _ALPHABET for b in _ALPHABET for c in (a, b)), "<u2").astype("<u4")


def _codes(digests: np.ndarray, mark: str = "") -> np.ndarray:
    """Four characters per digest, each set being one number; the first may be a fixed mark."""
    codes = _PAIRS[digests & np.uint64(4095)] | _PAIRS[digests >> np.uint64(12) & np.uint64(4095)] << np.uint32(16)
    return codes & np.uint32(0xFFFFFF00) | np.uint32(ord(mark)) if mark else codes


def _group_ends(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the groups that end with the marked items."""
    last = np.flatnonzero(ends) + 1
    return np.append(0, last[:-1]).astype(np.int64)[:len(last)], last


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of every text.  An empty text has a root only."""
    words = split_words(texts)
    data, bounds = words.data, words.text_start
    empty = np.flatnonzero((words.counts == 0) & (np.diff(bounds) > 0))  # white space only
    lines = np.append(0, np.cumsum(data == 10))
    is_last = np.zeros(len(words.start), bool)
    is_last[words.first[1:][words.counts > 0] - 1] = True
    breaks = lines[np.append(words.start[1:], len(data))[:len(words.start)]] - lines[words.end]
    line_end = is_last | (breaks > 0)
    in_line = np.arange(len(line_end))
    in_line -= np.maximum.accumulate(np.where(np.append(True, line_end[:-1])[:len(line_end)], in_line, 0))
    phrase_end = line_end | (words.hashes() % np.uint64(WORDS_PER_PHRASE) == 0) | (in_line % LONGEST_PHRASE == LONGEST_PHRASE - 1)

    # A phrase reaches to the next one's first word, so white space counts too.
    first, last = _group_ends(phrase_end)
    opens = words.start[first]
    new_text = np.isin(first, words.first[:-1])
    text_of = words.text_of()[first]
    opens[new_text] = bounds[text_of[new_text]]
    opens, order = np.concatenate([opens, bounds[empty]]), np.argsort(np.concatenate([opens, bounds[empty]]))
    text_of = np.concatenate([text_of, empty])[order]
    line_end = np.concatenate([line_end[last - 1], np.ones(len(empty), bool)])[order]
    blank = np.concatenate([(breaks > 1)[last - 1], np.ones(len(empty), bool)])[order]
    opens = opens[order]
    phrases = range_hash(byte_hash(data), opens, np.append(opens[1:], len(data))[:len(opens)])

    first, last = _group_ends(line_end)
    paragraphs = range_hash(running_hash(phrases), first, last)
    owner = text_of[first]
    section_end = blank[last - 1] | (paragraphs % np.uint64(PARAGRAPHS_PER_SECTION) == 0)
    section_end |= np.append(owner[1:] != owner[:-1], True)[:len(owner)]
    first_paragraph, last_paragraph = _group_ends(section_end)
    sections = range_hash(running_hash(paragraphs), first_paragraph, last_paragraph)

    place = np.concatenate([np.arange(len(phrases)) * 3, (last - 1) * 3 + 1, (last[last_paragraph - 1] - 1) * 3 + 2])
    nodes = np.concatenate([_codes(phrases), _codes(paragraphs, ";"), _codes(sections, "/")])[np.argsort(place)]
    section_of = owner[first_paragraph]
    count = sum(np.bincount(x, minlength=words.n_texts) for x in (text_of, owner, section_of))
    upto, sections_upto = np.append(0, np.cumsum(count)), np.searchsorted(section_of, np.arange(words.n_texts + 1))
    body = nodes.astype("<u4").tobytes().decode("ascii")
    return [blake2b(sections[s:t].tobytes(), digest_size=ROOT_CHARS // 2).hexdigest() + body[4 * a:4 * b]
            for a, b, s, t in zip(upto[:-1], upto[1:], sections_upto[:-1], sections_upto[1:])]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null counts as empty."""
    @F.arrow_udf("string")
    def made(texts: pa.Array) -> pa.Array:
        parts = slices([pa.RecordBatch.from_arrays([texts], ["text"])])
        return pa.array([f for part in parts for f in fingerprints(part.column(0))], pa.string())

    return made(text)


def _phrase_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of all fingerprints as keys that differ from row to row, and their number in each row."""
    data, bounds = text_bytes(column)
    nodes, bounds = np.frombuffer(data.tobytes(), "<u4"), bounds // 4
    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    phrase = ~np.isin(nodes & 0xFF, [ord(";"), ord("/")])
    phrase &= np.arange(len(nodes)) - bounds[row] >= ROOT_CHARS // 4
    keys = row[phrase].astype(np.uint64) << np.uint64(32) | nodes[phrase]
    return keys, np.bincount(row[phrase], minlength=len(column))


def likeness(a: Column, b: Column) -> Column:
    """How much of two documents is alike, from their fingerprints: 1 for equal roots, else
    the share of phrases, repeats counted, that the other document has too."""
    @F.arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        (x, n), (y, m) = _phrase_keys(left), _phrase_keys(right)
        (x, x_times), (y, y_times) = np.unique(x, return_counts=True), np.unique(y, return_counts=True)
        both, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        common = np.bincount((both >> np.uint64(32)).astype(np.int64), np.minimum(x_times[i], y_times[j]), len(left))
        return pa.array(2 * common / np.maximum(n + m, 1), pa.float64())

    equal = F.substring(a, 1, ROOT_CHARS) == F.substring(b, 1, ROOT_CHARS)
    return F.when(equal, F.lit(1.0)).otherwise(compared(a, b))


def changed_paragraphs(old: str, new: str) -> list[int]:
    """The numbers, from 0, of the paragraphs of ``new`` whose branches ``old`` doesn't have."""
    def branches(tree: str) -> list[str]:
        nodes = [tree[i:i + 4] for i in range(ROOT_CHARS, len(tree), 4)]
        return [n for n in nodes if n[0] == ";"]

    known = set(branches(old))
    return [i for i, branch in enumerate(branches(new)) if branch not in known]


def with_next(docs: DataFrame, combine, schema: str) -> DataFrame:
    """Call ``combine(row, next_row)`` for every document and the one after it.

    Documents stand in descending order of ``doc_id``, nulls last; the first follows the
    last.  ``combine`` takes and returns dictionaries.  Documents are dealt into ranges
    of ids that are each sorted by themselves.  The first document of a range is also
    sent to the range before it, where it follows the last.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges + 1)]
    limits = docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0]
    limits = np.unique(np.array(limits if limits else [0], np.int64))

    @F.arrow_udf("array<int>")
    def homes(ids: pa.Array) -> pa.Array:
        ids = ids.fill_null(int(np.iinfo(np.int64).min)).to_numpy()
        own = np.minimum(np.searchsorted(limits, ids), len(limits) - 1)
        return pa.array([[r, (r + 1) % len(limits)] if edge else [r]
                         for r, edge in zip(own.tolist(), limits[own] == ids)], pa.list_(pa.int32()))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in schema.split(", ")]
        out: list[dict] = []
        size, before, first = 0, None, None
        for row in _rows(batches):
            if before and before["_range"] != row["_range"]:
                if not before["_copy"]:
                    out.append(combine(before, first))
                before = None
            if before is None:
                first = row
            elif not before["_copy"]:
                out.append(combine(before, row))
            before = row
            size += len(row["text"] or "")
            if size > 1 << 21:
                yield pa.RecordBatch.from_pylist(out, _arrow_schema(names, schema))
                out, size = [], 0
        if before and not before["_copy"]:
            out.append(combine(before, first))
        yield pa.RecordBatch.from_pylist(out, _arrow_schema(names, schema))

    order = ["_range", "_copy", F.col("doc_id").desc_nulls_last(), "text"]
    return (docs.select("*", F.posexplode(homes(F.col("doc_id").cast("bigint"))).alias("_copy", "_range"))
            .repartition(len(limits), "_range").sortWithinPartitions(*order).mapInArrow(pairs, schema))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            yield from batch.slice(at, 100).to_pylist()


def _arrow_schema(names: list[str], schema: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[part.split()[1]]) for name, part in zip(names, schema.split(", "))])


def edited_documents(docs: DataFrame) -> DataFrame:
    """A test of the fingerprints: every document beside a copy whose last third was replaced.

    The last floor(n / 3) of a text's n characters give way to the first as many of the
    next document (see ``with_next``), or to all of it if it is shorter.  Returns doc_id,
    n_chars, fingerprint, edited (the edited text) and next_fingerprint.
    """
    def edit(row: dict, after: dict) -> dict:
        text, other = row["text"] or "", after["text"] or ""
        cut = len(text) // 3
        return {"doc_id": row["doc_id"], "n_chars": len(text), "fingerprint": row["fingerprint"],
                "edited": text[:len(text) - cut] + other[:cut], "next_fingerprint": after["fingerprint"]}

    return with_next(docs.select("doc_id", "text", fingerprint(F.col("text")).alias("fingerprint")), edit,
                     "doc_id bigint, n_chars bigint, fingerprint string, edited string, next_fingerprint string")
