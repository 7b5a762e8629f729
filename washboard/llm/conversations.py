"""Repair conversations at the least cost, so that roles follow ``(s?(ua)+)?`` by their initials.

A turn is kept, given another role or deleted, and turns without text may be inserted.  A
weighted grammar in Chomsky normal form covers every span of turns: its symbols [p, q] say
that the repaired span leads from role p to role q, and [p, r] -> [p, q] [q, r] joins two
neighbouring spans.  A span's cell holds the cheapest edits for each symbol.  As the symbols
name all that the two sides have to agree on, every split of a span gives the same cell;
spans therefore double in length from one level to the next, and one split each is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washboard.llm.storage import stored

SPACES = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
LETTERS = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
ROLES = {"u": "user", "a": "assistant"}
# The initial that stands last (none at the start), the next one, and so on.
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
COMPLETE = ("", "a")
# Turns as one letter each: the role's initial (x: any other), upper-case if the text is cut
# short, or a digit if the turn has to go.
INITIALS = "suax"
MUST_GO = "1234"

Cell = dict[tuple[str, str], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans: the least cost, and of equal costs the first letters."""
    out: Cell = {}
    for (p, q), (cost, edits) in left.items():
        for r in ("", "s", "u", "a"):
            if (q, r) in right:
                more, rest = right[q, r]
                found = (cost + more, edits + rest)
                if (p, r) not in out or found < out[p, r]:
                    out[p, r] = found
    return out


def inserted() -> Cell:
    """The cell of an empty span, where any number of turns may be inserted."""
    same: Cell = {(r, r): (0, "") for r in ("", "s", "u", "a")}
    step = same | {(p, q): (INSERT, "I") for p, q in FOLLOWS if q in ROLES}
    return joined(joined(step, step), step)


NOTHING = inserted()


def turn_cell(letter: str) -> Cell:
    """The cell of one turn with whatever is inserted around it."""
    found: Cell = {(r, r): (DELETE, "D") for r in ("", "s", "u", "a")}
    if letter not in MUST_GO:
        more = TRUNCATED if letter.isupper() else 0
        for p, q in FOLLOWS:
            if q == letter.lower():
                found[p, q] = (KEEP + more, "K")
            elif q in ROLES:
                found[p, q] = (REROLE + more, "R")
    return joined(joined(NOTHING, found), NOTHING)


TURN_CELLS = {letter: turn_cell(letter) for letter in INITIALS + INITIALS.upper() + MUST_GO}


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits, in order, of turns as one letter each."""
    cells = [TURN_CELLS[t] for t in turns] or [NOTHING]
    while len(cells) > 1:
        pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2:]
    return min(cells[0]["", r] for r in COMPLETE)


def repaired_turns(turns: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """The repaired conversation: the number of each turn (None: inserted) and its role (None: its own)."""
    at, last = 0, ""
    for edit in edits:
        if edit == "K":
            last = turns[at].lower()
            yield at, None
        elif edit != "D":
            last = "a" if last == "u" else "u"
            yield (None if edit == "I" else at), ROLES[last]
        at += edit != "I"


def misplaced(turns: str) -> int:
    """How many neighbouring turns have roles that don't follow one another."""
    initials = turns.lower().translate(str.maketrans(MUST_GO, INITIALS))
    return sum(pair not in FOLLOWS for pair in zip(initials, initials[1:]))


REPAIR = "struct<cost:bigint,audit:string,illegal:bigint,turns:array<struct<place:bigint,role:string>>>"


def repair_runs(runs: pa.Array) -> pa.Array:
    """The edits of conversations given as runs of turns, each run with the place of its first turn."""
    out, known = [], {}
    for row in runs.to_pylist():
        turns = "".join(run["turns"] for run in row)
        if turns not in known:
            cost, audit = cheapest_edits(turns)
            known[turns] = cost, audit, misplaced(turns), list(repaired_turns(turns, audit))
        cost, audit, illegal, edited = known[turns]
        places = [place for run in row for place in range(run["place"], run["place"] + len(run["turns"]))]
        out.append({"cost": cost, "audit": audit, "illegal": illegal,
                    "turns": [{"place": None if i is None else places[i], "role": role} for i, role in edited]})
    turn = pa.struct([("place", pa.int64()), ("role", pa.string())])
    return pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()), ("turns", pa.list_(turn))]))


def in_order(rows: DataFrame) -> DataFrame:
    """All turns sorted by conversation, turn (null first), role and text; ``place`` follows the order.

    Ranges of this order are dealt out, so a conversation of any length spreads over tasks.
    Null roles and texts read as one space.
    """
    known = rows.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = ["conv_id", "turn", "role"]
    spread = known.repartitionByRange(*order, F.xxhash64("text")).sortWithinPartitions(*order, "text")
    return stored(spread.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def judged(turns: DataFrame) -> DataFrame:
    """Every turn's first fault: blank, duplicate (of an earlier turn's role and text) or truncated."""
    conversation = F.coalesce(F.col("conv_id").cast("string"), F.lit("-"))
    same = F.md5(F.concat_ws(":", conversation, F.octet_length("role"), "role", "text"))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    facts = turns.select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"), end.alias("end"), same.alias("same"))
    firsts = facts.groupBy("same").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    fault = (F.when(F.col("end") == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated"))
    return facts.join(firsts, "same", "left").select("conv_id", "turn", "place", "initial", fault.alias("fault"))


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation of ``rows`` (conv_id, turn, role, text), and the repaired turns.

    The report has the missing turn numbers between the first and the last (``gaps``), the
    turns by fault, neighbours whose roles don't fit (``illegal``), the cost and the letters of
    the edits (K keep, R give another role, D delete, I insert).  Blank and repeated turns are
    always deleted.  The repaired turns have conv_id, position, role and text.  Turns without a
    number come first, those of one number in the order of role and text.  A null conv_id is a
    conversation of its own.
    """
    turns = in_order(rows)
    known = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("x")
    letter = (F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNotNull(), F.translate(known, INITIALS, MUST_GO))
              .otherwise(known))
    times = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    facts = stored(judged(turns), "turn-faults")
    # A run is what one stored part holds of a conversation; its places have no gaps.
    runs = (facts.groupBy("conv_id", F.shiftright("place", 33).alias("part"))
            .agg(F.min("place").alias("place"), times("blank"), times("duplicate"), times("truncated"),
                 F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", letter.alias("letter")))), lambda t: t["letter"]), "").alias("turns"))
            .groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")),
                                    F.sort_array(F.collect_list(F.struct("place", "turns"))).alias("runs")))
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    gaps = facts.groupBy(F.col("conv_id").alias("of")).agg(missing)
    found = stored(runs.join(gaps, F.col("conv_id").eqNullSafe(F.col("of")))
                   .select("conv_id", "gaps", "blank", "duplicate", "truncated", F.arrow_udf(repair_runs, REPAIR)("runs").alias("found")), "repaired-conversations")
    edited = found.select("conv_id", F.posexplode("found.turns").alias("position", "turn")).select("conv_id", "position", "turn.*")
    own = turns.select("place", F.col("role").alias("own_role"), "text")
    repaired = edited.join(own, "place", "left").select(
        "conv_id", "position", F.coalesce("role", "own_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "found.illegal", "found.cost", "found.audit"), repaired


def digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation, its turns written ``role:text`` on lines of their own.

    Turns are digested as they come, so no conversation is ever held whole.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = lambda i, digest: pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])
        open_, digest = None, None
        for batch in batches:
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conv_id != open_:
                    if digest:
                        yield one(open_, digest)
                    open_, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
        if digest:
            yield one(open_, digest)

    lines = repaired.select(F.col("conv_id").cast("bigint"), F.concat_ws(":", "role", "text").alias("line"), "position")
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
            .mapInArrow(digested, "conv_id bigint, sha256 string"))


def repair_report(rows: DataFrame) -> DataFrame:
    """The report of ``repair`` with the digest of every repaired conversation."""
    report, repaired = repair(rows)
    named = digests(repaired).withColumnRenamed("conv_id", "of")
    return (report.join(named, F.col("conv_id").eqNullSafe(F.col("of")), "left")
            .select(*report.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
