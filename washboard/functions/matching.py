"""Text-pattern helpers for search and filters.

User text is matched the way SQL ``LIKE '%text%'`` does: ``%`` and ``_``
stay wildcards and a backslash makes the next character literal.  Plain
text (the common case) is matched with ``instr``, which needs no regular
expression; only text holding a wildcard or backslash goes through ``like``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from washboard.functions.common import WS_CLASS, col

# A plain decimal literal: optional sign, digits with optional fraction,
# optional exponent.
NUMBER_RE = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_PY_NUMBER = re.compile(rf"\s*{NUMBER_RE}\s*")


def is_number_text(c: str | Column) -> Column:
    """True when the text is a plain decimal literal (surrounding white space allowed)."""
    return col(c).rlike(rf"^{WS_CLASS}*{NUMBER_RE}{WS_CLASS}*$")


def py_number(text: str) -> float | None:
    """Python-side twin of :func:`is_number_text` for request parameters."""
    if _PY_NUMBER.fullmatch(text):
        return float(text)
    return None


def like_safe(pattern: str | Column) -> Column:
    """Make a user pattern valid for Spark's ``like`` with the semantics of
    SQL LIKE: a backslash before an ordinary character is dropped (it only
    made that character literal), an escaped backslash stays, and a lone
    trailing backslash becomes a literal backslash."""
    p = col(pattern)
    p = F.regexp_replace(p, r"\\([^%_\\])|(\\\\)", "$1$2")
    odd_tail = p.rlike(r"(^|[^\\])(\\\\)*\\$")
    return F.when(odd_tail, F.concat(p, F.lit("\\"))).otherwise(p)


def needle_parts(needle: str | Column) -> tuple[Column, Column, Column]:
    """Pre-digest a substring pattern once: its core (leading and trailing
    ``%`` dropped, as they add nothing to a substring test), whether the core
    still needs a pattern match (a wildcard or backslash), and the LIKE
    pattern for that case."""
    n = col(needle)
    core = F.regexp_replace(n, r"^%+|(?<!\\)%+$", "")
    wild = core.rlike(r"[%_\\]")
    return core, wild, F.concat(F.lit("%"), like_safe(core), F.lit("%"))


def contains_prepared(value: str | Column, core: Column, wild: Column, pattern: Column) -> Column:
    """Substring test with a pre-digested needle (see :func:`needle_parts`):
    ``instr`` for plain text, ``like`` only for real wildcards."""
    v = col(value)
    return (F.when(v.isNull(), F.lit(None).cast("boolean"))
            .when(core == "", F.lit(True))
            .when(wild, F.like(v, pattern))
            .otherwise(F.instr(v, core) > 0))


def contains_like(value: str | Column, needle: str | Column) -> Column:
    """``value LIKE '%needle%'`` with SQL LIKE semantics; NULL when the value
    is NULL."""
    return contains_prepared(value, *needle_parts(needle))


def contains_like_literal(value: str | Column, needle: str) -> Column:
    """:func:`contains_like` for a needle known when the plan is built."""
    v = col(value)
    if any(ch in needle for ch in "%_\\"):
        fixed = re.sub(r"\\([^%_\\])|(\\\\)", lambda m: m.group(1) or m.group(2), needle)
        if re.search(r"(^|[^\\])(\\\\)*\\$", fixed):
            fixed += "\\"
        return v.like(f"%{fixed}%")
    return F.instr(v, F.lit(needle)) > 0
