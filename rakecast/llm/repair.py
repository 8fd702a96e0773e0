"""Repair of conversations: the cheapest edits after which turns alternate as they should.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn. This is a small automaton; the repair grammar has a symbol [p, q] for every span of
turns that edits can turn into a way from state p to state q, and the rules [p, q] -> [p, r] [r, q]
in Chomsky normal form. Spans are parsed bottom-up by length, each cell with its least cost and, of
equally cheap edits, the first in alphabetical order. As every way through a span passes a state at
its middle, one cut of each span finds all of its parses. Turns may be inserted anywhere: what
insertions alone can reach is closed over once and stands on both sides of every turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rakecast.session import ship_package

#: From state 0, or after a system turn (1), a user's turn (2) or an assistant's turn (3), the state that a turn leads to.
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FINAL = (0, 3)
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\x0c\r"
WHOLE = ".!?"
CACHED = 32
#: (cost, edits) by pair of states
Cells = dict[tuple[int, int], tuple[int, str]]


def cheapest(found: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cells:
    out: Cells = {}
    for way, cell in found:
        if way not in out or cell < out[way]:
            out[way] = cell
    return out


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together."""
    return cheapest(((p, q), (a[0] + b[0], a[1] + b[1])) for (p, r), a in left.items() for (s, q), b in right.items() if r == s)


def inserted() -> Cells:
    """What insertions alone reach."""
    stay = {(p, p): (0, "") for p in range(4)}
    one = stay | {(p, q): (INSERT, "I") for (p, turn), q in MOVES.items() if turn in ROLES}
    return joined(joined(one, one), joined(one, one))


ANYWHERE = inserted()


@lru_cache(maxsize=1 << 16)
def turn_cells(turn: str) -> Cells:
    """Cells of one turn: ``x`` must go; s, u, a or ``-`` (no such role) may stay, in capitals if the text is cut off."""
    edits = [((p, p), (DELETE, "D")) for p in range(4)]
    if turn != "x":
        extra = TRUNCATED if turn.isupper() or turn == "+" else 0
        edits += [((p, q), (KEEP + extra, "K")) for (p, t), q in MOVES.items() if t == turn.lower()]
        edits += [((p, q), (REROLE + extra, "R")) for (p, t), q in MOVES.items() if t in ROLES]
    return joined(joined(ANYWHERE, cheapest(iter(edits))), ANYWHERE)


@lru_cache(maxsize=1 << 16)
def short_span(left: str, right: str) -> Cells:
    return joined(parse(left), parse(right))


def parse(turns: str) -> Cells:
    """Cells of a whole span, from those of its turns over pairs, fours, eights and so on."""
    if not turns:
        return ANYWHERE
    spans = [(t, turn_cells(t)) for t in turns]
    while len(spans) > 1:
        longer = []
        for (a, x), (b, y) in zip(spans[::2], spans[1::2], strict=False):
            longer.append((a + b, short_span(a, b) if len(a + b) <= CACHED and len(a + b) < len(turns) else joined(x, y)))
        spans = longer + spans[len(longer) * 2:]
    return spans[0][1]


@lru_cache(maxsize=1 << 16)
def repair_of(turns: str) -> tuple[int, str]:
    """Least cost and edits (K keep, R new role, D delete, I insert) for a conversation."""
    cells = parse(turns)
    return min(cells[0, q] for q in FINAL if (0, q) in cells)


def applied(edits: str, rows: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The repaired turns (role, text)."""
    out, state, at = [], 0, 0
    for edit in edits:
        role, text = ("", "") if edit == "I" else rows[at]
        at += edit != "I"
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if state == 2 else "u"]
        state = MOVES[state, role[0]]
        out.append((role, text))
    return out


def judged(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults and repair of one conversation of (turn, role, text) in order."""
    seen, code, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        full = text.rstrip(SPACE)
        fault = "blank" if not full else "duplicate" if (role, text) in seen else "truncated" if full[-1] not in WHOLE else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        known = role[:1] if role[:1] in ("s", "u", "a") else "-"
        code.append("x" if fault in ("blank", "duplicate") else known if not fault else "+" if known == "-" else known.upper())
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows[:-1], rows[1:], strict=True)]
    cost, audit = repair_of("".join(code)) if len(code) <= CACHED else repair_of.__wrapped__("".join(code))
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit,
            "repaired": [{"role": r, "text": t} for r, t in applied(audit, [r[1:] for r in rows])]}


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
RESULT = "conv_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string, repaired array<struct<role:string,text:string>>"
RESULT_TYPE = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()),
                         ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults and repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken by number, those without one first, and by role and text where numbers are equal.
    A turn is blank (nothing but white space), a duplicate (role and text came before) or truncated
    (it ends without ``.``, ``!`` or ``?``); the first that holds counts. Blank turns and duplicates
    are deleted. Returns conv_id, gaps (missing numbers), the three counts, illegal (neighbours that
    may not follow each other), cost, audit (a letter for each edit) and repaired, the turns that
    result. Null roles and texts count as a space. A conversation without turns, of which ``ids``
    (conv_id) tells, needs no repair. A conversation is one row of the result, so its task holds it whole.
    """
    ship_package(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, done = None, [], []
        for batch in batches:
            for conv, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if rows and conv != held:
                    done.append({"conv_id": held, **judged(rows)})
                    rows = []
                held = conv
                rows.append(tuple(row))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=RESULT_TYPE)
                done = []
        if rows:
            yield pa.RecordBatch.from_pylist([{"conv_id": held, **judged(rows)}], schema=RESULT_TYPE)

    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), space("role"), space("text"))
    found = (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
             .mapInArrow(run, RESULT))
    if ids is None:
        return found
    every = ids.select(F.col("conv_id").cast("bigint").alias("_id")).distinct()
    joined_rows = every.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    none = F.array().cast("array<struct<role:string,text:string>>")
    return joined_rows.select(F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
                              F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired", none).alias("repaired"))


def repair_digests(found: DataFrame) -> DataFrame:
    """The repaired turns as a digest of their lines ``role:text``."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return found.select("conv_id", *COUNTS, "audit", F.sha2(lines, 256).alias("repaired_sha256"))
