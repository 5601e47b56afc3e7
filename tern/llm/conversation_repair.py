"""Repair of conversations whose turns got lost, doubled, emptied or mixed up.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  The cheapest edits that make a conversation
sound are found by CYK parsing with a weighted grammar: keep a turn, give it
another role, delete it, or insert an empty one.

The grammar is in Chomsky normal form.  Its symbols are pairs (before, after)
of what the turns so far end with; a symbol spans turns that lead from one to
the other.  The only binary rule is (p, q) -> (p, r) (r, q).  As a symbol names
both of its ends, every cut of a span allows the same parses, so one cut for each
span gives the cheapest one, and spans are combined bottom-up in pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tern.llm.tables import stored

#: What a sound beginning of a conversation ends with: nothing yet, or a turn of that role.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_ENDS = range(4)
#: What may follow it.
_NEXT = {(_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_REROLE, _DELETE, _INSERT, _TRUNCATED = 1, 2, 5, 5
_BLANKS = " \t\n\x0b\f\r"
#: Spans up to this length are remembered, as short conversations look alike.
_SHORT = 8
#: A turn that must go; others are written as the initial of their role, in capitals if truncated.
_UNWANTED = "-"

#: For each symbol, the cheapest (cost, edits), or None.
Cell = tuple


def _least(options) -> tuple[int, str] | None:
    return min((option for option in options if option is not None), default=None)


def _combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together.

    Equally cheap edits of a span are never the beginning of each other, as what one has
    in addition would cost more.  So the least of each part gives the least of the whole.
    """
    return tuple(
        _least((a[0] + b[0], a[1] + b[1]) for r in _ENDS if (a := left[4 * p + r]) and (b := right[4 * r + q]))
        for p, q in product(_ENDS, _ENDS)
    )


def _inserted() -> Cell:
    """The closure over inserted turns: what any number of them, none included, leads to."""
    none = tuple((0, "") if p == q else None for p, q in product(_ENDS, _ENDS))
    one = tuple(_least([(_INSERT, "I") for role in "ua" if _NEXT.get((p, role)) == q]) for p, q in product(_ENDS, _ENDS))
    closure = none
    while (longer := tuple(map(_least, zip(none, _combined(one, closure))))) != closure:
        closure = longer
    return closure


_INSERTS = _inserted()


@lru_cache(maxsize=1 << 16)
def _short_span(turns: str) -> Cell:
    if len(turns) > 1:
        half = len(turns) // 2
        return _combined(_short_span(turns[:half]), _short_span(turns[half:]))
    role, more = turns.lower(), _TRUNCATED * turns.isupper()

    def edits(p: int, q: int) -> Iterator[tuple[int, str]]:
        if p == q:
            yield _DELETE, "D"
        if turns != _UNWANTED:
            if _NEXT.get((p, role)) == q:
                yield more, "K"
            if q in (_NEXT.get((p, "u")), _NEXT.get((p, "a"))):
                yield _REROLE + more, "R"

    return _combined(_INSERTS, tuple(_least(edits(p, q)) for p, q in product(_ENDS, _ENDS)))


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits (Keep, Rerole, Delete, Insert), the least in ASCII order of equally cheap ones.

    ``turns`` has one character for each turn: the initial ``s``, ``u`` or ``a`` of its
    role or another letter, in capitals if its text is cut off, or ``-`` if it must be deleted.
    """
    cells = [_short_span(turns[i : i + _SHORT]) for i in range(0, len(turns), _SHORT)]
    while len(cells) > 1:
        cells = [_combined(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    whole = _combined(cells[0], _INSERTS) if cells else _INSERTS
    return _least([whole[_NOTHING], whole[_ASSISTANT]])


def with_faults(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault`` with all turns of a conversation in one partition.

    The first of these faults counts: ``blank``, ``duplicate`` of an earlier turn,
    ``truncated`` before the end of a sentence.  A null role or text is a blank.
    """
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    end = F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1))
    place = F.expr("row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn)")
    fault = (
        F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    )
    return turns.repartition("conv_id").withColumn("copy", place).withColumn("fault", fault).drop("copy")


_PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of the sorted turns; only one character of each turn is held."""
    names = [field.split()[0] for field in _PLAN.split(", ")]
    done, current = [], None

    def finished() -> list:
        turns, numbers, faults, first, last, illegal = current[1:]
        gaps = last - first + 1 - numbers if numbers else 0
        return [current[0], gaps, *[faults[f] for f in names[2:5]], illegal, *cheapest_edits("".join(turns))]

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "audit" else pa.int64()) for n, c in zip(names, zip(*done))], names)

    before = None
    for batch in batches:
        for conv_id, turn, role, fault in zip(*[batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault")]):
            if current is None or conv_id != current[0]:
                if current:
                    done.append(finished())
                current, before = [conv_id, [], 0, dict.fromkeys(names[2:5], 0), None, None, 0], None
            if fault:
                current[3][fault] += 1
            current[1].append(_UNWANTED if fault in ("blank", "duplicate") else role.upper() if fault else role)
            if turn is not None and turn != current[5]:
                current[2] += 1
                current[4], current[5] = turn if current[4] is None else current[4], turn
            current[6] += before is not None and before + role not in ("su", "ua", "au")
            before = role
        if len(done) >= 1000:
            yield out()
            done = []
    if current:
        done.append(finished())
    if done:
        yield out()


def repair_plans(faulty: DataFrame) -> DataFrame:
    """Per conversation of :func:`with_faults`: missing turn numbers, faults, wrong successions, and the cheapest edits with their cost."""
    initial = F.left("role", F.lit(1))
    turns = faulty.sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), "fault"
    )
    return turns.mapInArrow(_plan, _PLAN)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns after the edits; the row before those of a conversation holds its edits."""
    rows = []

    def add(edit: str, role: str = "", text: str = "") -> None:
        nonlocal place
        if edit != "D":
            if edit != "K":
                role = "user" if (place + odd) % 2 == 0 else "assistant"
            rows.append((conv_id, place, role, text, edit))
            place += 1

    edits, at = "", 0
    for batch in batches:
        for own_id, audit, role, text in zip(*[batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text")]):
            if audit is not None:
                for edit in edits[at:]:
                    add(edit)
                # With an odd number of turns, the first is the system's.
                conv_id, edits, at, place, odd = own_id, audit, 0, 0, (len(audit) - audit.count("D")) % 2
                continue
            while edits[at] == "I":
                add("I")
                at += 1
            add(edits[at], role, text)
            at += 1
        if rows:
            yield _turns(rows)
            rows = []
    for edit in edits[at:]:
        add(edit)
    if rows:
        yield _turns(rows)


def _turns(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["conv_id", "place", "role", "text", "edit"])


def repaired_turns(faulty: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, edit`` of the repaired conversations, each in order within one partition."""
    texts = faulty.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text")
    edits = plans.select("conv_id", "audit")
    both = edits.unionByName(texts, allowMissingColumns=True).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_edited, "conv_id long, place long, role string, text string, edit string")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, done = None, None, []

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1].hexdigest() for d in done])], ["conv_id", "repaired_sha256"])

    for batch in batches:
        for conv_id, place, role, text in zip(*[batch[c].to_pylist() for c in ("conv_id", "place", "role", "text")]):
            if place == 0:
                if digest:
                    done.append((current, digest))
                current, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
        if done:
            yield out()
            done = []
    if digest:
        done.append((current, digest))
        yield out()


#: SHA-256 of a conversation without turns.
NO_TURNS = hashlib.sha256().hexdigest()


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and a digest of the repaired turns.

    Turns are taken in the order of ``turn``, nulls first; those with the same number by role
    and text.  Rows with a null ``conv_id`` are a conversation of their own, repeated rows are duplicates,
    an empty table gives no rows, and other columns are ignored.  Texts are streamed, so that
    even a very long conversation needs only a few bytes of memory for each turn.
    """
    faulty = with_faults(conversations.withColumn("conv_id", F.col("conv_id").cast("long")))
    plans = stored(repair_plans(faulty), "repair-plans")
    digests = repaired_turns(faulty, plans).mapInArrow(_hashed, "conv_id long, repaired_sha256 string")
    digests = digests.withColumnRenamed("conv_id", "own_id")
    joined = plans.join(digests, plans.conv_id.eqNullSafe(digests.own_id), "left").drop("own_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(NO_TURNS)))
