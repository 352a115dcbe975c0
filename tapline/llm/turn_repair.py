"""Conversations repaired by the cheapest edits, so that they alternate as a chat model expects.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Roles count by their first letter.  The edits
of a conversation, in order, are named by letters:

* ``K`` keeps a turn, at no cost.
* ``R`` gives a turn the role user or assistant, for 1.
* ``D`` deletes a turn, for 2.  Blank turns and repeated ones must go.
* ``I`` inserts a turn without text, for 5.

A truncated turn that stays costs 5 more.  Of equally cheap edits the string of
letters that comes first in ASCII order is taken.

The costs of finishing a conversation from each state are found backwards.  They
are kept only at checkpoints, about as many as a square root of the turns; the
walk forward that picks the edits makes those in between again, block by block.
A conversation that Spark deals out to several tasks is solved in pieces: each
gives a small table of costs, by which the pieces are put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tapline.llm.expressions import SPACES
from tapline.llm.scratch import Scratch

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

#: What a conversation holds so far: nothing, the system turn, an open pair, whole pairs.
START, SYSTEM, OPEN, WHOLE = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): OPEN, (SYSTEM, "u"): OPEN, (OPEN, "a"): WHOLE, (WHOLE, "u"): OPEN}
#: The role, other than system, that each state takes next.
WANTED = "uuau"
#: The cost of ending in each state: open pairs need more turns.
END = (0.0, 2.0 * INSERT, 1.0 * INSERT, 0.0)

EDITS = "conv_id long, place long, nth int, edit string, fault string, illegal boolean, turn long, role string, text string, new_role string, cost long"
Costs = tuple[float, ...]


def _taken(kind: str, after: Costs, state: int) -> list[tuple[float, str, int]]:
    """The edits that deal with a turn: cost to the end, letter and next state.

    ``kind`` is the role's first letter and that of the fault, or a space.
    """
    found = [(DELETE + after[state], "D", state)]
    if kind[1] not in "bd":
        more = TRUNCATED if kind[1] == "t" else 0
        wanted = STEPS[state, WANTED[state]]
        if (state, kind[0]) in STEPS:
            found.append((KEEP + more + after[STEPS[state, kind[0]]], "K", STEPS[state, kind[0]]))
        found.append((REROLE + more + after[wanted], "R", wanted))
    return found


@lru_cache(10_000)
def _before(kind: str, after: Costs) -> tuple[Costs, float]:
    """Costs from before a turn, given those from after it, less their least, and that."""
    costs = [min(_taken(kind, after, state))[0] for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[STEPS[state, WANTED[state]]]) for state, cost in enumerate(costs)]
    least = min(costs)
    return tuple(cost - least for cost in costs), least


@lru_cache(10_000)
def _chosen(kind: str, after: Costs, state: int) -> tuple[str, int]:
    """The letters that lead over a turn, first in ASCII order among the cheapest, and the next state."""
    costs, least = _before(kind, after)
    letters = ""
    while True:
        best = [(letter, to) for cost, letter, to in _taken(kind, after, state) if cost == costs[state] + least]
        inserted = STEPS[state, WANTED[state]]
        if INSERT + costs[inserted] == costs[state] and not any(letter == "D" for letter, _ in best):
            letters, state = letters + "I", inserted
        else:
            letter, to = min(best)
            return letters + letter, to


def _walk(kinds: list[str], after: Costs, state: int) -> Iterator[tuple[str, int]]:
    """The letters for each turn and the state behind it."""
    size = isqrt(len(kinds)) + 1
    kept, costs = {len(kinds): after}, after
    for i in reversed(range(len(kinds))):
        costs = _before(kinds[i], costs)[0]
        if i % size == 0:
            kept[i] = costs
    for first in range(0, len(kinds), size):
        last = min(first + size, len(kinds))
        block = [kept[last]]
        for i in reversed(range(first + 1, last)):
            block.append(_before(kinds[i], block[-1])[0])
        for i in range(first, last):
            letters, state = _chosen(kinds[i], block.pop(), state)
            yield letters, state


def _through(piece: pa.Table) -> pa.Table:
    """What a piece costs from each state before it to each state behind it."""
    piece = piece.sort_by("place")
    table = []
    for end in range(4):
        costs, total = tuple(0.0 if state == end else inf for state in range(4)), 0.0
        for kind in reversed(piece["kind"].to_pylist()):
            costs, least = _before(kind, costs)
            total += least
        table += [total + cost for cost in costs]
    return pa.table({"conv_id": piece["conv_id"][:1], "piece": piece["piece"][:1], "costs": [table], "last": piece["kind"][-1:]})


def _after_pieces(pieces: pa.Table) -> pa.Table:
    """The costs behind each piece of a conversation, and the turn before it."""
    pieces = pieces.sort_by("piece")
    after = [END]
    for table in reversed(pieces["costs"].to_pylist()[1:]):
        costs = [min(table[4 * end + state] + after[-1][end] for end in range(4)) for state in range(4)]
        after.append(tuple(cost - min(costs) for cost in costs))
    before = [None, *pieces["last"].to_pylist()[:-1]]
    return pa.table({"conv_id": pieces["conv_id"], "piece": pieces["piece"], "after": pa.array(after[::-1], pa.list_(pa.float64())), "before": pa.array(before, pa.string())})


def _ends(piece: pa.Table) -> pa.Table:
    """The state behind a piece for each state before it."""
    piece = piece.sort_by("place")
    kinds, after = piece["kind"].to_pylist(), tuple(piece["after"][0].as_py())
    ends = []
    for state in range(4):
        for _, state in _walk(kinds, after, state):
            pass
        ends.append(state)
    return pa.table({"conv_id": piece["conv_id"][:1], "piece": piece["piece"][:1], "after": piece["after"][:1], "before": piece["before"][:1], "ends": [ends]})


def _entries(pieces: pa.Table) -> pa.Table:
    """The state in which each piece of a conversation begins."""
    pieces = pieces.sort_by("piece")
    states = [START]
    for ends in pieces["ends"].to_pylist():
        states.append(ends[states[-1]])
    last = [False] * (len(pieces) - 1) + [True]
    return pieces.drop(["ends"]).append_column("state", pa.array(states[:-1], pa.int32())).append_column("final", pa.array(last))


def _linked(turns: DataFrame) -> DataFrame:
    """For conversations in several pieces: what each piece needs to know of the others."""
    spread = turns.groupBy("conv_id").agg(F.min("piece").alias("first"), F.max("piece").alias("last")).filter("first < last")
    parts = turns.select("conv_id", "piece", "place", "kind").join(spread.select(F.col("conv_id").alias("_id")), F.col("conv_id").eqNullSafe(F.col("_id")), "left_semi")
    key = "conv_id long, piece int"
    costs = parts.groupBy("conv_id", "piece").applyInArrow(_through, f"{key}, costs array<double>, last string")
    after = costs.groupBy("conv_id").applyInArrow(_after_pieces, f"{key}, after array<double>, before string")
    ends = _join_pieces(parts, after, "inner").groupBy("conv_id", "piece").applyInArrow(_ends, f"{key}, after array<double>, before string, ends array<long>")
    return ends.groupBy("conv_id").applyInArrow(_entries, f"{key}, after array<double>, before string, state int, final boolean")


def _join_pieces(turns: DataFrame, pieces: DataFrame, how: str) -> DataFrame:
    pieces = pieces.withColumnsRenamed({"conv_id": "_id", "piece": "_piece"})
    return turns.join(pieces, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("piece") == F.col("_piece")), how).drop("_id", "_piece")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The pieces of ordered batches, each whole."""
    held, last = [], None
    for batch in batches:
        keys = list(zip(batch["conv_id"].to_pylist(), batch["piece"].to_pylist(), strict=True))
        cuts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
        for first, end in zip(cuts, [*cuts[1:], len(keys)], strict=True):
            if held and keys[first] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, end - first))
            last = keys[first]
    if held:
        yield pa.Table.from_batches(held)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each piece."""
    schema = pa.schema({"conv_id": pa.int64(), "place": pa.int64(), "nth": pa.int32(), "edit": pa.string(), "fault": pa.string(), "illegal": pa.bool_(), "turn": pa.int64(), "role": pa.string(), "text": pa.string(), "new_role": pa.string(), "cost": pa.int64()})
    for piece in _pieces(batches):
        kinds = piece["kind"].to_pylist()
        state, before = piece["state"][0].as_py(), piece["before"][0].as_py()
        rows, edits = [], []
        for i, (letters, then) in enumerate(_walk(kinds, tuple(piece["after"][0].as_py()), state)):
            if i == len(kinds) - 1 and piece["final"][0].as_py():
                letters += "I" * int(END[then] // INSERT)
            illegal = before is not None and before[0] + kinds[i][0] not in ("su", "ua", "au")
            for nth, letter in enumerate(letters):
                own = letter != "I"
                more = TRUNCATED if kinds[i][1] == "t" and letter in "KR" else 0
                role = ROLES.get(WANTED[state]) if letter in "IR" else None
                rows.append(i if own else None)
                edits.append((i, nth, letter, own and illegal, role, {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[letter] + more))
                if letter != "D":
                    state = STEPS[state, kinds[i][0] if letter == "K" else WANTED[state]]
            before = kinds[i]
        anchor, nth, letter, illegal, role, cost = zip(*edits, strict=True)
        at = pa.array(anchor, pa.int32())
        own = piece.select(["fault", "turn", "role", "text"]).take(pa.array(rows, pa.int32()))
        new_role = pa.array([r or (k if e == "K" else None) for r, k, e in zip(role, own["role"].to_pylist(), letter, strict=True)], pa.string())
        made = {"conv_id": piece["conv_id"].take(at), "place": piece["place"].take(at), "nth": nth, "edit": letter, "illegal": illegal, "new_role": new_role, "cost": cost}
        columns = made | {name: own[name] for name in own.column_names}
        yield from pa.table([columns[name] for name in schema.names], schema=schema).combine_chunks().to_batches()


def _fault(text: Column, seen: Column) -> Column:
    """The first fault of a turn, or null."""
    bare = F.rtrim(F.translate(text, SPACES, " " * len(SPACES)))
    return F.when(bare == "", "blank").when(seen, "duplicate").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row for each edit, with ``conv_id`` and in order of ``place`` and ``nth``.

    ``turns`` has the columns conv_id, turn, role and text; others are not
    read.  Turns are taken by ``turn``, nulls first, equal numbers by role and
    text; a null role or text counts as one space.  ``edit`` is the letter and
    ``cost`` what it costs.  ``fault`` is blank (no character but spaces),
    duplicate (role and text seen earlier in the conversation), truncated (the
    last character ends no sentence) or null.  ``illegal`` marks turns whose
    role can't follow that of the turn before.  ``new_role`` is the role after
    the edit, null for deleted turns.  Inserted turns have no turn, role or
    text of their own.  Rows without a conv_id are one conversation.  An empty
    table gives no rows.
    """
    space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), space("role"), space("text"))
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("*", F.monotonically_increasing_id().alias("place"), F.spark_partition_id().alias("piece"))
    scratch = Scratch(turns.sparkSession, "turn-repair")
    placed = scratch.keep(placed, "placed")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = placed.withColumn("fault", _fault(F.col("text"), earlier))
    first = lambda name: F.rpad(F.coalesce(F.left(name, F.lit(1)), F.lit("")), 1, " ")
    judged = scratch.keep(fault.withColumn("kind", F.concat(first("role"), first("fault"))), "judged")
    alone = {"after": F.array(*map(F.lit, END)), "state": F.lit(START), "final": F.lit(True)}
    joined = _join_pieces(judged, scratch.keep(_linked(judged), "linked"), "left").withColumns({name: F.coalesce(name, value) for name, value in alone.items()})
    dealt = joined.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", "place")
    return scratch.keep(dealt.mapInArrow(_edited, EDITS), "edits")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The letters and the digest of each conversation of ordered rows, a row at a time."""

    def row(conv: int | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([conv], pa.int64()), "audit": ["".join(letters)], "repaired_sha256": [digest.hexdigest()]})

    now, letters, digest, empty = None, None, None, True
    for batch in batches:
        for conv, letter, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "edit", "new_role", "text")), strict=True):
            if letters is None or conv != now:
                if letters is not None:
                    yield row(now)
                now, letters, digest, empty = conv, [], hashlib.sha256(), True
            letters.append(letter)
            if letter != "D":
                digest.update(f"{'' if empty else '\n'}{role}:{text or ''}".encode())
                empty = False
    if letters is not None:
        yield row(now)


def repair_report(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs, and a digest of the repaired turns.

    ``gaps`` counts the turn numbers missing between the least and the
    greatest.  ``repaired_sha256`` is over ``role:text`` of the turns that
    are left, joined by line breaks.
    """
    count = lambda condition: F.count_if(condition).alias
    turns = edits.groupBy("conv_id", "turn").agg(
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        count(F.col("illegal"))("illegal"),
        F.sum("cost").alias("cost"),
    )
    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")),
    )
    ordered = edits.select("conv_id", "place", "nth", "edit", "new_role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place", "nth")
    texts = ordered.mapInArrow(_digests, "conv_id long, audit string, repaired_sha256 string").withColumnRenamed("conv_id", "_id")
    return numbers.join(texts, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
