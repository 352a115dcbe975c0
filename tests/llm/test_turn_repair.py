"""Repair of conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

from tapline.llm.turn_repair import repair_report, repair_turns

TURNS = "conv_id long, turn long, role string, text string"
SPACES = " \t\n\x0b\f\r"


def first(role):
    return role[:1] or " "


def expected(turns):
    """The report of one conversation, from the definition."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda row: (row[0] is not None, row[0] or 0, *(v.encode() for v in row[1:])))
    faults = []
    for i, (_, role, text) in enumerate(turns):
        bare = text.strip(SPACES)
        seen = any((role, text) == other[1:] for other in turns[:i])
        faults.append("blank" if not bare else "duplicate" if seen else "truncated" if bare[-1] not in ".!?" else None)

    @lru_cache(None)
    def best(i, done, inserts):
        """Least cost, letters and repaired turns from turn ``i`` on, behind roles that end in ``done``."""
        found = []
        if i == len(turns) and done in ("", "a"):
            found.append((0, "", ()))
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[done]
        edits = []
        if i < len(turns):
            _, role, text = turns[i]
            edits.append((2, "D", i + 1, done, None))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                edits += [(more, "K", i + 1, first(role), (role, text))] if first(role) in follow else []
                edits += [(more + 1, "R", i + 1, name[0], (name, text)) for name in ("user", "assistant") if name[0] in follow]
        if inserts:
            edits += [(5, "I", i, name[0], (name, "")) for name in ("user", "assistant") if name[0] in follow]
        for cost, letter, j, then, turn in edits:
            rest = best(j, then, inserts - 1 if letter == "I" else 3)
            if rest:
                found.append((cost + rest[0], letter + rest[1], (() if turn is None else (turn,)) + rest[2]))
        return min(found, default=None)

    cost, audit, repaired = best(0, "", 3)
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [first(a[1]) + first(b[1]) for a, b in zip(turns, turns[1:])]
    text = "\n".join(f"{role}:{text}" for role, text in repaired)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(text.encode()).hexdigest(),
    }


def made_up(rng, n):
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Ünd.", "One. ", "two"]
    return [(rng.choice([None, *range(2 * n)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"t{rng.random()}{rng.choice('.!?x')}") for _ in range(n)]


def reports(spark, conversations):
    rows = [(conv, *turn) for conv, turns in conversations.items() for turn in turns]
    frame = spark.createDataFrame([(*row, "x") for row in rows], TURNS + ", edit string")
    return {r.conv_id: {k: v for k, v in r.asDict().items() if k != "conv_id"} for r in repair_report(repair_turns(frame)).collect()}


def test_repairs_equal_those_of_a_full_search(spark):
    rng = random.Random(12)
    conversations = {i: made_up(rng, rng.randrange(1, 12)) for i in range(300)}
    conversations[None] = made_up(rng, 5)
    found = reports(spark, conversations)
    assert found == {conv: expected(turns) for conv, turns in conversations.items()}


def test_a_conversation_in_several_tasks_is_repaired_as_one(spark):
    rng = random.Random(7)
    conversations = {i: made_up(rng, 120) for i in range(3)} | {3: [(1, "user", "Again.")] * 50}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = reports(spark, conversations)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {conv: expected(turns) for conv, turns in conversations.items()}


def test_an_empty_table_has_nothing_to_repair(spark):
    edits = repair_turns(spark.createDataFrame([], TURNS))
    assert edits.count() == 0 and repair_report(edits).count() == 0
