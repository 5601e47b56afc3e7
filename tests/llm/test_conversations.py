"""Conversation repair against a search over all edits, on conversations made up for the test."""

import hashlib
import heapq
import random

from tern.llm import conversation_repair as repair

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _search(turns):
    """The first of all edits in the order of cost and initials."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        steps = [(5, "I", 0, FOLLOWS.get((last, role))) for role in "ua" if not edits.endswith("II")]
        if at < len(turns):
            turn, steps = turns[at], [*steps, (2, "D", 1, last)]
            if turn != "-":
                more = 5 * turn.isupper()
                steps += [(more, "K", 1, FOLLOWS.get((last, turn.lower())))]
                steps += [(1 + more, "R", 1, FOLLOWS.get((last, role))) for role in "ua"]
        for price, edit, moved, now in steps:
            if now is not None:
                heapq.heappush(queue, (cost + price, edits + edit, at + moved, now))


def test_parser_finds_the_cheapest_and_least_edits():
    chance = random.Random(2)
    for _ in range(400):
        turns = "".join(chance.choice("suauauaUASx-X") for _ in range(chance.randint(0, 6)))
        assert repair.cheapest_edits(turns) == _search(turns), turns
    long = "ua" * 3000 + "u" + "ua" * 3000
    assert repair.cheapest_edits(long) == (2, "K" * 6000 + "D" + "K" * 6000)


def _report(spark, rows):
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "conv_id long, turn int, role string, text string, audit string, place int")
    return {r.conv_id: r.asDict() for r in repair.repair_report(frame).collect()}


def _digest(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 3, "assistant", " \n"), (2, 5, "assistant", "Yes."),
        (3, 1, "user", "One."), (3, 2, "user", "Two."), (3, 3, "assistant", "Three."),
        (4, None, None, None), (5, 1, "assistant", "cut of"), (None, 1, "user", "Why?"), (None, 2, "assistant", "So."),
        (6, 0, "user", "long. " * 50000), (6, 1, "assistant", "é\U0001f600."),
    ]
    found = _report(spark, rows)
    assert found[1] == dict(conv_id=1, gaps=0, blank=0, duplicate=0, truncated=0, illegal=0, cost=0, audit="KKK",
                            repaired_sha256=_digest("system:Be brief.", "user:Hi!", "assistant:Hello. "))
    assert found[2] == dict(conv_id=2, gaps=3, blank=1, duplicate=1, truncated=0, illegal=2, cost=4, audit="KDDK",
                            repaired_sha256=_digest("user:Hi!", "assistant:Yes."))
    assert (found[3]["cost"], found[3]["audit"], found[3]["illegal"]) == (2, "DKK", 1)
    assert found[3]["repaired_sha256"] == _digest("user:Two.", "assistant:Three.")
    assert (found[4]["gaps"], found[4]["blank"], found[4]["audit"], found[4]["repaired_sha256"]) == (0, 1, "D", repair.NO_TURNS)
    assert (found[5]["truncated"], found[5]["cost"], found[5]["audit"]) == (1, 2, "D")
    assert found[None]["audit"] == "KK" and found[6]["repaired_sha256"] == _digest("user:" + "long. " * 50000, "assistant:é\U0001f600.")


def test_inserted_and_changed_turns(spark):
    rows = [(1, i, role, f"{i}.") for i, role in enumerate(["user", "assistant", "assistant", "assistant", "user"])]
    faulty = repair.with_faults(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    plans = repair.repair_plans(faulty)
    turns = [tuple(r)[2:] for r in repair.repaired_turns(faulty, plans).orderBy("place").collect()]
    assert plans.first().audit == "KKRKD"
    assert turns == [("user", "0.", "K"), ("assistant", "1.", "K"), ("user", "2.", "R"), ("assistant", "3.", "K")]


def test_no_conversations(spark):
    assert _report(spark, []) == {}
