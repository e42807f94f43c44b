"""Conversation repair against a plain search over all edits."""

import heapq
import random

from eventide.llm.turn_repair import plan_repairs, repair_conversations

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def search(symbols):
    """The least cost and edits, by trying ways in the order of their costs."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(symbols) and last in ("", "a"):
            return cost, audit
        heapq.heappush(heap, (cost + 3, audit + "I", at, FOLLOWS[last]))
        if at == len(symbols):
            continue
        heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last))
        turn = symbols[at]
        if turn != "x":
            more = 3 * turn.isupper()
            heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, FOLLOWS[last]))
            if turn.lower() == FOLLOWS[last] or (turn.lower(), last) == ("s", ""):
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, turn.lower()))
    raise AssertionError("every conversation can be emptied")


def test_repairs_are_cheapest_and_first():
    rng = random.Random(3)
    sequences = ["".join(rng.choices("xsuaoSUAO", weights=[2, 1, 5, 5, 1, 1, 2, 2, 1], k=rng.randint(0, 8))) for _ in range(250)]
    sequences += ["", "uauauaua", "ssss", "aaaaaaaa"]
    plans = plan_repairs(sequences)
    for symbols in sequences:
        assert (plans[symbols]["cost"], plans[symbols]["audit"]) == search(symbols), symbols


def test_long_conversation():
    plan = plan_repairs(["ua" * 40_000 + "uua"])["ua" * 40_000 + "uua"]
    assert (plan["cost"], plan["audit"]) == (3, "K" * 80_001 + "IKK")


def test_faults_and_odd_turns(spark):
    # Made up: turns with a null, a gap, a repeated one, a blank one and one that breaks off.
    rows = [(1, 1, "user", "Hi."), (1, 4, "assistant", "well"), (1, 4, "assistant", "well"), (1, 5, "user", " \n"),
            (2, None, None, None), (2, 2, "tool", "Done!"), (None, 1, "user", "Who?"), (3, 7, "system", "Be kind.\n")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id bigint, turn int, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (9,)], "conv_id bigint")
    found = {r.conv_id: r for r in repair_conversations(turns, ids).collect()}
    told = {c: tuple(r)[1:8] for c, r in found.items()}
    assert told == {1: (2, 1, 1, 1, 1, 11, "KKDD"), 2: (0, 1, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 3, "KI"),
                    3: (0, 0, 0, 0, 0, 4, "D"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert [tuple(t) for t in found[1].repaired] == [("user", "Hi."), ("assistant", "well")]
    assert [tuple(t) for t in found[None].repaired] == [("user", "Who?"), ("assistant", "")]
    assert repair_conversations(turns.limit(0)).count() == 0
