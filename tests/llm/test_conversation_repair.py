"""All conversations in these tests are made up."""

import heapq
import random

import pytest

from tablewright.llm import conversation_repair
from tablewright.llm.conversation_repair import repaired_turns, repairs

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost, edits and roles of the best repair, by trying edits in order of cost, then letters."""
    faults, seen = [], set()
    for role, text in turns:
        blank, again = not text.strip(), (role, text) in seen
        faults.append("blank" if blank else "duplicate" if again else "" if text.strip()[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, left = heapq.heappop(queue)
        if at == len(turns) and state in ("", "a"):
            return cost, audit, left, faults
        if (at, state) in done:
            continue
        done.add((at, state))
        heapq.heappush(queue, (cost + 3, audit + "I", at, NEXT[state], (*left, (NEXT[state], ""))))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, state, left))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + 3, audit + "R", at + 1, NEXT[state], (*left, (NEXT[state], text))))
                if role[:1] == NEXT[state] or role[:1] == "s" and state == "":
                    heapq.heappush(queue, (cost, audit + "K", at + 1, role[:1], (*left, (role[:1], text))))


def conversations(count, longest):
    rng = random.Random(7)
    for conv in range(count):
        roles = rng.choices(["user", "assistant", "system", "tool"], [6, 6, 1, 1], k=rng.randint(0, longest))
        yield conv, [(r, rng.choice(["Yes.", "No?", "Well", " ", f"Hm {rng.random()}!", f"So {rng.random()}."])) for r in roles]


@pytest.mark.parametrize("block", [3, 1024])
def test_edits_match_a_search_by_cost(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    made = {conv: turns for conv, turns in conversations(300, 14) if turns}
    rows = [(conv, i, *turn) for conv, turns in made.items() for i, turn in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = repairs(table).checkpoint()
    left = {}
    for r in sorted(repaired_turns(table, found).collect(), key=lambda r: (r.conv_id, r.place)):
        left.setdefault(r.conv_id, []).append((r.role[:1], r.text))
    got = {r.conv_id: r for r in found.collect()}
    assert set(got) == set(made)
    for conv, turns in made.items():
        cost, audit, kept, faults = cheapest(turns)
        r = got[conv]
        assert (r.cost, r.audit, left.get(conv, [])) == (cost, audit, list(kept)), turns
        assert (r.gaps, r.blank, r.duplicate, r.truncated) == (0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))


def test_conversation_longer_than_a_range(spark):
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(6000)]
    turns[3000:3000] = [(1, 2999, "user", " ")] * 500
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = repairs(table)
    assert [tuple(r) for r in found.collect()] == [(1, 0, 500, 0, 0, 500, 2000, "K" * 3000 + "D" * 500 + "K" * 3000)]
    assert repaired_turns(table, found).count() == 6000


def test_odd_rows(spark):
    rows = [(1, None, "user", "Hi.", 1), (1, 4, None, "Yes.", 1), (2, 1, "user", None, 1), (None, 1, "user", "A.", 1),
            (None, 3, "user", "A.", 1), (None, 3, "user", "A.", 1), (3, 1, "user", "B. " * 50_000, 1), (3, 2, "assistant", "C", 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    found = repairs(table)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in found.collect()}
    assert got == {1: (0, 0, 0, 0, 1, 3, "KR"), 2: (0, 1, 0, 0, 0, 4, "D"), None: (1, 0, 2, 0, 2, 11, "KDDI"),
                   3: (0, 0, 0, 1, 0, 3, "KK")}
    left = {(r.conv_id, r.place): (r.role, r.text[:3]) for r in repaired_turns(table, found).collect()}
    assert left == {(1, 0): ("user", "Hi."), (1, 1): ("assistant", "Yes"), (None, 0): ("user", "A."),
                    (None, 1): ("assistant", ""), (3, 0): ("user", "B. "), (3, 1): ("assistant", "C")}
    assert repairs(table.limit(0)).count() == repaired_turns(table.limit(0), found.limit(0)).count() == 0
