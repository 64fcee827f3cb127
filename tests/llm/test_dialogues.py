"""Conversation repair against a search over all edits, on made-up conversations."""

import heapq
import random
import re

import pytest

from linewise.llm import dialogues

GRAMMAR = re.compile("(s?(ua)+)?")


def plain_repair(turns):
    """Cheapest edits of (initial, fault) turns: Dijkstra's search over (cost, edits), growing the roles one by one."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and GRAMMAR.fullmatch(roles):
            return cost, edits
        state = (at, roles[:1] == "s" and len(roles) == 1, roles[-1:])
        if state in done:
            continue
        done.add(state)
        steps = [(3, "I", at, r) for r in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            steps.append((4, "D", at + 1, ""))
            if fault in "-t":
                cut = 3 * (fault == "t")
                steps += [(cut, "K", at + 1, initial)] + [(cut + 3, "R", at + 1, r) for r in "ua"]
        for more, edit, after, role in steps:
            new = roles + role
            if any(GRAMMAR.fullmatch(new + rest) for rest in ("", "a", "ua")) and len(edits) < 3 * len(turns) + 4:
                heapq.heappush(queue, (cost + more, edits + edit, after, new))


def made_up_conversations():
    rnd = random.Random(3)
    rows = []
    for conv in range(120):
        for turn in range(rnd.randrange(1, 10)):
            role = rnd.choice(["user", "assistant"] * 3 + ["system", "tool", None])
            text = rnd.choice(["Yes.", "Is it so?", "It stops in the", "", " \n", None, f"Number {rnd.random()}!"])
            rows.append((conv if conv else None, rnd.choice([turn, turn, turn, turn + 1, None]), role, text, "x"))
    return rows


def faults_of(rows):
    seen, out = set(), []
    for _, _, role, text, _ in rows:
        content = (role or "", text or "")
        visible = (text or "").strip(" \t\n\x0b\f\r")
        fault = "b" if not visible else "d" if content in seen else "t" if visible[-1] not in ".!?" else "-"
        seen.add(content)
        out.append(((role or "-")[0], fault))
    return out


@pytest.mark.parametrize("bits", [12, 1])
def test_repairs_are_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(dialogues, "BLOCK_BITS", bits)  # blocks of two turns join like whole conversations
    rows = made_up_conversations()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, head string").repartition(5)
    faults, repaired = dialogues.repair_conversations(turns)
    got = {r.conv_id: r for r in faults.collect()}
    messages = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.part, r.n)):
        messages.setdefault(r.conv_id, []).append(r)
    assert len(got) == 120
    for conv, r in got.items():
        own = sorted((x for x in rows if x[0] == conv),
                     key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))
        marks = faults_of(own)
        numbers = {x[1] for x in own} - {None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [r.blank, r.duplicate, r.truncated] == [sum(f == x for _, f in marks) for x in "bdt"]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(marks, marks[1:]))
        assert (r.cost, r.audit) == plain_repair(marks)
        left = messages.get(conv, [])
        assert GRAMMAR.fullmatch("".join(m.role[0] for m in left))
        assert "".join(m.edit for m in left) == r.audit.replace("D", "")
        edits = iter(own)
        want = [("" if e == "I" else next(edits)[3] or "", e) for e in r.audit]
        assert [m.text for m in left] == [text for text, e in want if e != "D"]


def test_long_conversation(spark):
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(20_000) if k != 4_001]
    faults, repaired = dialogues.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = faults.first()
    # turn 4001 is missing: an inserted answer is cheaper than deleting a question
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 3)
    assert row.audit == "K" * 4_001 + "I" + "K" * 15_998
    assert repaired.count() == 20_000


def test_no_rows(spark):
    faults, repaired = dialogues.repair_conversations(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert faults.collect() == [] and repaired.collect() == []
