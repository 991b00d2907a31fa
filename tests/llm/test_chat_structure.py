"""Repaired conversations against a search of all edits. All turns are made up."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from notecast.llm import chains, chat_structure
from notecast.llm.chat_structure import END, cheapest_edits, structure_report

SOUND_ROLES = re.compile(r"(s?(ua)+)?\Z")


def search(turns):
    """(cost, initials of the edits, roles) of the cheapest repair, cheapest and least initials first."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(turns) and SOUND_ROLES.match(roles):
            return cost, edits, roles
        if (at, roles[-1:]) in seen or not re.match(r"(s?(ua)*u?)\Z", roles):
            continue
        seen.add((at, roles[-1:]))
        for role in "ua":
            heapq.heappush(waiting, (cost + 3, edits + "I", at, roles + role))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(waiting, (cost + 4, edits + "D", at + 1, roles))
            if fault in "-T":
                extra = 3 * (fault == "T")
                heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, roles + role))
                for new in "ua":
                    heapq.heappush(waiting, (cost + extra + 3, edits + "R", at + 1, roles + new))


def test_edits_are_cheapest_and_least():
    rng = random.Random(2)
    for _ in range(3000):
        turns = [(rng.choice("suuaa-"), rng.choice("----BDT")) for _ in range(rng.randrange(9))]
        found = list(cheapest_edits(turns, 0, END, True))
        assert (sum(cost for _, cost, _ in found), "".join(edit for edit, _, _ in found)) == search(turns)[:2], turns


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    seen, faults = set(), ""
    for _, role, text in turns:
        words = (text or "").strip(" \t\n\v\f\r")
        faults += "B" if not words else "D" if (role, text) in seen else "-" if words[-1] in ".!?" else "T"
        seen.add((role, text))
    roles = ["-" if not role or role[0] not in "sua" else role[0] for _, role, _ in turns]
    cost, edits, after = search(list(zip(roles, faults)))
    rest, names, lines = iter(turns), iter(after), []
    for edit in edits:
        turn = (0, "", "") if edit == "I" else next(rest)
        if edit != "D":
            name = next(names)
            lines.append(f"{turn[1] if edit == 'K' else {'u': 'user', 'a': 'assistant'}[name]}:{turn[2]}")
    numbers = {turn for turn, _, _ in turns if turn is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("B"), faults.count("D"),
            faults.count("T"), sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("stretch, fan", [(512, 1024), (2, 3)])
def test_reports_of_conversations(spark, monkeypatch, stretch, fan):
    monkeypatch.setattr(chat_structure, "STRETCH", stretch)
    monkeypatch.setattr(chains, "FAN", fan)
    rng = random.Random(stretch)
    texts = ["Yes.", "No!", "Well", "", " \n", None, "Why? ", "é.", "So it is."]
    made = [(rng.choice([None, 1, 2, 3, 4, 5, 6, 7, 7, 7]), rng.choice([None, 0, 1, 2, 3, 5, 8]),
             rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts)) for _ in range(250)]
    rows = spark.createDataFrame([(*row, "x") for row in made], "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([*((row[0],) for row in made), (99,)], "conv_id long")
    talks = defaultdict(list, {99: []})
    for conv_id, *turn in made:
        talks[conv_id].append(turn)
    found = {row.conv_id: tuple(row)[1:] for row in structure_report(rows, ids).collect()}
    assert found == {conv_id: expected(turns) for conv_id, turns in talks.items()}
    assert structure_report(rows.limit(0), ids.limit(0)).count() == 0
