"""Dialogue repairs against every possible repair."""

from __future__ import annotations

import random
import re
from heapq import heappop, heappush
from itertools import product

import pytest

from agrolake.llm import dialogue_repair
from agrolake.llm.dialogue_repair import cheapest_edits, repaired_turns


def plain(turns):
    """Cheapest, then least edits by uniform search over (turns read, roles so far); turns are (initial, fault)."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, letters, read, roles = heappop(queue)
        tail = roles[-1:]  # only the last role matters for what may follow
        if read == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if (read, tail) in seen:
            continue
        seen.add((read, tail))
        steps = [("I", 3, 0, who) for who in "ua"]
        if read < len(turns):
            initial, fault = turns[read]
            steps.append(("D", 4, 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps += [("K", extra, 1, initial)] + [("R", 3 + extra, 1, who) for who in "ua"]
        for letter, more, step, who in steps:
            if re.fullmatch("s?(ua)*u?", roles + who):
                heappush(queue, (cost + more, letters + letter, read + step, roles + who))


def code(initial, fault):
    return 4 * "sua?".index(initial) + dialogue_repair.FAULTS.index(fault)


def test_every_short_dialogue():
    kinds = [("s", ""), ("u", ""), ("a", ""), ("?", ""), ("u", "blank"), ("a", "truncated"), ("u", "truncated")]
    for n in range(5):
        for turns in product(kinds, repeat=n):
            assert cheapest_edits(bytes(code(*t) for t in turns)) == plain(turns)[1], turns


@pytest.mark.parametrize("section", [3, 64])
def test_long_dialogues_in_sections(monkeypatch, section):
    monkeypatch.setattr(dialogue_repair, "SECTION", section)
    pick = random.Random(1)
    for _ in range(60):
        turns = [(pick.choice("uaua" + "s?"), pick.choice([""] * 5 + dialogue_repair.FAULTS)) for _ in range(pick.randrange(200))]
        assert cheapest_edits(bytes(code(*t) for t in turns)) == plain(turns)[1]


def test_work_grows_with_length():
    assert len(cheapest_edits(bytes([code("u", ""), code("u", "truncated")] * 20_000))) >= 40_000


def test_repaired_turns_keep_their_texts(spark, monkeypatch):
    monkeypatch.setattr(dialogue_repair, "BATCH_BYTES", 20)
    # Dialogues are made up for the test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "user", "Are you there?"), (1, 2, "user", "Are you there?"),
             (1, 3, "assistant", "Yes"), (2, 5, "assistant", "Hello."), (3, None, None, None), (None, 1, "user", "One."),
             (None, 2, "assistant", "Two. \n"), (4, 1, "user", " \t"), (4, 2, "user", "Why?")]
    frame = spark.createDataFrame([(*t, 1, 1) for t in turns],
                                  "conv_id long, turn long, role string, text string, position int, code int")
    found = {}
    for r in sorted(repaired_turns(frame).collect(), key=lambda r: (str(r["conv_id"]), r["position"])):
        found.setdefault(r["conv_id"], []).append((r["edit"], r["role"], r["text"], r["fault"], r["cost"], r["out_of_turn"]))
    assert found == {
        1: [("K", "system", "Be kind.", "", 0, False), ("K", "user", "Hi!", "", 0, False),
            ("I", "assistant", "", "", 3, False), ("K", "user", "Are you there?", "", 0, True),
            ("D", "user", "Are you there?", "duplicate", 4, True), ("K", "assistant", "Yes", "truncated", 3, False)],
        2: [("I", "user", "", "", 3, False), ("K", "assistant", "Hello.", "", 0, False)],
        3: [("D", "", "", "blank", 4, False)],
        4: [("D", "user", " \t", "blank", 4, False), ("K", "user", "Why?", "", 0, True), ("I", "assistant", "", "", 3, False)],
        None: [("K", "user", "One.", "", 0, False), ("K", "assistant", "Two. \n", "", 0, False)]}
    assert repaired_turns(frame.limit(0)).count() == 0
