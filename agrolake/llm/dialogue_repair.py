"""Repairing the structure of dialogues at least cost.

A sound dialogue is an optional system turn and then pairs of a user's and an assistant's
turn. Its turns can be kept, given another role or deleted, and empty turns inserted; every
way to do so is a path over a lattice of (turns read, what was said last). An auction finds
the cheapest: each node has a price, a path is extended from its end along the arc that
is cheapest by arc and price, and where no arc is worth the end's price, that price rises
and the path is contracted. Prices never exceed the true cost of finishing, and a path that
arrives has settled its start's price exactly. Arcs that then make up the difference of two
prices are tight; following the first of them by letter gives the repair, ties included.

Long dialogues are settled in sections from the last to the first, so that work grows with
their length. Texts stream past the finished plan: only a few bytes a turn are held.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What an edit costs; a cut-off turn that stays costs CUT_OFF more.
RENAME = INSERT = CUT_OFF = 3
DELETE = 4
SECTION = 16
# Bytes of text in one batch of repaired turns.
BATCH_BYTES = 1 << 24
BLANKS = " \t\n\x0b\x0c\r"

# What was said last: nothing, the system, the user, the assistant. Who may speak then, and what follows.
FOLLOWS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
ENDS = (0, 3)
FAULTS = ["", "blank", "duplicate", "truncated"]
SPEAKERS = "sua"
LAST = 16  # the code past the last turn; a turn's code is 4 * speaker + fault


def _arcs(code: int, said: int) -> tuple[tuple[str, int, int, int], ...]:
    """Edits at a turn as (letter, cost, turns read, what is said last then), by letter."""
    speaker, fault = divmod(code, 4)
    following = next(n for who, n in FOLLOWS[said].items() if who != "s")
    found = [("I", INSERT, 0, following)]
    if code != LAST:
        found.append(("D", DELETE, 1, said))
        if FAULTS[fault] not in ("blank", "duplicate"):
            extra = CUT_OFF * (FAULTS[fault] == "truncated")
            found.append(("R", RENAME + extra, 1, following))
            if (SPEAKERS + "?")[speaker] in FOLLOWS[said]:
                found.append(("K", extra, 1, FOLLOWS[said][SPEAKERS[speaker]]))
    return tuple(sorted(found))


ARCS = [[_arcs(code, said) for said in range(4)] for code in range(LAST + 1)]


def cheapest_edits(codes: bytes) -> str:
    """Letters of the cheapest edits (Delete, Insert, Keep, Rename) of the turns with these codes; the least of equals."""
    codes, end = bytes(codes) + bytes([LAST]), 4 * len(codes)
    price, settled = [0] * (end + 4), bytearray(end + 4)
    for said in ENDS:
        settled[end + said] = 1

    def settle(start: int) -> None:
        path = [start]
        while not settled[node := path[-1]]:
            least = to = None
            for _, cost, read, said in ARCS[codes[node >> 2]][node & 3]:
                head = (node & ~3) + 4 * read + said
                if least is None or cost + price[head] < least:
                    least, to = cost + price[head], head
            if price[node] < least:
                price[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        settled[start] = 1

    for first in [*range(len(codes) - 1, 0, -SECTION), 0]:
        for said in range(4):
            settle(4 * first + said)
        # Nothing before this section's start costs less to finish than the cheapest of its nodes.
        before = 4 * max(first - SECTION, 0)
        price[before:4 * first] = [min(price[4 * first:4 * first + 4])] * (4 * first - before)
    node, letters = 0, []
    while node - end not in ENDS:
        for letter, cost, read, said in ARCS[codes[node >> 2]][node & 3]:
            head = (node & ~3) + 4 * read + said
            if price[node] == cost + price[head]:
                settle(head)  # a price that is not final yet may only look tight
                if price[node] == cost + price[head]:
                    break
        letters.append(letter)
        node = head
    return "".join(letters)


FIELDS = [("position", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
          ("fault", pa.string()), ("cost", pa.int64()), ("out_of_turn", pa.bool_())]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of dialogues whose turns come twice: first all codes of a dialogue, from which its plan is made, then its texts."""
    codes, plan, position, left, said, out, held = bytearray(), None, 0, 0, 0, [], 0

    def speak() -> str:
        nonlocal said
        who = "assistant" if said == 2 else "user"
        said = FOLLOWS[said][who[0]]
        return who

    def insert(conv_id) -> None:
        nonlocal position
        while position < len(plan) and plan[position] == "I":
            position += 1
            out.append((conv_id, position, "I", None, speak(), "", "", INSERT, False))

    for batch in batches:
        schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), *FIELDS])
        for conv_id, reading, turn, role, text, code, jump in zip(*(c.to_pylist() for c in batch.columns)):
            if not reading:
                if plan is not None:
                    codes, plan = bytearray(), None
                codes.append(code)
                continue
            if plan is None:
                plan, position, left, said = cheapest_edits(codes), 0, len(codes), 0
            insert(conv_id)
            letter, fault = plan[position], FAULTS[code % 4]
            position += 1
            cost = {"D": DELETE, "R": RENAME, "K": 0}[letter] + CUT_OFF * (fault == "truncated" and letter != "D")
            if letter == "R":
                role = speak()
            elif letter == "K":
                said = FOLLOWS[said][role[0]]
            out.append((conv_id, position, letter, turn, role, text, fault, cost, jump))
            held, left = held + len(text), left - 1
            if not left:
                insert(conv_id)
            if held >= BATCH_BYTES or len(out) >= 10_000:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out, held = [], 0
    if out:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of every dialogue in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, position (from 1), edit (K keep, R rename, D delete, I insert), turn,
    role and text after the edit (before it, if deleted), fault (blank, duplicate or
    truncated, the first that holds, else empty), cost, and out_of_turn, whether the turn may
    not follow the one before it in the damaged dialogue. The repaired dialogue is all but
    the deleted rows, by position.

    Turns are read by number, those without one first, equal numbers by role and text. Null
    roles and texts are empty; a role counts by its first letter. Blank turns and exact
    repeats are always deleted. Rows without a conv_id form one dialogue. An empty table
    gives no rows.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    who = F.substring("role", 1, 1)
    pair = F.concat(F.lag(who).over(in_order), who)
    read = turns.withColumn("at", F.row_number().over(in_order)).withColumn(
        "jump", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at")) > 1
    said = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(said == "", 1).when(F.col("again"), 2).when(
        ~F.substring(said, -1, 1).isin(".", "!", "?"), 3).otherwise(0)
    speaker = F.when(who == "s", 0).when(who == "u", 1).when(who == "a", 2).otherwise(3)
    coded = read.withColumn("again", again).withColumn("code", 4 * speaker + fault)
    twice = coded.withColumn("reading", F.explode(F.array(F.lit(False), F.lit(True))))
    ordered = twice.select("conv_id", "reading", "turn", F.when(F.col("reading"), F.col("role")).alias("role"),
                           F.when(F.col("reading"), F.col("text")).alias("text"), "code", "jump", "at")
    ordered = ordered.sortWithinPartitions("conv_id", "reading", "at").drop("at")
    kind = turns.schema["conv_id"].dataType
    return ordered.mapInArrow(
        _repair, f"conv_id {kind.simpleString()}, position long, edit string, turn long, role string, text string, "
        "fault string, cost long, out_of_turn boolean")
