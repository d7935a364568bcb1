"""Repair of conversations whose turns are lost, repeated, cut off or given to the wrong speaker.

A sound conversation is empty, or a system turn or none and then pairs of a user's and an assistant's turn. The repair
is a generalised LR parse with edits: it follows all stacks that some edits can lead to at once, and where two ways
meet in the same stack, only the cheaper one goes on. Turns are read from the last to the first. So each edit is put
before those already chosen, and of two equally cheap ways to one stack the one whose edits come first in the alphabet
stays first whatever is put before.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
DELETE_ONLY = "-"

# The parse table of the backward grammar: talk = nothing | pairs | pairs s; pairs = a u | pairs a u.
SHIFT = {(0, "a"): 1, (1, "u"): 3, (2, "a"): 4, (2, "s"): 5, (4, "u"): 6}
REDUCE = {3: 2, 6: 3}  # how many entries a finished "pairs" takes off the stack
AFTER_PAIRS = {0: 2}
ACCEPT = {0, 2, 5}


def push(stack: tuple, role: str) -> tuple | None:
    """The stack after one more turn, or None where the grammar doesn't allow it. A stack is (state, stack below)."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = (AFTER_PAIRS[stack[0]], stack)
    return stack


def cheapest_repair(turns: str) -> tuple[int, list[tuple[str, str]]]:
    """Cost and edits (letter, new role's initial or nothing) of the best repair; ties go to the first in the alphabet.

    ``turns`` has a letter for each turn: s, u, a or x (any other role), a capital one if its text is cut off, or
    ``-`` if it has to go.
    """
    # For each stack: the cost, the key that orders equal costs, and the edits as a linked list.
    best = _with_insertions({(0, None): (0, (), None)})
    for turn in reversed(turns):
        step: dict[tuple, tuple] = {}
        for stack, (cost, rank, edits) in best.items():
            _offer(step, stack, cost + DELETE, ("D", rank), ("D", "", edits))
            if turn == DELETE_ONLY:
                continue
            whole = cost + (CUT_OFF if turn.isupper() else 0)
            _offer(step, push(stack, turn.lower()), whole, ("K", rank), ("K", "", edits))
            for role in ROLES:
                _offer(step, push(stack, role), whole + RENAME, ("R", rank), ("R", role, edits))
        best = _with_insertions(step)
    cost, _, edits = min((way for stack, way in best.items() if stack[0] in ACCEPT), key=lambda way: way[:2])
    listed = []
    while edits:
        letter, role, edits = edits
        listed.append((letter, role))
    return cost, listed


def _offer(ways: dict, stack: tuple | None, cost: int, key: tuple, edits: tuple) -> bool:
    if stack is None or (stack in ways and ways[stack][:2] <= (cost, key)):
        return False
    ways[stack] = (cost, key, edits)
    return True


def _with_insertions(ways: dict) -> dict:
    """All stacks that inserted turns lead to as well; then the places of their edits in the alphabet as keys."""
    open_ = list(ways)
    while open_:
        stack = open_.pop()
        cost, key, edits = ways[stack]
        for role in ROLES:
            to = push(stack, role)
            if _offer(ways, to, cost + INSERT, ("I", *key), ("I", role, edits)):
                open_.append(to)
    ranks = {key: i for i, key in enumerate(sorted({key for _, key, _ in ways.values()}))}
    return {stack: (cost, ranks[key], edits) for stack, (cost, key, edits) in ways.items()}


REPAIR = pa.struct([("cost", pa.int64()), ("audit", pa.string()),
                    ("edits", pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())])))])


def _repairs(turns: pa.Array) -> pa.Array:
    """For each conversation the cost, the edits' letters, and the turns that stay (by number) or come in (no number)."""
    rows = []
    for text in turns.to_pylist():
        cost, edits = cheapest_repair(text)
        stay, turn = [], 0
        for letter, role in edits:
            if letter != "D":
                stay.append({"turn": None if letter == "I" else turn, "role": ROLES.get(role)})
            turn += letter != "I"
        rows.append({"cost": cost, "audit": "".join(letter for letter, _ in edits), "edits": stay})
    return pa.array(rows, REPAIR)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conv_id: its faults, the cheapest repair and the repaired turns.

    ``turns`` has conv_id, turn (bigint), role and text; further columns play no part. Turns are taken by number, nulls first,
    and equal numbers by role and text. Null roles and texts are empty, and rows without a conv_id are one conversation.
    ``blank``, ``duplicate`` (role and text as in an earlier turn) and ``truncated`` (no ``.``, ``!`` or ``?`` at the end)
    count each turn once, by the first that applies; ``gaps`` are missing turn numbers, and ``illegal`` counts turns
    whose role can't follow the one before. ``cost`` is that of the ``audit``, one letter for each edit: K keeps a turn
    (0, or 5 if truncated), R gives it to the user or the assistant (1 more), D deletes it (2; blank and duplicate turns
    must go) and I inserts an empty turn (5). ``repaired`` lists role and text of the turns that result.

    A conversation is one row of the result, so it has to fit into a task.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order)).withColumn("initial", F.substring("role", 1, 1))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    pair = F.concat(F.lag("initial").over(Window.partitionBy("conv_id").orderBy("place")), "initial")
    faulty = placed.withColumns({
        "fault": F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
                  .when(~last.isin(".", "!", "?"), "truncated").otherwise(""),
        "illegal": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))})
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), DELETE_ONLY)
              .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    whole = faulty.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.sort_array(F.collect_list(F.struct("place", letter.alias("letter"), "role", "text"))).alias("turns"))
    repair = F.arrow_udf(_repairs, "cost bigint, audit string, edits array<struct<turn int, role string>>")
    done = whole.withColumn("repair", repair(F.array_join("turns.letter", "")))
    repaired = F.transform("repair.edits", lambda edit: F.struct(
        F.coalesce(edit["role"], F.get("turns.role", edit["turn"])).alias("role"),
        F.coalesce(F.get("turns.text", edit["turn"]), F.lit("")).alias("text")))
    return done.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit",
                       repaired.alias("repaired"))
