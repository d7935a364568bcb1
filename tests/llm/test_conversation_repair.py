from __future__ import annotations

import re
from itertools import product

from fleetpulse.llm.conversation_repair import cheapest_repair, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int"


def every_repair(turns: str, inserts: int = 3) -> tuple[int, str]:
    """The best of all edits with up to ``inserts`` insertions, each tried."""
    ways = {(0, "", "", 0)}  # cost, edits, roles, insertions
    add = lambda ways: ways | {(c + 5, e + "I", r + role, n + 1) for c, e, r, n in ways for role in "ua" if n < inserts}
    for _ in range(inserts):
        ways = add(ways)
    for turn in turns:
        cut = 5 * turn.isupper()
        ways = {way for c, e, r, n in ways for way in [(c + 2, e + "D", r, n)] + ([] if turn == "-" else [
            (c + cut, e + "K", r + turn.lower(), n), (c + cut + 1, e + "R", r + "u", n), (c + cut + 1, e + "R", r + "a", n)])}
        for _ in range(inserts):
            ways = add(ways)
    return min((c, e) for c, e, r, _ in ways if re.fullmatch("(s?(ua)+)?", r))


def test_is_the_best_of_all_repairs():
    for length, letters in enumerate(("", "suaxUA-", "suaxUA-", "suU-")):
        for turns in map("".join, product(letters, repeat=length)):
            cost, edits = cheapest_repair(turns)
            assert (cost, "".join(letter for letter, _ in edits)) == every_repair(turns), turns


def test_long_conversations_take_linear_time():
    cost, edits = cheapest_repair("ua" * 50_000 + "u" + "ua" * 50_000)
    assert (cost, len(edits)) == (2, 200_001)


def test_faults_and_repaired_turns(spark):
    """Made-up turns, each conversation with its own faults."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 3, "assistant", "Hi!"), (1, 4, "assistant", "Hi!"),
            (2, 5, "user", "Is it"), (2, 6, "assistant", "Yes. \n"), (3, 0, "user", "One."), (3, 1, "user", "Two."),
            (4, None, "user", " \t"), (4, None, None, None), (5, 0, "user", "Why?"), (5, 1, "assistant", "So."), (5, 2, "user", "Thus."),
            (5, 3, "tool", "42."), (None, 0, "assistant", "Alone.")]
    table = spark.createDataFrame([(*row, 9) for row in rows], SCHEMA).repartition(3)
    got = {r["conv_id"]: tuple(r)[1:-1] + ([f"{t['role']}:{t['text']}" for t in r["repaired"]],) for r in repair_conversations(table).collect()}
    assert got == {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (1, 0, 1, 0, 1, 2, "KKKD", ["system:Be kind.", "user:Hello.", "assistant:Hi!"]),
        2: (0, 0, 0, 1, 0, 4, "DD", []),
        3: (0, 0, 0, 0, 1, 1, "KR", ["user:One.", "assistant:Two."]),
        4: (0, 2, 0, 0, 1, 4, "DD", []),
        5: (0, 0, 0, 0, 1, 1, "KKKR", ["user:Why?", "assistant:So.", "user:Thus.", "assistant:42."]),
        None: (0, 0, 0, 0, 0, 2, "D", []),
    }
    assert repair_conversations(table.limit(0)).isEmpty()
