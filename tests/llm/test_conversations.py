"""Repair of made-up conversations: known edits, and their result applied."""

from itertools import product

import pytest

from marquee.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def _signature_cost(signature, edits):
    """Cost of ``edits`` on a signature, or None where they do not fit or end well."""
    cost, at, roles = 0, 0, ""
    for edit in edits:
        if edit == "I":
            roles, cost = roles + ("a" if roles[-1:] == "u" else "u"), cost + 2
            continue
        if at == len(signature):
            return None
        letter, at = signature[at], at + 1
        if edit == "D":
            cost += 3
        elif letter == "x":
            return None
        else:
            roles += letter.lower() if edit == "K" else ("a" if roles[-1:] == "u" else "u")
            cost += (edit == "R") * 2 + letter.isupper()
    rest = roles.removeprefix("s")
    sound = not roles or (rest and rest == "ua" * (len(rest) // 2))
    return cost if at == len(signature) and sound else None


def test_cheapest_edits_of_every_short_signature():
    tried = ["".join(p) for n in range(7) for p in product("KRDI", repeat=n)]
    signatures = ["".join(p) for n in range(4) for p in product("suaoUAx", repeat=n)]
    endings = sorted(s[::-1] for s in signatures)
    for ending, found in zip(endings, conversations.cheapest_edits(iter(endings))):
        costs = ((_signature_cost(ending[::-1], edits), edits) for edits in tried)
        assert found == min(c for c in costs if c[0] is not None)


def test_report_and_repaired_messages(spark):
    rows = [
        (1, 0, "system", "Be kind.", 1), (1, 1, "user", "Hello?", 1), (1, 3, "assistant", "Hi.", 1),
        (2, 0, "user", "Why?", 1), (2, 1, "user", "Why?", 1), (2, 2, "assistant", " \n", 1),
        (3, None, None, None, None), (None, 5, "user", "A question without an id?", 1),
        (None, 6, "assistant", "An answer cut o", 1),
    ]
    messages = spark.createDataFrame(rows, SCHEMA)
    report = {r.conv_id: r for r in conversations.repair_report(messages).collect()}
    assert tuple(report[1])[1:8] == (1, 0, 0, 0, 0, 0, "KKK")
    assert tuple(report[2])[1:8] == (0, 1, 1, 0, 1, 8, "KDDI")
    assert tuple(report[3])[1:8] == (0, 1, 0, 0, 0, 3, "D")
    assert tuple(report[None])[1:8] == (0, 0, 0, 1, 0, 1, "KK")
    repaired = conversations.apply_repairs(messages, conversations.plan_repairs(messages)).collect()
    assert [(r.position, r.turn, r.role, r.text, r.edit) for r in repaired if r.conv_id == 2] == [(0, 0, "user", "Why?", "K"), (1, None, "assistant", "", "I")]
    assert conversations.repair_report(messages.where("false")).isEmpty()


@pytest.mark.parametrize("turns", [30_000])
def test_long_conversation(spark, turns):
    messages = spark.range(turns).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    row = conversations.repair_report(messages).first()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (0, 0, 0, "K" * turns)
