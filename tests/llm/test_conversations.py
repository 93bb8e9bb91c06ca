"""Conversation repair against a search over all edits. All messages here are made up."""

import hashlib
import heapq
import random

import pytest

from recordbridge.llm import conversations
from recordbridge.llm.conversations import cheapest_edits, conversation_digests, repair_conversations


def searched(roles: str, faults: str) -> tuple[int, str]:
    """Cheapest edits by trying all, cheapest and ASCII-least first."""
    heap = [(0, "", "", 0)]
    while True:
        cost, letters, out, i = heapq.heappop(heap)
        rest = out[1:] if out[:1] == "s" else out
        if i == len(roles) and len(rest) % 2 == 0 and (rest or not out):
            return cost, letters
        ways = [("I", 2, c, 0) for c in "ua"]
        if i < len(roles):
            extra = faults[i] == "t"
            ways.append(("D", 3, "", 1))
            if faults[i] not in "bd":
                ways += [("K", extra, roles[i], 1), *(("R", 2 + extra, c, 1) for c in "ua")]
        for letter, more, c, step in ways:
            new = out + c
            body = new[1:] if new[:1] == "s" else new
            if all(x == "ua"[k % 2] for k, x in enumerate(body)):
                heapq.heappush(heap, (cost + more, letters + letter, new, i + step))


def test_edits_against_search():
    rng = random.Random(8)
    for n in [0, 1, 2, 3, 4, 5, 6, 7] * 25:
        roles, faults = "".join(rng.choice("suaua.") for _ in range(n)), "".join(rng.choice(".....bdt") for _ in range(n))
        assert cheapest_edits(roles, faults) == searched(roles, faults), (roles, faults)


def test_long_conversation():
    cost, letters = cheapest_edits("s" + "ua" * 50_000 + "u", "." * 100_002)
    assert (cost, letters) == (2, "K" * 100_002 + "I")


@pytest.mark.parametrize("slice_messages, edits_in_row", [(10_000, 100_000), (3, 2)])
def test_messages(spark, monkeypatch, slice_messages, edits_in_row):
    monkeypatch.setattr(conversations, "SLICE_MESSAGES", slice_messages)
    monkeypatch.setattr(conversations, "EDITS_IN_ROW", edits_in_row)
    told = {
        1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi!"), (4, "assistant", "Hi!"), (6, "user", "And then")],
        2: [(None, "user", " \n"), (0, None, "Who said this?"), (0, "tool", None), (3, "assistant", "Me. ")],
        None: [(5, "assistant", "Alone.")],
        4: [(0, "user", "")],
    }
    rows = [(c, *m, 9, "x") for c, messages in told.items() for m in messages]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int, audit string").repartition(4)
    found, lines = repair_conversations(table)
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {
        1: (2, 0, 1, 1, 1, 6, "KKKDD"), 2: (2, 2, 0, 0, 3, 8, "DRDK"), None: (0, 0, 0, 0, 0, 2, "IK"), 4: (0, 1, 0, 0, 0, 3, "D"),
    }
    want = {
        1: "system:Be kind.\nuser:Hello?\nassistant:Hi!", 2: "user:Who said this?\nassistant:Me. ",
        None: "user:\nassistant:Alone.",
    }
    assert dict(conversation_digests(lines).collect()) == {c: hashlib.sha256(t.encode()).hexdigest() for c, t in want.items()}


def test_no_messages(spark):
    found, lines = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.count() == 0 and conversation_digests(lines).count() == 0
