"""Repair of conversations so that their roles alternate: an optional system message, then user and assistant in turn.

Each message is kept, given the role that is due, or deleted, and messages without text may be put in. Costs say
which edits to prefer; blank and repeated messages have to go, and a kept message that breaks off costs extra. The
cheapest edits are found by working backwards: what remains to pay from a message on depends only on the role of the last message
before it. Those few costs are stored at every n-th of the checkpoints only, the root of the conversation's length apart,
and are worked out again between two of them while the edits are read off forwards.

This takes two characters of each message, whatever the length of the texts. The texts stay where they are until the
edits are joined to them, so a conversation's messages may be spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordbridge.llm.storage import stored
from recordbridge.operators.ranking import row_number_in_group

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Messages whose marks are gathered at once.
SLICE_MESSAGES = 10_000
#: Edits in one row of a result.
EDITS_IN_ROW = 100_000

# What stands last: nothing yet, a system, a user or an assistant message.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_DUE = (_USER, _USER, _ASSISTANT, _USER)
_FITS = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_LEGAL = {"su", "ua", "au"}

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    start, system, user, assistant = costs
    user = min(user, INSERT + assistant)
    assistant = min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


#: A conversation may end with an assistant's message or be empty.
_END = _with_inserts([0, 10**9, 10**9, 0])


def _options(role: str, fault: str, last: int) -> Iterator[tuple[str, int, int]]:
    """Ways to deal with a message: edit, cost and what stands last then; in the order of the edits' letters."""
    yield "D", DELETE, last
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if role in _FITS[last]:
            yield "K", KEEP + extra, _FITS[last][role]
        yield "R", REROLE + extra, _DUE[last]


_MOVES = {(role, fault): [list(_options(role, fault, last)) for last in range(4)] for role in "sua." for fault in "bdt."}


def _before(message: tuple[str, str], after: Costs) -> Costs:
    return _with_inserts([min(cost + after[then] for _, cost, then in moves) for moves in _MOVES[message]])


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: (K)eep, (R)erole, (D)elete and (I)nsert, the first in ASCII order among equals.

    ``roles`` has the initial of each message's role, or a dot; ``faults`` has ``b``, ``d`` or ``t`` for blank, duplicate and
    truncated messages, or a dot.
    """
    n, messages = len(roles), list(zip(roles, faults))
    block = isqrt(n) + 1
    costs, checkpoints = _END, {n: _END}
    for i in range(n - 1, -1, -1):
        costs = _before(messages[i], costs)
        if i % block == 0:
            checkpoints[i] = costs
    letters, last = [], _START
    for first in range(0, n, block):
        end = min(first + block, n)
        inside = [checkpoints[end]]
        for i in range(end - 1, first - 1, -1):
            inside.append(_before(messages[i], inside[-1]))
        for i in range(first, end):
            after, now = inside[end - i - 1], inside[end - i]
            while True:
                moves = [(letter, then) for letter, cost, then in _MOVES[messages[i]][last] if cost + after[then] == now[last]]
                if INSERT + now[_DUE[last]] != now[last] or moves and moves[0][0] < "I":
                    break
                letters.append("I")
                last = _DUE[last]
            letters.append(moves[0][0])
            last = moves[0][1]
    while _END[last]:
        letters.append("I")
        last = _DUE[last]
    return costs[_START], "".join(letters)


def _changes(roles: str, letters: str) -> list[dict]:
    """All edits but Keep: the message's place, how many inserts came before it there, the edit, and the new role."""
    out, place, inserts, last = [], 1, 0, _START
    for letter in letters:
        if letter in "RI":
            last = _DUE[last]
        elif letter == "K":
            last = _FITS[last][roles[place - 1]]
        if letter != "K":
            out.append({"place": place, "step": inserts, "edit": letter, "role": _NAMES.get(last) if letter in "RI" else None})
        place, inserts = (place, inserts + 1) if letter == "I" else (place + 1, 0)
    return out


_CHANGES = "array<struct<place: long, step: int, edit: string, role: string>>"
_CHANGES_ARROW = pa.list_(pa.struct([("place", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("role", pa.string())]))
_COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            roles, faults = batch.column("roles")[row].as_py(), batch.column("faults")[row].as_py()
            cost, letters = cheapest_edits(roles, faults)
            illegal = sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:]))
            counts = [faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost]
            changes = _changes(roles, letters)
            for at in range(0, max(1, len(changes)), EDITS_IN_ROW):
                columns = [batch.column("conv_id").slice(row, 1), *(pa.array([c], pa.int64()) for c in counts), pa.array([None if at else letters], pa.string())]
                columns.append(pa.array([changes[at : at + EDITS_IN_ROW]], _CHANGES_ARROW))
                yield pa.RecordBatch.from_arrays(columns, names=["conv_id", *_COUNTS, "audit", "changes"])


def _gathered(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``roles`` and ``faults`` of each group as one string, in order."""
    parts = F.array_sort(F.collect_list(F.struct(order, "roles", "faults")))
    joined = [F.array_join(f"parts.{c}", "").alias(c) for c in ("roles", "faults")]
    return rows.groupBy(*keys).agg(parts.alias("parts")).select(*keys, *joined)


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``messages (conv_id, turn, role, text)``: one row for each conversation, and the messages of the result.

    The first table has ``conv_id``, ``gaps`` (turns missing between the first and the last), the numbers of ``blank``, ``duplicate`` and
    ``truncated`` messages, of ``illegal`` pairs of neighbours, the ``cost`` and the ``audit``, the edits' letters in order. The second has
    ``conv_id``, ``place``, ``step``, ``role`` and ``text``; ``place`` and ``step`` give the order.

    Messages go by turn, those without one first, then by role and text. A null role or text counts as empty. A message is a duplicate
    if the same role said the same text before, truncated if it does not end in ``.``, ``!`` or ``?``. Messages without a
    ``conv_id`` form one conversation. Other columns are ignored; an empty table gives empty ones.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = messages.select("conv_id", "turn", empty("role"), empty("text"))
    rows = row_number_in_group(rows, ["conv_id"], ["turn", "role", "text"], "place")
    rows = row_number_in_group(rows.withColumn("said", F.md5("text")), ["conv_id", "role", "said"], ["place"], "time").drop("said")
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(end == "", "b").when(F.col("time") > 1, "d").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "t").otherwise(".")
    initial = F.substring("role", 1, 1)
    marked = rows.withColumn("roles", F.when(initial.isin("s", "u", "a"), initial).otherwise(".")).withColumn("faults", fault).drop("time")
    marked = stored(marked, "messages")

    slices = _gathered(marked.withColumn("slice", F.floor(F.col("place") / SLICE_MESSAGES)), ["conv_id", "slice"], "place")
    kind = marked.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, changes {_CHANGES}"
    edited = stored(_gathered(slices, ["conv_id"], "slice").mapInArrow(_edit, schema), "edits")
    turns = marked.groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    found = edited.where("audit is not null").join(turns, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", "gaps", *_COUNTS, "audit")

    changes = edited.select(F.col("conv_id").alias("of"), F.inline("changes")).withColumnsRenamed({"place": "at", "role": "new_role"})
    inserted = changes.where("edit = 'I'").select(F.col("of").alias("conv_id"), F.col("at").alias("place"), "step", F.col("new_role").alias("role"), F.lit("").alias("text"))
    others = changes.where("edit <> 'I'").drop("step")
    left = marked.join(others, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")), "left").where("edit is null or edit = 'R'")
    # No more than two inserts stand before a message, so a step of 2 comes after them.
    left = left.select("conv_id", "place", F.lit(2).alias("step"), F.coalesce("new_role", "role").alias("role"), "text")
    return found, left.unionByName(inserted)


def conversation_digests(lines: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of ``lines (conv_id, place, step, role, text)``: each message as ``role:text``, joined by line ends.

    A conversation passes through one task as a stream, because the digest takes its bytes in order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = None
        row = lambda: pa.RecordBatch.from_arrays([current, pa.array([state.hexdigest()])], names=["conv_id", "sha256"])
        for batch in batches:
            ids = batch.column("conv_id")
            for i, (role, text) in enumerate(zip(batch.column("role"), batch.column("text"))):
                line = f"{role}:{text}".encode()
                if state is not None and ids[i].as_py() == current[0].as_py():
                    state.update(b"\n" + line)
                    continue
                if state is not None:
                    yield row()
                current, state = ids.slice(i, 1), hashlib.sha256(line)
        if state is not None:
            yield row()

    kind = lines.schema["conv_id"].dataType.simpleString()
    ordered = lines.select("conv_id", "place", "step", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.mapInArrow(digest, f"conv_id {kind}, sha256 string")
