"""Repair of broken conversations at the least cost.

A sound conversation is empty, or has an optional system message and then user
and assistant messages in turn, ending with an assistant message.  Edits lead
there, each named by its first letter: keep a message (free), rerole it to user
or assistant (2), delete it (3) and insert an empty message (2).  Blank messages
and repeats of an earlier one must go; a truncated one that stays costs 1 more.

Each conversation becomes a signature with one letter per message.  Signatures
are sorted from their ends, so equal endings of all conversations in a task meet
in one node of a suffix-shared automaton.  A node's costs and best edits are
worked out once for each state of the grammar; the cheapest edits of a
conversation are then read off along its path.

A conversation is read by one task in the order of its turns, as a stream: the
task holds one letter per message, never the messages.  Messages of one turn are
ordered by role and text.  Null texts count as blank, null roles as roles of
their own, and messages without a conversation id as one conversation.  Fully
repeated rows are duplicates.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.config import cut_lineage

WHITE_SPACE = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# States of the grammar: what stands before the next message.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}

# Conversations with one common ending are dealt over so many tasks.
ENDING_PARTS = 64

REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint"


def _fits(state: int, letter: str) -> bool:
    return letter == _wanted(state) or (letter == "s" and state == START)


def _wanted(state: int) -> str:
    """The role that goes on from ``state`` without a system message."""
    return "a" if state == USER else "u"


def _node(options: list[dict[str, int]]) -> tuple[list[int], list[str]]:
    """Least cost and first edit per state, once insertions are weighed too.

    Edits that start alike from one state lead to one place, so of equally
    cheap ones the first letter alone decides which is least.
    """
    best = [min(((cost, edit) for edit, cost in o.items()), default=(1 << 60, "")) for o in options]
    settled = None
    while settled != best:
        settled = list(best)
        best = [min(b, (INSERT + best[AFTER[_wanted(state)]][0], "I")) for state, b in enumerate(best)]
    return [cost for cost, _ in best], [edit for _, edit in best]


END = _node([{"": 0}, {}, {}, {"": 0}])


def _extend(letter: str, ahead: list[int]) -> tuple[list[int], list[str]]:
    """The node for one more message in front of the node with costs ``ahead``."""
    role, extra = letter.lower(), TRUNCATED if letter.isupper() else 0
    options = []
    for state in range(4):
        option = {"D": DELETE + ahead[state]}
        if role != "x":
            option["R"] = REROLE + extra + ahead[AFTER[_wanted(state)]]
            if _fits(state, role):
                option["K"] = extra + ahead[AFTER[role]]
        options.append(option)
    return _node(options)


def _read_off(ending: str, path: list[tuple[list[int], list[str]]]) -> str:
    """The cheapest edits along the nodes of a signature, given from its end."""
    edits, at, state = [], len(ending), START
    while edit := path[at][1][state]:
        edits.append(edit)
        if edit in "RI":
            state = AFTER[_wanted(state)]
        elif edit == "K":
            state = AFTER[ending[at - 1].lower()]
        at -= edit != "I"
    return "".join(edits)


def cheapest_edits(endings: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits for signatures written from their ends, in sorted order."""
    path, last, found = [END], "", None
    for ending in endings:
        if ending != last or found is None:
            del path[len(commonprefix((last, ending))) + 1 :]
            for letter in ending[len(path) - 1 :]:
                path.append(_extend(letter, path[-1][0]))
            last, found = ending, (path[-1][0][START], _read_off(ending, path))
        yield found


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def endings():
        for batch in batches:
            waiting.append(batch)
            yield from batch["ending"].to_pylist()

    waiting: list[pa.RecordBatch] = []
    edits, done = cheapest_edits(endings()), []
    for found in edits:
        done.append(found)
        if len(done) == waiting[0].num_rows:
            batch, (costs, audits) = waiting.pop(0).drop_columns(["ending"]), zip(*done)
            done = []
            yield batch.append_column("cost", pa.array(costs, pa.int64())).append_column("audit", pa.array(audits, pa.string()))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fault counts and signature of each conversation, from its messages in order."""
    schema = pa.schema(
        [(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal")] + [("ending", pa.string())]
    )
    current, low, turn, turns, illegal, initial = None, None, None, 0, 0, ""
    faults, letters = dict.fromkeys("bdt", 0), bytearray()

    def row():
        gaps = turn - low + 1 - turns if turns else 0
        return (current[0], gaps, *faults.values(), illegal, letters[::-1].decode("ascii"))

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        rows = []
        for conv_id, at, first, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
            if current != (conv_id,):
                if current:
                    rows.append(row())
                current, low, turn, turns, illegal, initial = (conv_id,), None, None, 0, 0, None
                faults, letters = dict.fromkeys("bdt", 0), bytearray()
            if at is not None and at != turn:
                low, turn, turns = at if low is None else low, at, turns + 1
            illegal += initial is not None and initial + first not in ("su", "ua", "au")
            initial = first
            letter = first if first in AFTER else "o"
            if fault:
                faults[fault] += 1
                letter = letter.upper() if fault == "t" else "x"
            letters += letter.encode()
        if rows:
            yield table(rows)
    if current:
        yield table([row()])


def _ordered(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )


def plan_repairs(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages(conv_id, turn, role, text)``.

    Gives the number of missing turns (``gaps``), the faults, the neighbours in
    wrong order (``illegal``), and the ``cost`` and letters (``audit``) of the
    cheapest edits; of equally cheap ones, the first in ASCII order.
    """
    rows = _ordered(messages).repartition("conv_id")
    rest = F.rtrim("text", F.lit(WHITE_SPACE))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(rest == "", "b").when(F.col("copy"), "d").when(~F.right(rest, F.lit(1)).isin(*".!?"), "t").otherwise("")
    )
    signed = (
        rows.withColumn("copy", copy)
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
        .mapInArrow(_sign, f"{REPORT}, ending string")
    )
    part = F.pmod(F.xxhash64("conv_id"), F.lit(ENDING_PARTS))
    return (
        signed.repartition(F.left("ending", F.lit(8)), part)
        .sortWithinPartitions("ending")
        .mapInArrow(_weigh, f"{REPORT}, cost bigint, audit string")
    )


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's edits, which come before its messages."""
    schema = pa.schema(
        [("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]
    )
    current, edits, at, state, position = None, "", 0, START, 0
    out: list[tuple] = []

    def put(turn, role, text, edit):
        nonlocal position, state
        state = AFTER[role[0]]
        out.append((current, position, turn, role, text, edit))
        position += 1

    def insert():
        nonlocal at
        while edits[at : at + 1] == "I":
            put(None, ROLES[_wanted(state)], "", "I")
            at += 1

    for batch in batches:
        for conv_id, turn, role, text, audit in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "audit"))):
            if audit is not None:
                insert()
                current, edits, at, state, position = conv_id, audit, 0, START, 0
                continue
            insert()
            edit = edits[at]
            at += 1
            if edit != "D":
                put(turn, role if edit == "K" else ROLES[_wanted(state)], text, edit)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
            out.clear()
    insert()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def apply_repairs(messages: DataFrame, plan: DataFrame) -> DataFrame:
    """The messages of every repaired conversation, with the edit that made each.

    ``plan`` is what :func:`plan_repairs` gives for the same messages.  Rows of a
    conversation follow each other in order in one partition; ``position`` counts
    them from 0.  Inserted messages have no turn.
    """
    rows = _ordered(messages).withColumn("audit", F.lit(None).cast("string")).withColumn("message", F.lit(True))
    edits = plan.select("conv_id", "audit", F.lit(False).alias("message"))
    return (
        rows.unionByName(edits, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "message", "turn", "role", "text")
        .select("conv_id", "turn", "role", "text", "audit")
        .mapInArrow(_apply, "conv_id bigint, position bigint, turn bigint, role string, text string, edit string")
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, rows = None, None, []
    for batch in batches:
        for conv_id, position, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "position", "role", "text"))):
            if position == 0:
                if digest:
                    rows.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows])], ["conv_id", "sha256"])
            rows = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, straight from :func:`apply_repairs`."""
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(_digest, "conv_id bigint, sha256 string")


def repair_report(messages: DataFrame) -> DataFrame:
    """The plan of every conversation with the digest of its repaired messages."""
    plan = cut_lineage(plan_repairs(messages))
    digests = conversation_digests(apply_repairs(messages, plan)).withColumnRenamed("conv_id", "id")
    nothing = hashlib.sha256().hexdigest()
    return plan.join(digests, plan.conv_id.eqNullSafe(digests.id), "left").select(
        *plan.columns, F.coalesce("sha256", F.lit(nothing)).alias("repaired_sha256")
    )
