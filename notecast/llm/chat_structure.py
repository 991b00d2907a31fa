"""Find broken turns in conversations and repair them by the cheapest edits.

A sound conversation is empty, or it may open with a system turn and then goes
on with pairs of a user's and an assistant's turn. Blank and repeated turns have
to go; others may stay, change their role or go, and empty turns may be put in.

The cheapest repair is a dynamic program that runs backwards over the turns.
Storing its costs for every turn would take as much memory as the conversation,
so they are stored only every square root of the turns; walking forwards to emit
the edits computes each block in between once more.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notecast.llm.batches import staged
from notecast.llm.chains import NEVER, best_costs, carried, joined_costs, numbered

SPACE = " \t\n\v\f\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = "-BDT"
SOUND_PAIRS = {"su", "ua", "au"}

KEEP, DELETE, INSERT, REROLE = "KDIR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# States name the role of the latest turn that stays; 0 is the start.
STATES = range(4)
FOLLOWS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# The role that an edited or a new turn has in each state: user, or assistant after a user.
NEXT = (2, 2, 3, 2)
NAMES = {2: "user", 3: "assistant"}

# A stretch of a conversation holds about this many turns, where each 8 KB of text count as one more.
STRETCH, TURN_BYTES = 512, 8192

Costs = list[int]


def with_inserts(costs: Costs) -> Costs:
    """Least costs if empty turns may come first."""
    user, assistant = min(costs[2], INSERT_COST + costs[3]), min(costs[3], INSERT_COST + costs[2])
    return [min(costs[0], INSERT_COST + user), min(costs[1], INSERT_COST + user), user, assistant]


END = with_inserts([0, NEVER, NEVER, 0])


def options(state: int, role: str, fault: str) -> list[tuple[str, int, int]]:
    """Ways of treating a turn as (edit, cost, next state), in the order of the edits' initials."""
    found = [(DELETE, DELETE_COST, state)]
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        into = FOLLOWS.get(role, {}).get(state)
        if into:
            found.append((KEEP, extra, into))
        found.append((REROLE, extra + REROLE_COST, NEXT[state]))
    return found


OPTIONS = {(role, fault): [options(state, role, fault) for state in STATES]
           for role in "sua-" for fault in (SOUND, BLANK, DUPLICATE, TRUNCATED)}


def costs_before(turn: tuple[str, str], after: Costs) -> Costs:
    """Least cost from each state before a turn to the end, given the costs after it."""
    return with_inserts([min(cost + after[into] for _, cost, into in ways) for ways in OPTIONS[turn]])


def stretch_costs(turns: list[tuple[str, str]]) -> list[int]:
    """Least cost of a stretch by the state before it and the state after it, row by row."""
    columns = []
    for end in STATES:
        costs = [0 if state == end else NEVER for state in STATES]
        for turn in reversed(turns):
            costs = [min(cost, NEVER) for cost in costs_before(turn, costs)]
        columns.append(costs)
    return [columns[end][state] for state in STATES for end in STATES]


def cheapest_edits(turns: list[tuple[str, str]], state: int, after: Costs, last: bool) -> Iterator[tuple[str, int, int]]:
    """The cheapest edits as (edit, its cost, next state); of equally cheap ones those whose initials sort first.

    ``turns`` has each turn's role initial and fault, ``after`` the costs from
    each state after them, and ``last`` tells whether the conversation ends there.
    """
    size, span = len(turns), isqrt(len(turns)) or 1
    stored, costs = {size: after}, after
    for at in range(size - 1, -1, -1):
        costs = costs_before(turns[at], costs)
        if at % span == 0:
            stored[at] = costs
    for start in range(0, size, span):
        stop = min(start + span, size)
        block = [stored[stop]]
        for at in range(stop - 1, start - 1, -1):
            block.append(costs_before(turns[at], block[-1]))
        block.reverse()
        for at in range(start, stop):
            here, later = block[at - start], block[at - start + 1]
            while True:
                ways = [(DELETE, DELETE_COST, state, later), (INSERT, INSERT_COST, NEXT[state], here),
                        *((*way, later) for way in OPTIONS[turns[at]][state][1:])]
                edit, cost, into, then = next(w for w in ways if here[state] == w[1] + w[3][w[2]])
                state = into
                yield edit, cost, state
                if edit != INSERT:
                    break
    while last and after[state]:
        state = NEXT[state]
        yield INSERT, INSERT_COST, state


def turn_faults(turns: list[dict], firsts: set[int]) -> str:
    """The first fault of each turn; ``firsts`` has the numbers of turns whose role and text are new."""
    found = []
    for turn in turns:
        text = (turn["text"] or "").rstrip(SPACE)
        found.append(BLANK if not text else DUPLICATE if turn["number"] not in firsts
                     else SOUND if text[-1] in ".!?" else TRUNCATED)
    return "".join(found)


def role_initials(turns: list[dict]) -> str:
    return "".join(initial if (initial := (turn["role"] or "")[:1]) in FOLLOWS else "-" for turn in turns)


def stretches_of(turns: DataFrame) -> DataFrame:
    """Stretches of conversations with their turns in order, role initials and faults."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text",
                        (F.octet_length(F.coalesce("text", F.lit(""))) / TURN_BYTES + 1).cast("long").alias("weight"))
    rows = staged(numbered(rows, "conv_id", ["turn", "role", "text"], "weight"))
    stretch = F.floor(F.col("number") / STRETCH).alias("stretch")
    # The first of equal turns is found on digests; it meets its stretch without moving the text again.
    firsts = rows.groupBy("conv_id", F.coalesce("role", F.lit("")), F.sha2(F.coalesce("text", F.lit("")), 256)).agg(
        F.min("number").alias("number"))
    kind = "struct<number:bigint,role:string,text:string>"
    parts = rows.select("conv_id", stretch, F.struct("number", "role", "text").cast(kind).alias("turn"),
                        F.lit(None).cast("long").alias("first")).union(
        firsts.select("conv_id", stretch, F.lit(None).cast(kind), "number"))
    gathered = parts.groupBy("conv_id", "stretch").agg(F.sort_array(F.collect_list("turn")).alias("turns"),
                                                       F.collect_list("first").alias("firsts"))

    def judge(batches):
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                found = part.column("turns").to_pylist()
                firsts = map(set, part.column("firsts").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, ("conv_id", "stretch", "turns")), pa.array(map(role_initials, found), pa.string()),
                     pa.array(map(turn_faults, found, firsts), pa.string())],
                    ["conv_id", "stretch", "turns", "roles", "faults"])

    return staged(gathered.mapInArrow(
        judge, f"conv_id long, stretch long, turns array<{kind}>, roles string, faults string"))


def repair_stretches(turns: DataFrame) -> DataFrame:
    """The repaired conversations in stretches, with ``conv_id``, ``stretch`` and what was found and done.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn``
    (nulls first), then role and text; repeated rows are turns of their own.
    ``roles`` and ``faults`` have one letter for each turn, ``edits`` one for
    each edit (keep, delete, insert, rerole), ``cost`` is their sum and
    ``repaired`` has the turns that stay as ``role:text`` lines. Null roles and
    texts count as empty. Rows without a conv_id form one conversation.

    A conversation may have any length: costs of its stretches are combined
    level by level, so no task holds all its turns.
    """
    stretches = stretches_of(turns)
    facts = stretches.select("conv_id", "stretch", "roles", "faults")

    def cost(batches):
        for batch in batches:
            roles, faults = (batch.column(name).to_pylist() for name in ("roles", "faults"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("stretch"),
                 pa.array([stretch_costs(list(zip(*both))) for both in zip(roles, faults)], pa.list_(pa.int64()))],
                ["chain", "place", "step"])

    def here(states: DataFrame, name: str) -> DataFrame:
        return states.select(F.col("chain").alias(f"{name}_of"), F.col("place").alias(f"{name}_at"),
                             F.col("state").alias(name))

    def at(name: str):
        return F.col("conv_id").eqNullSafe(F.col(f"{name}_of")) & (F.col("stretch") == F.col(f"{name}_at"))

    steps = staged(facts.mapInArrow(cost, "chain long, place long, step array<long>"))
    ends = steps.groupBy("chain").agg(F.max("place").alias("place"), F.lit(True).alias("state"))
    after = carried(steps, END, best_costs, joined_costs, backwards=True)
    known = staged(facts.join(here(after, "after"), at("after")).join(here(ends, "last"), at("last"), "left").select(
        "conv_id", "stretch", "roles", "faults", "after", F.coalesce("last", F.lit(False)).alias("last")))

    def lead(batches):
        """Where the edits lead from each state before a stretch; nothing follows the last one."""
        for batch in batches:
            found = []
            for roles, faults, after, last in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
                ends = list(STATES)
                for state in () if last else STATES:
                    for _, _, ends[state] in cheapest_edits(list(zip(roles, faults)), state, after, False):
                        pass
                found.append(ends)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("stretch"), pa.array(found, pa.list_(pa.int64()))],
                ["chain", "place", "step"])

    before = carried(known.mapInArrow(lead, "chain long, place long, step array<long>"), [0],
                     lambda state, step: step[state], lambda first, then: then[first])
    routes = known.join(here(before, "before"), at("before")).select(
        F.col("conv_id").alias("route_of"), F.col("stretch").alias("route_at"), "after", "last",
        F.col("before")[0].alias("before"))

    def repair(batches):
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                edits, costs, texts = [], [], []
                for turns, roles, faults, after, last, state in zip(*(part.column(i).to_pylist() for i in range(2, 8))):
                    rest, done, total, lines = iter(turns), [], 0, []
                    for edit, cost, state in cheapest_edits(list(zip(roles, faults)), state, after, last):
                        turn = {"text": ""} if edit == INSERT else next(rest)
                        if edit != DELETE:
                            role = turn["role"] if edit == KEEP else NAMES[state]
                            lines.append(f"{role}:{turn['text']}")
                        done.append(edit)
                        total += cost
                    edits.append("".join(done))
                    costs.append(total)
                    texts.append("\n".join(lines))
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, ("conv_id", "stretch", "roles", "faults")), pa.array(edits, pa.string()),
                     pa.array(costs, pa.int64()), pa.array(texts, pa.string())],
                    ["conv_id", "stretch", "roles", "faults", "edits", "cost", "repaired"])

    return stretches.join(routes, at("route")).select(
        "conv_id", "stretch", "turns", "roles", "faults", "after", "last", "before").mapInArrow(
        repair, "conv_id long, stretch long, roles string, faults string, edits string, cost long, repaired string")


REPORT = ("conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def structure_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired text for each ``conv_id`` of ``conversations``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles do not follow each other. ``audit`` has the edits' initials in order,
    ``repaired_sha256`` is that of the repaired turns. A conversation without
    turns has zeros, an empty audit and the digest of an empty text.
    """
    def report(batches):
        """Rows come by conversation and stretch; only one stretch's text is held at a time."""
        nothing = object()
        current, digest, counts, edits, role = nothing, None, None, None, ""

        def row() -> pa.RecordBatch:
            values = [current, *(counts[name] for name in (BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")),
                      "".join(edits), digest.hexdigest()]
            kinds = [pa.int64()] * 6 + [pa.string()] * 2
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                              ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                                               "repaired_sha256"])

        done = []
        for batch in batches:
            for conv_id, _, roles, faults, found, cost, text in zip(*(column.to_pylist() for column in batch.columns)):
                if current is nothing or conv_id != current:
                    if current is not nothing:
                        done.append(row())
                    current, digest, counts, edits, role, parted = conv_id, hashlib.sha256(), Counter(), [], "", b""
                counts.update(faults)
                roles = role + roles
                counts["illegal"] += sum(pair not in SOUND_PAIRS for pair in map("".join, zip(roles, roles[1:])))
                counts["cost"] += cost
                role = roles[-1]
                edits.append(found)
                if text:
                    digest.update(parted + text.encode())
                    parted = b"\n"
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                done = []
        if current is not nothing:
            yield row()

    repaired = repair_stretches(turns).repartition("conv_id").sortWithinPartitions("conv_id", "stretch").mapInArrow(
        report, REPORT)
    gaps = turns.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    every = conversations.select("conv_id").distinct()
    counted = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = every
    for number, part in enumerate((gaps, repaired)):
        part = part.withColumnRenamed("conv_id", f"of_{number}")
        found = found.join(part, F.col("conv_id").eqNullSafe(F.col(f"of_{number}")), "left")
    return found.select("conv_id", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counted),
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
