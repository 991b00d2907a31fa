"""Repair the roles of conversations and render them for training.

A legal conversation may open with a system turn, then user and assistant take
turns, user first. Turns that break this are merged into the one before, given
another role, or parted by an empty turn, whichever costs least over the whole
conversation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notecast.llm.batches import staged
from notecast.llm.chains import NEVER, best_costs, carried, joined_costs, numbered, with_ties

# States name the role of the latest turn; 0 is the start.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {state: role for role, state in ROLES.items()}
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}

MERGE, INSERT, RELABEL, NAME_UNKNOWN = 2, 3, 4, 1

# Turns repaired together. Longer conversations are repaired in stretches whose
# costs are combined first, so none is ever gathered whole.
STRETCH = 256
OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"


def step(state: int, role: int | None, into: int) -> tuple[int, str, int | None]:
    """Cost and way of letting a turn of ``role`` follow ``state`` as ``into``, and the role of an empty turn between."""
    cost, way = (0, "keep") if role == into else (NAME_UNKNOWN if role is None else RELABEL, "relabel")
    if into in NEXT[state]:
        return cost, way, None
    if into == state:
        return cost + MERGE, "merge", None
    for between in NEXT[state]:
        if into in NEXT[between]:
            return cost + INSERT, "insert", between
    return NEVER, "", None


COSTS = {role: np.array([[step(state, role, into)[0] for into in range(4)] for state in range(4)])
         for role in (None, SYSTEM, USER, ASSISTANT)}
for table in COSTS.values():
    table[:, START] = NEVER


def role_codes(turns) -> list[int | None]:
    return [ROLES.get((turn["role"] or "").strip().lower()) for turn in turns]


def stretch_costs(roles: list[int | None]) -> np.ndarray:
    """Least cost of repairing a stretch, by the state before it and the state after it."""
    total = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for role in roles:
        total = (total[:, :, None] + COSTS[role]).min(1).clip(max=NEVER)
    return total


def best_states(tables: list[np.ndarray], before: int, after: int) -> list[int]:
    """States before, between and after steps with these costs, cheapest in sum; ties to the first state."""
    cost = np.where(np.arange(4) == before, 0, NEVER)
    came = []
    for table in tables:
        total = cost[:, None] + table
        came.append(total.argmin(0))
        cost = total.min(0).clip(max=NEVER)
    states = [after]
    for back in reversed(came):
        states.append(int(back[states[-1]]))
    return states[::-1]


def render(turns, before: int, after: int, last: bool) -> list[tuple]:
    """(turn, role, way, text) of each repaired turn; the texts in order spell the formatted conversation."""
    roles = role_codes(turns)
    states = best_states([COSTS[role] for role in roles], before, after)
    rows = []
    for turn, role, state, into in zip(turns, roles, states, states[1:]):
        _, way, between = step(state, role, into)
        # Marks inside a text must not pass for the format's own.
        text = (turn["text"] or "").replace("<|", "< |")
        if between:
            rows.append((None, NAMES[between], "insert", (CLOSE if state else "") + OPEN.format(NAMES[between])))
            state, way = between, "keep" if role == into else "relabel"
        opening = "" if way == "merge" else (CLOSE if state else "") + OPEN.format(NAMES[into])
        rows.append((turn["turn"], NAMES[into], way, opening + text + "\n"))
    if last:
        rows[-1] = (*rows[-1][:3], rows[-1][3] + CLOSE)
    return rows


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """The turns with their ``number`` in their conversation, from 0; a repeated turn number with equal role and text counts once."""
    order = ["turn", "role", "text"]
    turns = with_ties(conversations.select("conv_id", *order)).groupBy(
        "conv_id", *order, F.when(F.col("turn").isNull(), F.col("tie"))).agg(F.min("tie").alias("tie"))
    return numbered(turns.select("conv_id", *order, "tie"), "conv_id", order)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Repaired and rendered turns: ``conv_id``, ``stretch``, ``place``, ``turn``, ``role``, ``way`` and ``text``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. The texts of a
    conversation, in order of ``stretch`` and ``place``, are the formatted chat.
    ``way`` says what happened to a turn: keep, merge, relabel or insert (an
    empty turn, whose ``turn`` is null). Rows that repeat a numbered turn count
    once; turns without a number come first, each of them counts, and they go by
    role and text like those of equal number. Unknown and null
    roles are named by their place; null texts are empty. Rows without a
    conv_id form one conversation.
    """
    stretch = F.floor(F.col("number") / STRETCH).alias("stretch")
    stretches = staged(numbered_turns(conversations)
                       .select("conv_id", stretch, F.struct("turn", "role", "text").alias("turn"))
                       .groupBy("conv_id", "stretch").agg(F.sort_array(F.collect_list("turn")).alias("turns")))

    def rows_of(batch: pa.RecordBatch):
        return zip(*batch.to_pydict().values())

    def table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    step_schema = pa.schema([("chain", pa.int64()), ("place", pa.int64()), ("step", pa.list_(pa.int64()))])
    turn_schema = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("place", pa.int32()),
                             ("turn", pa.int64()), ("role", pa.string()), ("way", pa.string()), ("text", pa.string())])

    def cost(batches):
        for batch in batches:
            yield table([(conv_id, part, stretch_costs(role_codes(turns)).ravel().tolist())
                         for conv_id, part, turns in rows_of(batch)], step_schema)

    def lead(batches):
        """The state after each stretch by the state before it: the first of the cheapest."""
        for batch in batches:
            yield table([(conv_id, part, (np.array(step).reshape(4, 4) + np.array(after)).argmin(1).tolist())
                         for conv_id, part, step, after in rows_of(batch)], step_schema)

    def reached(states: DataFrame, name: str) -> DataFrame:
        return states.select(F.col("chain").alias("of"), F.col("place").alias("at"), F.col("state").alias(name))

    here = F.col("chain").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at"))
    kind = "chain long, place long, step array<long>"
    def repair(batches):
        for batch in batches:
            for some in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)):
                yield table([(conv_id, part, place, *row)
                             for conv_id, part, turns, before, after, last in rows_of(some)
                             for place, row in enumerate(render(turns, before, after, last))], turn_schema)

    costs = staged(stretches.select("conv_id", "stretch", F.transform("turns", lambda t: F.struct(t.role)).alias("turns")
                                    ).mapInArrow(cost, kind))
    later = carried(costs, [0] * 4, best_costs, joined_costs, backwards=True)
    leads = staged(costs.join(reached(later, "later"), here).select("chain", "place", "step", "later").mapInArrow(lead, kind))
    earlier = carried(leads, [START], lambda state, step: step[state], lambda first, then: then[first])
    ends = costs.groupBy("chain").agg(F.max("place").alias("place"), F.lit(True).alias("state"))
    before = F.col("before")[0].cast("int")
    routes = leads.join(reached(earlier, "before"), here).drop("of", "at").join(reached(ends, "last"), here, "left").select(
        F.col("chain").alias("of"), F.col("place").alias("part"), before.alias("before"),
        F.get("step", before).cast("int").alias("after"), F.coalesce("last", F.lit(False)).alias("last"))
    return stretches.join(routes, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("part"))
                          ).select("conv_id", "stretch", "turns", "before", "after", "last").mapInArrow(
        repair, "conv_id long, stretch long, place int, turn long, role string, way string, text string")
