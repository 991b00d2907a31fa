"""Work along long chains of rows, such as the turns of one conversation.

A chain may hold a large share of all rows, so no task ever gathers one whole:
rows are numbered by counts of sorted partitions, and what one step hands to the
next is found by combining many steps into one, level by level.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notecast.llm.batches import staged

FAN = 1024  # steps that are combined into one
NEVER = 1 << 40  # the cost of what is not possible


def with_ties(rows: DataFrame) -> DataFrame:
    """Rows of stored files with a column that tells equal ones apart."""
    return rows.withColumn("tie", F.xxhash64(F.monotonically_increasing_id()))


def numbered(rows: DataFrame, key: str, order: Sequence[str], weight: str | None = None) -> DataFrame:
    """The rows with their ``number`` among those of the same ``key``, from 0, in ``order`` (nulls first).

    With ``weight``, a column of positive numbers, ``number`` is the sum of the
    weights before the row. Rows are dealt to partitions by order, counted in
    each, and moved on by the counts of the partitions before. Equal rows are
    parted by a column ``tie``, so they may lie in several partitions. Rows that
    have been shuffled must bring one that does not change if a task is repeated.
    """
    names = [name for name in rows.columns if name != "tie"]
    dealt = staged((rows if "tie" in rows.columns else with_ties(rows)).repartitionByRange(key, *order, "tie").withColumn("part", F.spark_partition_id()))
    amount = F.col(weight) if weight else F.lit(1)
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(key, "part").agg(F.sum(amount).alias("amount")).select(
        F.col(key).alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("amount").over(before), F.lit(0)).alias("offset"))
    within = F.sum(amount).over(Window.partitionBy(key, "part").orderBy(*order, "tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - amount
    return dealt.withColumn("within", within).join(
        offsets, F.col(key).eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))).select(
        *names, (F.col("offset") + F.col("within")).alias("number"))


def carried(steps: DataFrame, start: Sequence[int], apply: Callable[[np.ndarray, np.ndarray], np.ndarray],
            combine: Callable[[np.ndarray, np.ndarray], np.ndarray], backwards: bool = False) -> DataFrame:
    """What reaches each step of a chain: ``chain``, ``place`` and ``state``.

    ``steps`` has ``chain`` (long or null), ``place`` (0, 1, 2, ...) and ``step``
    (array<long>). ``start`` reaches the first step; ``apply(state, step)`` is
    what leaves a step, and ``combine(a, b)`` is one step that does what ``a``
    and then ``b`` do. ``backwards`` starts at the last place.
    """
    begin = F.array(*(F.lit(int(x)).cast("long") for x in start))
    if not steps.agg(F.max("place")).first()[0]:
        return steps.select("chain", "place", begin.alias("state"))
    groups = staged(steps.groupBy("chain", F.floor(F.col("place") / FAN).alias("group")).agg(
        F.sort_array(F.collect_list(F.struct("place", "step")), asc=not backwards).alias("steps")))

    def whole(batches):
        for batch in batches:
            done = []
            for found in batch.column("steps").to_pylist():
                total = np.array(found[0]["step"], np.int64)
                for step in found[1:]:
                    total = combine(total, np.array(step["step"], np.int64))
                done.append(total.tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("chain"), batch.column("group"), pa.array(done, pa.list_(pa.int64()))],
                ["chain", "place", "step"])

    def walk(batches):
        for batch in batches:
            chains, places, states = [], [], []
            for chain, found, state in zip(*(batch.column(name).to_pylist() for name in ("chain", "steps", "state"))):
                state = np.array(state, np.int64)
                for step in found:
                    chains.append(chain)
                    places.append(step["place"])
                    states.append(state.tolist())
                    state = apply(state, np.array(step["step"], np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(chains, pa.int64()), pa.array(places, pa.int64()), pa.array(states, pa.list_(pa.int64()))],
                ["chain", "place", "state"])

    reached = carried(groups.mapInArrow(whole, "chain long, place long, step array<long>"), start, apply, combine,
                      backwards).withColumnsRenamed({"chain": "of", "place": "at"})
    return groups.join(reached, F.col("chain").eqNullSafe(F.col("of")) & (F.col("group") == F.col("at"))).select(
        "chain", "steps", "state").mapInArrow(walk, "chain long, place long, state array<long>")


def best_costs(costs: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Least costs from each state before a step, given those after it and the step's costs by both states."""
    return np.minimum((step.reshape(len(costs), -1) + costs).min(1), NEVER)


def joined_costs(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Costs of two neighbouring steps in one, the later one given first."""
    size = round(len(later) ** 0.5)
    return np.minimum((earlier.reshape(size, size, 1) + later.reshape(size, size)).min(1), NEVER).ravel()
