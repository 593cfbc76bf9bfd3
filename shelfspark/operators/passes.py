"""Iterative aggregation over cached blocks of points, with a small state per group.

In each pass, ``tally`` computes a partial aggregate from a block and its group's state, ``merge``
combines the partial aggregates, and ``update`` applies the total to the state. States and
aggregates are NumPy arrays in plain containers. This is the only place that uses RDDs: a fit takes
dozens of short passes, and planning a query for each would cost more than the computation itself.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from operator import itemgetter
from types import SimpleNamespace
from typing import Any

from pyspark import RDD
from pyspark.sql import DataFrame, Row

from shelfspark import runtime
from shelfspark.operators.point_blocks import (
    Block,
    PointBlocks,
    TaskFn,
    choose_task_count,
)
from shelfspark.operators.scaling import SEGMENT_GROUP_KEYS

# An algorithm's state for one group. The group is included in each pass until it is ``done``.
GroupState = SimpleNamespace
AggregateFn = Callable[[Block, GroupState], Any]
MergeFn = Callable[[Any, Any], Any]
UpdateFn = Callable[[GroupState, Any], None]
BlockWithState = tuple[Block, GroupState]

_MERGE_FAN_IN = 64
_PASSES_PER_CHECKPOINT = 8


def merge_by_key(merge: MergeFn) -> MergeFn:
    """Return a function that merges two dicts, combining values of common keys with ``merge``."""
    return (
        lambda a, b: a | b | {key: merge(a[key], b[key]) for key in a.keys() & b.keys()}
    )


class BroadcastStates:
    """Driver-side segment group states. There are at most two, so they are sent in task closures."""

    def __init__(
        self, blocks: PointBlocks, groups: DataFrame, start: Callable[[Row], GroupState]
    ):
        self._blocks = blocks
        get_key = blocks.key_getter()
        self._states = {get_key(row): start(row) for row in groups.collect()}

    def step(self, tally: AggregateFn, merge: MergeFn, update: UpdateFn) -> bool:
        """Run one pass and return whether any group is still active."""
        active_states = {
            key: state for key, state in self._states.items() if not state.done
        }
        if not active_states:
            return False
        merge_groups = merge_by_key(merge)

        def aggregate_partition(
            blocks: Iterator[tuple[tuple, Block]],
        ) -> Iterator[dict]:
            totals = {}
            for (key, _), block in blocks:
                if key in active_states:
                    totals = merge_groups(
                        totals, {key: tally(block, active_states[key])}
                    )
            yield totals

        partial_aggregates = self._blocks.arrays().mapPartitions(aggregate_partition)
        depth = max(
            1, math.ceil(math.log(partial_aggregates.getNumPartitions(), _MERGE_FAN_IN))
        )
        for key, total in partial_aggregates.treeReduce(merge_groups, depth).items():
            update(active_states[key], total)
        return not all(state.done for state in active_states.values())

    def repeat(self, tally: AggregateFn, merge: MergeFn, update: UpdateFn) -> None:
        """Run passes until every group is done."""
        while self.step(tally, merge, update):
            pass

    def change(self, transform: Callable[[GroupState], GroupState]) -> None:
        """Replace each state with ``transform(state)``."""
        self._states = {key: transform(state) for key, state in self._states.items()}

    def results(self, report: TaskFn, output_schema: str) -> DataFrame:
        """Apply ``report`` to each state and return the resulting rows with their block keys."""
        schema, to_table = self._blocks.prepare(report, output_schema)
        tables = [to_table(key, state) for key, state in self._states.items()]
        rows = [tuple(row.values()) for table in tables for row in table.to_pylist()]
        return runtime.create_small_dataframe(
            self._blocks.rows.sparkSession, rows, schema
        ).coalesce(1)


class PartitionedStates:
    """Distributed states for any number of groups, such as stations, each shuffled to its blocks.

    A single-block group has no partial aggregates to merge. Its state is co-located with its block,
    and one task runs all of its passes lazily when results are requested. Only multi-block groups
    shuffle on every pass.
    """

    def __init__(
        self, blocks: PointBlocks, groups: DataFrame, start: Callable[[Row], GroupState]
    ):
        self._blocks = blocks
        self._passes = 0
        get_key = blocks.key_getter()
        groups = runtime.materialize(groups)
        arrays = blocks.arrays()
        single_block_groups = groups.filter("n_blocks = 1")
        multi_block_groups = groups.filter("n_blocks > 1")

        def init_states(groups_df: DataFrame) -> RDD:
            return groups_df.rdd.map(lambda row: (get_key(row), start(row)))

        def is_single_block(entry: tuple[tuple, Block]) -> bool:
            (key, _), _ = entry
            return key[-1] == 1

        single_block_arrays = arrays.filter(is_single_block).map(
            lambda entry: (entry[0][0], entry[1])
        )
        self._whole = single_block_arrays.join(
            init_states(single_block_groups), arrays.getNumPartitions()
        )
        self._states: RDD | None = None
        if n_points := multi_block_groups.selectExpr("sum(n_points)").first()[0]:
            self._tasks = choose_task_count(n_points, runtime.parallelism(groups))
            multi_block_arrays = arrays.filter(lambda entry: not is_single_block(entry))
            self._arrays = blocks.hold(multi_block_arrays.partitionBy(self._tasks))
            self._states = blocks.hold(
                init_states(multi_block_groups).partitionBy(self._tasks)
            )

    def step(self, tally: AggregateFn, merge: MergeFn, update: UpdateFn) -> None:
        """Run one pass."""
        self._whole = self._whole.mapValues(partial(_run_single_pass, tally, update))
        self._step_split_groups(tally, merge, update)

    def repeat(self, tally: AggregateFn, merge: MergeFn, update: UpdateFn) -> None:
        """Run passes until every group is done."""
        self._whole = self._whole.mapValues(partial(_run_until_done, tally, update))
        while self._step_split_groups(tally, merge, update):
            pass

    def _step_split_groups(
        self, tally: AggregateFn, merge: MergeFn, update: UpdateFn
    ) -> bool:
        """Run one pass over the multi-block groups and return whether any is still active."""
        if self._states is None:
            return False

        def replicate_state(entry: tuple[tuple, GroupState]) -> list[tuple]:
            key, state = entry
            return (
                []
                if state.done
                else [((key, block), state) for block in range(key[-1])]
            )

        def apply_update(pair: tuple[GroupState, Any]) -> GroupState:
            state, total = pair
            if total is not None:
                update(state, total)
            return state

        previous_states = self._states
        blocks_with_state = self._arrays.join(
            previous_states.flatMap(replicate_state).partitionBy(self._tasks),
            self._tasks,
        )
        partial_aggregates = blocks_with_state.map(
            lambda visit: (visit[0][0], tally(*visit[1]))
        )
        totals = partial_aggregates.reduceByKey(merge, self._tasks)
        updated_states = previous_states.leftOuterJoin(totals, self._tasks).mapValues(
            apply_update
        )
        self._states, self._passes = self._blocks.hold(updated_states), self._passes + 1
        if self._passes % _PASSES_PER_CHECKPOINT == 0:
            self._states.checkpoint()
        n_active = self._states.filter(lambda entry: not entry[1].done).count()
        previous_states.unpersist()
        return n_active > 0

    def change(self, transform: Callable[[GroupState], GroupState]) -> None:
        """Replace each state with ``transform(state)``."""
        self._whole = self._whole.mapValues(
            lambda visit: (visit[0], transform(visit[1]))
        )
        if self._states is not None:
            self._states = self._states.mapValues(transform)

    def results(self, report: TaskFn, output_schema: str) -> DataFrame:
        """Apply ``report`` to each state and return the resulting rows with their block keys."""
        schema, to_table = self._blocks.prepare(report, output_schema)
        states = self._whole.mapValues(itemgetter(1))
        if self._states is not None:
            states = states.union(self._states)
        rows = states.flatMap(lambda entry: to_table(*entry).to_pylist())
        return runtime.materialize(
            self._blocks.rows.sparkSession.createDataFrame(rows, schema)
        )


def _run_single_pass(
    tally: AggregateFn, update: UpdateFn, visit: BlockWithState
) -> BlockWithState:
    block, state = visit
    if not state.done:
        update(state, tally(block, state))
    return visit


def _run_until_done(
    tally: AggregateFn, update: UpdateFn, visit: BlockWithState
) -> BlockWithState:
    while not visit[1].done:
        _run_single_pass(tally, update, visit)
    return visit


GroupStates = BroadcastStates | PartitionedStates


def init_group_states(
    blocks: PointBlocks, groups: DataFrame, start: Callable[[Row], GroupState]
) -> GroupStates:
    """Initialize the states by calling ``start`` on each row of ``groups``, which has the block keys.

    The keys only determine where the states are stored. The computation is the same in both cases.
    """
    states_cls = (
        BroadcastStates
        if blocks.keys[:-1] == list(SEGMENT_GROUP_KEYS)
        else PartitionedStates
    )
    return states_cls(blocks, groups, start)
