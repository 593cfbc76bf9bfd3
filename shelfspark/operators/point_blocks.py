"""Points cut into bounded blocks that stay in place while an algorithm passes over them."""

import pickle
from collections.abc import Callable, Iterable, Sequence
from operator import itemgetter
from types import SimpleNamespace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark import runtime
from shelfspark.functions.formulas import with_expr_columns, named_exprs
from shelfspark.operators import kernels
from shelfspark.operators.lookups import with_group_summary

# Rows as one NumPy array per column.
Batch = dict[str, np.ndarray]

# One block as arrays: ``points``, ``weights``, ``draws``, and each label column under its name.
Block = SimpleNamespace

# What a task runs: it yields its result in batches.
TaskFn = Callable[..., Iterable[Batch]]

# A group gets small blocks until it has this many, and from then on blocks grow to the full size.
_SMALL_BLOCK_SIZE = 1_024
_SMALL_BLOCKS_PER_GROUP = 32
_FULL_BLOCK = 131_072

_MIN_POINTS_PER_CORE = 1_024
_MIN_POINTS_PER_EXTRA_TASK = 8_192
_TASKS_PER_CORE = 4


class PointBlocks:
    """The distinct points of every group, weighted by their products and cached in blocks.

    Equal points are merged before the shuffle, and a group has as many blocks as its size calls
    for. So neither a large group nor a much repeated point loads one task. Below the cache lies a
    checkpoint, from which a lost executor's blocks are rebuilt.

    Small groups are cut too, so that they occupy all cores. With ``many_groups`` the groups
    themselves do that, and one that fits into a full block stays whole.

    Use it in a ``with`` statement, which releases the cache.

    Attributes:
        rows: ``keys``, ``labels``, ``block``, ``point``, ``weight`` and ``draw``, a seeded hash of
            the point that makes random choices independent of the row order.
        groups: ``keys``, and the group's ``n_points`` and ``n_products``.
        keys: The group columns and, last, ``n_blocks``. Results keep it, so that they can be sent
            back to the blocks without a join.
    """

    def __init__(
        self,
        points: DataFrame,
        keys: Sequence[str],
        seed: int = 0,
        labels: Sequence[str] = (),
        many_groups: bool = False,
    ) -> None:
        self.keys = [*keys, "n_blocks"]
        self._labels = list(labels)
        distinct, size = runtime.materialize_with_count(
            points.groupBy(*keys, *labels, "point").agg(
                *named_exprs(weight="DOUBLE(count(*))")
            )
        )
        small_blocks = (
            f"least(ceil(count(*) / {_SMALL_BLOCK_SIZE}), {_SMALL_BLOCKS_PER_GROUP})"
        )
        if many_groups:
            small_blocks = f"if(count(*) <= {_FULL_BLOCK}, 1, {small_blocks})"
        self.groups = distinct.groupBy(*keys).agg(
            *named_exprs(
                n_blocks=f"INT(greatest(ceil(count(*) / {_FULL_BLOCK}), {small_blocks}))",
                n_points="count(*)",
                n_products="sum(weight)",
            )
        )
        # Hashing single-precision coordinates hides rounding noise that depends on the row order.
        coarse = "CAST(point AS ARRAY<FLOAT>)"
        self.rows = with_expr_columns(
            with_group_summary(distinct, self.groups.select(*self.keys), keys),
            block=f"pmod(hash({coarse}), n_blocks)",
            draw=f"xxhash64({coarse}, {seed:d}L)",
        )
        self._tasks = choose_task_count(size, runtime.parallelism(points))
        self._arrays: RDD | None = None
        self._held: list[RDD] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exception: object) -> None:
        for cached in self._held:
            if cached.is_cached:
                cached.unpersist()

    def hold(self, cached: RDD) -> RDD:
        """Cache an RDD, in memory or else on disk, until the ``with`` statement ends."""
        self._held.append(cached.persist(StorageLevel.MEMORY_AND_DISK))
        return cached

    def key_getter(self) -> Callable[[Row], tuple]:
        """A function that tasks can use to read a row's ``keys``."""
        return itemgetter(*self.keys)

    def arrays(self) -> RDD:
        """Each cached ``Block``, after the pair of its group's keys and its number."""
        if self._arrays is None:
            names = {"point": "points", "weight": "weights", "draw": "draws"}
            names |= {name: name for name in self._labels}
            key_of = self.key_getter()

            def pack(rows: pa.Table) -> Iterable[Batch]:
                columns = dict(
                    zip(names.values(), kernels.columns(rows.sort_by("draw"), *names))
                )
                content = np.array([pickle.dumps(Block(**columns))], object)
                yield {"block": rows["block"][:1].to_numpy(), "content": content}

            packed = self.apply(
                self.rows, ["block"], pack, "block INT, content BINARY"
            ).rdd
            self._arrays = self.hold(
                packed.map(
                    lambda row: ((key_of(row), row.block), pickle.loads(row.content))
                )
            )
        return self._arrays

    def apply(
        self, rows: DataFrame, by: Sequence[str], task: TaskFn, returns: str
    ) -> DataFrame:
        """Run ``task`` on the ``rows`` of each group and ``by``, which must be few."""
        schema, as_table = self.prepare(task, returns)
        # The number of partitions is fixed, as adaptive execution sees few bytes and not the work.
        grouped = rows.repartition(self._tasks, *self.keys, *by).groupBy(
            *self.keys, *by
        )
        return grouped.applyInArrow(lambda key, table: as_table(key, table), schema)

    def prepare(
        self, task: TaskFn, returns: str
    ) -> tuple[StructType, Callable[..., pa.Table]]:
        """The schema of ``keys`` and ``returns``, and ``task`` as a function that fills it."""
        keys = self.keys
        key_fields = [self.rows.schema[name] for name in keys]
        schema = StructType([*key_fields, *StructType.fromDDL(returns)])
        arrow_schema = to_arrow_schema(schema)

        def run(key: tuple, given: object) -> pa.Table:
            batches = []
            for batch in task(given):
                columns = {
                    name: kernels.to_arrow(array) for name, array in batch.items()
                }
                count = len(next(iter(columns.values())))
                columns |= {
                    name: pa.repeat(value, count) for name, value in zip(keys, key)
                }
                batches.append(pa.RecordBatch.from_pydict(columns, arrow_schema))
            return pa.Table.from_batches(batches, arrow_schema).combine_chunks()

        return schema, run


def choose_task_count(n_points: int, cores: int) -> int:
    """Hashing deals out blocks unevenly, so a core gets several tasks once there is enough work."""
    return max(
        min(cores, n_points // _MIN_POINTS_PER_CORE + 1),
        min(cores * _TASKS_PER_CORE, n_points // _MIN_POINTS_PER_EXTRA_TASK),
        n_points // _FULL_BLOCK,
    )
