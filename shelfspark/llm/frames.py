"""Shared DataFrame helpers for the corpus operators."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark import runtime
from shelfspark.llm import arrays
from shelfspark.operators import lookups

Slices = Iterator[Sequence[pa.Array]]

BROADCAST_LIMIT_BYTES = 32 << 20
_SMALL_INPUT_BYTES_PER_CORE = 4 << 20
_LARGE_TASK_BYTES = 128 << 20
_NARROW_ROWS_PER_TASK = 500_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def sanitise_text(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def coalesce_small_partitions(df: DataFrame) -> DataFrame:
    """Coalesce small partitions without a shuffle, for work that is faster in larger tasks."""
    n_partitions = max(
        runtime.parallelism(df), _estimate_size_bytes(df) // _LARGE_TASK_BYTES
    )
    return df.coalesce(min(n_partitions, 2**31 - 1))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Larger inputs already have enough partitions."""
    n_cores = runtime.parallelism(df)
    is_small = _estimate_size_bytes(df) < n_cores * _SMALL_INPUT_BYTES_PER_CORE
    return df.repartition(n_cores) if is_small else df


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[[Slices], Iterator[Sequence]],
    schema: str,
    slice_size: int = 1 << 20,
    slice_rows: int = 10_000,
) -> DataFrame:
    """Add or replace the columns in ``schema`` via an Arrow UDF, sending only ``inputs`` to Python.

    ``compute`` runs once per task. It receives the inputs in slices of bounded size (see
    ``arrays.slice_batches``) and yields the output columns for each slice.
    """
    runtime.limit_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = map(pa.RecordBatch.from_struct_array, batches)
        for columns in compute(
            arrays.slice_batches(record_batches, slice_size, slice_rows)
        ):
            typed_columns = [
                pa.array(values, field.type) for values, field in zip(columns, fields)
            ]
            yield pa.StructArray.from_arrays(typed_columns, fields=fields)

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_col = unique_column_name(df, "result")
    # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it for a downstream filter.
    result_df = df.withColumn(
        result_col, process_batches.asNondeterministic()(input_struct)
    )
    return result_df.withColumns(
        {n: F.col(result_col)[n] for n in result_type.names}
    ).drop(result_col)


def join_by_id(
    df: DataFrame, right_df: DataFrame, id_col: str, how: str = "left"
) -> DataFrame:
    """Join a materialized ``right_df`` by id, broadcasting it if small to avoid shuffling ``df``."""
    can_broadcast = runtime.can_broadcast(right_df, BROADCAST_LIMIT_BYTES)
    return df.join(F.broadcast(right_df) if can_broadcast else right_df, id_col, how)


def join_lookup_table(
    df: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a narrow ``df`` many-to-one on ``key`` with a materialized lookup table.

    Narrow rows are cheap to shuffle, with hot keys salted, so only a small table is broadcast.
    """
    return lookups.join_lookup(df, table, [key], how, BROADCAST_LIMIT_BYTES // 8)


def tasks_for(count: int, per_task: int = _NARROW_ROWS_PER_TASK) -> int:
    """Return the number of tasks needed for ``count`` items, with at most ``per_task`` in each."""
    return max(1, math.ceil(count / per_task))


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Write a narrow ``df`` to shared storage, count its rows and coalesce based on that count."""
    materialized, count = runtime.materialize_with_count(df)
    return materialized.coalesce(tasks_for(count)), count


def draw(id_col: str) -> Column:
    """Hash the id to a deterministic pseudorandom number between 0 and 1."""
    return F.xxhash64(id_col) / 2.0**64 + 0.5


def compute_sampling_cutoff(count: int, n_rows: int) -> float:
    """Estimate an upper bound on the ``count`` lowest ``draw`` values, to filter before ranking."""
    return (2 * count + 100) / max(n_rows, 1)


def sample_ids(df: DataFrame, id_col: str, count: int) -> DataFrame:
    """Return the ``count`` rows with the lowest id hashes, with a broadcast hint."""
    candidates = df.where(draw(id_col) <= compute_sampling_cutoff(count, df.count()))
    return F.broadcast(candidates.orderBy(draw(id_col), id_col).limit(count))


def sum_arrays(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``aggregate_partition`` to each partition and sum the resulting arrays element-wise."""

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = aggregate_partition(batches).astype(np.float64).ravel()
        yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    sums = (
        df.mapInArrow(emit_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(math.prod(shape))
    total[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return total.reshape(shape)


def deduplicate_by_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep the maximum row for each non-null id. Only rows with duplicate ids are shuffled."""
    id_counts = df.select(id_col).dropna().groupBy(id_col).count()
    duplicate_ids, n_duplicate_ids = materialize_and_count(
        id_counts.where("count > 1").drop("count")
    )
    if not n_duplicate_ids:
        return df
    duplicate_groups = join_by_id(df, duplicate_ids, id_col, "left_semi").groupBy(
        id_col
    )
    deduplicated = duplicate_groups.agg(
        F.max(F.struct(*df.columns)).alias("row")
    ).select("row.*")
    return deduplicated.unionByName(join_by_id(df, duplicate_ids, id_col, "left_anti"))


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and contains only finite numbers."""
    all_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return F.coalesce(all_finite & (F.size(vector) > 0), F.lit(False))
