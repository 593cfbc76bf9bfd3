"""Spark runtime helpers for checkpointing, partition sizing and parallel execution."""

import math
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

BROADCAST_LIMIT_BYTES = 64 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPLIT_BYTES = 128 << 20
_ROW_OVERHEAD_BYTES = 48
# The sizeInBytes that Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def local_options(spark: SparkSession) -> dict[str, str]:
    """Return config overrides for local mode, where 200 shuffle partitions only add overhead."""
    cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": cores} if is_local(spark) else {}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 2 MB, unless the session already sets a limit.

    Text data fills Spark's default 64 MB batches, and each task holds several copies in memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "2m")


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and gets a temporary folder. On a cluster that
    folder would be invisible to the other machines, so the setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfspark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{get_checkpoint_root(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count those matching ``condition`` in the same pass."""
    observation = Observation()
    result_df = materialize(
        rows.observe(observation, F.expr(f"count_if({condition}) AS count"))
    )
    return result_df, observation.get.get("count", 0)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it does not require a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def parallelism(rows: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return rows.sparkSession.sparkContext.defaultParallelism


def leaves_cores_idle(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a batch DataFrame estimated at under one input split per core."""
    if rows.isStreaming:
        return False
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes < parallelism(rows) * _SPLIT_BYTES


def estimate_partition_count(rows: DataFrame, target_bytes: int) -> int:
    """Estimate how many partitions of ``target_bytes`` the sources of ``rows`` need (minimum 1)."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return max(
        1,
        math.ceil(sum(size for size in sizes if size < _UNKNOWN_BYTES) / target_bytes),
    )


def can_broadcast(table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Scan ``table`` to estimate its size and return whether it is small enough to broadcast."""
    row_bytes_sql = f"octet_length(CAST(struct(*) AS STRING)) + {_ROW_OVERHEAD_BYTES}"
    return (
        table.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0] <= limit_bytes
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs do not wait on each other."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
