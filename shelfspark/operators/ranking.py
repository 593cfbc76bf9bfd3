"""Ranks, running totals and exact quantiles that never sort a whole table in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.functions.formulas import named_exprs


def rank_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows sorted by ``order_by``, with a 1-based ``rank``.

    Each partition selects its local top rows, so only those are shuffled to the ranking task.
    """
    top_rows = (
        df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn(
        "rank", (F.monotonically_increasing_id() + 1).cast("int")
    )


def with_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column | str],
    keys: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum ``running_<col>`` and the total ``overall_<col>`` per ``keys``.

    ``order_by`` must have no ties. Rows are range-partitioned and materialized to fix the sampled
    boundaries. Each partition then computes a local cumulative sum, offset by the total of the
    preceding partitions. The cross-partition window processes only one row per range.
    """
    range_keys = [*keys, "range_no"]
    partitioned = runtime.materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    range_window = Window.partitionBy(*keys).orderBy("range_no")
    preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    offsets = partitioned.groupBy(*range_keys).agg(
        *(
            F.sum(F.sum(name)).over(preceding_ranges).alias(f"running_{name}")
            for name in value_cols
        ),
        *(
            F.sum(F.sum(name)).over(all_ranges).alias(f"overall_{name}")
            for name in value_cols
        ),
    )
    running_totals = {
        f"running_{name}": F.zeroifnull(f"running_{name}")
        + F.sum(name).over(local_window)
        for name in value_cols
    }
    return (
        partitioned.join(offsets, range_keys)
        .withColumns(running_totals)
        .drop("range_no")
    )


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles of ``value`` per ``keys``, one column per entry of ``quantiles``.

    Quantile p is interpolated linearly at position p(n - 1) of the sorted non-null values.
    Spark's ``percentile`` gives the same result, but holds all of a group's values in one task.
    """
    value_counts = (
        df.filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(*named_exprs(n="count(*)"))
    )
    cumulative_counts = with_running_totals(value_counts, ["n"], ["value"], keys)

    def quantile_expr(probability: float) -> str:
        position = f"{probability}D * (overall_n - 1)"
        lower = f"min(value) FILTER (WHERE running_n > floor({position}))"
        upper = f"min(value) FILTER (WHERE running_n > ceil({position}))"
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    exprs = {
        name: quantile_expr(probability) for name, probability in quantiles.items()
    }
    return cumulative_counts.groupBy(*keys).agg(*named_exprs(**exprs))
