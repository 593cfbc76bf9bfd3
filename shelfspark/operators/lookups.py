"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark import runtime

_MAX_HOT_KEYS = 10_000
_ROWS_PER_TASK = 2_000_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_limit_bytes: int = runtime.BROADCAST_LIMIT_BYTES,
    rows_per_task: int = _ROWS_PER_TASK,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has one row per key; ``how`` is left or inner.

    The lookup table is broadcast if its measured size is within the limit. Otherwise hot keys are
    salted in proportion to their row counts, and only their lookup rows are replicated. Any other
    key has at most ``rows_per_task`` rows, or less than a ten-thousandth of all rows.
    """
    keys = list(keys)
    if runtime.can_broadcast(lookup_df, broadcast_limit_bytes):
        return df.join(F.broadcast(lookup_df), keys, how)

    hot_keys = runtime.materialize(
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_task).alias("n_salts"))
        .filter("n_salts > 1")
        .orderBy(F.desc("n_salts"))
        .limit(_MAX_HOT_KEYS)
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    # The partition ID spreads out duplicate rows and, unlike a random salt, is stable on retry.
    salt = F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_df, salted_lookup_df = (
        side.join(F.broadcast(hot_keys), keys, "left")
        .withColumn("salt", salt_expr)
        .drop("n_salts")
        for side, salt_expr in ((df, salt), (lookup_df, all_salts))
    )
    return salted_df.join(salted_lookup_df, [*keys, "salt"], how).drop("salt")


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row ``summary`` to every row using a scalar subquery."""
    return _with_struct_fields(df, summary.select(F.struct("*")).scalar())


def _with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    return df.withColumn("summary", struct_col).selectExpr(
        "* EXCEPT (summary)", "summary.*"
    )


def with_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each row's group ``summary``, such as scaling statistics, or nulls if there is no match.

    There are only two segment groups, so their summaries are passed as a single scalar subquery.
    Other keys, such as stations, grow in cardinality with the data and use ``join_lookup``.
    """
    if not keys:
        return with_summary(df, summary)
    if list(keys) == ["segment_group"]:
        map_entry = "struct(segment_group, struct(* EXCEPT (segment_group)))"
        summary_by_group = summary.selectExpr(
            f"map_from_entries(collect_list({map_entry}))"
        ).scalar()
        return _with_struct_fields(df, summary_by_group[F.col("segment_group")])
    return join_lookup(df, runtime.materialize(summary), keys)
