"""Tests for distributed running totals, quantiles and joins, forcing the large-data code paths."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.operators import profiling
from shelfspark.operators.lookups import join_lookup
from shelfspark.operators.ranking import compute_exact_quantiles, with_running_totals
from tests.support.builders import line, lines
from tests.support.compare import assert_rows_equal, assert_tables_equal, collect_tuples


def test_running_totals_accumulate_across_range_partitions(spark, many_partitions):
    df = spark.range(1000).selectExpr("id % 3 AS key", "id", "id % 7 - 3 AS amount")
    expected = []
    for key in range(3):
        ids = np.arange(key, 1000, 3)[::-1]
        totals = np.cumsum(ids % 7 - 3).tolist()
        expected += [
            (row_id, total, totals[-1]) for row_id, total in zip(ids.tolist(), totals)
        ]
    actual_df = with_running_totals(df, ["amount"], [F.desc("id")], ["key"])
    assert_rows_equal(
        actual_df.select("id", "running_amount", "overall_amount"), expected
    )


def test_quantiles_are_interpolated_linearly(spark, many_partitions):
    rng = np.random.default_rng(0)
    samples = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "mostly equal": [0.0] * 900 + rng.normal(size=101).tolist(),
        "all distinct": rng.lognormal(size=2002).tolist(),
    }
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    quantiles = {"low": 0.0, "q1": 0.25, "median": 0.5, "p95": 0.95, "high": 1.0}
    assert_rows_equal(
        compute_exact_quantiles(
            spark.createDataFrame(rows, "name STRING, value DOUBLE"),
            ["name"],
            quantiles,
        ),
        [
            (name, *np.quantile(values, list(quantiles.values())))
            for name, values in samples.items()
        ],
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_lookup_uses_salting_above_broadcast_limit(spark, many_partitions, how):
    skewed_df = spark.range(0, 9000, 1, 30).selectExpr(
        "if(id % 3 < 2, 1, nullif(id % 500, 5)) AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(
        skewed_df, lookup_df, ["key"], how, broadcast_limit_bytes=0, rows_per_task=100
    )
    assert_tables_equal(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 3000


def test_describe_handles_string_boolean_numeric_timestamp_and_null_columns(spark):
    df = lines(
        line(
            "b",
            time="1970-01-01 00:00:01.5",
            quantity=1,
            station=None,
            line_discount=None,
        ),
        line(
            "a", time="1970-01-01 00:00:03.5", quantity=4, station=None, line_discount=7
        ),
    ).select(
        "station",
        "product_code",
        "is_excise",
        "quantity",
        "line_discount",
        "transaction_datetime",
    )
    null_stats = (None,) * 7
    assert_rows_equal(
        profiling.describe(df),
        [
            ("station", 0, 0, None, None, *null_stats),
            ("product_code", 2, 2, "a", 1, *null_stats),
            ("is_excise", 2, 1, "false", 2, *null_stats),
            ("quantity", 2, None, None, None, 2.5, 4.5**0.5, 1.0, 1.75, 2.5, 3.25, 4.0),
            ("line_discount", 1, None, None, None, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
            (
                "transaction_datetime",
                2,
                None,
                None,
                None,
                2.5,
                None,
                1.5,
                2.0,
                2.5,
                3.0,
                3.5,
            ),
        ],
    )


def test_profiling_handles_empty_table(spark):
    assert collect_tuples(profiling.describe(lines()), "n") == [(0,)] * 12
    assert (
        collect_tuples(profiling.estimate_quartiles(lines()), "n", "q50")
        == [(0, None)] * 5
    )
    assert profiling.estimate_overview(lines()).count() == 0


def test_overview_distinguishes_null_station_from_rollup(spark):
    df = lines(
        line("A", station=None), line("A", "r2"), line("", "r2", "2025-02-01 08:00:00")
    )
    assert_rows_equal(
        profiling.estimate_overview(df)
        .filter("month_start IS NULL")
        .drop("month_start"),
        [
            ("station", None, 1, 1, 1),
            ("station", "02", 2, 1, 2),
            ("all", None, 3, 2, 2),
        ],
    )
