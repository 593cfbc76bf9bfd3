"""Exact and approximate counts and summary statistics for item lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType

from shelfspark.functions.formulas import with_expr_columns, named_exprs
from shelfspark.operators import cleaning
from shelfspark.operators.ranking import compute_exact_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# 2^15 registers give a standard error of 0.6% in a sketch of 32 KiB.
_SKETCH_BITS = 15


def summarise_stages(items: DataFrame, year: int) -> DataFrame:
    """Count lines and distinct files, receipts, products and days, before and after cleaning.

    Tracking whether each distinct value occurs in a clean line lets both stages be computed in a
    single pass over ``items``.
    """
    measures = {
        "n_files": "source_file",
        "n_receipts": "transaction_uid",
        "n_products": "product_code",
        "n_days": "CAST(to_date(transaction_datetime) AS STRING)",
    }
    value_counts = (
        cleaning.deduplicate_and_validate(items, year)
        .select(
            "copies", *named_exprs(kept="if(broken_rule IS NULL, 1, 0)", **measures)
        )
        .unpivot(["copies", "kept"], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .agg(*named_exprs(parsed="sum(copies)", clean="sum(kept)"))
    )

    def counts_expr(stage: str) -> str:
        n_lines = (
            f"coalesce(sum({stage}) FILTER (WHERE measure = 'n_files'), 0) AS n_lines"
        )
        distinct_counts = (
            f"count(value) FILTER (WHERE measure = '{name}' AND {stage} > 0) AS {name}"
            for name in measures
        )
        return f"struct('{stage}' AS stage, {n_lines}, {', '.join(distinct_counts)})"

    return value_counts.selectExpr(
        f"inline(array({counts_expr('parsed')}, {counts_expr('clean')}))"
    )


def _numeric_column_exprs(df: DataFrame) -> dict[str, str]:
    """Return SQL casts to double for numeric and timestamp columns (as epoch seconds)."""
    exprs = {}
    for field in df.schema:
        quoted_name = f"`{field.name}`"
        if isinstance(field.dataType, NumericType):
            exprs[field.name] = f"CAST({quoted_name} AS DOUBLE)"
        elif isinstance(field.dataType, TimestampNTZType):
            since_epoch = f"{quoted_name} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
            exprs[field.name] = f"CAST(CAST({since_epoch} AS DECIMAL(18, 6)) AS DOUBLE)"
    return exprs


def _unpivot_columns(
    df: DataFrame, exprs: dict[str, str], value_type: str
) -> DataFrame:
    """Unpivot the given columns into ``column_name`` and ``value`` rows."""
    structs = ", ".join(
        f"('{name}' AS name, {expr} AS value)" for name, expr in exprs.items()
    )
    return df.selectExpr(
        f"inline(CAST(array({structs}) AS ARRAY<STRUCT<column_name: STRING, value: {value_type}>>))"
    )


def _describe_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    string_exprs = {name: f"CAST(`{name}` AS STRING)" for name in columns}
    frequencies = (
        _unpivot_columns(df, string_exprs, "STRING")
        .groupBy("column_name", "value")
        .count()
    )
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    return frequencies.groupBy("column_name").agg(
        *named_exprs(
            n=f"sum(count) {non_null_filter}",
            n_unique="count(value)",
            top=f"(min(struct(-count, value)) {non_null_filter}).value",
            freq=f"max(count) {non_null_filter}",
        )
    )


def _describe_numeric(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    unpivoted = _unpivot_columns(df, exprs, "DOUBLE")
    timestamp_cols = [
        f.name for f in df.schema if isinstance(f.dataType, TimestampNTZType)
    ]
    statistics = unpivoted.groupBy("column_name").agg(
        *named_exprs(n="count(value)", mean="avg(value)"),
        F.when(
            ~F.col("column_name").isin(timestamp_cols), F.stddev_samp("value")
        ).alias("std"),
        *named_exprs(minimum="min(value)", maximum="max(value)"),
    )
    return statistics.join(
        compute_exact_quantiles(unpivoted, ["column_name"], QUARTILES),
        "column_name",
        "left",
    )


def describe(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column of ``df``, ignoring nulls.

    Numeric and timestamp columns get the mean, minimum, maximum and quartiles; numeric columns
    also get the sample standard deviation. Other columns get the distinct count and the mode.
    """
    numeric_exprs = _numeric_column_exprs(df)
    categorical_cols = [name for name in df.columns if name not in numeric_exprs]
    statistics = _describe_categorical(df, categorical_cols).unionByName(
        _describe_numeric(df, numeric_exprs), allowMissingColumns=True
    )
    all_columns = df.sparkSession.tvf.explode(F.lit(df.columns)).toDF("column_name")
    return all_columns.join(statistics, "column_name", "left").select(
        "column_name",
        F.zeroifnull("n").alias("n"),
        F.when(
            F.col("column_name").isin(categorical_cols), F.zeroifnull("n_unique")
        ).alias("n_unique"),
        *("top", "freq", "mean", "std", "minimum", *QUARTILES, "maximum"),
    )


def estimate_quartiles(df: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate quartiles of numeric and timestamp columns in one pass with mergeable sketches."""
    probabilities = ", ".join(map(str, QUARTILES.values()))
    estimates = (
        _unpivot_columns(df, _numeric_column_exprs(df), "DOUBLE")
        .groupBy("column_name")
        .agg(
            *named_exprs(
                n="count(value)",
                minimum="min(value)",
                quartiles=f"percentile_approx(value, array({probabilities}), {int(1 / rank_error)})",
                maximum="max(value)",
            )
        )
    )
    all_columns = df.sparkSession.tvf.explode(
        F.lit(list(_numeric_column_exprs(df)))
    ).toDF("column_name")
    return all_columns.join(estimates, "column_name", "left").selectExpr(
        "column_name",
        "zeroifnull(n) AS n",
        "minimum",
        *(f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)),
        "maximum",
    )


def estimate_overview(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct receipts and products by station and month, with roll-ups.

    HyperLogLog sketches are built once per station and month, then merged for the roll-ups.
    """
    sketches = lines.groupBy(
        "station", F.trunc("transaction_datetime", "month").alias("month_start")
    ).agg(
        *named_exprs(
            n_lines="count(*)",
            receipts=f"hll_sketch_agg(xxhash64(transaction_uid), {_SKETCH_BITS})",
            products=f"hll_sketch_agg(xxhash64(product_code), {_SKETCH_BITS})",
        )
    )
    rolled_up = sketches.cube("station", "month_start").agg(
        *named_exprs(
            rollup="grouping_id()",
            n_lines="sum(n_lines)",
            n_receipts="hll_sketch_estimate(hll_union_agg(receipts))",
            n_products="hll_sketch_estimate(hll_union_agg(products))",
        )
    )
    levels = "array('station_month', 'station', 'month', 'all')"
    return with_expr_columns(rolled_up, level=f"{levels}[rollup]").select(
        "level", "station", "month_start", "n_lines", "n_receipts", "n_products"
    )
