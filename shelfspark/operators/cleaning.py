"""Clean raw line items and report on every rejected row.

The steps are, in order: coerce numbers and timestamps, deduplicate, and validate. An invalid row is
attributed to the first rule in ``REJECTION_REASONS`` that it violates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.coercion import (
    coerce_boolean,
    coerce_number,
    coerce_timestamp,
)
from shelfspark.functions.formulas import with_expr_columns, named_exprs
from shelfspark.functions.text import trim

REJECTION_REASONS = (
    "missing",
    "invalid_quantity",
    "invalid_price",
    "out_of_scope_year",
)

_NUMERIC_COLUMNS = ("quantity", "unit_price", "line_total", "line_discount")
_REQUIRED_COLUMNS = (
    "transaction_uid",
    "transaction_datetime",
    "product_code",
    "product_name",
    "quantity",
    "unit_price",
    "line_total",
)
_CHECK_NAMES = (
    "no_missing",
    "positive_quantity",
    "no_negative_price",
    "in_analysis_year",
)
_COPIES_PER_CHUNK = 10_000


def in_year_expr(year: int) -> str:
    """Return a SQL predicate for sales in ``year``, as a timestamp range to allow pushdown."""
    start, end = (f"TIMESTAMP_NTZ '{y:04d}-01-01 00:00:00'" for y in (year, year + 1))
    return f"transaction_datetime >= {start} AND transaction_datetime < {end}"


def _violation_conditions(year: int) -> tuple[str, ...]:
    """Return the SQL predicates that reject a coerced row, in ``REJECTION_REASONS`` order."""
    return (
        " OR ".join(
            [*(f"{name} IS NULL" for name in _REQUIRED_COLUMNS), "product_name = ''"]
        ),
        "quantity <= 0",
        "unit_price < 0 OR line_total < 0",
        f"NOT ({in_year_expr(year)})",
    )


def first_violated_rule(year: int) -> Column:
    """Return the ``REJECTION_REASONS`` index of a coerced row's first violation, or null."""
    cases = (
        f"WHEN {condition} THEN {rule_index}"
        for rule_index, condition in enumerate(_violation_conditions(year))
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def coerce_types(raw: DataFrame) -> DataFrame:
    """Trim the product name and parse timestamps and numbers. Unparseable values become null.

    The excise flag is left unchanged, so rows that encode it differently are not duplicates.
    """
    return raw.withColumns(
        {
            "product_code": F.col("product_code").cast("string"),
            "product_name": trim("product_name"),
            "transaction_datetime": coerce_timestamp(raw, "transaction_datetime"),
            **{name: coerce_number(raw, name) for name in _NUMERIC_COLUMNS},
        }
    )


def deduplicate_and_validate(raw: DataFrame, year: int) -> DataFrame:
    """Coerce and deduplicate rows, adding each row's ``copies`` count and ``broken_rule``.

    This is the only shuffle in cleaning, and duplicates are combined map-side. The rule is computed
    as an aggregate so that filters on it are not pushed down, which would repeat the coercion.
    """
    return (
        coerce_types(raw)
        .groupBy(*raw.columns)
        .agg(
            F.count("*").alias("copies"),
            F.min(first_violated_rule(year)).alias("broken_rule"),
        )
    )


def select_valid_lines(validated: DataFrame) -> DataFrame:
    """Return rows that passed validation, with integer quantities and a boolean excise flag."""
    return (
        validated.filter("broken_rule IS NULL")
        .drop("copies", "broken_rule")
        .withColumns(
            {
                "quantity": F.col("quantity").cast("bigint"),
                "is_excise": coerce_boolean(validated, "is_excise"),
            }
        )
    )


def clean_lines(raw: DataFrame, year: int) -> DataFrame:
    """Return the deduplicated, complete and valid lines for ``year``.

    Numeric amounts keep their type; string amounts are cast to double.
    """
    return select_valid_lines(deduplicate_and_validate(raw, year))


def report_aggregates(is_distinct: str = "true") -> list[Column]:
    """Return the cleaning report's aggregates over the output of ``deduplicate_and_validate``.

    Rows that do not satisfy ``is_distinct`` only contribute their ``copies`` to the input count.
    """
    rows_in = "coalesce(sum(copies), 0)"
    removed_counts = {
        f"{reason}_removed": f"count_if({is_distinct} AND broken_rule = {rule_index})"
        for rule_index, reason in enumerate(REJECTION_REASONS)
    }
    return named_exprs(
        rows_in=rows_in,
        duplicates_removed=f"{rows_in} - count_if({is_distinct})",
        **removed_counts,
        rows_out=f"count_if({is_distinct} AND broken_rule IS NULL)",
    )


def cleaning_report(raw: DataFrame, year: int) -> DataFrame:
    """Return a single row with counts of input rows, rows removed per rule and output rows."""
    return deduplicate_and_validate(raw, year).agg(*report_aggregates())


def cleaning_report_by_file(raw: DataFrame, year: int) -> DataFrame:
    """Return the cleaning report per source file.

    ``is_stray`` flags files that have lines from other years and no valid lines.
    """
    counts = (
        deduplicate_and_validate(raw, year)
        .groupBy("source_file")
        .agg(*report_aggregates())
    )
    return with_expr_columns(
        counts, is_stray="rows_out = 0 AND out_of_scope_year_removed > 0"
    )


def rejected_lines(raw: DataFrame, year: int) -> DataFrame:
    """Return every rejected row with its original values and rejection ``reason``.

    Among rows that are equal after coercion, the first by raw value is validated and the rest are
    marked ``duplicate``. Identical rows are shuffled as one row with a count, then exploded in
    repartitioned chunks so that a heavily duplicated row does not cause skew.
    """
    raw_counts = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    coerced = coerce_types(raw_counts.withColumn("given", F.struct(*raw.columns)))
    is_first = (
        F.row_number().over(Window.partitionBy(*raw.columns).orderBy("given")) == 1
    )
    reason_counts_expr = """inline(array(
        struct('duplicate' AS reason, copies - goes_on AS n_rows),
        struct(rule_reason AS reason, goes_on AS n_rows)))"""
    chunk_size = _COPIES_PER_CHUNK
    return (
        coerced.withColumn("goes_on", is_first.cast("bigint"))
        .withColumn(
            "rule_reason",
            F.get(F.lit(list(REJECTION_REASONS)), first_violated_rule(year)),
        )
        .selectExpr("given", reason_counts_expr)
        .filter("reason IS NOT NULL AND n_rows > 0")
        .selectExpr(
            "*", f"explode(sequence(0, n_rows - 1, {chunk_size})) AS chunk_start"
        )
        .repartition("given", "chunk_start")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({chunk_size}, n_rows - chunk_start))) AS copy_no",
        )
        .select("given.*", "reason")
    )


def unreadable_values(raw: DataFrame) -> DataFrame:
    """Count the rows for each unparseable value in the numeric and timestamp columns.

    A frequent failure, such as a decimal comma, suggests an export setting that is easy to fix.
    """
    parsed_columns = {name: coerce_number(raw, name) for name in _NUMERIC_COLUMNS}
    parsed_columns["transaction_datetime"] = coerce_timestamp(
        raw, "transaction_datetime"
    )
    failures = (
        F.when(parsed.isNull(), raw[name].cast("string"))
        for name, parsed in parsed_columns.items()
    )
    failures_by_column = F.map_from_arrays(
        F.lit(list(parsed_columns)), F.array(*failures)
    )
    return (
        raw.select(F.explode(failures_by_column).alias("column_name", "value"))
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(*named_exprs(n_rows="count(*)"))
    )


def check_clean_lines(lines: DataFrame, year: int) -> DataFrame:
    """Check a typed table against each cleaning rule independently, returning one row per check."""
    deduplicated = lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))
    violations = {
        "no_duplicates": "coalesce(sum(copies - 1), 0)",
        **{
            name: f"coalesce(sum(copies) FILTER (WHERE {condition}), 0)"
            for name, condition in zip(
                _CHECK_NAMES, _violation_conditions(year), strict=True
            )
        },
    }
    checks = (
        deduplicated.withColumn("product_name", trim("product_name"))
        .agg(*named_exprs(n_rows="coalesce(sum(copies), 0)", **violations))
        .unpivot("n_rows", list(violations), "check_name", "n_violations")
    )
    return checks.selectExpr(
        "check_name", "n_rows", "n_violations", "n_violations = 0 AS passed"
    )
