"""DuckDB reference SQL for the queries over clean lines."""

from shelfspark.queries.cleaning_sql import trim_sql
from shelfspark.schemas import FEATURES, PRODUCTS


def _totals_sql(
    lines_sql: str, key: str = "product_code", money: str = "BIGINT"
) -> str:
    """Return SQL that aggregates ``lines_sql`` into all totals and features, grouped by ``key``.

    Monetary totals are cast to the SQL type ``money``.
    """
    return f"""
        WITH sold AS (
            SELECT *, CAST(transaction_datetime AS DATE) AS day,
                count(*) OVER (PARTITION BY {key}, product_name) AS name_lines
            FROM ({lines_sql})),
        variation AS (
            SELECT {key}, coalesce(stddev_pop(units) / nullif(avg(units), 0), 0) AS monthly_cv
            FROM (SELECT {key}, sum(quantity) AS units FROM sold GROUP BY {key}, last_day(day))
            GROUP BY {key})
        SELECT {key},
            first(product_name ORDER BY name_lines DESC, product_name) AS product_name,
            CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
            CAST(sum(line_total) AS {money}) AS total_revenue,
            count(DISTINCT transaction_uid) AS transaction_count,
            CAST(coalesce(sum(line_discount), 0) AS {money}) AS total_discount,
            count(*) FILTER (line_discount > 0) AS discounted_lines,
            count(*) AS line_count,
            total_revenue / nullif(total_quantity_sold, 0) AS average_price,
            total_quantity_sold / transaction_count AS average_quantity_per_transaction,
            total_revenue / transaction_count AS revenue_per_transaction,
            count(DISTINCT day) AS active_days,
            any_value(monthly_cv) AS monthly_cv,
            discounted_lines / line_count AS discount_frequency,
            total_discount / line_count AS average_discount,
            transaction_count / (SELECT count(DISTINCT day) FROM sold) AS sales_frequency_per_day,
            date_diff('day', max(day), (SELECT max(day) FROM sold)) AS recency_days,
            coalesce(sum(quantity) FILTER (isodow(day) > 5) / nullif(total_quantity_sold, 0), 0)
                AS weekend_ratio,
            bool_or(is_excise) AS is_excise
        FROM sold JOIN variation USING ({key}) GROUP BY {key}
    """


def product_features_sql(lines_sql: str, money: str = "BIGINT") -> str:
    """Return SQL that builds the product feature table from the query ``lines_sql``."""
    return f"SELECT {', '.join(PRODUCTS.names)} FROM ({_totals_sql(lines_sql, money=money)})"


_LINES = "SELECT * FROM pos_lines"

PRODUCT_FEATURES = product_features_sql(_LINES)

AGGREGATE_PRODUCTS = f"""
    SELECT product_code, product_name, total_quantity_sold, total_revenue, transaction_count,
        total_discount, discounted_lines, line_count, is_excise, average_price
    FROM ({_totals_sql(_LINES)})
"""

TEMPORAL_FEATURES = f"""
    SELECT product_code, active_days, monthly_cv, recency_days, weekend_ratio
    FROM ({_totals_sql(_LINES)})
"""

PRODUCT_NAME_VARIANTS = """
    SELECT product_code, product_name, count(*) AS n_lines,
        n_lines / sum(n_lines) OVER product AS line_share,
        min(transaction_datetime) AS first_seen, max(transaction_datetime) AS last_seen,
        row_number() OVER (product ORDER BY n_lines DESC, product_name) = 1 AS is_dominant
    FROM pos_lines GROUP BY product_code, product_name
    WINDOW product AS (PARTITION BY product_code) QUALIFY count(*) OVER product > 1
"""

STATION_FEATURES = f"""
    SELECT station, product_code, {", ".join(FEATURES)}, is_excise
    FROM ({_totals_sql(_LINES, "station, product_code")})
"""

_LINES_UP_TO_EACH_MONTH_END = """
    SELECT * FROM pos_lines
    JOIN (SELECT DISTINCT last_day(transaction_datetime) AS month_end FROM pos_lines)
        ON CAST(transaction_datetime AS DATE) <= month_end
"""

MONTH_END_FEATURES = f"""
    SELECT product_code, month_end, {", ".join(FEATURES)}
    FROM ({_totals_sql(_LINES_UP_TO_EACH_MONTH_END, "product_code, month_end")})
"""

CHECK_CLEAN_LINES = f"""
    SELECT check_name, n_rows, n_violations, n_violations = 0 AS passed
    FROM (
        SELECT count(*) AS n_rows,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_lines)) AS no_duplicates,
            count(*) FILTER (
                transaction_uid IS NULL OR transaction_datetime IS NULL OR product_code IS NULL
                OR coalesce({trim_sql("product_name")}, '') = '' OR quantity IS NULL
                OR unit_price IS NULL OR line_total IS NULL) AS no_missing,
            count(*) FILTER (quantity <= 0) AS positive_quantity,
            count(*) FILTER (unit_price < 0 OR line_total < 0) AS no_negative_price,
            count(*) FILTER (year(transaction_datetime) <> 2025) AS in_analysis_year
        FROM pos_lines)
    UNPIVOT (n_violations FOR check_name IN (
        no_duplicates, no_missing, positive_quantity, no_negative_price, in_analysis_year))
"""


def _describe_categorical_sql(column: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n,
            count(*) AS n_unique, first(value ORDER BY n DESC, value) AS top, max(n) AS freq
        FROM (SELECT CAST({column} AS VARCHAR) AS value, count(*) AS n
              FROM pos_lines WHERE {column} IS NOT NULL GROUP BY value)
    """


def _describe_numeric_sql(column: str) -> str:
    is_timestamp = column == "transaction_datetime"
    return f"""
        SELECT '{column}' AS column_name, count(value) AS n, avg(value) AS mean,
            {"NULL" if is_timestamp else "stddev_samp(value)"} AS std, min(value) AS minimum,
            quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
            quantile_cont(value, 0.75) AS q75, max(value) AS maximum
        FROM (SELECT CAST({f"epoch({column})" if is_timestamp else column} AS DOUBLE) AS value
              FROM pos_lines)
    """


_CATEGORICAL_COLUMNS = "source_file station transaction_id transaction_uid product_code product_name is_excise"
_NUMERIC_COLUMNS = "quantity unit_price line_total line_discount transaction_datetime"

DESCRIBE_TRANSACTIONS = " UNION ALL BY NAME ".join(
    [
        *map(_describe_categorical_sql, _CATEGORICAL_COLUMNS.split()),
        *map(_describe_numeric_sql, _NUMERIC_COLUMNS.split()),
    ]
)
