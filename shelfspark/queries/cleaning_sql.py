"""DuckDB reference SQL for the cleaning queries."""

# Matches a single Unicode whitespace character, in DuckDB's regex syntax.
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

LINE_COLUMNS = """source_file, station, transaction_id, transaction_uid, transaction_datetime,
    product_code, product_name, quantity, unit_price, line_total, line_discount, is_excise"""


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def _try_cast_sql(column: str, pattern: str, sql_type: str) -> str:
    trimmed = trim_sql(column)
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS {sql_type}) END"


def _parse_number_sql(column: str) -> str:
    return _try_cast_sql(column, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "DOUBLE")


_PARSED_TIMESTAMP = _try_cast_sql(
    "transaction_datetime",
    r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "TIMESTAMP",
)

# Every raw row after type casting, with its original values in "given" and any rejection reason.
_LINES_WITH_REJECTION_REASON = f"""
    SELECT *, CASE
        WHEN row_number() OVER (
            PARTITION BY {LINE_COLUMNS}
            ORDER BY given.transaction_datetime NULLS FIRST, given.product_name NULLS FIRST,
                given.quantity NULLS FIRST, given.unit_price NULLS FIRST,
                given.line_total NULLS FIRST, given.line_discount NULLS FIRST
        ) > 1 THEN 'duplicate'
        WHEN transaction_uid IS NULL OR transaction_datetime IS NULL OR product_code IS NULL
            OR coalesce(product_name, '') = '' OR quantity IS NULL OR unit_price IS NULL
            OR line_total IS NULL THEN 'missing'
        WHEN quantity <= 0 THEN 'invalid_quantity'
        WHEN unit_price < 0 OR line_total < 0 THEN 'invalid_price'
        WHEN year(transaction_datetime) <> 2025 THEN 'out_of_scope_year' END AS reason
    FROM (
        SELECT raw AS given, * REPLACE (
            {_PARSED_TIMESTAMP} AS transaction_datetime,
            {trim_sql("product_name")} AS product_name,
            {_parse_number_sql("quantity")} AS quantity,
            {_parse_number_sql("unit_price")} AS unit_price,
            {_parse_number_sql("line_total")} AS line_total,
            {_parse_number_sql("line_discount")} AS line_discount)
        FROM raw_lines raw)
"""

_CLEANING_COUNTS = """
    count(*) AS rows_in,
    count(*) FILTER (reason = 'duplicate') AS duplicates_removed,
    count(*) FILTER (reason = 'missing') AS missing_removed,
    count(*) FILTER (reason = 'invalid_quantity') AS invalid_quantity_removed,
    count(*) FILTER (reason = 'invalid_price') AS invalid_price_removed,
    count(*) FILTER (reason = 'out_of_scope_year') AS out_of_scope_year_removed,
    count(*) FILTER (reason IS NULL) AS rows_out
"""

CLEAN_TRANSACTIONS = f"""
    SELECT * EXCLUDE (given, reason) REPLACE (
        CAST(trunc(quantity) AS BIGINT) AS quantity,
        coalesce(lower({trim_sql("is_excise")}) IN ('true', '1', 'yes'), false) AS is_excise)
    FROM ({_LINES_WITH_REJECTION_REASON}) WHERE reason IS NULL
"""

CLEANING_REPORT = f"SELECT {_CLEANING_COUNTS} FROM ({_LINES_WITH_REJECTION_REASON})"

CLEANING_REPORT_BY_FILE = f"""
    SELECT *, rows_out = 0 AND out_of_scope_year_removed > 0 AS is_stray
    FROM (SELECT source_file, {_CLEANING_COUNTS} FROM ({_LINES_WITH_REJECTION_REASON}) GROUP BY source_file)
"""

REJECTED_LINES = f"SELECT unnest(given), reason FROM ({_LINES_WITH_REJECTION_REASON}) WHERE reason IS NOT NULL"

UNREADABLE_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, given.{name} AS value, count(*) AS n_rows
        FROM ({_LINES_WITH_REJECTION_REASON}) WHERE {name} IS NULL AND given.{name} IS NOT NULL GROUP BY value"""
    for name in (
        "transaction_datetime",
        "quantity",
        "unit_price",
        "line_total",
        "line_discount",
    )
)

TOP_REVENUE_FROM_RAW = f"""
    WITH clean AS ({CLEAN_TRANSACTIONS}),
    counted AS (
        SELECT *, count(*) OVER (PARTITION BY product_code, product_name) AS name_lines FROM clean)
    SELECT CAST(row_number() OVER (ORDER BY sum(line_total) DESC, product_code) AS INT) AS rank,
        product_code,
        first(product_name ORDER BY name_lines DESC, product_name) AS product_name,
        CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
        sum(line_total) AS total_revenue,
        count(DISTINCT transaction_uid) AS transaction_count
    FROM counted GROUP BY product_code ORDER BY rank LIMIT 15
"""
