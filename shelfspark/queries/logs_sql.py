"""DuckDB reference SQL for the log queries, using window functions over numbered lines."""

from shelfspark.queries.cleaning_sql import LINE_COLUMNS, WHITESPACE_PATTERN, trim_sql
from shelfspark.queries.lines_sql import product_features_sql


def _regex_literal(pattern: str) -> str:
    return (
        "'"
        + pattern.replace(r"\s", WHITESPACE_PATTERN).replace(
            r"\S", f"[^{WHITESPACE_PATTERN[1:]}"
        )
        + "'"
    )


# Regex patterns for the receipt line formats that tills print.
_HEADER_PATTERN = _regex_literal(r"^\s*:\s*(\d\d-\d\d-\d\d/\d\d:\d\d:\d\d)\s+(\S+)")
_NAME_PATTERN = _regex_literal(r"^\s*(\d+)\s+(\S.*)$")
_QUANTITY_PATTERN = _regex_literal(
    r"^\s*#\s+(\d+)\s+([\d.]+)\s+([\d.]+)\s+([\d.]+)\s*$"
)
_PROMOTION_PATTERN = _regex_literal(r"Potongan\s*:\s*\d+\s*x\s*-?[\d.]+\s+-?([\d.]+)")
_TOTAL_PATTERN = _regex_literal(r"^\s*TOTAL(?: BELANJA)?\s*:\s*(-?)([\d.]+)\s*$")

_LINE_BREAK_PATTERN = r"\r\n|[\n-\r\x1c-\x1e\x{85}\x{2028}\x{2029}]"
_IS_LOG = "(suffix(path, '.TXT') AND NOT contains(path, '/'))"
_STATION = "split_part(path[:-5], '-', 1)"

# The bytes that Latin-1 and Windows-1252 decode differently, and their characters in each encoding.
_CP1252_BYTES = [
    byte for byte in range(0x80, 0xA0) if bytes([byte]).decode("cp1252", "ignore")
]
_LATIN_1_CHARS = " || ".join(f"chr({byte})" for byte in _CP1252_BYTES)
_CP1252_CHARS = " || ".join(
    f"chr({ord(char)})" for char in bytes(_CP1252_BYTES).decode("cp1252")
)


def _extract_amount_sql(pattern: str, group_index: int) -> str:
    return f"CAST('0' || replace(regexp_extract(line, {pattern}, {group_index}), '.', '') AS BIGINT)"


def _texts(files_sql: str) -> str:
    return f"""
        SELECT path,
            CASE WHEN utf_8 IS NOT NULL THEN 'utf-8'
                 WHEN list_has_any(bytes, ['81', '8D', '8F', '90', '9D']) THEN 'latin-1'
                 ELSE 'cp1252' END AS encoding,
            array_to_string([chr(CAST('0x' || byte AS INT)) FOR byte IN bytes], '') AS latin_1,
            CASE encoding WHEN 'utf-8' THEN utf_8 WHEN 'latin-1' THEN latin_1
                ELSE translate(latin_1, {_LATIN_1_CHARS}, {_CP1252_CHARS}) END AS text
        FROM (
            SELECT path, TRY(decode(content)) AS utf_8,
                regexp_extract_all(hex(content), '..') AS bytes
            FROM ({files_sql}) WHERE {_IS_LOG} AND content IS NOT NULL)
    """


def _classified_lines_sql(files_sql: str) -> str:
    """Return SQL that labels each line with its class, receipt header and block's starting line."""
    return f"""
        WITH split AS (
            SELECT path, regexp_split_to_array(text, '{_LINE_BREAK_PATTERN}') AS parts
            FROM ({_texts(files_sql)})),
        numbered AS (
            SELECT path, unnest(parts) AS line, unnest(range(1, len(parts) + 1)) AS line_no,
                len(parts) AS n_parts
            FROM split),
        classified AS (
            SELECT path, CAST(line_no AS INT) AS line_no, line,
                CASE WHEN regexp_matches(line, {_HEADER_PATTERN}) THEN 'header'
                     WHEN regexp_matches(line, {_QUANTITY_PATTERN}) THEN 'quantity'
                     WHEN regexp_matches(line, {_PROMOTION_PATTERN}) THEN 'promotion'
                     ELSE 'other' END AS line_class
            FROM numbered WHERE line_no < n_parts OR line <> ''),
        placed AS (
            SELECT *, lag(line) OVER so_far AS above,
                max(line_no) FILTER (line_class = 'header') OVER so_far AS header_no,
                max(line_no) FILTER (line_class IN ('header', 'quantity')) OVER so_far AS block_no,
                last_value(if(line_class = 'header', line, NULL) IGNORE NULLS) OVER so_far AS header
            FROM classified WINDOW so_far AS (PARTITION BY path ORDER BY line_no))
        SELECT *, path AS source_file,
            regexp_extract(header, {_HEADER_PATTERN}, 2) AS transaction_id,
            try_strptime(regexp_extract(header, {_HEADER_PATTERN}, 1), '%d-%m-%y/%H:%M:%S')
                AS transaction_datetime,
            CASE line_class WHEN 'quantity' THEN {_extract_amount_sql(_QUANTITY_PATTERN, 4)}
                            WHEN 'promotion' THEN {_extract_amount_sql(_PROMOTION_PATTERN, 1)} END AS amount,
            line_class = 'quantity' AND header IS NOT NULL AND regexp_matches(above, {_NAME_PATTERN})
                AS is_item
        FROM placed
    """


def _items_with_position_sql(files_sql: str) -> str:
    return f"""
        SELECT source_file, {_STATION} AS station, transaction_id,
            source_file || '::' || transaction_id AS transaction_uid, transaction_datetime,
            regexp_extract(above, {_NAME_PATTERN}, 1) AS product_code,
            {trim_sql("regexp_replace(name, '[*][*]$', '')")} AS product_name,
            {_extract_amount_sql(_QUANTITY_PATTERN, 1)} AS quantity,
            {_extract_amount_sql(_QUANTITY_PATTERN, 2)} AS unit_price,
            amount - promotions AS line_total,
            {_extract_amount_sql(_QUANTITY_PATTERN, 3)} + promotions AS line_discount,
            suffix(name, '**') AS is_excise, line_no, header_no
        FROM (
            SELECT *, {trim_sql(f"regexp_extract(above, {_NAME_PATTERN}, 2)")} AS name,
                CAST(sum(if(line_class = 'promotion', amount, 0))
                     OVER (PARTITION BY path, block_no) AS BIGINT) AS promotions
            FROM ({_classified_lines_sql(files_sql)}))
        WHERE is_item
    """


def _items(files_sql: str) -> str:
    return f"SELECT {LINE_COLUMNS} FROM ({_items_with_position_sql(files_sql)})"


def _clean_items_sql(items_sql: str) -> str:
    return f"""
        SELECT DISTINCT * FROM ({items_sql})
        WHERE product_name <> '' AND quantity > 0 AND line_total >= 0
            AND year(transaction_datetime) = 2025
    """


_LOGS = "SELECT path, content FROM receipt_logs"

_LATEST_UPLOADS = f"""
    SELECT *, count(DISTINCT upload_id) OVER (PARTITION BY path) AS n_uploads
    FROM log_uploads WHERE {_IS_LOG}
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, upload_id DESC) = 1
"""

_LOGS_AFTER_UPLOADS = f"""
    {_LOGS} WHERE path NOT IN (SELECT path FROM log_uploads)
    UNION ALL SELECT path, content FROM ({_LATEST_UPLOADS})
"""

PARSED_ITEMS = _items(_LOGS)

ITEMS_AFTER_UPLOADS = _items(_LOGS_AFTER_UPLOADS)

FEATURES_OF_LOGS = product_features_sql(_clean_items_sql(PARSED_ITEMS))

FEATURES_AFTER_UPLOADS = product_features_sql(_clean_items_sql(ITEMS_AFTER_UPLOADS))

CURRENT_UPLOADS = f"""
    SELECT path, upload_id, uploaded_at, n_uploads, content IS NULL AS is_removed,
        count(source_file) AS n_items, CAST(coalesce(sum(line_total), 0) AS BIGINT) AS revenue
    FROM ({_LATEST_UPLOADS}) LEFT JOIN ({_items(_LATEST_UPLOADS)}) ON source_file = path
    GROUP BY ALL
"""

LOG_FILE_INVENTORY = f"""
    SELECT path, {_IS_LOG} AS is_log, octet_length(content) AS n_bytes,
        if(is_log, {_STATION}, NULL) AS station, encoding,
        if(is_log, coalesce(lines, 0), NULL) AS n_lines,
        if(is_log, coalesce(headers, 0), NULL) AS n_headers,
        if(is_log, coalesce(items, 0), NULL) AS n_items
    FROM receipt_logs
    LEFT JOIN ({_texts(_LOGS)}) USING (path)
    LEFT JOIN (
        SELECT path, count(*) AS lines, count(*) FILTER (line_class = 'header') AS headers,
            count(*) FILTER (is_item) AS items
        FROM ({_classified_lines_sql(_LOGS)}) GROUP BY path) USING (path)
"""

CLASSIFIED_LINES = f"""
    SELECT source_file, line_no, line, line_class, transaction_id, transaction_datetime, amount
    FROM ({_classified_lines_sql(_LOGS)})
"""

SKIPPED_LINES = f"""
    SELECT source_file, line_no, CASE
        WHEN line_class = 'quantity' AND header IS NULL THEN 'no_header'
        WHEN line_class = 'quantity' AND NOT is_item THEN 'no_name'
        WHEN line_class = 'promotion' AND NOT bool_or(is_item) OVER (PARTITION BY path, block_no)
            THEN 'unclaimed_promotion'
        WHEN line_class = 'other' AND regexp_matches(line, '^{WHITESPACE_PATTERN}*#') THEN 'malformed_quantity'
        END AS reason, line
    FROM ({_classified_lines_sql(_LOGS)}) QUALIFY reason IS NOT NULL
"""

FIRST_ITEMS = f"""
    SELECT CAST(row_number() OVER (ORDER BY source_file, line_no) AS INT) AS row_no, {LINE_COLUMNS}
    FROM ({_items_with_position_sql(_LOGS)}) ORDER BY row_no LIMIT 5
"""

_OVERVIEW = """count(*) AS n_lines, count(DISTINCT source_file) AS n_files,
    count(DISTINCT transaction_uid) AS n_receipts, count(DISTINCT product_code) AS n_products,
    count(DISTINCT CAST(transaction_datetime AS DATE)) AS n_days"""

DATASET_OVERVIEW = f"""
    WITH items AS ({PARSED_ITEMS})
    SELECT 'parsed' AS stage, {_OVERVIEW} FROM items
    UNION ALL SELECT 'clean', {_OVERVIEW} FROM ({_clean_items_sql("SELECT * FROM items")})
"""

RECONCILED_TOTALS = f"""
    WITH receipts AS (
        SELECT source_file, header_no, transaction_id,
            first(if(regexp_extract(line, {_TOTAL_PATTERN}, 1) = '-', -1, 1) * {_extract_amount_sql(_TOTAL_PATTERN, 2)}
                  ORDER BY line_no) FILTER (regexp_matches(line, {_TOTAL_PATTERN})) AS printed_total
        FROM ({_classified_lines_sql(_LOGS)}) WHERE header IS NOT NULL GROUP BY ALL),
    parsed AS (
        SELECT source_file, header_no, count(*) AS items, sum(line_total) AS total
        FROM ({_items_with_position_sql(_LOGS)}) GROUP BY ALL)
    SELECT source_file, header_no AS line_no, transaction_id, coalesce(items, 0) AS n_items,
        CAST(coalesce(total, 0) AS BIGINT) AS parsed_total, printed_total,
        printed_total - parsed_total AS difference,
        CASE WHEN difference IS NULL THEN 'no_total' WHEN difference = 0 THEN 'ok'
             ELSE 'mismatch' END AS status
    FROM receipts LEFT JOIN parsed USING (source_file, header_no)
"""

MISSING_DAILY_LOGS = r"""
    WITH daily AS (
        SELECT split_part(path, '-', 1) AS station,
            CAST(try_strptime(path[-12:-5], '%Y%m%d') AS DATE) AS day
        FROM receipt_logs
        WHERE regexp_full_match(path, '\d+-2025\d{4}\.TXT') AND octet_length(content) > 0
            AND day IS NOT NULL),
    gaps AS (
        SELECT station, day + 1 AS gap_start,
            lead(day) OVER (PARTITION BY station ORDER BY day) - 1 AS gap_end
        FROM daily QUALIFY gap_end >= gap_start)
    SELECT *, CAST(gap_end - gap_start + 1 AS INT) AS n_days,
        (SELECT CAST(count(DISTINCT day) AS INT) FROM daily WHERE day BETWEEN gap_start AND gap_end)
            AS n_trading_days
    FROM gaps
"""

RECEIPTS_IN_SEVERAL_LOGS = f"""
    SELECT transaction_id, transaction_datetime, count(DISTINCT source_file) AS n_files, first_file,
        count(*) FILTER (source_file <> first_file) AS extra_lines,
        CAST(sum(line_total) FILTER (source_file <> first_file) AS BIGINT) AS extra_revenue
    FROM (
        SELECT *,
            min(source_file) OVER (PARTITION BY transaction_id, transaction_datetime) AS first_file
        FROM ({PARSED_ITEMS}) WHERE transaction_datetime IS NOT NULL)
    GROUP BY transaction_id, transaction_datetime, first_file HAVING n_files > 1
"""
