"""Data quality audits for a log folder: parsed and skipped lines, and missing or duplicate logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.functions import receipt_text as R
from shelfspark.functions.formulas import with_expr_columns, named_exprs, sum_columns
from shelfspark.functions.text import detect_encoding
from shelfspark.operators.parsing import (
    located_items,
    filter_log_files,
    split_blocks,
    split_receipts,
)
from shelfspark.operators.ranking import rank_top_n
from shelfspark.schemas import LINES


def _with_item_blocks(receipts: DataFrame) -> DataFrame:
    """Add ``items``, an array of the receipt's blocks that parse as items."""
    lines = F.col("lines")
    blocks = R.split_sections(lines, F.col("cuts"))
    items = F.filter(
        blocks, lambda block: (F.col("receipt_no") > 0) & R.NAME.fits(block.above)
    )
    return receipts.withColumn(
        "cuts", R.find_line_offsets(lines, R.QUANTITY_LINE)
    ).withColumn("items", items)


def file_inventory(files: DataFrame) -> DataFrame:
    """Return one row per file with its size and, for logs, the station, encoding and parse counts."""
    path, is_log = F.col("path"), F.col("is_log")
    files_with_metadata = (
        files.select("path", R.is_log_file(path).alias("is_log"), "content")
        .withColumn("n_bytes", F.length("content").cast("bigint"))
        .withColumn("station", F.when(is_log, R.station(path)))
        .withColumn("content", F.when(is_log, F.col("content")))
        .withColumn("encoding", detect_encoding("content"))
    )
    return (
        _with_item_blocks(split_receipts(files_with_metadata))
        .groupBy("path", "is_log", "n_bytes", "station", "encoding")
        .agg(
            *named_exprs(
                n_lines="sum(array_size(lines))",
                n_headers="CAST(max(receipt_no) AS BIGINT)",
                n_items="sum(array_size(items))",
            )
        )
    )


def classify_lines(files: DataFrame) -> DataFrame:
    """Return one row per log line with its line number, class, receipt and printed amount."""
    line = F.col("line")
    line_class = F.col("line_class")
    line_class_expr = (
        F.when(F.expr("receipt_no > 0 AND position = 0"), "header")
        .when(R.QUANTITY_LINE.fits(line), "quantity")
        .when(R.PROMOTION.fits(line), "promotion")
        .otherwise("other")
    )
    amount = F.when(
        line_class == "quantity",
        R.parse_quantity_field(R.split_quantity_fields(line), "total"),
    ).when(line_class == "promotion", R.parse_amount(R.PROMOTION.field(line)))
    return (
        split_receipts(filter_log_files(files))
        .select("*", F.posexplode("lines").alias("position", "line"))
        .withColumn("line_class", line_class_expr)
        .withColumn("amount", amount)
        .selectExpr(
            "path AS source_file",
            "line_no + position AS line_no",
            "line",
            "line_class",
            "transaction_id",
            "transaction_datetime",
            "amount",
        )
    )


def skipped_lines(files: DataFrame) -> DataFrame:
    """Return the quantity and promotion lines that the parser skips, each with the reason."""
    line = F.col("line")
    is_quantity = F.expr("block_no > 0 AND position = 0")
    is_header = F.expr("receipt_no > 0 AND block_no = 0 AND position = 0")
    block_skip_reason = F.when(F.col("receipt_no") == 0, "no_header").when(
        (F.col("block_no") == 0) | ~R.NAME.fits(F.col("above")), "no_name"
    )
    line_skip_reason = (
        F.when(is_header, None)
        .when(is_quantity, F.col("why_no_item"))
        .when(
            R.PROMOTION.fits(line),
            F.expr("nvl2(why_no_item, 'unclaimed_promotion', NULL)"),
        )
        .when(R.QUANTITY_LINE_PREFIX.fits(line), "malformed_quantity")
    )
    return (
        split_blocks(split_receipts(filter_log_files(files)))
        .withColumn("why_no_item", block_skip_reason)
        .select("*", F.posexplode("lines").alias("position", "line"))
        .withColumn("reason", line_skip_reason)
        .filter("reason IS NOT NULL")
        .selectExpr(
            "path AS source_file",
            "line_no + offset + position AS line_no",
            "reason",
            "line",
        )
    )


def get_first_items(files: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` items in file and line order, numbered by ``row_no``.

    Only the first logs in path order are parsed, and more are added until there are enough items.
    Logs are selected from the path column alone, then applied as a range filter on the content scan.
    """
    logs = filter_log_files(files)
    n_logs = count
    sort_columns = ["source_file", "line_no"]
    while True:
        first_paths = logs.select("path").orderBy("path").limit(n_logs)
        n_selected, last_path = first_paths.agg(F.count("*"), F.max("path")).first()
        items = located_items(logs.filter(F.col("path") <= last_path))
        first_items, n_items = runtime.materialize_with_count(
            rank_top_n(items, sort_columns, count)
        )
        if n_items == count or n_selected < n_logs:
            break
        n_logs *= 16
    return first_items.selectExpr("rank AS row_no", *LINES.names)


def reconcile_totals(files: DataFrame) -> DataFrame:
    """Compare each receipt's parsed total with the total that the till printed.

    A ``mismatch`` means that parsing missed an item or a discount. A reprinted receipt is checked
    separately, so the key is the file and the header's line number.
    """
    parsed_total = F.aggregate(
        "items",
        F.lit(0).cast("bigint"),
        lambda acc, item: (
            acc
            + R.parse_quantity_field(R.split_quantity_fields(item.lines[0]), "total")
            - R.sum_promotions(item.lines)
        ),
    )
    receipts = split_receipts(filter_log_files(files)).filter("receipt_no > 0")
    totals = _with_item_blocks(receipts).select(
        F.col("path").alias("source_file"),
        "line_no",
        "transaction_id",
        F.size("items").cast("bigint").alias("n_items"),
        parsed_total.alias("parsed_total"),
        R.extract_printed_total(F.col("lines")).alias("printed_total"),
    )
    return with_expr_columns(
        totals,
        difference="printed_total - parsed_total",
        status="""CASE WHEN printed_total IS NULL THEN 'no_total'
                       WHEN printed_total = parsed_total THEN 'ok'
                       ELSE 'mismatch' END""",
    )


def missing_days(files: DataFrame, year: int) -> DataFrame:
    """Find the date gaps between each station's non-empty ``STATION-YYYYMMDD.TXT`` logs.

    ``n_trading_days`` counts the days in a gap on which another station traded. Paths are unique
    and limited to one year, so each window partition and the list of days have at most 366 entries.
    """
    daily_log_pattern = rf"^(\d+)-({year:04d})(\d\d)(\d\d)\.TXT\z"
    daily_logs = (
        files.filter(F.col("path").rlike(daily_log_pattern) & (F.length("content") > 0))
        .select(
            F.regexp_extract("path", daily_log_pattern, 1).alias("station"),
            F.regexp_replace("path", daily_log_pattern, "$2-$3-$4")
            .try_cast("date")
            .alias("day"),
        )
        .filter("day IS NOT NULL")
    )
    return (
        with_expr_columns(
            daily_logs, next_day="lead(day) OVER (PARTITION BY station ORDER BY day)"
        )
        .filter("datediff(next_day, day) > 1")
        .withColumn("trading_days", daily_logs.agg(F.collect_set("day")).scalar())
        .select(
            "station",
            *named_exprs(
                gap_start="date_add(day, 1)",
                gap_end="date_sub(next_day, 1)",
                n_days="datediff(next_day, day) - 1",
                n_trading_days="size(filter(trading_days, d -> d > day AND d < next_day))",
            ),
        )
    )


def copied_receipts(items: DataFrame) -> DataFrame:
    """Find receipts duplicated across logs by ID and timestamp, with the extra lines and revenue.

    Cleaning does not detect these duplicates because their rows differ in ``source_file``.
    """
    receipt_keys = ["transaction_id", "transaction_datetime"]
    return (
        items.filter("transaction_datetime IS NOT NULL")
        .groupBy(*receipt_keys, "source_file")
        .agg(*named_exprs(n_lines="count(*)", revenue="sum(line_total)"))
        .groupBy(*receipt_keys)
        .agg(
            *sum_columns("n_lines", "revenue"),
            *named_exprs(
                n_files="count(*)",
                original="min(struct(source_file, n_lines, revenue))",
            ),
        )
        .filter("n_files > 1")
        .selectExpr(
            *receipt_keys,
            "n_files",
            "original.source_file AS first_file",
            "n_lines - original.n_lines AS extra_lines",
            "revenue - original.revenue AS extra_revenue",
        )
    )
