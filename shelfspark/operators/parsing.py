"""Parse log files into one row per sold item.

Each log's array of lines is split into receipts at header lines, and each receipt into blocks at
quantity lines. This keeps an item with its header and promotions without any sort, window or
join, so parsing a large folder is a single stage with no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.functions import receipt_text as R
from shelfspark.functions.formulas import named_exprs
from shelfspark.functions.text import decode_lines
from shelfspark.schemas import LINES


def filter_log_files(files: DataFrame) -> DataFrame:
    """Filter out backups, files in subfolders and any other non-log files."""
    return files.filter(R.is_log_file(F.col("path")))


def _split_sections(df: DataFrame, pattern: R.LinePattern, index_col: str) -> DataFrame:
    """Split ``lines`` at ``pattern`` into one row per section, numbered from 0 in ``index_col``."""
    lines = F.col("lines")
    sections = F.posexplode_outer(R.split_sections(lines, F.col("cuts"))).alias(
        index_col, "section"
    )
    return (
        df.withColumn("cuts", R.find_line_offsets(lines, pattern))
        .select("*", sections)
        .drop("lines", "cuts")
        .select("*", "section.*")
        .drop("section")
    )


def split_receipts(files: DataFrame, balance: bool = True) -> DataFrame:
    """Split each file's ``content`` into one row per receipt.

    Each row has the receipt's ``lines``, from the header at ``line_no`` up to the next header, and
    the header's ``transaction_id`` and ``transaction_datetime``. The row with ``receipt_no`` 0
    holds any lines before the first header.

    With ``balance``, input that is too small to use the whole cluster is repartitioned by file and
    again by receipt, so that even a single very long log is parsed on all cores.

    Files are decoded in batches of a few megabytes, so the decoder's memory use depends on the
    largest file rather than the number of files per task.
    """
    runtime.limit_arrow_batch_size(files.sparkSession)
    n_partitions = (
        runtime.parallelism(files)
        if balance and runtime.leaves_cores_idle(files)
        else None
    )
    if n_partitions:
        files = files.repartition(n_partitions, "path")
    decoded = files.withColumn("lines", decode_lines("content")).drop("content")
    receipts = _split_sections(decoded, R.HEADER, "receipt_no")
    if n_partitions:
        receipts = receipts.repartition(n_partitions, "path", "receipt_no")

    header = F.expr("CASE WHEN receipt_no > 0 THEN lines[0] END")
    return (
        receipts.withColumns(
            {
                "line_no": F.expr("offset + 1"),
                "stamp": R.HEADER.field(header, 1),
                "transaction_id": R.HEADER.field(header, 2),
            }
        )
        .withColumn("transaction_datetime", R.parse_header_timestamp(F.col("stamp")))
        .drop("offset", "above", "stamp")
    )


def split_blocks(receipts: DataFrame) -> DataFrame:
    """Return one row per block, with its ``offset`` in the receipt and the line ``above`` it.

    A block's ``lines`` run from one quantity line up to the next, so they include its promotions.
    The row with ``block_no`` 0 holds any lines before the first quantity line.
    """
    return _split_sections(receipts, R.QUANTITY_LINE, "block_no")


def located_items(files: DataFrame) -> DataFrame:
    """Return the rows of ``parse_items`` with the ``line_no`` of each item's quantity line."""
    path = F.col("path")
    lines = F.col("lines")
    name_line = F.col("above")
    name = F.col("name")
    quantity_fields = F.col("figures")
    promotions = F.col("promotions")
    receipts = split_receipts(filter_log_files(files)).filter("receipt_no > 0")
    items = (
        split_blocks(receipts)
        .filter(R.NAME.fits(name_line))
        .withColumns(
            {
                "name": R.NAME.field(name_line, 2),
                "figures": R.split_quantity_fields(lines[0]),
                "promotions": R.sum_promotions(lines),
            }
        )
    )
    # The printed total is already net of the printed discount, but not of promotions.
    return items.withColumns(
        {
            "source_file": path,
            "station": R.station(path),
            "transaction_uid": R.build_receipt_uid(path, "transaction_id"),
            "product_code": R.NAME.field(name_line, 1),
            "product_name": R.strip_excise_marker(name),
            "quantity": R.parse_quantity_field(quantity_fields, "units"),
            "unit_price": R.parse_quantity_field(quantity_fields, "unit_price"),
            "line_total": R.parse_quantity_field(quantity_fields, "total") - promotions,
            "line_discount": R.parse_quantity_field(quantity_fields, "discount")
            + promotions,
            "is_excise": name.endswith(R.EXCISE_MARKER),
        }
    ).selectExpr(*LINES.names, "line_no + offset AS line_no")


def parse_items(files: DataFrame) -> DataFrame:
    """Parse the logs in ``files`` (columns ``path`` and ``content``) into one row per sold item.

    An item is a quantity line with a name line directly above it and a header earlier in its file.
    No cleaning is applied: duplicates are kept, and an invalid header timestamp becomes null.
    """
    return located_items(files).drop("line_no")


def count_items(items: DataFrame) -> DataFrame:
    """Return a single row with ``n_files``, ``n_lines``, ``n_receipts`` and ``n_products``.

    Receipts never span files, so they are counted per file. Only product codes need a global
    distinct count.
    """
    file_stats = items.groupBy("source_file").agg(
        *named_exprs(
            n_lines="count(*)",
            n_receipts="size(collect_set(transaction_id))",
            codes="collect_set(product_code)",
        )
    )
    once_per_file = "FILTER (WHERE place = 0)"
    return file_stats.selectExpr("*", "posexplode(codes) AS (place, code)").agg(
        *named_exprs(
            n_files=f"count(*) {once_per_file}",
            n_lines=f"zeroifnull(sum(n_lines) {once_per_file})",
            n_receipts=f"zeroifnull(sum(n_receipts) {once_per_file})",
            n_products="count(DISTINCT code)",
        )
    )


def require_items(files: DataFrame) -> None:
    """Validate that at least one log contains an item. The scan stops at the first match.

    Raises:
        FileNotFoundError: If there are no log files.
        ValueError: If no log contains an item.
    """
    blocks = split_blocks(
        split_receipts(filter_log_files(files), balance=False).filter("receipt_no > 0")
    )
    if not blocks.filter(R.NAME.fits(F.col("above"))).select("path").take(1):
        if filter_log_files(files).isEmpty():
            raise FileNotFoundError(
                f"There is no log: no file name ends in {R.LOG_SUFFIX}."
            )
        raise ValueError(
            "No log holds an item. Have the tills changed their receipt layout?"
        )
