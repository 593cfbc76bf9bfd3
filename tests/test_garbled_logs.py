"""Fuzz tests comparing the log queries with their reference SQL on randomly corrupted synthetic logs."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest

from shelfspark import schemas
from shelfspark.queries import logs, logs_sql
from shelfspark.sources.tables import get_table_path
from tests.support.builders import (
    make_arrow_table,
    header,
    item,
    make_log_rows,
    make_discount_line,
)
from tests.support.compare import assert_tables_equal

LOG_FRAGMENTS = [
    header(),
    item(),
    item(name="É **"),
    item(),
    make_discount_line("1.250"),
    "TOTAL : -1.000",
    "",
]
NOISE_CHARS = [
    *' \t\xa0#:.-*x019"\\,\0\r\n\v\x1c\x1f\x85',
    "\N{EM SPACE}",
    "\N{MONGOLIAN VOWEL SEPARATOR}",
]


def generate_garbled_log(rng: random.Random) -> bytes:
    chars = list(
        rng.choice(["\n", "\r\n"]).join(rng.choices(LOG_FRAGMENTS, k=rng.randrange(25)))
    )
    for _ in range(len(chars) // 40):
        position = rng.randrange(len(chars))
        chars[position : position + rng.randrange(2)] = rng.choices(
            NOISE_CHARS, k=rng.randrange(2)
        )
    encoding = rng.choice(["utf-8", "cp1252", "latin-1"])
    return "".join(chars).encode(encoding, "ignore") + rng.choice(
        [b"", b"", b"\x80", b"\x9d"]
    )


@pytest.fixture(scope="module")
def garbled_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("garbled")
    rng = random.Random(1)
    rows = make_log_rows({f"{i}-x.TXT": generate_garbled_log(rng) for i in range(1500)})
    pq.write_table(
        make_arrow_table(rows, schemas.LOG_FILES),
        get_table_path(data_dir, "receipt_logs"),
    )
    return str(data_dir)


QUERIES = {
    logs.parse_receipts: logs_sql.PARSED_ITEMS,
    logs.log_file_inventory: logs_sql.LOG_FILE_INVENTORY,
    logs.classify_receipt_lines: logs_sql.CLASSIFIED_LINES,
    logs.skipped_receipt_lines: logs_sql.SKIPPED_LINES,
    logs.reconcile_receipt_totals: logs_sql.RECONCILED_TOTALS,
    logs.dataset_overview: logs_sql.DATASET_OVERVIEW,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, garbled_dir, query):
    with duckdb.connect() as conn:
        conn.read_parquet(get_table_path(garbled_dir, "receipt_logs")).create_view(
            "receipt_logs"
        )
        expected = conn.sql(QUERIES[query]).to_arrow_table()
    assert_tables_equal(query(spark, garbled_dir), expected)
