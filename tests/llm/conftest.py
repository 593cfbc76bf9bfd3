"""Fixture that exposes the corpus tables as DuckDB views."""

import duckdb
import pytest

from shelfspark.sources.tables import get_table_path


@pytest.fixture(scope="session")
def corpus_sql(data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "labels"):
            conn.read_parquet(get_table_path(data_dir, name)).create_view(name)
        yield lambda sql: conn.sql(sql).to_arrow_table()
