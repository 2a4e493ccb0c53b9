"""Compare a plan's output with its reference SQL run in DuckDB."""

import zlib

import duckdb

from tests.support import assert_same_rows


def assert_matches_sql(result, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        expected = conn.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
