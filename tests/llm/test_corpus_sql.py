"""Corpus jobs against the same result stated in DuckDB SQL."""

import duckdb
import pytest

from marketlake.llm import queries, reference_sql


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_exact_copies(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    database = duckdb.connect()
    database.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
    expected = database.execute(reference_sql.EXACT_COPIES).fetchall()
    assert sorted(tuple(r) for r in queries.exact_copies(spark, root).collect()) == sorted(expected)
