"""Test the queries that can be expressed in SQL against their reference SQL in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from lyceum.llm.corpus import SCHEMAS
from lyceum.llm.queries import nearest_embeddings, repeated_passages
from lyceum.plans.crosscheck import equivalent_sql
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("query", [nearest_embeddings, repeated_passages])
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        result_df = query(spark, sample_dir)
        expected = connection.sql(equivalent_sql(query))
        assert result_df.columns == expected.columns
        assert_same_rows(collect_rows(result_df), expected.fetchall())
