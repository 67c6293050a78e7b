"""Test each query against its independent reference SQL on sample, adversarial and empty inputs."""

from __future__ import annotations

import pytest

from lyceum.plans.crosscheck import equivalent_sql
from lyceum.plans.registry import QUERIES
from tests.support import assert_same_rows, computed_ahead, connect_duckdb, collect_rows

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]


@pytest.fixture(scope="module")
def both_answers(request, spark, sample_dir, hostile_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "hostile": hostile_dir, "empty": empty_dir}

    def run_spark_and_duckdb(name: str, inputs: str):
        result_df = QUERIES[name](spark, data_dirs[inputs])
        with connect_duckdb(data_dirs[inputs]) as connection:
            expected = connection.sql(equivalent_sql(QUERIES[name]))
            return (result_df.columns, collect_rows(result_df)), (
                expected.columns,
                expected.fetchall(),
            )

    with computed_ahead(request, run_spark_and_duckdb) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("inputs", ["sample", "hostile", "empty"])
def test_query_matches_reference_sql(request, both_answers, name, inputs):
    (columns, rows), (expected_columns, expected_rows) = both_answers[
        request.node.nodeid
    ].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or inputs == "empty", f"the {inputs} inputs do not exercise {name}"
