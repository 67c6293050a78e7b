"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lyceum.sources.inputs import ParquetSource, create_local_df
from lyceum.sources.schemas import SCHEMAS
from lyceum.streaming.job import Job

# Monday 2024-01-01 00:00:00 UTC.
T0 = 1_704_067_200


class PipelineHarness:
    """Test workspace with input, warehouse and checkpoint directories. Inputs are written one file at a time."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.root = root
        self.inputs = str(root / "inputs")
        self._delivered = 0

    def deliver(self, **tables: Iterable[Mapping | str | None]) -> PipelineHarness:
        """Append one Parquet file to each named input. Strings are raw payloads, and rows arrive in the order given."""
        for name, rows in tables.items():
            table_dir = Path(self.inputs) / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(
                [self._stamped(row) for row in rows], to_arrow_schema(SCHEMAS[name])
            )
            staging_path = table_dir / ".incoming"
            pq.write_table(table, staging_path)
            staging_path.rename(
                table_dir / f"part-{len(list(table_dir.glob('part-*'))):03}.parquet"
            )
        return self

    def job(
        self, name: str = "job", files_per_batch: int | None = None, **overrides
    ) -> Job:
        default_dirs = {
            "target": str(self.root / "warehouse"),
            "checkpoint": str(self.root / "progress"),
        }
        return Job(
            self.spark,
            name,
            ParquetSource(self.spark, self.inputs, files_per_batch),
            **{**default_dirs, **overrides},
        )

    def query(
        self, query: Callable[[SparkSession, str], DataFrame], *columns: str
    ) -> list[tuple]:
        return collect_rows(query(self.spark, self.inputs), *columns)

    def _stamped(self, row: Mapping | str | None) -> dict:
        self._delivered += 1
        metadata = {
            "seq": self._delivered,
            "arrived_at": datetime.fromtimestamp(T0 + self._delivered, timezone.utc),
        }
        return {**metadata, **(row if isinstance(row, Mapping) else {"payload": row})}


def make_change_line(table: str, kind: str = "insert", ts: int = T0, **data) -> str:
    """Build a CDC changelog record as a JSON line."""
    return json.dumps(
        {"database": "edu", "table": table, "type": kind, "ts": ts, "data": data}
    )


def make_rule_line(op: str, table: str, columns: str = "id,name", **fields) -> str:
    """Build a config change record for a rule that routes ``table`` to a dimension table."""
    rule = {
        "source_table": table,
        "source_type": "ALL",
        "sink_table": f"dim_{table}",
        "sink_type": "dim",
    }
    return json.dumps(
        {
            "op": op,
            "before" if op == "d" else "after": {
                **rule,
                "sink_columns": columns,
                **fields,
            },
        }
    )


def make_event_line(
    mid: str, offset_seconds: float = 0, is_new: str | None = None, **fields
) -> str:
    """Build a behaviour log event as a JSON line, timestamped ``offset_seconds`` after ``T0``."""
    return json.dumps(
        {
            "common": {"mid": mid, "is_new": is_new},
            "ts": round((T0 + offset_seconds) * 1000),
            **fields,
        }
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = create_local_df(spark, [], schema).columns
    return create_local_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        value = str(sorted(value.items())) if isinstance(value, dict) else value
        return (
            (False, 0)
            if value is None
            else (True, round(value, 6) if isinstance(value, float) else value)
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point rounding errors."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


@contextmanager
def computed_ahead(
    request, compute: Callable[..., object]
) -> Iterator[dict[str, Future]]:
    """Submit ``compute`` with the parameters of each selected test that uses the fixture, and yield futures by test id.

    Small Spark jobs spend most of their time waiting, so running them concurrently speeds up the suite considerably.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            test.nodeid: pool.submit(compute, **test.callspec.params) for test in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)
