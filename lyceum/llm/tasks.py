"""Helpers for running NumPy and Arrow code on size-limited batches in Spark tasks."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lyceum.session import configure

# Batches are flushed at this size, so task memory scales with this limit or the longest text, whichever is larger.
BATCH_BYTES = 512 << 10

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark settings and limit the size of Arrow batches sent to Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return configure(spark)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker reuses its copy, including any cached state, across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


@dataclass
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores as needed to avoid a case-insensitive collision with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_arrow_columns(
    df: DataFrame, func: Callable[..., dict], schema_ddl: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in ``schema_ddl``, which ``func`` returns as a dict given ``input_cols`` as Arrow arrays.

    Existing columns with the same names are replaced. All others stay in the JVM, where Spark can still prune them.
    """
    configure_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return to_record_batch(func(*arrays), arrow_schema).to_struct_array()

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    batch_udf = arrow_udf(process_batch, schema).asNondeterministic()
    result_col = unique_column_name(df, "_computed")
    result_df = df.withColumn(result_col, batch_udf(*input_cols))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema_ddl: str
) -> DataFrame:
    """Transform each Arrow batch of ``df`` with ``func``, which returns a dict of the columns in ``schema_ddl``."""
    configure_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(func(batch), arrow_schema) for batch in batches
        ),
        schema,
    )


def map_groups(
    df: DataFrame, key: Column, func: Callable[[pa.RecordBatch], dict], schema_ddl: str
) -> DataFrame:
    """Like :func:`map_batches`, but with one batch per ``key`` value. The caller must keep group sizes bounded."""
    configure_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_record_batch(func(pa.concat_batches(group.to_batches())), arrow_schema)]
        )

    group_col = unique_column_name(df, "_group")
    # Groups are small but expensive to process, so set the partition count to stop Spark from coalescing partitions.
    repartitioned_df = df.withColumn(group_col, key).repartition(
        shuffle_partitions(df.sparkSession), group_col
    )
    return repartitioned_df.groupBy(group_col).applyInArrow(process_group, schema)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def to_record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from a dict of arrays or lists, using the column order and types in ``schema``."""

    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.RecordBatch.from_arrays(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
