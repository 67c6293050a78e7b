"""String-typed dimension tables whose names and columns are defined by the routing rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, explode, lit

from lyceum.functions.names import decode_storage_name, encode_storage_name
from lyceum.functions.text import split_distinct_names
from lyceum.sources.folders import Folder
from lyceum.sources.tables import ARCHIVE_DIR, KeyedTable

CELL_SCHEMA = (
    "sink_table string, row_key string, column_name string, column_value string"
)


class DimensionTable(KeyedTable):
    """A keyed table with one string column per configured column.

    Each row also has metadata columns: its ``_key``, its change log position (``_arrival``, ``_seq``) and the list of
    ``_columns`` it was written with. Configured names are encoded with ``encode_storage_name`` to avoid collisions.
    """

    def __init__(self, parent: Folder, name: str):
        super().__init__(
            parent / encode_storage_name(name),
            keys=["_key"],
            order=["_arrival", "_seq"],
        )
        self.name = name

    @classmethod
    def all_in(cls, parent: Folder) -> list[DimensionTable]:
        """Return the existing tables in ``parent``, sorted by storage name."""
        return [
            table
            for name in cls.names_in(parent)
            if (table := cls(parent, name)).exists()
        ]

    @staticmethod
    def names_in(parent: Folder) -> list[str]:
        """Return the names of all tables ever written to ``parent``."""
        return [
            decode_storage_name(name)
            for name in sorted(parent.names())
            if name != ARCHIVE_DIR
        ]

    def attributes(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Read all configured columns without metadata, or only ``columns``, filling missing ones with null."""
        df = self.read()
        data_cols = _data_columns(df)
        null_string = lit(None).cast("string")
        return df.select(
            *(
                data_cols.get(name, null_string).alias(name)
                for name in columns or data_cols
            )
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per key and column, so that tables with different schemas can be compared."""
        df = self.read()
        value_map = create_map(
            *(
                expr
                for name, value in _data_columns(df).items()
                for expr in (lit(name), value)
            )
        )
        return df.withColumn("_name", explode(split_distinct_names("_columns"))).select(
            lit(self.name).alias("sink_table"),
            col("_key").alias("row_key"),
            col("_name").alias("column_name"),
            value_map.cast("map<string,string>")[col("_name")].alias("column_value"),
        )


def rows_from_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert routed changes, whose values are in the ``data`` map, to the storage schema."""
    return changes.select(
        col("row_key").alias("_key"),
        col("arrival").alias("_arrival"),
        col("seq").alias("_seq"),
        col("sink_columns").alias("_columns"),
        *(col("data")[name].alias(encode_storage_name(name)) for name in columns),
    )


def rows_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Convert a dimension snapshot keyed by ``id`` to the storage schema. Any logged change supersedes its rows."""
    null_position = lit(None).cast("bigint")
    return snapshot.select(
        col("id").alias("_key"),
        null_position.alias("_arrival"),
        null_position.alias("_seq"),
        lit(",".join(snapshot.columns)).alias("_columns"),
        *(snapshot[name].alias(encode_storage_name(name)) for name in snapshot.columns),
    )


def _data_columns(df: DataFrame) -> dict[str, Column]:
    return {
        decode_storage_name(name): col(name)
        for name in df.columns
        if not name.startswith("_")
    }
