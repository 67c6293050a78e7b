"""Output tables stored as plain Parquet or JSON files, with one directory per batch.

Structured Streaming replays a batch after a failure, and plain files have no ``MERGE``. Writes are therefore atomic
and idempotent: each commits a new ``batch=N`` directory with a single rename, and a replay is a no-op if it exists.
Readers never see a partial batch, and nothing is ever deleted. Superseded data is moved to an archive next to the
table, so that external readers see no duplicates and file listings do not grow with the table's history. A table
supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from lyceum.operators.rows import latest_by_key, union_all
from lyceum.sources.folders import Folder

BATCH_METADATA_FILE = "_batch.json"
ARCHIVE_DIR = "_superseded"
COMPACT_AFTER = 16
NUM_KEY_BUCKETS = 32

# The atomic rename already marks a batch as complete, so no _SUCCESS file is needed.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Spark local property holding the current streaming query's ID. The ID is stable for the lifetime of the checkpoint.
STREAMING_QUERY_ID = "sql.streaming.queryId"


class Table(ABC):
    """A table of numbered batch directories, each with a metadata file recording its schema and what it supersedes."""

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.folder = folder
        self.partition_by = list(partition_by)
        self.file_format = file_format

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current rows."""

    def superseded(self) -> list[Folder]:
        """Return directories that are safe to expire: neither current reads nor a last-batch replay need them."""
        return [self._archive / name for name in sorted(self._archive.names())]

    @abstractmethod
    def _definition(self) -> dict:
        """Return the table definition that :func:`open_table` needs to reopen the table."""

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those below ``before``."""
        batch_ids = (
            int(name.removeprefix("batch="))
            for name in self.folder.names()
            if name.startswith("batch=")
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self.batches(), default=-1)

    def only_grows(self) -> bool:
        """Return whether the table is append-only."""
        return not {"whole", "replaces", "dropped"} & set(
            self._last_notes(self.batches())
        )

    def archive(self, batch_ids: Iterable[int]) -> None:
        """Move obsolete batches from the table to its archive."""
        for batch_id in batch_ids:
            self.move_to_archive(self._batch_folder(batch_id), f"batch-{batch_id}")

    def archive_before(self, batch_id: int) -> None:
        self.archive(self.batches(batch_id))

    def move_to_archive(self, folder: Folder, prefix: str) -> None:
        self._archive.create()
        folder.move_to(self._archive / f"{prefix}-{uuid.uuid4().hex}")

    @property
    def _archive(self) -> Folder:
        return self.folder.parent / ARCHIVE_DIR / self.folder.name

    def _commit(
        self,
        df: DataFrame | None,
        batch_id: int | None,
        subpartition_by: Sequence[str] = (),
        **metadata,
    ) -> None:
        """Commit a batch unless the same streaming query already has. A ``batch_id`` of None uses the next ID."""
        metadata["table"] = self._definition()
        metadata["writer"] = self.folder.spark.sparkContext.getLocalProperty(
            STREAMING_QUERY_ID
        )

        def write_to_staging(staging: Folder) -> None:
            if df is not None:
                writer = df.write.partitionBy(*self.partition_by, *subpartition_by)
                writer.save(staging.path, self.file_format, **WRITE_OPTIONS)
                metadata["schema"] = df.schema.jsonValue()
            staging.write_note(BATCH_METADATA_FILE, json.dumps(metadata))

        batch_id = self.last_batch() + 1 if batch_id is None else batch_id
        if not self._batch_folder(batch_id).exists():
            self.folder.publish(f"batch={batch_id}", write_to_staging)
        elif self._notes(batch_id)["writer"] != metadata["writer"]:
            raise ValueError(
                f"{self.folder.path} was written by a job with another progress record"
            )

    def _batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"

    def _notes(self, batch_id: int) -> dict:
        return json.loads(self._batch_folder(batch_id).read_note(BATCH_METADATA_FILE))

    def _last_notes(self, batch_ids: Sequence[int]) -> dict:
        if not batch_ids:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self._notes(batch_ids[-1])

    def _schema(self, batch_ids: Sequence[int]) -> StructType:
        return StructType.fromJson(self._last_notes(batch_ids)["schema"])

    def _scan(
        self, batch_ids: Sequence[int], folders: Iterable[Folder] | None = None
    ) -> DataFrame:
        """Read the given batches, or only ``folders`` if specified, using the last batch's schema."""
        schema = self._schema(batch_ids)
        paths = [
            folder.path
            for folder in (
                map(self._batch_folder, batch_ids) if folders is None else folders
            )
        ]
        reader = self.folder.spark.read.schema(schema)
        if self.partition_by:
            reader = reader.option("basePath", self.folder.path)
        return reader.format(self.file_format).load(paths).select(*schema.names)


class PlainTable(Table):
    """A table without a primary key. Its job either appends to it batch by batch or overwrites it on every run."""

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._commit(df, batch_id)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> PlainTable:
        """Write a new snapshot, leaving earlier ones in place for in-flight readers."""
        self._commit(df, batch_id, whole=True)
        return self

    def publish(self, df: DataFrame, batch_id: int | None = None) -> PlainTable:
        """Write a new snapshot and archive the earlier ones, for systems that read the whole directory."""
        self.replace(df, batch_id).archive_before(self.last_batch())
        return self

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table as it was just before batch ``before``."""
        return self._scan(self._current(before))

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._scan([batch_id])

    def read_after(self, batch_id: int) -> DataFrame | None:
        """Read the rows appended after ``batch_id``, or return None if there are no newer batches."""
        newer_ids = [
            committed_id for committed_id in self.batches() if committed_id > batch_id
        ]
        return self._scan(newer_ids) if newer_ids else None

    def stream(self, schema: str) -> DataFrame:
        """Stream rows as they are appended. The table does not need to exist yet."""
        table_schema = StructType.fromDDL(schema)
        data_fields = [
            field for field in table_schema if field.name not in self.partition_by
        ]
        partition_fields = [
            StructField("batch", LongType()),
            *(table_schema[name] for name in self.partition_by),
        ]
        self.folder.create()
        reader = self.folder.spark.readStream.schema(
            StructType(data_fields + partition_fields)
        )
        return (
            reader.format(self.file_format)
            .load(self.folder.path)
            .select(*table_schema.names)
        )

    def superseded(self) -> list[Folder]:
        return [
            *super().superseded(),
            *map(self._batch_folder, self.batches(before=self._current(None)[0])),
        ]

    def _current(self, before: int | None) -> list[int]:
        batch_ids = self.batches(before)
        return batch_ids[-1:] if self._last_notes(batch_ids).get("whole") else batch_ids

    def _definition(self) -> dict:
        return {
            "kind": "plain",
            "partition_by": self.partition_by,
            "file_format": self.file_format,
        }


class JsonFeeds(PlainTable):
    """Feeds of JSON records, partitioned by topic. Each feed is created when its first record is written."""

    def __init__(self, folder: Folder):
        super().__init__(folder, ["topic"], "text")

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append each row's JSON ``value`` to the feed named by its ``topic``."""
        super().append(df.select("value", "topic"), batch_id)

    def parsed(self, fields_ddl: str) -> DataFrame:
        """Read every record with the fields declared in ``fields_ddl``, plus its ``topic``."""
        return (
            self.folder.spark.read.schema(f"{fields_ddl}, topic string")
            .json(self.folder.path)
            .drop("batch")
        )


class DailyTable(Table):
    """A table partitioned by ``event_date``, where a batch can overwrite some partitions and leave the rest intact."""

    def __init__(self, folder: Folder):
        super().__init__(folder, ["event_date"])

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self.archive_replaced()
        self._commit(df.hint("rebalance", "event_date"), batch_id)

    def replace_days(
        self, df: DataFrame, batch_id: int | None = None, emptied: Iterable[str] = ()
    ) -> DailyTable:
        """Overwrite the partitions present in ``df``, and the ISO dates in ``emptied`` even if they have no rows."""
        self.supersede_days(df, batch_id, emptied)
        self.archive_replaced()
        return self

    def supersede_days(
        self, df: DataFrame, batch_id: int | None = None, emptied: Iterable[str] = ()
    ) -> None:
        """Like :meth:`replace_days`, but leave the old partitions in place until the next write for in-flight reads."""
        self.archive_replaced()
        self._commit(
            df.hint("rebalance", "event_date"), batch_id, replaces=sorted(emptied)
        )

    def archive_replaced(self) -> None:
        """Archive partitions overwritten by the last batch. Every write calls this first, so no older ones remain."""
        batch_ids = self.batches()
        if len(batch_ids) < 2 or "replaces" not in self._notes(batch_ids[-1]):
            return
        current, stale = self._day_folders(batch_ids[-1])
        for folder in stale:
            self.move_to_archive(
                folder,
                f"batch-{_parse_batch_id(folder)}-{_parse_partition_date(folder)}",
            )
        self.archive(set(batch_ids[:-1]) - set(map(_parse_batch_id, current)))

    def read(self, dates: Collection[str] | None = None, after: int = -1) -> DataFrame:
        """Read the current rows, optionally only those for the given ISO ``dates`` or written ``after`` a batch."""
        last_ids = self.batches()[-1:]
        folders = (
            [
                folder
                for folder in self._day_folders(*last_ids)[0]
                if _parse_batch_id(folder) > after
            ]
            if last_ids
            else []
        )
        return self._scan(
            last_ids,
            (
                folder
                for folder in folders
                if dates is None or _parse_partition_date(folder) in dates
            ),
        )

    def days(self) -> list[str]:
        """Return the ISO dates for which the table has rows, in ascending order."""
        return sorted(
            {
                _parse_partition_date(folder)
                for last_id in self.batches()[-1:]
                for folder in self._day_folders(last_id)[0]
            }
        )

    def _day_folders(self, last_id: int) -> tuple[list[Folder], list[Folder]]:
        """Return the current partition directories and those overwritten by batch ``last_id``."""
        folders = [
            folder
            for folder in self.folder.find("batch=*/event_date=*")
            if _parse_batch_id(folder) <= last_id
        ]
        metadata = self._notes(last_id)
        replaced_dates = set()
        current = []
        stale = []
        if "replaces" in metadata:
            replaced_dates = {
                *metadata["replaces"],
                *(
                    _parse_partition_date(folder)
                    for folder in folders
                    if _parse_batch_id(folder) == last_id
                ),
            }
        for folder in folders:
            (
                stale
                if _parse_batch_id(folder) < last_id
                and _parse_partition_date(folder) in replaced_dates
                else current
            ).append(folder)
        return current, stale

    def _definition(self) -> dict:
        return {"kind": "daily"}


class KeyedTable(Table):
    """A merge-on-read table with one row per key: the highest ``order`` wins, with ties going to the latest write.

    An upsert writes only a delta. After ``COMPACT_AFTER`` deltas, the next upsert compacts the table into a snapshot,
    so a reader never merges more deltas than that. The snapshot is partitioned by a hash bucket of the first key column
    and sorted by the others, so :meth:`recall` reads only the buckets and ranges that it needs.
    """

    def __init__(self, folder: Folder, keys: Sequence[str], order: Sequence[str] = ()):
        super().__init__(folder)
        self.keys = list(keys)
        self.order = list(order)

    def exists(self, before: int | None = None) -> bool:
        return bool(self._current(before))

    def read(self, before: int | None = None) -> DataFrame:
        return self._merge(self._current(before))

    def recall(
        self, wanted: DataFrame, before: int, within: Column | None = None
    ) -> DataFrame | None:
        """Look up the keys in ``wanted`` as of just before batch ``before``; return None if the table did not exist.

        ``wanted`` must contain only key columns. The ``within`` predicate is pushed down to the scan, so if a row
        satisfies it, its later versions and its tombstone must too.
        """
        current_ids = self._current(before)
        return (
            self._merge(current_ids, wanted.distinct(), within) if current_ids else None
        )

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, deleted: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows matching ``deleted`` delete their key."""
        batch_id = self.last_batch() + 1 if batch_id is None else batch_id
        df = _stamped(df, batch_id, deleted)
        current_ids = self._current(batch_id)
        if len(current_ids) > COMPACT_AFTER:
            merged_df = self._latest(union_all(self._stack(current_ids), df))
            bucketed_df = merged_df.where(~col("_deleted")).withColumn(
                "_bucket", self._bucket()
            )
            sorted_df = bucketed_df.hint("rebalance", "_bucket").sortWithinPartitions(
                "_bucket", *self.keys[1:]
            )
            self._commit(sorted_df, batch_id, ["_bucket"], whole=True)
            self.archive_before(current_ids[0])
        else:
            self._commit(df, batch_id, whole=not current_ids)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> KeyedTable:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._commit(_stamped(df, -1, None), batch_id, whole=True)
        return self

    def drop(self, batch_id: int | None = None) -> None:
        self._commit(None, batch_id, dropped=True)

    def superseded(self) -> list[Folder]:
        last_id = self.last_batch()
        stale_ids = self.batches(before=min(self._current(last_id), default=last_id))
        return [*super().superseded(), *map(self._batch_folder, stale_ids)]

    def _current(self, before: int | None) -> list[int]:
        """Return the batch IDs of the latest snapshot and the deltas written after it."""
        current_ids = []
        for batch_id in reversed(self.batches(before)):
            metadata = self._notes(batch_id)
            if metadata.get("dropped"):
                break
            current_ids.insert(0, batch_id)
            if metadata["whole"]:
                break
        return current_ids

    def _stack(self, batch_ids: Sequence[int]) -> DataFrame:
        """Union the snapshot with its deltas, using one scan per group of consecutive deltas with the same schema."""
        groups = groupby(
            batch_ids[1:],
            lambda batch_id: [
                (field.name, field.dataType) for field in self._schema([batch_id])
            ],
        )
        return union_all(
            self._scan(batch_ids[:1]), *(self._scan(list(group)) for _, group in groups)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_by_key(df, self.keys, [*self.order, "_batch"])

    def _merge(
        self,
        batch_ids: Sequence[int],
        wanted: DataFrame | None = None,
        within: Column | None = None,
    ) -> DataFrame:
        df = self._stack(batch_ids)
        if within is not None:
            df = df.where(within)
        if wanted is not None:
            if "_bucket" in df.columns and self.keys[0] in wanted.columns:
                bucket_ids = [
                    row[0] for row in wanted.select(self._bucket()).distinct().collect()
                ]
                df = df.where(isnull("_bucket") | col("_bucket").isin(bucket_ids))
            df = df.join(wanted, wanted.columns, "left_semi")
        if len(batch_ids) > 1:
            df = self._latest(df)
        return df.where(~col("_deleted")).drop("_batch", "_deleted", "_bucket")

    def _bucket(self) -> Column:
        # Spark shuffles with a different hash function, so a bucket's rows do not all land in one shuffle partition.
        return pmod(xxhash64(self.keys[0]), lit(NUM_KEY_BUCKETS))

    def _definition(self) -> dict:
        return {"kind": "keyed", "keys": self.keys, "order": self.order}


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the existing table at ``path``, using its metadata to determine the table type."""
    table = PlainTable(Folder(spark, path))
    definition = table._last_notes(table.batches())["table"]
    table_cls = {"plain": PlainTable, "daily": DailyTable, "keyed": KeyedTable}[
        definition.pop("kind")
    ]
    return table_cls(table.folder, **definition)


def _parse_partition_date(folder: Folder) -> str:
    return folder.name.removeprefix("event_date=")


def _parse_batch_id(day_folder: Folder) -> int:
    return int(day_folder.parent.name.removeprefix("batch="))


def _stamped(df: DataFrame, batch_id: int, deleted: Column | None) -> DataFrame:
    is_deleted = lit(False) if deleted is None else deleted
    return df.withColumns(
        {"_batch": lit(batch_id).cast("bigint"), "_deleted": is_deleted}
    )
