"""Job configuration and helpers for running streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when
from pyspark.sql.streaming import DataStreamWriter

from lyceum.functions.names import encode_storage_name
from lyceum.operators.rows import filter_valid, filter_rejected
from lyceum.session import MAX_CONCURRENT_ACTIONS, configure, new_scratch_path
from lyceum.sources.folders import Folder
from lyceum.sources.inputs import ParquetSource, Source
from lyceum.sources.tables import PlainTable
from lyceum.sources.warehouse import Warehouse
from lyceum.streaming.dimension_cache import DimensionCache

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """A job's source, target and run settings.

    Attributes:
        name: Identifies the job's checkpoint and quarantine table.
        source: The source of the job's inputs.
        target: The warehouse directory that the job writes to.
        checkpoint: The directory for checkpoints and state. Rerunning with the same directory resumes the job.
        live: Close each time window once the watermark passes it, publish it once and drop its late rows.
            Otherwise no row is treated as late: a run ends by publishing all changes, including open windows.
        lateness: The allowed lateness, i.e. how long a live run keeps a window open after its end.
        every: The trigger interval for running continuously in the background, such as ``"3 seconds"``.
            If unset, the job processes the available data and returns.
        max_ahead: If set, windowed jobs quarantine rows timestamped more than this many seconds in the future.
            In a live run, one such row would close every window up to its timestamp.
    """

    spark: SparkSession
    name: str
    source: Source
    target: str
    checkpoint: str
    live: bool = False
    lateness: str = "0 seconds"
    every: str | None = None
    max_ahead: int | None = None

    def __post_init__(self) -> None:
        configure(self.spark)

    @classmethod
    def one_off(cls, spark: SparkSession, name: str, data_dir: str) -> Job:
        """Create a one-off job that reads Parquet inputs and writes a new warehouse in the shared scratch directory."""
        scratch_dir = new_scratch_path(spark, name)
        return cls(
            spark,
            name,
            ParquetSource(spark, data_dir),
            f"{scratch_dir}/warehouse",
            f"{scratch_dir}/progress",
        )

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(Folder(self.spark, self.target))

    @property
    def state(self) -> Folder:
        """The directory for state that persists across batches."""
        return self._progress / "state"

    @property
    def quarantine(self) -> PlainTable:
        """The table of rows that the job has rejected, each with its rejection reason."""
        return PlainTable(self.warehouse.quarantine / encode_storage_name(self.name))

    def set_aside(self, rejected_df: DataFrame) -> None:
        """Overwrite the quarantine table with this run's rejected rows, for jobs that reprocess their full input."""
        table = self.quarantine.replace(rejected_df)
        log.info(
            "%s: %d rows set aside in %s",
            self.name,
            table.read().count(),
            table.folder.path,
        )

    def dimension(self, name: str, *attributes: str) -> DataFrame:
        """Read a dimension's current ``id`` and the given attributes; cached if the job runs continuously."""
        if self.every:
            return self._dimensions.get(name, *attributes)
        return self.source.table(name).select("id", *attributes)

    def each_batch(
        self, stream_df: DataFrame, handler: Callable[[Batch], None], step: str = "main"
    ) -> None:
        """Call ``handler`` on every micro-batch of a stream. A failed batch is replayed on restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Batch(self, batch_df, batch_id) as batch:
                handler(batch)

        self.start(stream_df.writeStream.foreachBatch(process_batch), step)

    def gather_then(
        self,
        stream_df: DataFrame,
        stage: Callable[[Batch], None],
        publish: Callable[[], None],
    ) -> None:
        """Call ``stage`` on every pending batch, then ``publish`` once, or after each batch if running continuously.

        ``publish`` must determine any remaining work from stored state, because the job may stop before it is called.
        """

        def stage_and_publish(batch: Batch) -> None:
            with Batch(self, batch.rows, batch.number) as staging_batch:
                stage(staging_batch)
            publish()

        self.each_batch(stream_df, stage_and_publish if self.every else stage)
        if not self.every:
            publish()

    def repeat(self, action: Callable[[], None]) -> None:
        """Call ``action`` once, or on every trigger if the job runs continuously."""
        if self.every:
            trigger_df = self.spark.readStream.format("rate-micro-batch").load(
                rowsPerBatch=1
            )
            self.each_batch(trigger_df, lambda _: action())
        else:
            action()

    def append_each(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        table: PlainTable,
    ) -> PlainTable:
        """Apply ``transform`` to every micro-batch of a stream and append the result to ``table`` exactly once."""
        if table.batches() and not (self._progress / "main").exists():
            raise ValueError(
                f"{table.folder.path} was written by a job with another progress record"
            )
        self.each_batch(
            stream_df, lambda batch: table.append(transform(batch.rows), batch.number)
        )
        return table

    def start(self, writer: DataStreamWriter, step: str = "main") -> None:
        """Start one of the job's queries and block until it terminates, unless the job runs continuously."""
        self._check_progress_record()
        writer = writer.option("checkpointLocation", (self._progress / step).path)
        if self.every:
            writer.queryName(f"{self.name}.{step}").trigger(
                processingTime=self.every
            ).start()
        else:
            writer.trigger(availableNow=True).start().awaitTermination()

    def _check_progress_record(self) -> None:
        """Validate the checkpoint, rejecting restarts that would silently lose or duplicate rows.

        A new target lacks the batches already committed in the checkpoint, and live and catch-up state is incompatible.
        """
        mode, other_mode = ("live", "catch-up") if self.live else ("catch-up", "live")
        target_marker = self.warehouse.root / "_jobs" / encode_storage_name(self.name)
        if (self._progress / f"mode={other_mode}").exists():
            raise ValueError(
                f"{self.name} was started in {other_mode} mode and must be resumed in it"
            )
        if (self._progress / "main").exists() and not target_marker.exists():
            raise ValueError(
                f"the progress of {self.name} in {self.checkpoint} belongs to another target"
            )
        (self._progress / f"mode={mode}").create()
        target_marker.create()

    @property
    def _progress(self) -> Folder:
        return Folder(self.spark, self.checkpoint) / encode_storage_name(self.name)

    @cached_property
    def _dimensions(self) -> DimensionCache:
        return DimensionCache(self.source)


class Batch:
    """Context manager for one micro-batch: its ``rows``, its ID (``number``), and its caches and background writes."""

    def __init__(self, job: Job, df: DataFrame, batch_id: int):
        self.job = job
        self.rows = df
        self.number = batch_id
        self._kept: list[DataFrame] = []
        self._pending: list[Future] = []
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)

    def keep(self, df: DataFrame) -> DataFrame:
        """Eagerly cache a DataFrame that several outputs share. Partitions on a lost executor are recomputed."""
        self._kept.append(df if df.is_cached else df.persist())
        # A noop write materializes the cache with all columns and, unlike count(), needs no shuffle.
        df.select().write.format("noop").mode("append").save()
        return df

    def write(self, write_fn: Callable[..., object], df: DataFrame, **options) -> None:
        """Run the table write method ``write_fn`` for this batch in the background; the batch waits for it on exit."""
        self._start(lambda: write_fn(df, self.number, **options))

    def keep_parsed(self, validated_df: DataFrame, on_disk: bool = False) -> DataFrame:
        """Cache validated raw lines with :meth:`keep` so they are parsed once; only rejected rows retain their payload.

        With ``on_disk``, the cache is stored next to the executors' shuffle files and takes no memory from their tasks.
        """
        parsed_df = validated_df.withColumn(
            "payload", when(isnotnull("reason"), col("payload"))
        )
        return self.keep(
            parsed_df.persist(StorageLevel.DISK_ONLY) if on_disk else parsed_df
        )

    def keep_needed(self, validated_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Cache ``columns`` of validated rows on disk with :meth:`keep`; only rejected rows retain all input values."""
        other_columns = struct(
            *(name for name in self.rows.columns if name not in columns)
        )
        pruned_df = validated_df.select(
            *columns, "reason", when(isnotnull("reason"), other_columns).alias("_rest")
        )
        return self.keep(pruned_df.persist(StorageLevel.DISK_ONLY)).select(
            *columns, "reason", "_rest.*"
        )

    def accept(self, validated_df: DataFrame, raw_lines: bool = False) -> DataFrame:
        """Quarantine the rejected rows with their original input columns, and return the valid rows."""
        if raw_lines:
            validated_df = self.keep_parsed(validated_df)
        self._start(
            lambda: self._quarantine(
                filter_rejected(validated_df).select(*self.rows.columns, "reason")
            )
        )
        return filter_valid(validated_df)

    def _quarantine(self, rejected_df: DataFrame) -> None:
        table = self.job.quarantine
        table.append(rejected_df, self.number)
        if log.isEnabledFor(logging.INFO) and (
            count := table.read_batch(self.number).count()
        ):
            log.info(
                "%s, batch %d: %d rows set aside in %s",
                self.job.name,
                self.number,
                count,
                table.folder.path,
            )

    def _start(self, action: Callable[[], object]) -> None:
        self._pending.append(
            self._pool.submit(inheritable_thread_target(self.rows.sparkSession)(action))
        )

    def __enter__(self) -> Batch:
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._pool.shutdown()
        for df in reversed(self._kept):
            df.unpersist()
        if exc_type is None:
            for future in self._pending:
                future.result()
