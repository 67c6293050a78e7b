"""Sources that jobs read their named inputs from."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lyceum.session import configure
from lyceum.sources.schemas import DIMENSIONS, RULE_TOPIC, SCHEMAS


class Source(ABC):
    """Base class for reading the inputs declared in :mod:`lyceum.sources.schemas`."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read the input's current contents as a batch DataFrame."""

    def stream(self, name: str) -> DataFrame:
        """Read the input as a streaming DataFrame."""
        raise TypeError(f"{type(self).__name__} cannot stream {name}")

    def version(self, name: str) -> object:
        """Return a version token for dimension ``name``; unique per call if the source cannot detect changes."""
        return object()


@dataclass(frozen=True)
class ParquetSource(Source):
    """A directory with one ``<name>.parquet`` file or subdirectory per input; streams pick up new files recursively.

    All pending files form one micro-batch, which is ordered by ``seq`` as a whole, unless ``files_per_batch`` or
    ``bytes_per_batch`` sets a limit. Neither limit applies to the routing rules.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def __post_init__(self) -> None:
        configure(self.spark)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet", recursiveFileLookup=True
        )

    def stream(self, name: str) -> DataFrame:
        # By default Spark would ignore a file that is copied in with a modification time over a week old.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        limits = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxBytesPerTrigger": self.bytes_per_batch,
        }
        if name != RULE_TOPIC:
            reader = reader.options(
                **{option: limit for option, limit in limits.items() if limit}
            )
        # A plain path must be a directory, whereas a glob pattern may also match a single file.
        return reader.parquet(
            f"{self.path}/{{{name}.parquet}}", recursiveFileLookup=True
        )

    def version(self, name: str) -> object:
        """Hash the paths, sizes and modification times of the data files, recursively, without opening them."""
        files_df = self.spark.read.format("binaryFile").load(
            f"{self.path}/{name}.parquet", recursiveFileLookup=True
        )
        return files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]


@dataclass(frozen=True)
class SplitSource(Source):
    """Reads raw topics and fact feeds from one source, and dimensions from another."""

    topics: Source
    dimensions: Source

    def table(self, name: str) -> DataFrame:
        return (self.dimensions if name in DIMENSIONS else self.topics).table(name)

    def stream(self, name: str) -> DataFrame:
        return self.topics.stream(name)

    def version(self, name: str) -> object:
        return self.dimensions.version(name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input from a directory of Parquet inputs."""
    return ParquetSource(spark, data_dir).table(name)


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as settings or metrics, for which Spark has exact size statistics."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
