"""Directory layout of the warehouse that jobs write to and downstream jobs read from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from lyceum.sources.dimension_table import DimensionTable
from lyceum.sources.folders import Folder
from lyceum.sources.inputs import Source, create_local_df
from lyceum.sources.schemas import DIMENSIONS, FEEDS

EXAM_FEED = "exam_paper"
ANSWER_FEED = "exam_question"

# Glob pattern for each fact feed's JSON records, relative to the ``dwd`` directory.
FEED_PATHS = {
    "exam_paper_feed": f"{EXAM_FEED}/batch=*",
    "exam_question_feed": f"{ANSWER_FEED}/batch=*",
    "video_feed": "traffic/batch=*/topic=video",
}


@dataclass(frozen=True)
class Warehouse(Source):
    """One directory per layer: raw data (ODS), dimensions (DIM), detail feeds (DWD), summaries (DWS) and quarantine."""

    root: Folder

    @property
    def ods(self) -> Folder:
        return self.root / "ods"

    @property
    def dim(self) -> Folder:
        return self.root / "dim"

    @property
    def dwd(self) -> Folder:
        return self.root / "dwd"

    @property
    def dws(self) -> Folder:
        return self.root / "dws"

    @property
    def quarantine(self) -> Folder:
        return self.root / "quarantine"

    @property
    def legacy(self) -> Warehouse:
        """A separate warehouse with the same layers, for outputs that follow the legacy rules."""
        return Warehouse(self.root / "legacy")

    @property
    def backfill(self) -> Warehouse:
        """A separate warehouse with the same layers, for batch jobs that rebuild a streaming job's output."""
        return Warehouse(self.root / "backfill")

    def table(self, name: str) -> DataFrame:
        """Read a dimension's current rows (empty if it does not exist yet) or an entire fact feed."""
        if name not in DIMENSIONS:
            return self._feed(self.root.spark.read, name)
        dimension = DimensionTable(self.dim, name)
        if not dimension.exists():
            return create_local_df(self.root.spark, [], DIMENSIONS[name])
        return dimension.attributes(DIMENSIONS[name].names)

    def stream(self, name: str) -> DataFrame:
        return self._feed(self.root.spark.readStream, name)

    def version(self, name: str) -> object:
        return max(DimensionTable(self.dim, name).batches(), default=None)

    def _feed(self, reader, name: str) -> DataFrame:
        if name not in FEEDS:
            raise KeyError(f"the warehouse holds no input named {name}")
        seq_col = "line_seq" if name == "video_feed" else "seq"
        schema = StructType(
            [
                StructField(seq_col, LongType()),
                *(field for field in FEEDS[name] if field.name != "seq"),
            ]
        )
        return (
            reader.schema(schema)
            .json((self.dwd / FEED_PATHS[name]).path)
            .withColumnRenamed(seq_col, "seq")
        )
