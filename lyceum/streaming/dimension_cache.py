"""Cache dimension tables in executor memory across the micro-batches of a long-running job."""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import DataFrame

from lyceum.functions.times import DAY
from lyceum.sources.inputs import Source


class _CacheEntry(NamedTuple):
    rows: DataFrame
    version: object
    loaded_at: float


class DimensionCache:
    """Serves a dimension from Spark's cache until the table changes or the entry is ``max_age`` seconds old."""

    def __init__(self, source: Source, max_age: float = 2 * DAY):
        self._source = source
        self._max_age = max_age
        self._entries: dict[tuple[str, ...], _CacheEntry] = {}

    def get(self, name: str, *attributes: str) -> DataFrame:
        """Return a dimension's ``id`` and the given attributes, reloading them if the cache entry is stale."""
        key = (name, *attributes)
        version = self._source.version(name)
        if entry := self._entries.get(key):
            if (
                entry.version == version
                and time.monotonic() - entry.loaded_at < self._max_age
            ):
                return entry.rows
            entry.rows.unpersist()
        df = self._source.table(name).select("id", *attributes).persist()
        self._entries[key] = _CacheEntry(df, version, time.monotonic())
        return df
