"""Job state persisted between batches."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources import files
from quotemill.sources.store import replace_table


class RollingState:
    """A versioned state table that each batch replaces, along with its progress metadata.

    Writes alternate between two folders. A new version overwrites the older one and is committed
    only once its `_PROGRESS` marker is written, so a job interrupted at any point recovers a
    complete version with matching metadata.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        markers = (
            files.read_text(spark, f"{self._folder(slot)}/_PROGRESS") for slot in (0, 1)
        )
        commits = [json.loads(marker) for marker in markers if marker]
        self._note = max(
            commits, key=lambda metadata: metadata["version"], default=None
        )

    @property
    def progress(self) -> Any:
        """The progress recorded by the latest commit, or None if nothing has been committed."""
        return self._note["progress"] if self._note else None

    def read(self) -> DataFrame:
        """Return the latest committed state, or an empty DataFrame if there is none."""
        if not self._note:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            self._folder(self._note["version"])
        )

    def commit(self, df: DataFrame, progress: Any) -> None:
        """Commit `df` as the next version.

        `df` may be derived from `read`. `progress` must be JSON-serializable.
        """
        metadata = {
            "version": self._note["version"] + 1 if self._note else 0,
            "progress": progress,
        }
        folder = self._folder(metadata["version"])
        replace_table(df, folder)
        files.write_text(self._spark, f"{folder}/_PROGRESS", json.dumps(metadata))
        self._note = metadata

    def _folder(self, version: int) -> str:
        return f"{self._path}/{'odd' if version % 2 else 'even'}"
