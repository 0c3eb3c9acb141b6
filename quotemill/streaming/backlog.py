"""Stage streaming micro-batches so they can be processed in a defined order.

Spark assigns pending files to batches by modification time, which copying or late delivery can
reorder. An order-sensitive job therefore stages all pending batches first, then processes the rows
in the correct order, in up to as many chunks as there were batches.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.sources import files
from quotemill.sources.scratch import OwnFolder


class Backlog:
    """Staging area for the micro-batches of the job in `folder`.

    If the job stops before `settle`, all pending batches are replayed, so processing must be
    idempotent. Each batch is stored as a table plus a marker file, named after the batch ID, that
    contains the table name.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = f"{folder}/backlog"
        self._own: list[OwnFolder] = []
        self._next = max(map(int, self._notes("settled")), default=0)

    def stage(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch to the staging area, skipping replays of an already staged batch."""
        marker_path = f"{self._path}/staged/{batch_id}"
        if not files.exists(self._spark, marker_path):
            batch_dir = OwnFolder.under(self._spark, self._path, "batch")
            batch_df.write.parquet(batch_dir.path)
            files.write_text(
                self._spark, marker_path, batch_dir.path.rpartition("/")[2]
            )
            self._own.append(batch_dir)

    def waiting(self) -> list[str]:
        """Return the paths of the staged tables that have not been committed yet."""
        table_paths = []
        marker_dir = f"{self._path}/staged"
        while table_name := files.read_text(
            self._spark, f"{marker_dir}/{self._next + len(table_paths)}"
        ):
            table_paths.append(f"{self._path}/{table_name}")
        return table_paths

    def in_order(self, order_col: str) -> Iterator[DataFrame]:
        """Yield the pending rows in similarly sized chunks, by ascending ranges of `order_col`.

        The column must be non-null and have one value per file. Batches that an interrupted run
        had started are processed first, with the same chunk boundaries as in that run.
        """
        table_paths = self.waiting()
        started_end_offsets = {
            int(end) - self._next
            for end in self._notes("begun")
            if int(end) > self._next
        }
        if table_paths and len(table_paths) not in started_end_offsets:
            files.write_text(
                self._spark, f"{self._path}/begun/{self._next + len(table_paths)}", ""
            )
        for start, end in pairwise(sorted({0, *started_end_offsets, len(table_paths)})):
            yield from self._steps(table_paths[start:end], order_col)

    def settle(self) -> None:
        """Mark all pending batches as committed and delete the tables staged by this run."""
        if pending_paths := self.waiting():
            self._next += len(pending_paths)
            files.write_text(self._spark, f"{self._path}/settled/{self._next}", "")
        while self._own:
            self._own.pop().remove()

    def _steps(self, table_paths: list[str], order_col: str) -> Iterator[DataFrame]:
        staged_df = self._spark.read.parquet(*table_paths)
        boundaries = []
        if len(table_paths) > 1:
            preceding_count = F.sum("count").over(Window.orderBy(order_col)) - F.col(
                "count"
            )
            chunk_index = F.floor(
                preceding_count
                * len(table_paths)
                / F.sum("count").over(Window.partitionBy())
            )
            chunk_keys_df = (
                staged_df.groupBy(order_col)
                .count()
                .withColumn("step", chunk_index)
                .filter("step > 0")
            )
            boundaries = sorted(
                start
                for _, start in chunk_keys_df.groupBy("step")
                .agg(F.min(order_col))
                .collect()
            )
        for start, end in pairwise([None, *boundaries, None]):
            remaining_df = (
                staged_df
                if start is None
                else staged_df.filter(F.col(order_col) >= start)
            )
            yield (
                remaining_df
                if end is None
                else remaining_df.filter(F.col(order_col) < end)
            )

    def _notes(self, marker_type: str) -> Iterator[str]:
        return filter(
            str.isdecimal, files.list_names(self._spark, f"{self._path}/{marker_type}")
        )
