"""Read, append and overwrite operations for Parquet tables.

Tables are plain Parquet folders that any reader can open. Concurrent writers are not supported.
"""

import json
import posixpath
import random
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.operators.matching import anti_join
from quotemill.schema import HISTORY
from quotemill.sources import files
from quotemill.sources.scratch import OwnFolder

# An ISO date string, because a feed may send dates outside the range of Python's `date`.
Partition = str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def replace_table(rows: DataFrame, path: str) -> None:
    """Overwrite an unpartitioned table with `rows`.

    Files are staged and then moved into place, so a failed write leaves the table unchanged. If
    the move is interrupted, the remaining files are kept in an `_aside` folder next to the table.
    """
    spark = rows.sparkSession
    if not files.exists(spark, path):
        rows.write.parquet(path)
        return
    staging_folder = OwnFolder.under(
        spark, posixpath.dirname(path.rstrip("/")) or ".", "_aside"
    )
    try:
        rows.write.parquet(staging_folder.path)
    except BaseException:
        staging_folder.remove()
        raise
    rows.limit(0).write.parquet(path, "overwrite")
    for name in files.list_names(spark, staging_folder.path):
        if name.endswith(".parquet"):
            files.move(spark, f"{staging_folder.path}/{name}", f"{path}/{name}")
    staging_folder.remove()


def write_once(rows: DataFrame, path: str) -> DataFrame:
    """Return the table at `path`, computing and writing `rows` only if no run has completed it."""
    spark = rows.sparkSession
    if not files.exists(spark, f"{path}/_COMPLETE"):
        replace_table(rows, path)
        files.write_text(spark, f"{path}/_COMPLETE", "")
    return spark.read.schema(rows.schema).parquet(path)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist."""
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class DatedTable:
    """A Parquet table partitioned by a date column, with a separate partition for null dates.

    Parquet has no transactions, so a change derived from the table itself is first written in
    full to a folder under `_staged`, which readers ignore, and only then applied. If the job is
    interrupted in between, the next writer replays the change before making its own.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    date_column: str = "updated_date"

    def read(self) -> DataFrame:
        """Read the full table."""
        return read_or_empty(self.spark, self.path, self.schema)

    def read_for_update(self) -> DataFrame:
        """Recover any partially applied change from an earlier run, then read the full table."""
        self._recover()
        return self.read()

    def dates_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in `rows` (at most one per calendar day)."""
        dates_df = rows.select(self.date_column).distinct()
        return {row[0] for row in dates_df.select(dates_df[0].cast("string")).collect()}

    def on_dates(self, dates: Collection[Partition]) -> Column:
        """Build a predicate that prunes a scan to the given partitions."""
        date_col = F.col(self.date_column).cast("string")
        matches_date = date_col.isin(sorted(filter(None, dates)))
        return matches_date | date_col.isNull() if None in dates else matches_date

    def append(self, rows: DataFrame) -> None:
        """Append `rows` without deduplicating against existing data."""
        self._recover()
        self._append(rows)

    def append_new(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        scan_filter: Column,
        shared_keys: bool = False,
    ) -> None:
        """Idempotently append rows whose key is not in the table, using null-safe equality.

        `scan_filter` must match every existing row that could share a key with `rows`. Set
        `shared_keys` if keys may be non-unique. The append is then staged, because after a partial
        write a retry would otherwise skip the remaining rows for keys already written.
        """
        existing_keys_df = (
            self.read_for_update().filter(scan_filter).select(*keys).distinct()
        )
        new_df = anti_join(rows, existing_keys_df, keys)
        if shared_keys:
            self._stage_and_apply(new_df, {"kind": "append"})
        else:
            self._append(new_df)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table, dropping partitions that are absent from `rows`."""
        self._overwrite(self._in_few_files(rows), "static")

    def replace_dates(self, rows: DataFrame, keep_order: bool = False) -> None:
        """Overwrite only the partitions in `rows`, which must not be derived from this table."""
        self._recover()
        self._overwrite(rows if keep_order else self._in_few_files(rows), "dynamic")

    def rewrite_dates(
        self, rows: DataFrame, vacated: Collection[Partition] = ()
    ) -> None:
        """Overwrite partitions like `replace_dates`, but with rows derived from `read_for_update`.

        `vacated` lists partitions to truncate even if `rows` has no data for them.
        """
        partitions = [day or _NULL_PARTITION for day in vacated]
        self._stage_and_apply(rows, {"kind": "rewrite", "vacated": partitions})

    def _in_few_files(self, rows: DataFrame) -> DataFrame:
        """Rebalance by date to avoid small files, splitting large partitions across tasks."""
        return rows.hint("rebalance", self.date_column)

    def _append(self, rows: DataFrame) -> None:
        # With the default attempt ID, the commit would also include files left by a killed job.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = self._in_few_files(rows).write.partitionBy(self.date_column)
        writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
            self.path, "append"
        )

    def _overwrite(self, rows: DataFrame, mode: str) -> None:
        writer = rows.write.partitionBy(self.date_column).option(
            "partitionOverwriteMode", mode
        )
        writer.parquet(self.path, "overwrite")

    def _stage_and_apply(self, rows: DataFrame, change: dict) -> None:
        staging_folder = OwnFolder.under(self.spark, f"{self.path}/_staged", "change")
        rows.write.parquet(staging_folder.path)
        files.write_text(
            self.spark, f"{staging_folder.path}/_READY", json.dumps(change)
        )
        self._apply(staging_folder.path, change, resumed=False)
        staging_folder.remove()

    def _recover(self) -> None:
        for name in files.list_names(self.spark, f"{self.path}/_staged"):
            staging_path = f"{self.path}/_staged/{name}"
            change_json = files.read_text(self.spark, f"{staging_path}/_READY")
            if change_json and not files.exists(self.spark, f"{staging_path}/_APPLIED"):
                self._apply(staging_path, json.loads(change_json), resumed=True)

    def _apply(self, staging_path: str, change: dict, resumed: bool) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(staging_path)
        if change["kind"] == "rewrite":
            for partition in change["vacated"]:
                empty_df = staged_df.drop(self.date_column).limit(0)
                replace_table(empty_df, f"{self.path}/{self.date_column}={partition}")
            self._overwrite(self._in_few_files(staged_df), "dynamic")
        elif resumed:
            existing_df = self.read().filter(self.on_dates(self.dates_of(staged_df)))
            self._append(staged_df.exceptAll(existing_df.select(*staged_df.columns)))
        else:
            self._append(staged_df)
        files.write_text(self.spark, f"{staging_path}/_APPLIED", "")


def get_history_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the history table of validated observations, partitioned by `updated_date`."""
    return DatedTable(spark, path, HISTORY)
