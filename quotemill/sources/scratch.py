"""Intermediate tables in the cluster's shared checkpoint folder.

Reused results are materialized as Parquet. Unlike a cached DataFrame, a scratch table survives
executor loss, supports column pruning, and gives Spark accurate size statistics, so it is only
broadcast in a join if it is actually small.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import defaults
from quotemill.sources import files

_RUN_ID = uuid.uuid4().hex

# Clean up shuffle files after each write, and cap the size of Arrow batches for wide rows.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_scoped_folders: ContextVar[list | None] = ContextVar("scoped_folders", default=None)


@dataclass(frozen=True)
class OwnFolder:
    """A uniquely named folder owned by this run. The library only deletes folders of this kind."""

    spark: SparkSession
    path: str

    @classmethod
    def under(cls, spark: SparkSession, parent: str, prefix: str) -> "OwnFolder":
        """Generate a unique folder path under `parent` without creating it."""
        return cls(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, hadoop_path = files.resolve(self.spark, self.path)
        file_system.delete(hadoop_path, True)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or where that is unset the session's warehouse.

    On a cluster, a warehouse on the local file system is not shared, and is refused.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if files.to_absolute_uri(spark, warehouse_dir).startswith(
        "file:"
    ) and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return warehouse_dir


def allocate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, deleted when its `scope` (or else the run) ends."""
    run_folder = f"{get_shared_root(spark).rstrip('/')}/quotemill-{_RUN_ID}"
    file_system, hadoop_path = files.resolve(spark, run_folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    folder = OwnFolder.under(spark, run_folder, prefix)
    if (folders := _scoped_folders.get()) is not None:
        folders.append(folder)
    return folder.path


def materialize(rows: DataFrame, **options) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that scans it.

    Shuffle files are released right after the write. `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = allocate_temp_path(spark, "table")
    with defaults(spark, _WRITE_SETTINGS):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialized(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scope():
            return caller_context.run(materialize, build(*args, **kwargs))

    return wrapper


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block or decorated function.

    DataFrames built inside must not be used afterwards. Outside a scope, scratch tables are kept
    until the run ends, because a lazily evaluated result may still depend on them.
    """
    folders: list[OwnFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
