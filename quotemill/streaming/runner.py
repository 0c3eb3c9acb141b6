"""Run streaming queries until all available input has been processed."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quotemill.session import defaults, shuffle_partitions

_BATCH_BYTES_PER_TASK = 256 * 2**20

# Defaults that the session can override. State has a row per asset, so keep it on disk in RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_batch_limit_options(
    spark: SparkSession, files_per_batch: int | None = None
) -> dict[str, int]:
    """Return file source options so batch size scales with the cluster, not with the backlog."""
    if files_per_batch:
        return {"maxFilesPerTrigger": files_per_batch}
    return {"maxBytesPerTrigger": _BATCH_BYTES_PER_TASK * shuffle_partitions(spark)}


def run_available_now(
    spark: SparkSession, folder: str, writers: Mapping[str, DataStreamWriter]
) -> None:
    """Run the named queries concurrently over all available input, stopping all of them on failure.

    Each query resumes from its checkpoint in `<folder>/checkpoints/<name>`.
    """
    queries = []
    try:
        # A query copies the session configuration when it starts.
        with defaults(spark, STATE_SETTINGS):
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", f"{folder}/checkpoints/{name}"
                )
                queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
