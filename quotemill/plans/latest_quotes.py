"""A persisted table of the latest quote for each asset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.groups import max_row_per_key
from quotemill.quality.rules import keyed_quotes
from quotemill.sources.state import RollingState

_METRIC_COLUMNS = ["current_price", "market_cap", "total_volume"]
_SCHEMA = (
    "id string, last_updated timestamp, current_price double, market_cap bigint, "
    "total_volume double, action string"
)


class LatestQuotes:
    """The latest quote per asset. Late or duplicate records never overwrite a newer quote.

    `action` records what the last `apply` did to the row: `inserted`, `updated` or `kept`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._state = RollingState(spark, path, _SCHEMA)

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._state.read()

    def start_from(self, history: DataFrame) -> None:
        """Overwrite the table with the latest record for each asset in `history`."""
        valid_df = history.filter("id IS NOT NULL AND last_updated IS NOT NULL")
        latest_df = max_row_per_key(
            valid_df, ["id"], ["last_updated", *_METRIC_COLUMNS]
        )
        self._state.commit(latest_df.withColumn("action", F.lit("kept")), progress=None)

    def apply(self, records: DataFrame) -> None:
        """Upsert valid raw records, updating an asset only if the incoming quote is strictly newer.

        Existing and incoming quotes are merged in one aggregation; ties keep the existing quote.
        """
        quote_cols = ["id", "last_updated", *_METRIC_COLUMNS]
        existing_df = self.read().select(*quote_cols, F.lit(True).alias("is_stored"))
        incoming_df = keyed_quotes(records).select(
            *quote_cols, F.lit(False).alias("is_stored")
        )
        merged_df = (
            existing_df.union(incoming_df)
            .groupBy("id")
            .agg(
                F.max(F.struct("last_updated", "is_stored", *_METRIC_COLUMNS)).alias(
                    "newest"
                ),
                F.bool_or("is_stored").alias("was_known"),
            )
            .select("id", "newest.*", "was_known")
        )
        action = (
            F.when(F.col("is_stored"), "kept")
            .when(F.col("was_known"), "updated")
            .otherwise("inserted")
        )
        self._state.commit(
            merged_df.select(*quote_cols, action.alias("action")), progress=None
        )
