"""All-time averages, updated incrementally without rescanning earlier records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import fetch_date
from quotemill.quality.rules import is_valid
from quotemill.rankings import measures
from quotemill.rankings.scoring import DEFAULT_SCORING, Scoring
from quotemill.sources import scratch
from quotemill.sources.state import RollingState

_SCHEMA = f"name string, {measures.TOTALS_SCHEMA}, new_rows bigint"

# Sorts after every date, so that records without a fetch time are added last.
_UNDATED_BATCH = "undated"


class RunningAverages:
    """Persisted totals per name, committed together with the IDs of the processed batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._state = RollingState(spark, path, _SCHEMA)

    @property
    def batches(self) -> list[str]:
        """The IDs of the batches processed so far."""
        return self._state.progress or []

    def start_from(self, history: DataFrame) -> None:
        """Initialize the totals from `history`, replacing any existing state."""
        totals = measures.totals(history, "name").withColumn(
            "new_rows", F.lit(0).cast("bigint")
        )
        self._state.commit(totals, progress=[])

    def add(self, batch_id: str, records: DataFrame) -> None:
        """Add a batch's valid raw records, skipping the batch if its ID was already processed."""
        self._fold(batch_id, measures.totals(records.filter(is_valid()), "name"))

    @scratch.scope()
    def add_by_fetch_date(self, records: DataFrame) -> None:
        """Add complete days of raw records as one batch per fetch date, in a single scan."""
        batch_col = F.coalesce(
            fetch_date("source_file").cast("string"), F.lit(_UNDATED_BATCH)
        )
        totals = measures.totals(
            records.filter(is_valid()), batch_col.alias("batch"), "name"
        )
        totals = scratch.materialize(totals.sortWithinPartitions("batch"))
        for (batch_id,) in sorted(totals.select("batch").distinct().collect()):
            self._fold(
                batch_id, totals.filter(F.col("batch") == batch_id).drop("batch")
            )

    def read(self, scoring: Scoring = DEFAULT_SCORING) -> DataFrame:
        """Return each name's historical and incremental row counts, and the averages over both."""
        totals = self._state.read().withColumn(
            "stored_rows", F.expr("row_count - new_rows")
        )
        return measures.with_measures(totals, scoring).select(
            "name", "stored_rows", "new_rows", "avg_market_cap", "average_price"
        )

    def _fold(self, batch_id: str, totals: DataFrame) -> None:
        if batch_id in self.batches:
            return
        partial_totals = self._state.read().unionByName(
            totals.withColumn("new_rows", F.col("row_count"))
        )
        merged_totals = measures.merge_totals(
            partial_totals, ["name"], F.sum("new_rows").alias("new_rows")
        )
        self._state.commit(merged_totals, progress=[*self.batches, batch_id])
