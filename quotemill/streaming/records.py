"""Streaming jobs that deduplicate records no matter how late a duplicate arrives.

Previously seen records are tracked in a date-partitioned table instead of a state store. A duplicate
always has the same date as its original, so each batch is checked only against its own partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from quotemill.functions.times import utc_date
from quotemill.market.coverage import daily_totals
from quotemill.quality import prepare, rules
from quotemill.schema import PROVIDER_RECORD
from quotemill.sources import scratch
from quotemill.sources.store import DatedTable
from quotemill.streaming.runner import run_available_now

_QUOTE_COLUMNS = ["id", "last_updated", "current_price", "market_cap", "total_volume"]
_TOTALS_SCHEMA = (
    "coin_count bigint, total_market_cap bigint, batch_id bigint, updated_date date"
)


def store_valid_quotes(records: DataFrame, folder: str) -> DataFrame:
    """Append deduplicated valid quotes to `<folder>/quotes` and return that table.

    Invalid records are written to `<folder>/quarantine` with their rejection reason.
    """
    quotes_df = (
        prepare.cast_times(records.filter(rules.is_valid()), ["last_updated"])
        .select(*_QUOTE_COLUMNS)
        .withColumn("quote_date", utc_date("last_updated"))
    )
    quotes_table = DatedTable(
        records.sparkSession, f"{folder}/quotes", quotes_df.schema, "quote_date"
    )
    quarantine_writer = rules.get_rejected_records(records).writeStream.format(
        "parquet"
    )
    writers = {
        "quotes": quotes_df.writeStream.foreachBatch(
            lambda batch_df, _: _append_new_rows(batch_df, quotes_table, _QUOTE_COLUMNS)
        ),
        "quarantine": quarantine_writer.option("path", f"{folder}/quarantine"),
    }
    run_available_now(records.sparkSession, folder, writers)
    return quotes_table.read().select(*_QUOTE_COLUMNS)


def keep_daily_totals(records: DataFrame, folder: str) -> DataFrame:
    """Maintain daily coverage and total market cap in `<folder>/totals` and return that table.

    Valid records are deduplicated as in batch validation. Each micro-batch aggregates only
    previously unseen records and rewrites only the totals for their dates. Each row stores the ID
    of the last batch applied to it, which makes replays idempotent.
    """
    spark = records.sparkSession
    normalized_df = (
        records.filter(rules.is_valid())
        .select(*PROVIDER_RECORD.names)
        .transform(prepare.summarise_sparkline)
        .transform(prepare.derive_date)
        .drop("last_updated")
    )
    digests_df = normalized_df.select(
        _hash_row(normalized_df.schema).alias("digest"),
        "name",
        "market_cap",
        "updated_date",
    )
    seen_table = DatedTable(
        spark, f"{folder}/seen", f"batch_id bigint, {digests_df.schema.toDDL()}"
    )
    totals_table = DatedTable(spark, f"{folder}/totals", _TOTALS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_lit = F.lit(batch_id).cast("bigint")
        partition_filter = _append_new_rows(
            batch_df.withColumn("batch_id", batch_id_lit), seen_table, ["digest"]
        )
        batch_totals_df = daily_totals(
            seen_table.read().filter(
                partition_filter & (F.col("batch_id") == batch_id_lit)
            )
        )
        combined_df = (
            totals_table.read_for_update()
            .filter(partition_filter)
            .unionByName(batch_totals_df, allowMissingColumns=True)
        )
        merged_totals_df = combined_df.groupBy("updated_date").agg(
            F.sum("coin_count").alias("coin_count"),
            F.sum("total_market_cap").alias("total_market_cap"),
            F.bool_or(F.isnull("batch_id")).alias("grows"),
            F.bool_or(batch_id_lit.eqNullSafe(F.col("batch_id"))).alias("replayed"),
        )
        changed_df = merged_totals_df.filter("grows AND NOT replayed").drop(
            "grows", "replayed"
        )
        totals_table.rewrite_dates(changed_df.withColumn("batch_id", batch_id_lit))

    run_available_now(
        spark, folder, {"totals": digests_df.writeStream.foreachBatch(process_batch)}
    )
    return totals_table.read().select("updated_date", "coin_count", "total_market_cap")


@scratch.scope()
def _append_new_rows(batch: DataFrame, table: DatedTable, keys: list[str]) -> Column:
    """Append rows not already in the table and return a partition filter for the batch's dates."""
    distinct_df = scratch.materialize(batch.distinct())
    partition_filter = table.on_dates(table.dates_of(distinct_df))
    table.append_new(distinct_df, keys, partition_filter)
    return partition_filter


def _hash_row(schema: StructType) -> Column:
    """Return a SHA-256 digest of the whole row, identical for rows that `groupBy` treats as equal."""

    def normalize_fields(fields: StructType, prefix: str) -> list[Column]:
        columns = []
        for field in fields:
            column = F.col(prefix + field.name)
            if isinstance(field.dataType, StructType):
                nested_cols = normalize_fields(field.dataType, f"{prefix}{field.name}.")
                column = F.when(column.isNotNull(), F.struct(*nested_cols))
            elif isinstance(field.dataType, DoubleType):
                # Normalize -0.0 to 0.0.
                column = column + 0.0
            columns.append(column.alias(field.name))
        return columns

    return F.unhex(F.sha2(F.to_json(F.struct(*normalize_fields(schema, ""))), 256))
