"""Reports that show how the feed behaves: field by field, over time and against its log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import is_finite
from quotemill.functions.times import fetch_date, written_date
from quotemill.quality import rules, validation
from quotemill.schema import NUMERIC_FIELDS
from quotemill.sources.scratch import materialize

HTTP_OK = 200


def column_profile(
    records: DataFrame, columns: Sequence[str] = tuple(NUMERIC_FIELDS)
) -> DataFrame:
    """Per fetch date and numeric column: counts of odd values, and the range of the finite ones."""
    values = records.select(
        fetch_date("source_file").alias("fetch_date"), *columns
    ).select(
        "fetch_date",
        F.posexplode(F.array(*columns).cast("array<double>")).alias("slot", "value"),
    )
    value = F.col("value")
    finite = F.when(is_finite(value), value)
    profile = values.groupBy("fetch_date", "slot").agg(
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(F.isnan(value)).alias("nan_count"),
        F.count_if(value == 0).alias("zero_count"),
        F.count_if(value < 0).alias("negative_count"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
        F.avg(finite).alias("mean_value"),
    )
    named = profile.withColumn("slot", F.get(F.lit(list(columns)), "slot"))
    return named.withColumnRenamed("slot", "column_name")


def count_late_records(records: DataFrame) -> DataFrame:
    """How many records, of how many assets, each day of fetching writes to each date."""
    pairs = records.groupBy(
        fetch_date("source_file").alias("fetch_date"),
        written_date("last_updated").alias("updated_date"),
    ).agg(
        F.count("*").alias("record_count"), F.count_distinct("id").alias("asset_count")
    )
    days_late = F.datediff("fetch_date", "updated_date").alias("days_late")
    return pairs.select(
        "fetch_date", "updated_date", days_late, "record_count", "asset_count"
    )


def cross_field_audit(history: DataFrame, cap_tolerance: float = 0.01) -> DataFrame:
    """Per date and rule, the stored rows whose fields contradict each other.

    A row is checked against a rule only if it has all the fields that the rule compares.
    """
    price = F.col("current_price")
    cap = F.col("market_cap")
    supply = F.col("circulating_supply")
    checks = {
        "cap_mismatch": (
            ["current_price", "circulating_supply", "market_cap"],
            F.abs(price * supply - cap) > cap * cap_tolerance,
        ),
        "price_outside_range": (
            ["current_price", "low_24h", "high_24h"],
            ~price.between(F.col("low_24h"), F.col("high_24h")),
        ),
        "price_above_ath": (["current_price", "ath"], price > F.col("ath")),
        "supply_above_total": (
            ["circulating_supply", "total_supply"],
            supply > F.col("total_supply"),
        ),
    }
    verdicts = history.select(
        "updated_date",
        "id",
        *(
            F.when(rules.all_present(compared), broken).alias(rule)
            for rule, (compared, broken) in checks.items()
        ),
    ).unpivot(["updated_date", "id"], list(checks), "rule_name", "violated")
    return verdicts.groupBy("updated_date", "rule_name").agg(
        F.count("violated").alias("checked_rows"),
        F.count_if("violated").alias("violating_rows"),
        F.count_distinct(F.when(F.col("violated"), F.col("id"))).alias(
            "violating_assets"
        ),
    )


def reconcile_fetches(log: DataFrame, records: DataFrame) -> DataFrame:
    """Each fetch as `loaded`, `missing` or `failed`, and each file nobody logged as `unlogged`."""
    loaded = materialize(
        records.groupBy("source_file").agg(F.count("*").alias("record_count"))
    )
    outcome = (
        F.when(~F.col("status_code").eqNullSafe(HTTP_OK), "failed")
        .when(F.isnull("record_count"), "missing")
        .otherwise("loaded")
    )
    # Unlike a full outer join, a left join can split the many failed fetches, whose path is null.
    fetches = (
        log.select("fetch_id", "source_file", "feed", "status_code")
        .distinct()
        .join(loaded, "source_file", "left")
        .withColumns({"outcome": outcome, "record_count": F.zeroifnull("record_count")})
        .select("fetch_id", "source_file", "feed", "record_count", "outcome")
    )
    unlogged = loaded.join(log.select("source_file").distinct(), "source_file", "anti")
    return fetches.unionByName(
        unlogged.withColumn("outcome", F.lit("unlogged")), allowMissingColumns=True
    )


def compare_backfill_with_incremental(records: DataFrame) -> DataFrame:
    """Per name, the rows and mean cap that a backfill keeps, beside those of file-by-file runs.

    They differ because a backfill also merges repeats across files, while a run on one file
    discards that whole file if it fails the gate.
    """
    backfill = validation.deduplicate_records(records).filter("is_valid")
    incremental, _ = validation.validate_each_file(records)
    both = backfill.select("name", F.col("market_cap").alias("backfill")).unionByName(
        incremental.select("name", F.col("market_cap").alias("incremental")),
        allowMissingColumns=True,
    )
    return both.groupBy("name").agg(
        F.count("backfill").alias("backfill_rows"),
        F.count("incremental").alias("incremental_rows"),
        F.avg("backfill").alias("backfill_avg_cap"),
        F.avg("incremental").alias("incremental_avg_cap"),
    )
