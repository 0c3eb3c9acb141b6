"""Track asset renames and detect names and symbols shared by different assets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.components import connected_components
from quotemill.operators.running import RunningAggregate, with_running_aggregates
from quotemill.operators.skew import find_hot_keys, with_group_min
from quotemill.sources.scratch import materialize


def build_name_scd2(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table of each asset's names and their validity intervals."""
    hot_keys = find_hot_keys(history, "id")
    observations = (
        history.filter(
            "id IS NOT NULL AND name IS NOT NULL AND last_updated IS NOT NULL"
        )
        .groupBy("id", F.col("last_updated").alias("valid_from"))
        .agg(F.max("name").alias("name"))
    )
    previous_name_agg = {"previous": RunningAggregate("nearest", "name")}
    changes = (
        with_running_aggregates(
            observations, "id", "valid_from", previous_name_agg, hot=hot_keys
        )
        .filter(~F.equal_null("name", "previous"))
        .drop("previous")
    )
    version_aggs = {
        "earlier": RunningAggregate("sum", F.lit(1)),
        "valid_to": RunningAggregate("nearest", "valid_from", later=True),
    }
    changes = materialize(changes) if hot_keys else changes
    return with_running_aggregates(
        changes, "id", "valid_from", version_aggs, hot=hot_keys
    ).select(
        "id",
        (F.col("earlier") + 1).cast("int").alias("version_number"),
        "name",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def name_collisions(history: DataFrame) -> DataFrame:
    """Find names used by multiple assets, with the pooled and largest per-asset mean market cap."""
    asset_totals = (
        history.filter("id IS NOT NULL AND name IS NOT NULL")
        .groupBy("name", "id")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.col("market_cap").cast("double")).alias("caps"),
        )
    )
    avg_cap = F.try_divide("caps", "rows")
    name_stats = asset_totals.groupBy("name").agg(
        F.count("*").alias("id_count"),
        F.sum("rows").alias("row_count"),
        (F.sum("caps") / F.sum("rows")).alias("merged_avg_cap"),
        F.min_by("id", F.struct(F.negative(avg_cap), "id")).alias("leading_id"),
        F.max(avg_cap).alias("leading_avg_cap"),
    )
    return name_stats.filter("id_count > 1")


def resolve_identities(
    records: DataFrame, label_cols: tuple[str, ...] = ("name", "symbol")
) -> DataFrame:
    """Group assets into connected components by shared labels, after trimming and lowercasing.

    Each asset is linked only to the smallest ID sharing a label, which avoids all-pairs edges.
    """
    normalized_labels = F.array(
        *(F.lower(F.trim(label_col)) for label_col in label_cols)
    )
    asset_labels = materialize(
        records.filter(F.isnotnull("id"))
        .select("id", *label_cols)
        .distinct()
        .select("id", F.posexplode(normalized_labels).alias("kind", "text"))
    )
    edges = with_group_min(
        asset_labels.filter("text != ''"), ["kind", "text"], "id", "peer", "id"
    )
    components = connected_components(edges.select("id", "peer")).toDF("id", "group_id")
    group_sizes = materialize(
        components.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    )
    return (
        asset_labels.select("id")
        .distinct()
        .join(components, "id", "left")
        .withColumn("group_id", F.coalesce("group_id", "id"))
        .join(group_sizes, "group_id", "left")
        .select(
            "id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
        )
    )
