"""Cleaning steps and data quality reports for the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.quality import file_reports, prepare, record_reports, rules, validation
from quotemill.sources import reports, tables

logger = logging.getLogger(__name__)

_RECORD_KEY = ("source_file", "id", "last_updated")


def typed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records with parsed timestamps and sparkline statistics, for exploration."""
    records = prepare.summarise_sparkline(tables.read_snapshots(spark, data_dir))
    return prepare.history_columns(prepare.cast_times(records))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project raw records onto the columns stored in the history table."""
    return prepare.history_columns(tables.read_snapshots(spark, data_dir))


def nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the ROI and sparkline structs of each raw record into top-level columns."""
    records = tables.read_snapshots(spark, data_dir)
    return prepare.flatten(records.select(*_RECORD_KEY, "roi", "sparkline_in_7d"))


def sparkline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and minimum of each raw record's seven-day price series."""
    records = prepare.summarise_sparkline(tables.read_snapshots(spark, data_dir))
    return records.select(*_RECORD_KEY, "avg_7d", "max_7d", "low_7d")


def derive_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the partition date of each raw record."""
    return prepare.derive_date(
        tables.read_snapshots(spark, data_dir).select(*_RECORD_KEY)
    )


def cast_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast `last_updated`, `ath_date` and `atl_date` of each raw record to timestamps."""
    records = tables.read_snapshots(spark, data_dir)
    return prepare.cast_times(records.select(*_RECORD_KEY, "ath_date", "atl_date"))


def _select_critical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_snapshots(spark, data_dir).select(
        *_RECORD_KEY, *rules.CRITICAL_COLUMNS
    )


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with no negative or null values in the critical columns."""
    return _select_critical_columns(spark, data_dir).filter(rules.all_non_negative())


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with no null or NaN values in the critical columns."""
    return _select_critical_columns(spark, data_dir).filter(rules.all_present())


def filter_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records whose volume is below their market cap."""
    return _select_critical_columns(spark, data_dir).filter(rules.volume_below_cap())


def filter_numeric_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer level columns from the schema and drop raw records where any is negative or null."""
    records = tables.read_snapshots(spark, data_dir)
    columns = rules.level_columns(records.schema)
    logger.info("level columns: %s", ", ".join(columns))
    columns_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(columns)).alias("column_name")
    )
    reports.write(
        reports.get_report_folder(spark, "filter_numeric_auto"),
        level_columns=columns_df,
    )
    return records.filter(rules.all_non_negative(columns)).select(
        *_RECORD_KEY, *columns
    )


def dedup_ignoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records, ignoring the time of day, without filtering on their metrics."""
    deduped_df = validation.deduplicate_records(tables.read_snapshots(spark, data_dir))
    return prepare.history_columns(deduped_df.filter("is_readable"), "copies")


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated, valid observations, or raise if the quality gate fails."""
    records = tables.read_snapshots(spark, data_dir)
    report_dir = reports.get_report_folder(spark, "validate_snapshots")
    return validation.validate(records, report_dir=report_dir).valid


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall deduplication and validation row counts with the quality gate result."""
    return validation.compute_gate_counts(
        validation.deduplicate_records(tables.read_snapshots(spark, data_dir))
    )


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and the quality gate result for each source file."""
    deduped_df = validation.deduplicate_records(
        tables.read_snapshots(spark, data_dir), ["source_file"]
    )
    return validation.file_verdicts(deduped_df)


def rejected_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of assets with no valid records."""
    return validation.ids_without_match(
        tables.read_snapshots(spark, data_dir), rules.is_valid()
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw records with their rejection reason and return the stored rows."""
    rejected_df = rules.get_rejected_records(tables.read_snapshots(spark, data_dir))
    saved_reports = reports.write(
        reports.get_report_folder(spark, "rejected_records"), quarantine=rejected_df
    )
    return saved_reports["quarantine"].select(
        *_RECORD_KEY,
        "current_price",
        "market_cap",
        "total_volume",
        "reason",
        "failed_column"
    )


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's size, JSON structure and any earlier file it duplicates."""
    return file_reports.audit_files(tables.landed_files(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown fields, missing fields and type changes in the landed JSON."""
    return file_reports.detect_schema_drift(tables.landed_files(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile anomalous values and the range of each numeric raw column per fetch date."""
    return record_reports.column_profile(tables.read_snapshots(spark, data_dir))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date partitions written for each fetch date, to show late-arriving records."""
    return record_reports.count_late_records(tables.read_snapshots(spark, data_dir))


def cross_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validated history rows that fail cross-field consistency checks, per date and rule."""
    return record_reports.cross_field_audit(tables.history(spark, data_dir))


def fetch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fetch log with raw records to find failed, missing and unlogged fetches."""
    return record_reports.reconcile_fetches(
        tables.fetch_log(spark, data_dir), tables.read_snapshots(spark, data_dir)
    )


def backfill_incremental_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the history produced by a backfill and by per-file incremental runs, by name."""
    return record_reports.compare_backfill_with_incremental(
        tables.read_snapshots(spark, data_dir)
    )
