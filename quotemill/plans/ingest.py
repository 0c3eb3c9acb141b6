"""Jobs that validate landed files and load them into the history table.

Each job raises `QualityGateError` before modifying any table if too few records are valid. Pass or
fail, it writes row counts and all rejected IDs to `report_dir` (default: `<history_dir>_reports`).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.publish import LEADERBOARD, publish_analytics
from quotemill.quality.validation import MIN_VALID_SHARE, validate
from quotemill.rankings.leaderboard import build_leaderboard
from quotemill.rankings.scoring import DEFAULT_SCORING, Scoring
from quotemill.sources import landing, scratch
from quotemill.sources.store import DatedTable, get_history_table, replace_table


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load: merged records before validation, and records written."""

    rows_before: int
    rows_after: int


def process_latest(
    spark: SparkSession,
    landing_dir: str,
    history_dir: str,
    *,
    report_dir: str | None = None,
    min_valid_share: float = MIN_VALID_SHARE,
) -> LoadCounts:
    """Append the valid records from the latest landed file to the history table.

    Not idempotent: records are not deduplicated against existing rows, so a rerun appends them
    again. Use the streaming job `ingest_new_files` to process every file exactly once.
    """
    records = landing.read_latest_file(spark, landing_dir)
    return _load(records, history_dir, DatedTable.append, report_dir, min_valid_share)


def process_backfill(
    spark: SparkSession,
    landing_dir: str,
    history_dir: str,
    *,
    report_dir: str | None = None,
    min_valid_share: float = MIN_VALID_SHARE,
) -> LoadCounts:
    """Overwrite the history table with valid records from all landed files, merged across files."""
    records = landing.read_landed(spark, landing_dir)
    return _load(records, history_dir, DatedTable.replace, report_dir, min_valid_share)


def daily_run(
    spark: SparkSession,
    landing_dir: str,
    history_dir: str,
    analytics_dir: str,
    *,
    report_dir: str | None = None,
    min_valid_share: float = MIN_VALID_SHARE,
    scoring: Scoring = DEFAULT_SCORING,
) -> LoadCounts:
    """Ingest the latest landed file, then refresh all analytics tables from the history table."""
    counts = process_latest(
        spark,
        landing_dir,
        history_dir,
        report_dir=report_dir,
        min_valid_share=min_valid_share,
    )
    publish_analytics(spark, history_dir, analytics_dir, scoring=scoring)
    return counts


@scratch.scope()
def rebuild_leaderboard(
    records: DataFrame,
    history_dir: str,
    analytics_dir: str,
    *,
    report_dir: str | None = None,
    min_valid_share: float = MIN_VALID_SHARE,
    scoring: Scoring = DEFAULT_SCORING,
) -> LoadCounts:
    """Overwrite the history table with the valid raw records, then rebuild the leaderboard."""
    history = get_history_table(records.sparkSession, history_dir)
    counts = _load(
        records, history_dir, DatedTable.replace, report_dir, min_valid_share
    )
    replace_table(
        build_leaderboard(history.read(), scoring=scoring),
        f"{analytics_dir}/{LEADERBOARD}",
    )
    return counts


@scratch.scope()
def _load(
    records: DataFrame,
    history_dir: str,
    write: Callable[[DatedTable, DataFrame], None],
    report_dir: str | None,
    min_valid_share: float,
) -> LoadCounts:
    report_dir = report_dir or f"{history_dir.rstrip('/')}_reports"
    result = validate(records, min_valid_share=min_valid_share, report_dir=report_dir)
    write(get_history_table(records.sparkSession, history_dir), result.valid)
    return LoadCounts(result.rows_before, result.rows_after)
