"""Record deduplication, validation and the quality gate that rejects degraded fetches."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import is_unreadable
from quotemill.operators.groups import dedup_ignoring
from quotemill.quality import prepare, rules
from quotemill.schema import PROVIDER_RECORD
from quotemill.sources import reports
from quotemill.sources.scratch import materialize

logger = logging.getLogger(__name__)

# The quality gate passes only if the valid fraction of deduplicated records strictly exceeds this.
MIN_VALID_SHARE = 0.1


class QualityGateError(RuntimeError):
    """Raised when too few records are valid to trust the input. Carries all `rejected_ids`."""

    def __init__(
        self, rows_before: int, rows_after: int, rejected_ids: DataFrame | None = None
    ):
        super().__init__(rows_before, rows_after)
        self.rows_before = rows_before
        self.rows_after = rows_after
        self.rejected_ids = rejected_ids

    def __reduce__(self):
        return type(self), self.args

    def __str__(self) -> str:
        return f"quality gate failed: {self.rows_after} of {self.rows_before} records are valid"


@dataclass(frozen=True)
class ValidationResult:
    """Valid rows in the history schema, rejected ids, and counts before and after validation."""

    valid: DataFrame
    rejected_ids: DataFrame
    rows_before: int
    rows_after: int


def deduplicate_records(records: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate raw records within each day and add validation flags.

    The provider often resends unchanged metrics with a newer timestamp, so records that differ only
    in time of day are duplicates, and the latest timestamp is kept. With `group_by=["source_file"]`
    each file is deduplicated separately. The result has the history columns, the `group_by`
    columns, `copies` (the raw record count), `is_readable` (`last_updated` is parseable or missing)
    and `is_valid`.
    """
    prepared_df = (
        records.select(*PROVIDER_RECORD.names, *group_by)
        .withColumn("is_readable", ~is_unreadable("last_updated"))
        .transform(prepare.summarise_sparkline)
        .transform(prepare.derive_date)
        .transform(prepare.cast_times, ["last_updated"])
    )
    return (
        dedup_ignoring(prepared_df, "last_updated", F.count("*").alias("copies"))
        .transform(prepare.cast_times, ["ath_date", "atl_date"])
        .withColumn("is_valid", F.col("is_readable") & rules.has_valid_metrics())
        .transform(
            prepare.history_columns, *group_by, "copies", "is_readable", "is_valid"
        )
    )


def compute_gate_counts(
    deduped_df: DataFrame,
    group_by: Sequence[str] = (),
    min_valid_share: float = MIN_VALID_SHARE,
) -> DataFrame:
    """Compute per-step row counts and the quality gate result from `deduplicate_records` output."""
    unreadable_copies = F.when(~F.col("is_readable"), F.col("copies"))
    counts_df = deduped_df.groupBy(*group_by).agg(
        F.zeroifnull(F.sum("copies")).alias("raw_rows"),
        F.zeroifnull(F.sum(unreadable_copies)).alias("unreadable_rows"),
        F.count_if("is_readable").alias("rows_before"),
        F.count_if("is_valid").alias("rows_after"),
    )
    valid_share = F.zeroifnull(F.try_divide("rows_after", "rows_before"))
    return counts_df.withColumns(
        {
            "rows_removed": F.col("rows_before") - F.col("rows_after"),
            "gate_passed": valid_share > min_valid_share,
        }
    )


def ids_without_match(df: DataFrame, condition: Column) -> DataFrame:
    """Return the ids, including null, for which no row satisfies `condition`."""
    match_counts_df = df.groupBy("id").agg(F.count_if(condition).alias("passing"))
    return match_counts_df.filter("passing = 0").select("id")


def validate(
    records: DataFrame,
    *,
    min_valid_share: float = MIN_VALID_SHARE,
    report_dir: str | None = None,
) -> ValidationResult:
    """Clean raw records, or raise `QualityGateError` if too few are valid or the input is empty.

    Records are read and deduplicated once. Both the result and the error carry the row counts and
    all ids with no valid row. If `report_dir` is set, these are also written there as the `counts`
    and `rejected_ids` reports, whether or not the quality gate passes.
    """
    deduped_df = materialize(deduplicate_records(records))
    report = {
        "counts": compute_gate_counts(deduped_df, min_valid_share=min_valid_share),
        "rejected_ids": ids_without_match(deduped_df, F.col("is_valid")),
    }
    if report_dir:
        report = reports.write(report_dir, **report)
        logger.info(
            "the counts and the ids left without a valid row are in %s", report_dir
        )
    counts = report["counts"].first()
    rejected_ids = report["rejected_ids"]
    logger.info(
        "%d rows before validation, %d after", counts.rows_before, counts.rows_after
    )

    if not counts.gate_passed:
        raise QualityGateError(counts.rows_before, counts.rows_after, rejected_ids)
    valid_df = prepare.history_columns(deduped_df.filter("is_valid"))
    return ValidationResult(
        valid_df, rejected_ids, counts.rows_before, counts.rows_after
    )


def validate_each_file(
    records: DataFrame, min_valid_share: float = MIN_VALID_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Clean each `source_file` separately and apply the quality gate without raising.

    Returns the valid rows of the files that pass, with their `source_file`, and the row counts and
    gate result for every file.
    """
    deduped_df = materialize(deduplicate_records(records, ["source_file"]))
    gate_results_df = materialize(file_verdicts(deduped_df, min_valid_share))
    failed_files_df = gate_results_df.filter("NOT gate_passed")
    accepted_df = deduped_df.filter("is_valid").join(
        failed_files_df, "source_file", "anti"
    )
    return prepare.history_columns(accepted_df, "source_file"), gate_results_df


def file_verdicts(
    deduped_df: DataFrame, min_valid_share: float = MIN_VALID_SHARE
) -> DataFrame:
    """Return per-file row counts and gate results for records deduplicated by `source_file`."""
    counts_df = compute_gate_counts(deduped_df, ["source_file"], min_valid_share)
    return counts_df.select("source_file", "rows_before", "rows_after", "gate_passed")
