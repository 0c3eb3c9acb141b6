"""Command-line interface with one subcommand per job, for schedulers or `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from quotemill.catalog import all_queries
from quotemill.plans import ingest, maintenance, publish
from quotemill.quality.validation import QualityGateError
from quotemill.rankings.scoring import Scoring
from quotemill.session import build_session
from quotemill.sources import landing, scratch, tables
from quotemill.streaming import aggregates, alerts, freshness, records
from quotemill.streaming.ingest import ingest_new_files
from quotemill.streaming.runner import get_batch_limit_options

logger = logging.getLogger(__name__)

GATE_FAILED_EXIT_CODE = 3

STREAMS: dict[str, Callable] = {
    "quotes": records.store_valid_quotes,
    "totals": records.keep_daily_totals,
    "candles": aggregates.keep_hourly_candles,
    "sessions": aggregates.keep_update_sessions,
    "leaderboard": aggregates.keep_leaderboard,
    "alerts": alerts.raise_price_alerts,
    "breakouts": alerts.flag_range_breakouts,
    "freshness": freshness.keep_feed_freshness,
}


def upsert(spark: SparkSession, landing_dir: str, history_dir: str) -> None:
    """Upsert all landing files into the history table, replacing quotes that were revised."""
    changes_df = maintenance.upsert_history(
        landing.read_landed(spark, landing_dir), history_dir
    )
    logger.info(
        "merged quotes: %s", dict(changes_df.groupBy("action").count().collect())
    )


def compact(
    spark: SparkSession, history_dir: str, *, dates: Sequence[date] | None = None
) -> None:
    """Compact the history table's date partitions and remove exact duplicates."""
    report_df = maintenance.compact_history(spark, history_dir, dates=dates)
    logger.info(
        "removed %d copies", report_df.agg({"rows_removed": "sum"}).first()[0] or 0
    )


def stream(
    spark: SparkSession,
    job: str,
    data_dir: str,
    folder: str,
    *,
    files_per_batch: int | None = None,
) -> None:
    """Update a streaming job's tables in FOLDER with new records from DATA_DIR."""
    read_options = get_batch_limit_options(spark, files_per_batch)
    readers = {
        "records": lambda: tables.stream_table(
            spark, data_dir, "market_snapshots", **read_options
        ),
        "log": lambda: tables.stream_table(
            spark, data_dir, "fetch_log", **read_options
        ),
        "history": lambda: tables.history(spark, data_dir),
    }
    job_params = inspect.signature(STREAMS[job]).parameters
    STREAMS[job](
        folder=folder,
        **{name: read() for name, read in readers.items() if name in job_params},
    )


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a built-in query and show its first rows, or write the full result to a new directory."""
    result_df = all_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


COMMANDS: dict[str, Callable] = {
    "daily-run": ingest.daily_run,
    "process-latest": ingest.process_latest,
    "backfill": ingest.process_backfill,
    "publish": publish.publish_analytics,
    "ingest": ingest_new_files,
    "upsert": upsert,
    "compact": compact,
    "stream": stream,
    "query": query,
}


def weights(text: str) -> Scoring:
    """Parse three comma-separated weights into a `Scoring` config."""
    return Scoring(weights=tuple(map(float, text.split(","))))


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    """Map each job's required parameters to CLI arguments and its keyword-only ones to options."""
    arg_specs = {
        "name": {"choices": list(all_queries()), "metavar": "name"},
        "job": {"choices": list(STREAMS)},
        "dates": {"type": date.fromisoformat, "nargs": "+"},
        "files_per_batch": {"type": int},
        "min_valid_share": {"type": float},
        "scoring": {"type": weights, "metavar": "CAP,PRICE,RATIO"},
    }
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for command, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=_get_doc_summary(job), description=_get_doc_summary(job)
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            is_option = parameter.kind is parameter.KEYWORD_ONLY
            flag = f"--{name.replace('_', '-')}" if is_option else name
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **arg_specs.get(name, {})
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 3 if the input fails the quality gate."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "list":
        for name, function in all_queries().items():
            print(f"{name:30}{_get_doc_summary(function)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch.scope():
            COMMANDS[command](spark, **args)
    except QualityGateError as error:
        logger.error("%s", error)
        return GATE_FAILED_EXIT_CODE
    return 0
