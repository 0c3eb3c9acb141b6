"""Test that streaming results match batch results regardless of input batching and restarts."""

import json
import math
import os
import random
from unittest import mock

import pyarrow.parquet as pq
import pytest

from quotemill import cli, schema
from quotemill.quality import rules
from quotemill.sources import tables
from quotemill.sources.state import RollingState
from quotemill.sources.store import get_history_table
from quotemill.sqltext import get_query_sql
from quotemill.streaming import aggregates, alerts, freshness, ingest, queries, records
from quotemill.streaming.runner import get_batch_limit_options
from tests.messy import make_messy_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_history_df,
    make_record,
    collect_tuples,
    run_sql,
    stopping_at,
    parse_utc,
    write_data_dir,
)

TABLES = make_messy_tables()


class StreamHarness:
    """Manage file-based source tables and the directory of the streaming job that reads them."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.job = str(root / "job")

    def deliver(self, rows, table_name="market_snapshots"):
        table_dir = self.root / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        file = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, tables.SCHEMAS[table_name]), file)

    def stream(self, table_name="market_snapshots", **options):
        return tables.stream_table(self.spark, str(self.root), table_name, **options)

    @property
    def history(self):
        return make_history_df(self.spark, TABLES["market_history"])

    def restamp(self, subdir: str, seconds_apart: int):
        """Set evenly spaced modification times on the files in `subdir`, in file name order."""
        for i, file in enumerate(sorted((self.root / subdir).iterdir())):
            os.utime(file, (10**9 + i * seconds_apart,) * 2)

    def forget_last_commit(self):
        """Leave the checkpoints as if the job had died just after writing its last batch."""
        for commits_dir in (self.root / "job/checkpoints").glob("*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


JOBS = {
    "stream_valid_records": lambda feed: records.store_valid_quotes(
        feed.stream(), feed.job
    ),
    "stream_daily_totals": lambda feed: records.keep_daily_totals(
        feed.stream(), feed.job
    ),
    "stream_hourly_candles": lambda feed: aggregates.keep_hourly_candles(
        feed.stream(), feed.job
    ),
    "stream_update_sessions": lambda feed: aggregates.keep_update_sessions(
        feed.stream(), feed.job
    ),
    "stream_leaderboard": lambda feed: aggregates.keep_leaderboard(
        feed.stream(), feed.history, feed.job
    ),
    "stream_price_alerts": lambda feed: alerts.raise_price_alerts(
        feed.stream(), feed.job
    ),
    "stream_range_breakouts": lambda feed: alerts.flag_range_breakouts(
        feed.stream(), feed.history, feed.job
    ),
    "stream_feed_freshness": lambda feed: freshness.keep_feed_freshness(
        feed.stream("fetch_log"), feed.stream(), feed.job
    ),
}


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def batch_answer(tmp_path_factory):
    data_dir = write_data_dir(tmp_path_factory.mktemp("messy"), **TABLES)
    return lambda name: run_sql(data_dir, get_query_sql(getattr(queries, name)))


def in_thirds(rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def in_fetch_order(rows):
    def get_batch_index(row):
        fetch_time = row["source_file"].partition("markets_")[2]
        return (fetch_time > "2024-01-18") + (fetch_time > "2024-01-20")

    return [[row for row in rows if get_batch_index(row) == i] for i in range(3)]


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_after_restarts_and_replay(
    spark, feed, batch_answer, name
):
    split_rows = in_fetch_order if name == "stream_price_alerts" else in_thirds
    batches = zip(
        split_rows(TABLES["market_snapshots"]), in_thirds(TABLES["fetch_log"])
    )
    for batch_index, (snapshots, fetch_log) in enumerate(batches):
        assert snapshots
        feed.deliver(snapshots)
        feed.deliver(fetch_log, "fetch_log")
        if batch_index == 2:
            feed.forget_last_commit()
        result_df = JOBS[name](feed)
    assert_same_rows(result_df, batch_answer(name))

    if name == "stream_valid_records":
        columns = ["source_file", "id", "last_updated", "reason", "failed_column"]
        rejected_df = rules.get_rejected_records(
            tables.read_snapshots(spark, str(feed.root))
        )
        quarantine_df = spark.read.parquet(f"{feed.job}/quarantine")
        assert quarantine_df.columns == [
            *schema.SNAPSHOTS.names,
            "reason",
            "failed_column",
        ]
        assert_same_rows(quarantine_df.select(columns), rejected_df.select(columns))


def test_landed_files_are_ingested_exactly_once_across_crashes(
    spark, feed, tmp_path, batch_answer
):
    history_table = get_history_table(spark, f"{tmp_path}/history")
    history_table.replace(feed.history)
    (tmp_path / "landing").mkdir()
    files = sorted((file["file_name"], file["body"]) for file in TABLES["landed_files"])

    def run_ingest(new_files):
        for name, body in new_files:
            (tmp_path / "landing" / name).write_text(body, encoding="utf-8")
        paths = (
            f"{tmp_path}/landing",
            history_table.path,
            f"{tmp_path}/analytics",
            feed.job,
        )
        ingest.ingest_new_files(spark, *paths)

    with stopping_at(ingest, "replace_table"):
        run_ingest(files[:12])
    with stopping_at(ingest, "publish_analytics"):
        run_ingest(files[12:])
    run_ingest([])
    with mock.patch.object(ingest, "publish_analytics") as mock_publish:
        run_ingest([])
    mock_publish.assert_not_called()

    assert_same_rows(history_table.read(), batch_answer("incremental_ingest"))
    log_df = ingest.file_log(spark, feed.job)
    assert sorted(collect_tuples(log_df, "source_file")) == [
        (name,) for name, _ in files[:-1]
    ]
    failed_counts = collect_tuples(
        log_df.filter("NOT gate_passed"), "rows_before", "rows_after"
    )
    assert sorted(failed_counts) == [
        (0, 0),
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 0),
        (2, 0),
        (10, 1),
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/analytics/avg_price")
        .filter("name = 'LONE'")
        .count()
        == 1
    )


parametrize_batching = pytest.mark.parametrize(
    ("files_per_batch", "seconds_apart"),
    [(1, -(10**7)), (2, -(10**7)), (1, 0), (None, 0)],
)


@parametrize_batching
def test_deduplication_keeps_quotes_from_first_valid_file_by_name(
    spark, feed, files_per_batch, seconds_apart
):
    rows_per_file = [
        [make_record("a", price=1), make_record("a", price=2)],
        [make_record("b", price=9), *(make_record(str(n), price=-1) for n in range(9))],
        [make_record("a", price=3), make_record("b", price=4)],
    ]
    (feed.root / "landing").mkdir()
    for i, rows in enumerate(rows_per_file):
        (feed.root / f"landing/{i}.json").write_text(json.dumps(rows))
    feed.restamp("landing", seconds_apart)
    paths = [str(feed.root / name) for name in ("landing", "history", "analytics")]
    ingest.ingest_new_files(spark, *paths, feed.job, files_per_batch=files_per_batch)

    stored_rows = collect_tuples(
        get_history_table(spark, paths[1]).read(), "id", "current_price"
    )
    assert sorted(stored_rows) == [("a", 1), ("a", 2), ("b", 4)]
    log_rows = sorted(
        collect_tuples(
            ingest.file_log(spark, feed.job), "source_file", "gate_passed", "batch"
        )
    )
    assert [passed for _, passed, _ in log_rows] == [True, False, True]
    assert len({batch for *_, batch in log_rows}) == math.ceil(
        3 / (files_per_batch or 3)
    )
    assert not list(feed.root.glob("job/backlog/batch-*"))


@parametrize_batching
def test_alerts_process_records_in_fetch_order(feed, files_per_batch, seconds_apart):
    for fetch_hour, (event_hour, price) in enumerate(
        [(10, 100), (12, 120), (11, 500), (13, 60)]
    ):
        source_file = f"markets_2024-03-02_0{fetch_hour}-00-00.json"
        feed.deliver(
            [
                make_record(
                    at=f"2024-03-01T{event_hour}:00:00Z",
                    price=price,
                    source_file=source_file,
                )
            ]
        )
    feed.restamp("market_snapshots.parquet", seconds_apart)
    stream_df = feed.stream(**get_batch_limit_options(feed.spark, files_per_batch))
    alerts_df = alerts.raise_price_alerts(stream_df, feed.job)
    assert sorted(collect_tuples(alerts_df, "previous_price", "current_price")) == [
        (100, 120),
        (120, 60),
    ]


@pytest.mark.parametrize(
    "name", ["stream_update_sessions", "stream_hourly_candles", "stream_daily_totals"]
)
def test_micro_batch_writes_only_affected_partitions_without_state_store(feed, name):
    def list_output_files() -> set:
        return set(feed.root.glob("job/*/*=*/*.parquet"))

    old_record = make_record("old", at="2024-01-05T10:00:00Z")
    feed.deliver(
        [old_record, make_record(), make_record("later", at="2024-06-01T10:00:00Z")]
    )
    JOBS[name](feed)
    files_before = list_output_files()
    feed.deliver(
        [make_record(price=2), *([old_record] if name == "stream_daily_totals" else [])]
    )
    assert JOBS[name](feed).count() == 3
    assert {file.parent.name[-10:] for file in files_before ^ list_output_files()} == {
        "2024-03-01"
    }
    assert not list(feed.root.glob("job/checkpoints/*/state"))


def test_late_record_merges_sessions_at_exact_gap_boundary(feed):
    timestamps = [
        "2024-03-01T00:00:00Z",
        "2024-03-04T00:00:00Z",
        "2024-03-05T12:00:00.001Z",
    ]
    feed.deliver([make_record(at=ts) for ts in timestamps])
    assert aggregates.keep_update_sessions(feed.stream(), feed.job).count() == 3
    feed.deliver([make_record(at="2024-03-02T12:00:00Z")])
    sessions_df = aggregates.keep_update_sessions(feed.stream(), feed.job)
    assert sorted(collect_tuples(sessions_df, "last_update", "record_count")) == [
        (parse_utc("2024-03-04T00:00"), 3),
        (parse_utc("2024-03-05T12:00:00.001"), 1),
    ]


def test_alert_is_not_duplicated_by_crash_before_state_commit(feed):
    for hour, price in ((10, 100), (12, 90), (11, 500), (12, 500), (13, 98), (14, 200)):
        feed.deliver([make_record(at=f"2024-03-01T{hour}:00:00Z", price=price)])
        if price == 90:
            with stopping_at(RollingState, "commit"):
                alerts.raise_price_alerts(feed.stream(), feed.job)
    alerts_df = alerts.raise_price_alerts(feed.stream(), feed.job)
    assert sorted(collect_tuples(alerts_df, "previous_price", "current_price")) == [
        (98, 200),
        (100, 90),
    ]


def test_record_exactly_one_hour_old_is_not_stale(spark, feed):
    feed.deliver(
        [
            make_record(at=ts)
            for ts in ("2024-03-01T11:00:00Z", "2024-03-01T10:59:59.5Z", "")
        ]
    )
    log_entry = {
        "fetch_id": 1,
        "feed": "page",
        "requested_at": parse_utc("2024-03-01T12:00"),
    }
    feed.deliver(
        [{**log_entry, "source_file": make_record()["source_file"]}] * 2, "fetch_log"
    )
    assert cli.main(["stream", "freshness", str(feed.root), feed.job]) == 0
    freshness_df = spark.read.parquet(f"{feed.job}/freshness").drop("fetch_date")
    assert collect_tuples(freshness_df) == [(1, "page", 3, 1, 1, 3600.5)]


def test_multi_batch_run_leaves_spark_session_unchanged(spark, feed):
    for price in (2, 5, 3):
        feed.deliver([make_record(at=f"2024-03-01T10:0{price}:00Z", price=price)])
    conf_before = spark.conf.getAll
    candles_df = aggregates.keep_hourly_candles(
        feed.stream(maxFilesPerTrigger=1), feed.job
    )
    assert collect_tuples(candles_df) == [
        ("a", parse_utc("2024-03-01T10:00"), 2, 5, 2, 5, 3)
    ]
    assert spark.conf.getAll == conf_before and not spark.streams.active
