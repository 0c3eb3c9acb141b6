"""Check batch job output after reruns, late-arriving records, failed quality gates and crashes."""

import json

import pytest

from quotemill import cli
from quotemill.plans import ingest, maintenance, publish, queries
from quotemill.plans.averages import RunningAverages
from quotemill.plans.latest_quotes import LatestQuotes
from quotemill.quality.validation import QualityGateError
from quotemill.sources import reports
from quotemill.sources.store import DatedTable, get_history_table
from tests.messy import make_messy_tables
from tests.support import (
    assert_same_rows,
    day,
    make_history_df,
    make_observation,
    make_record,
    make_records_df,
    collect_tuples,
    run_sql,
    stopping_at,
    write_data_dir,
)


@pytest.fixture
def history(spark, tmp_path):
    table = get_history_table(spark, str(tmp_path / "history"))
    rows = [
        make_observation("a"),
        make_observation("a"),
        make_observation("b", market_cap=5000),
    ]
    table.replace(make_history_df(spark, rows))
    return table


@pytest.fixture
def land(tmp_path):
    """Provide a function that writes records to a landing file and returns the directory."""
    (tmp_path / "landing").mkdir()

    def write_landing_file(name, records=None):
        (tmp_path / "landing" / name).write_text(
            "" if records is None else json.dumps(records)
        )
        return str(tmp_path / "landing")

    return write_landing_file


def get_modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_process_latest_appends_only_latest_complete_file_on_each_run(
    spark, history, land
):
    land("1.json", [make_record("old")])
    land("3.json.tmp", [make_record("unfinished")])
    landing_dir = land("2.json", [make_record("late"), make_record("bad", price=-1)])
    for _ in range(2):
        assert ingest.process_latest(
            spark, landing_dir, history.path
        ) == ingest.LoadCounts(2, 1)
    assert sorted(row.id for row in history.read().collect()) == [
        "a",
        "a",
        "b",
        "late",
        "late",
    ]


@pytest.mark.parametrize("newest", [None, [make_record(price=-1)]])
def test_failed_quality_gate_writes_only_its_report(
    spark, tmp_path, history, land, newest
):
    land("1.json", [make_record()])
    landing_dir = land("2.json", newest)
    before = get_modification_times(tmp_path)
    with pytest.raises(QualityGateError):
        ingest.daily_run(
            spark,
            landing_dir,
            history.path,
            f"{tmp_path}/out",
            report_dir=f"{tmp_path}/log",
        )
    after = get_modification_times(tmp_path).items()
    assert {
        path: mtime
        for path, mtime in after
        if not path.is_relative_to(tmp_path / "log")
    } == before


@pytest.mark.parametrize(("valid", "status"), [(20, 0), (1, cli.GATE_FAILED_EXIT_CODE)])
def test_every_rejected_id_is_reported_by_default(spark, history, land, valid, status):
    rejected = [make_record(f"bad {n}", price=-1) for n in range(80)]
    landing_dir = land("1.json", rejected + [make_record(str(n)) for n in range(valid)])
    assert cli.main(["process-latest", landing_dir, history.path]) == status
    rejected_ids = reports.latest(spark, f"{history.path}_reports", "rejected_ids")
    assert_same_rows(rejected_ids, [(row["id"],) for row in rejected])
    counts = reports.latest(spark, f"{history.path}_reports", "counts")
    assert collect_tuples(counts, "rows_before", "rows_after") == [(80 + valid, valid)]


def test_backfill_overwrites_history_and_deduplicates(spark, history, land):
    for name in ("1.json", "copy.json.tmp"):
        landing_dir = land(name, [make_record("new", "2024-04-01T00:00:00Z")])
        ingest.process_backfill(spark, landing_dir, history.path)
        assert collect_tuples(history.read(), "id", "updated_date") == [
            ("new", day("2024-04-01"))
        ]


def test_publish_preserves_earlier_dates_and_is_idempotent(spark, tmp_path, history):
    output_dir = str(tmp_path / "analytics")
    publish.publish_analytics(spark, history.path, output_dir)
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/curr_top_market"), "name"
    ) == [("B",), ("A",), ("A",)]

    history.append(make_history_df(spark, [make_observation("c", "2024-03-02T10:00")]))
    publish.publish_analytics(spark, history.path, output_dir)
    before_rerun = collect_tuples(publish.read_published(spark, output_dir))
    publish.publish_analytics(spark, history.path, output_dir)
    assert_same_rows(publish.read_published(spark, output_dir), before_rerun)
    assert sorted(row[1] for row in before_rerun if row[0] == "curr_top_price") == [
        "A",
        "A",
        "B",
        "C",
    ]

    quote_columns = [
        "name",
        "current_price",
        "market_cap",
        "market_cap_rank",
        "total_volume",
    ]
    for table, columns in {
        "curr_top_price": [*quote_columns, "current_price_rank", "updated_date"],
        "curr_top_market": [*quote_columns, "updated_date"],
        "avg_market_cap": ["name", "avg_market_cap", "avg_market_cap_rank"],
        "avg_price": ["name", "average_price", "avg_price_rank"],
        "vol_market_ratio": [
            "name",
            "vol_market_ratio",
            "total_volume",
            "vol_market_rank",
        ],
    }.items():
        assert spark.read.parquet(f"{output_dir}/{table}").columns == columns


def test_write_error_fails_job(spark, tmp_path, history):
    (tmp_path / "blocked").write_text("a file where a folder should be")
    with pytest.raises(Exception, match="blocked"):
        publish.publish_analytics(spark, history.path, str(tmp_path / "blocked"))


def test_upsert_recovers_from_crash_and_is_idempotent(spark, tmp_path, history):
    history.append(make_history_df(spark, [make_observation("c", "2024-01-05T00:00")]))
    original_mtimes = get_modification_times(
        tmp_path / "history/updated_date=2024-01-05"
    )
    updates_df = make_records_df(
        spark,
        [make_record("a", price=2), make_record("new"), make_record("b", price=-1)],
    )
    with stopping_at(DatedTable, "_overwrite"):
        maintenance.upsert_history(updates_df, history.path)
    for _ in range(2):
        maintenance.upsert_history(updates_df, history.path)
        prices = collect_tuples(history.read(), "id", "current_price")
        assert sorted(prices) == [("a", 2), ("b", 1), ("c", 1), ("new", 1)]
    assert (
        get_modification_times(tmp_path / "history/updated_date=2024-01-05")
        == original_mtimes
    )


def test_upsert_removes_row_from_old_partition_when_date_changes(spark, history):
    history.replace(make_history_df(spark, [make_observation("a", "2024-03-02T01:00")]))
    updates_df = make_records_df(spark, [make_record("a", "2024-03-01T17:00:00-08:00")])
    assert collect_tuples(
        maintenance.upsert_history(updates_df, history.path), "action"
    ) == [("replaced",)]
    assert collect_tuples(history.read(), "id", "updated_date") == [
        ("a", day("2024-03-01"))
    ]


def test_upsert_handles_min_and_max_sentinel_dates(spark, history):
    sentinels = ["0000-01-01T00:00:00Z", "0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z"]
    updates_df = make_records_df(
        spark, [make_record("odd", timestamp) for timestamp in sentinels]
    )
    for action in ("inserted", "replaced"):
        changes_df = maintenance.upsert_history(updates_df, history.path)
        assert collect_tuples(changes_df, "action") == [(action,)] * 3
    assert history.read().filter("id = 'odd'").count() == 3


def test_compaction_removes_only_exact_duplicates(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", **make_messy_tables())
    reference_sql = """
        SELECT updated_date, sum(n)::BIGINT AS a, count(*) AS b, a - b AS removed, 1 AS files
        FROM (SELECT *, count(*) AS n FROM market_history GROUP BY ALL) GROUP BY updated_date
    """
    assert_same_rows(
        queries.history_compaction(spark, data_dir), run_sql(data_dir, reference_sql)
    )


def test_compaction_skips_unselected_and_already_compacted_partitions(
    spark, tmp_path, history
):
    target_date = day("2024-03-01")
    history.append(
        make_history_df(
            spark, [make_observation("a"), *[make_observation("a", None)] * 2]
        )
    )
    assert collect_tuples(
        maintenance.compact_history(spark, history.path, dates=[target_date])
    ) == [(target_date, 4, 2, 2, 1)]
    compacted_mtimes = get_modification_times(
        tmp_path / f"history/updated_date={target_date}"
    )
    rerun_report = maintenance.compact_history(spark, history.path)
    assert (
        get_modification_times(tmp_path / f"history/updated_date={target_date}")
        == compacted_mtimes
    )
    assert_same_rows(rerun_report, [(target_date, 2, 2, 0, 1), (None, 2, 1, 1, 1)])


def test_latest_quotes_update_only_on_newer_timestamp(spark, tmp_path, history):
    LatestQuotes(spark, f"{tmp_path}/quotes").start_from(history.read())
    updates = [
        make_record("a", price=9),
        make_record("b", "2024-03-02T00:00:00Z", 3),
        make_record("c", price=4),
    ]
    for actions in (["kept", "updated", "inserted"], ["kept"] * 3):
        quotes = LatestQuotes(spark, f"{tmp_path}/quotes")
        quotes.apply(make_records_df(spark, updates))
        stored_rows = collect_tuples(quotes.read(), "id", "current_price", "action")
        assert sorted(stored_rows) == list(zip("abc", (1, 3, 4), actions))


def test_running_averages_count_replayed_batch_once(spark, tmp_path, history):
    RunningAverages(spark, f"{tmp_path}/averages").start_from(history.read())
    batch_df = make_records_df(
        spark, [make_record("a", price=4), make_record("a", price=None)]
    )
    RunningAverages(spark, f"{tmp_path}/averages").add_by_fetch_date(batch_df)
    averages = RunningAverages(spark, f"{tmp_path}/averages")
    averages.add("2024-03-01", batch_df)
    assert averages.batches == ["2024-03-01"]
    assert sorted(collect_tuples(averages.read())) == [
        ("A", 2, 1, 1000, 2),
        ("B", 1, 0, 5000, 1),
    ]


def test_cli_runs_daily_job_and_reports_failed_quality_gate(
    spark, tmp_path, history, land
):
    landing_dir = land(
        "1.json", [make_record("c", price=50), make_record("bad", price=-1)]
    )
    command = ["daily-run", landing_dir, history.path, f"{tmp_path}/out"]
    assert cli.main([*command, "--min-valid-share", "0.5"]) == cli.GATE_FAILED_EXIT_CODE
    assert cli.main([*command, "--scoring", "0,1,0"]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out/top_performing_assets").first()["name"]
        == "C"
    )


def test_cli_lists_and_runs_queries(spark, tmp_path, data_root, capsys):
    assert cli.main(["list"]) == 0 and "leaderboard_top_k" in capsys.readouterr().out
    data_dir = str(data_root / "sf0.001")
    cli.main(["query", "leaderboard_top_k", data_dir, "--output", f"{tmp_path}/top"])
    assert spark.read.parquet(f"{tmp_path}/top").count() == 5
