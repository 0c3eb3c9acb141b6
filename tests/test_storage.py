"""Test landing directories, stored tables and scratch storage, including crash recovery."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quotemill.operators.tasks import whole_file
from quotemill.sources import files, landing, scratch
from quotemill.sources.state import RollingState
from quotemill.sources.store import DatedTable, replace_table
from quotemill.streaming.runner import run_available_now
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    day,
    collect_tuples,
    settings,
    stopping_at,
)

SCHEMA = "k string, v int, updated_date date"
FIRST = day("2024-03-01")
SECOND = day("2024-03-02")


@pytest.fixture
def table(spark, tmp_path):
    dated_table = DatedTable(spark, str(tmp_path / "table"), SCHEMA)
    rows = [("a", 1, FIRST), ("b", 1, SECOND), (None, 1, None)]
    dated_table.replace(spark.createDataFrame(rows, SCHEMA))
    return dated_table


def test_replace_drops_absent_partitions_even_in_dynamic_overwrite_mode(spark, table):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace(spark.createDataFrame([("c", 2, FIRST)], SCHEMA))
    assert collect_tuples(table.read()) == [("c", 2, FIRST)]


def test_next_writer_completes_interrupted_partition_rewrite(spark, table):
    updated_df = (
        table.read_for_update()
        .filter("k = 'a'")
        .selectExpr("k", "v + 1 AS v", "updated_date")
    )
    with stopping_at(DatedTable, "_overwrite"):
        table.rewrite_dates(updated_df, vacated=[str(FIRST), None])
    assert collect_tuples(table.read()) == [("b", 1, SECOND)]

    for value in (8, 9):
        table.append(spark.createDataFrame([("c", value, FIRST)], SCHEMA))
    expected = [("a", 2, FIRST), ("b", 1, SECOND), ("c", 8, FIRST), ("c", 9, FIRST)]
    assert_same_rows(table.read(), expected)


def test_partially_committed_append_completes_exactly_once(spark, table, monkeypatch):
    new_rows = [("n", 1, FIRST), ("n", 1, FIRST), ("n", 2, SECOND)]
    incoming_df = spark.createDataFrame(
        [*new_rows, ("a", 7, FIRST), (None, 7, FIRST)], SCHEMA
    )
    match_all = F.lit(True)
    existing_rows = collect_tuples(table.read())
    original_append = DatedTable._append

    def append_one_row_then_crash(self, df):
        original_append(self, df.limit(1))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DatedTable, "_append", append_one_row_then_crash)
        table.append_new(incoming_df, ["k"], match_all, shared_keys=True)
    table.append_new(incoming_df, ["k"], match_all, shared_keys=True)
    assert_same_rows(table.read(), existing_rows + new_rows)


def test_append_ignores_uncommitted_files_from_killed_job(spark, table):
    df = spark.createDataFrame([("n", 1, FIRST)], SCHEMA)
    df.write.partitionBy("updated_date").parquet(
        f"{table.path}/_temporary/0/task_0_0_m_0"
    )
    table.append(df)
    assert table.read().filter("k = 'n'").count() == 1


def test_state_keeps_last_version_after_interrupted_commit(spark, tmp_path):
    state = RollingState(spark, str(tmp_path), "id bigint")
    assert state.progress is None and state.read().isEmpty()
    for size in (1, 2):
        state.commit(spark.range(size), progress={"size": size})
    with stopping_at(files, "write_text"):
        state.commit(spark.range(3), progress={"size": 3})
    reopened = RollingState(spark, str(tmp_path), "id bigint")
    assert (reopened.progress, reopened.read().count()) == ({"size": 2}, 2)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scope():
        inner_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            inner_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_file.exists()
        )
    assert not inner_file.parent.exists() and outer_df.count() == 3


def test_shared_warehouse_is_required_without_checkpoint_dir(spark):
    def resolve_root(master: str, warehouse_dir: str) -> str:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": warehouse_dir}
        session = SimpleNamespace(
            conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )
        return scratch.get_shared_root(session)

    assert resolve_root("local[2]", "file:/warehouse") == "file:/warehouse"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_root("yarn", "file:/warehouse")


def test_materialized_decorator_removes_intermediate_tables(spark):
    intermediate_dfs = []

    @scratch.materialized
    def double_ids():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("id * 2 AS id")

    assert_same_rows(double_ids(), [(0,), (2,), (4,)])
    assert not files.exists(spark, intermediate_dfs[0].inputFiles()[0])


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="on purpose"):
        replace_table(
            spark.range(9).filter("assert_true(id < 5, 'on purpose') IS NULL"), path
        )
    replace_table(spark.read.parquet(path).selectExpr("id + 1 AS next"), path)
    assert sorted(collect_tuples(spark.read.parquet(path), "next")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]


def test_replace_interrupted_during_move_keeps_staged_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    with stopping_at(files, "move"):
        replace_table(spark.read.parquet(path).selectExpr("id + 1 AS id"), path)
    staged_df = spark.read.parquet(*map(str, tmp_path.glob("_aside*/*.parquet")))
    assert_same_rows(staged_df, [(1,), (2,), (3,)])


def test_task_crash_during_write_leaves_no_visible_file(tmp_path):
    with pytest.raises(SimulatedCrash), whole_file(tmp_path.as_uri(), "part") as stream:
        stream.write(b"half")
        raise SimulatedCrash
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with whole_file(tmp_path.as_uri(), "part") as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"whole"]


def test_archived_files_are_restored_byte_for_byte(spark, tmp_path):
    bodies = {
        "a b+%41.json": '[{"id": "é"}]\r\n',
        "empty.json": "",
        "z[1].json": '{"id": "z"}',
    }
    landing_dir = tmp_path / "landing 100%"
    archive_df = spark.createDataFrame(list(bodies.items()), ["file_name", "body"])
    landing.unpack_archive(archive_df, str(landing_dir))
    assert {
        file.name: file.read_bytes().decode() for file in landing_dir.iterdir()
    } == bodies
    records = collect_tuples(
        landing.read_landed(spark, str(landing_dir)), "source_file", "id"
    )
    assert_same_rows(records, [("a b+%41.json", "é"), ("z[1].json", "z")])
    assert collect_tuples(landing.read_latest_file(spark, str(landing_dir)), "id") == [
        ("z",)
    ]


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    archive_df = spark.createDataFrame(
        [("../escaped.json", "[]")], ["file_name", "body"]
    )
    with pytest.raises(Exception, match="cannot be the name"):
        landing.unpack_archive(archive_df, str(tmp_path / "landing"))
    assert not (tmp_path / "escaped.json").exists()


def test_reads_json_lines(spark, tmp_path):
    lines = [{"id": "a", "market_cap": 1.5}, {"id": "b", "market_cap": 2}]
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, lines)))
    records_df = landing.read_landed(spark, str(tmp_path), json_lines=True)
    assert collect_tuples(records_df, "id", "market_cap") == [("a", None), ("b", 2)]


def test_batch_and_stream_read_each_object_from_well_formed_json(spark, tmp_path):
    # Synthetic file bodies, some deliberately malformed, mapped to their expected ids.
    ids_by_body = {
        '[{"id": "a"}, null, {"id": "b"}]': ["a", "b"],
        '[5, {"id": "a"}, "text", [{"id": "nested"}], true]': ["a"],
        r'["{\"id\": \"quoted\"}", "{{}", {"id": "{a"}]': ["{a"],
        '[{"id": "a", "roi": 7, "sparkline_in_7d": {"price": ["1"]}}]': ["a"],
        ' \n{"id": "a"}\n': ["a"],
        '[{"sparkline_in_7d": {"price": [1, {"a": 2}, 3]}, "id": "a"}, {"id": "b"}]': [
            "a",
            "b",
        ],
        '[{"market_cap": 1.5, "roi": [{}], "ath": {}, "id": "a"}, {"id": "b"}]': [
            "a",
            "b",
        ],
        "[null]": [],
        "null": [None],
        '[{"id": "a", "sparkline_in_7d": {"price": [NaN]}}]': [None],
        " \n": [],
        '[{"id": "a"}] junk': [None],
        '[{"id": "a"}], [{"id": "b"}]': [None],
        '{"id": "a"}, {"id": "b"}': [None],
        '[{"id": "a"}]]': [None],
        '[{"id": "a"}, {"id"': [None],
        "5": [None],
    }
    landing_dir, expected = tmp_path / "landing", []
    landing_dir.mkdir()
    for i, (body, ids) in enumerate(ids_by_body.items()):
        (landing_dir / f"{i}.json").write_text(body)
        expected += [(f"{i}.json", asset) for asset in ids]
    (landing_dir / "plain.json.gz").write_text('[{"id": "z"}]')

    batch_df = landing.read_landed(spark, str(landing_dir)).select("source_file", "id")
    assert_same_rows(batch_df, [*expected, ("plain.json.gz", "z")])
    writer = landing.stream_landed(spark, str(landing_dir)).writeStream.option(
        "path", f"{tmp_path}/out"
    )
    run_available_now(spark, str(tmp_path), {"copy": writer})
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("source_file", "id"), expected
    )


def test_find_latest_file_sorts_by_code_point_and_allows_empty_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        landing.find_latest_file(spark, str(tmp_path))
    for name in ("Z9.json", "Z{.json", "Z~.json.tmp", "_hidden.json"):
        (tmp_path / name).touch()
    assert landing.find_latest_file(spark, str(tmp_path)) == "Z{.json"
