"""Test output tables, scratch storage and streaming sources."""

from __future__ import annotations

from datetime import date, datetime
from types import SimpleNamespace

import pytest

from riskloom.sources import files, tables
from riskloom.sources.inputs import stream_table, parse_kafka_records
from riskloom.sources.scratch import (
    LOCAL_SCRATCH_ENV_VAR,
    materialize,
    get_scratch_root,
    working_folder,
)
from riskloom.sources.tables import DailyOverwriteTable, KeyedTable, TotalsTable
from tests.compare import sum_operator_metric

TABLE_SCHEMA = "id string not null, written int, value string"


def load(spark, *rows):
    return spark.createDataFrame(list(rows), "id string, written int, value string")


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_upsert_resolves_conflicts_by_precedence_then_latest_load(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, ["id"], ["written"])
    assert read_sorted_rows(table) == []
    table.upsert(load(spark, ("a", 2, "new"), ("a", 1, "old"), ("b", 1, "first")))
    table.upsert(load(spark, ("a", 1, "old"), ("b", 1, None), ("c", None, "x")))
    assert read_sorted_rows(table) == [
        ("a", 2, "new"),
        ("b", 1, None),
        ("c", None, "x"),
    ]


def test_failed_upsert_is_not_visible_and_can_be_retried(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, ["id"])
    table.upsert(load(spark, ("a", 1, "kept")))
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(files, "write_json", lambda *_: 1 / 0)
        table.upsert(load(spark, ("a", 2, "lost"), ("b", 2, "lost")))
    assert read_sorted_rows(table) == [("a", 1, "kept")]
    table.upsert(load(spark, ("b", 2, "retried")))
    assert read_sorted_rows(table) == [("a", 1, "kept"), ("b", 2, "retried")]


def test_table_enforces_schema(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, ["id"])
    table.create()
    with pytest.raises(
        ValueError, match=r"missing \['written int'\], unexpected \['written string'\]"
    ):
        table.upsert(
            load(spark, ("a", 1, "x")).selectExpr(
                "id", "string(written) AS written", "value"
            )
        )
    with pytest.raises(Exception, match="id must not be null"):
        table.upsert(load(spark, ("a", 1, "x"), (None, 1, "x")))
    with pytest.raises(ValueError, match="another schema"):
        KeyedTable(spark, str(tmp_path), "id string", ["id"]).create()
    assert read_sorted_rows(table) == []


def test_compaction_preserves_rows_batch_id_and_existing_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, ["id"], max_loads=2)
    for batch_id in range(3):
        table.upsert(
            load(spark, ("same", batch_id, "x"), (f"own{batch_id}", batch_id, "x")),
            batch=batch_id,
        )
    rows = read_sorted_rows(table)
    paths_before = set(tmp_path.rglob("*"))
    table.compact()
    assert (
        read_sorted_rows(table)
        == rows
        == [("own0", 0, "x"), ("own1", 1, "x"), ("own2", 2, "x"), ("same", 2, "x")]
    )
    assert table.last_batch() == 2
    assert paths_before < set(tmp_path.rglob("*"))


def test_small_loads_are_compacted_without_rewriting_large_load(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, ["id"], max_loads=3)
    table.upsert(
        spark.range(5000).selectExpr(
            "string(id) AS id", "0 AS written", "md5(string(id)) AS value"
        )
    )
    for version in range(1, 6):
        table.upsert(
            load(spark, ("0", version, "amended"), (f"new{version}", version, "added"))
        )
    load_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert len(load_dirs) == 3 and "load-0000000001" in load_dirs
    rows = read_sorted_rows(table)
    assert len(rows) == 5005 and rows[0] == ("0", 5, "amended")


def test_read_after_small_upserts_does_not_shuffle_large_load(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, ["id"], ["written"])
    table.upsert(
        spark.range(20_000).selectExpr(
            "string(id) AS id", "5 AS written", "'old' AS value"
        )
    )
    table.upsert(load(spark, ("0", 6, "amended"), ("1", 4, "stale")))
    table.upsert(load(spark, ("new", 1, "added")))
    assert (
        sum_operator_metric(
            table.read(), "ShuffleExchangeExec", "shuffleRecordsWritten"
        )
        <= 5
    )
    rows = read_sorted_rows(table)
    assert len(rows) == 20_001 and rows[:2] == [("0", 6, "amended"), ("1", 5, "old")]
    monkeypatch.setattr(tables, "_MOST_BROADCAST_KEYS", 2)
    assert (
        sum_operator_metric(table.read(), "BroadcastExchangeExec", "numOutputRows") == 0
        and read_sorted_rows(table) == rows
    )


def test_aggregates_merge_across_loads_and_compactions(spark, tmp_path):
    table = TotalsTable(
        spark, str(tmp_path), load(spark).schema, {"written": "sum", "value": "max"}
    )
    table.max_loads = 2
    for i in range(4):
        table.upsert(
            load(spark, ("all", 1, str(i)), (f"own{i % 2}", None, None)),
            unique=True,
            batch=i,
        )
    assert read_sorted_rows(table) == [
        ("all", 4, "3"),
        ("own0", None, None),
        ("own1", None, None),
    ]


def test_daily_overwrite_replaces_only_affected_days(spark, tmp_path):
    schema = "day date, value int"
    day1, day2, day3 = (date(2024, 3, day) for day in (1, 2, 3))
    table = DailyOverwriteTable(spark, str(tmp_path), schema, "day")
    table.replace(
        spark.createDataFrame([(day1, 1), (day2, 1), (day2, 2), (day3, 1)], schema)
    )
    table.replace(spark.createDataFrame([(day2, 9)], schema), days=[day3])
    assert read_sorted_rows(table) == [(day1, 1), (day2, 9)]
    assert table.days() == {day1, day2, day3}


def test_materialize_writes_under_scratch_root(spark):
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    assert all(
        scratch_root in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_working_folder_deletes_only_its_own_files_on_exit(spark):
    materialized_df = materialize(spark.range(3))
    with working_folder(spark) as working_dir:
        materialized_df.write.parquet(f"{working_dir}/step")
    assert not files.exists(spark, working_dir) and materialized_df.count() == 3


def test_scratch_env_var_applies_only_in_local_mode(monkeypatch):
    def make_stub_session(master: str):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    monkeypatch.setenv(LOCAL_SCRATCH_ENV_VAR, "/scratch")
    assert get_scratch_root(make_stub_session("local[2]")) == "/scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn"))
    monkeypatch.delenv(LOCAL_SCRATCH_ENV_VAR)
    with pytest.raises(RuntimeError, match=LOCAL_SCRATCH_ENV_VAR):
        get_scratch_root(make_stub_session("local[2]"))


def test_read_report_returns_latest_report(spark, tmp_path):
    for run in (1, 2):
        files.write_report(spark, str(tmp_path), "job", {"run": run})
    assert files.read_report(spark, str(tmp_path), "job") == {"run": 2}


def test_streaming_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "nothing", "id int")


def test_kafka_records_are_parsed_with_unique_ids_and_utc_timestamps(spark, at_scale):
    records_df = spark.sql(
        "SELECT int(id) AS `partition`, 7L AS `offset`, TIMESTAMP '2024-04-01 10:00:00Z' AS `timestamp`, "
        "binary('zoë') AS value FROM range(2)"
    )
    messages = parse_kafka_records(records_df).collect()
    assert len({row.message_id for row in messages}) == 2
    assert {(row.received_at, row.payload) for row in messages} == {
        (datetime(2024, 4, 1, 10), "zoë")
    }
