"""Tests for output tables, metadata files and the shared directory."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from plumbline.sources.batches import BatchTable, UpsertTable
from plumbline.sources.day_log import DayPartitionedLog
from plumbline.sources.sinks import (
    partition_path,
    read_current_version,
    write_json_envelopes,
    write_table,
)
from plumbline.storage import (
    ScratchSpace,
    move_folder,
    read_metadata,
    shared_folder,
    write_note,
)
from tests.helpers import multiset, frame, collect_rows

SCHEMA = "key string, n int"


def test_partition_values_round_trip(spark, tmp_path):
    data = [("007", 1), ("", 2), (None, 3), ("a/b=c %", 4)]
    write_table(frame(spark, SCHEMA, data), str(tmp_path / "table"), ["key"])
    assert collect_rows(
        read_current_version(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    ) == multiset(*data)


def test_overwrite_creates_new_version_without_deleting_files(spark, tmp_path):
    path = str(tmp_path)
    (tmp_path / "someone else's.txt").write_text("keep")
    assert collect_rows(read_current_version(spark, path, SCHEMA)) == multiset()
    write_table(frame(spark, SCHEMA, [("a", 1), ("b", 1)]), path, ["key"])
    previous_df = read_current_version(spark, path, SCHEMA)
    existing_files = set(tmp_path.rglob("*"))

    write_table(frame(spark, SCHEMA, []), path, ["key"])
    assert collect_rows(read_current_version(spark, path, SCHEMA)) == multiset()
    assert collect_rows(previous_df) == multiset(("a", 1), ("b", 1))
    assert existing_files <= set(tmp_path.rglob("*"))


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    (tmp_path / "version=8").mkdir()
    for n in (9, 10):
        write_table(frame(spark, SCHEMA, [("a", n)]), str(tmp_path))
    with pytest.raises(Exception, match="made-up outage"):
        write_table(
            spark.range(1).select(raise_error("made-up outage").cast("int")),
            str(tmp_path),
        )
    assert collect_rows(read_current_version(spark, str(tmp_path), SCHEMA)) == multiset(
        ("a", 10)
    )


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    for key, n in (("a", 1), ("b", 1), ("b", 2)):
        write_table(
            frame(spark, "n int", [(n,)]), partition_path(str(tmp_path), key=key)
        )
    assert collect_rows(
        read_current_version(spark, str(tmp_path), SCHEMA, parts=["key=*"])
    ) == multiset(("a", 1), ("b", 2))


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "*"])
def test_partition_path_rejects_unsafe_values(name):
    with pytest.raises(ValueError, match="partition folder"):
        partition_path("findings", run_id=name)


def test_append_does_not_commit_orphaned_files_from_killed_append(spark, tmp_path):
    alerts_df = frame(spark, SCHEMA, [("a", 1)]).selectExpr(
        "*", "DATE '2024-01-30' AS day"
    )
    log = DayPartitionedLog(spark, str(tmp_path), SCHEMA)
    log.append(alerts_df.limit(0))
    (success_marker,) = tmp_path.rglob("_SUCCESS")
    for folder in (tmp_path, success_marker.parent):
        alerts_df.write.partitionBy("day").parquet(
            str(folder / "_temporary" / "0" / "task_1_0000_m_000000")
        )

    log.append(alerts_df)
    assert collect_rows(log.read().drop("day")) == multiset(("a", 1))


def test_retry_completes_interrupted_add_without_duplicates(
    spark, tmp_path, monkeypatch
):
    entries_df = spark.range(3).selectExpr("id", "date_from_unix_date(id) AS day")
    log = DayPartitionedLog(spark, str(tmp_path), "id long", ["id"])
    completed_moves = []

    def move_once_then_fail(*args):
        if completed_moves:
            raise OSError("made-up outage")
        completed_moves.append(move_folder(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr("plumbline.sources.day_log.move_folder", move_once_then_fail)
        log.add(entries_df)
    assert log.read().count() == 1
    log.add(entries_df)
    assert collect_rows(log.read()) == collect_rows(entries_df)
    assert collect_rows(log.read(["1970-01-02", "1999-01-01"]), "id") == multiset((1,))


def test_json_pages_respect_page_size_and_preserve_all_records(spark, tmp_path):
    data = [
        ("big" if n < 25 else "small", json.dumps({"n": n, "text": 'é\n"'}))
        for n in range(27)
    ]
    records_df = ScratchSpace(spark, "pages").materialize(
        frame(spark, "kind string, record string", data).coalesce(1)
    )
    write_json_envelopes(
        records_df, str(tmp_path / "pages"), ["kind"], "record", page_size=10
    )
    pages = {
        path: json.loads(path.read_text("utf-8"))["value"]
        for path in tmp_path.glob("pages/version=1/*/part-*")
    }
    assert max(map(len, pages.values())) == 10
    written_records = [
        (path.parent.name, json.dumps(record))
        for path, page in pages.items()
        for record in page
    ]
    assert multiset(*written_records) == multiset(
        *((f"kind={kind}", record) for kind, record in data)
    )


def test_partially_written_batch_is_not_committed(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (2, 10):
        table.write(frame(spark, SCHEMA, [("a", batch_id)]), batch_id)
    (tmp_path / "batch_id=11" / "version=1").mkdir(parents=True)
    assert table.finished() == [2, 10]
    assert collect_rows(table.read(table.finished(before=10))) == multiset(("a", 2))


def test_upsert_handles_late_rows_replays_and_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], ["n"], compact_every=2)
    assert collect_rows(table.read()) == multiset()
    batches = [
        [("a", 5), ("b", 1)],
        [("a", 4), ("b", 2)],
        [("c", None), ("b", 2)],
        [("a", 6)],
        [("c", 1)],
    ]
    latest_by_key = {}
    for batch_id, batch in enumerate(batches):
        for _ in range(2):
            table.upsert(frame(spark, SCHEMA, batch), batch_id)
        latest_by_key |= {
            key: n for key, n in batch if (n or 0) >= (latest_by_key.get(key) or 0)
        }
        assert collect_rows(table.read()) == multiset(*latest_by_key.items())


def test_truncated_metadata_file_is_ignored(spark, tmp_path):
    assert read_metadata(spark, str(tmp_path)) is None
    write_note(spark, str(tmp_path), {"city": "Cañada"})
    (tmp_path / "version=2").mkdir()
    (tmp_path / "version=2" / "note.json").write_text('{"city": "Ca')
    assert read_metadata(spark, str(tmp_path)) == {"city": "Cañada"}


def test_scratch_tables_use_session_checkpoint_dir(spark):
    materialized_df = ScratchSpace(spark, "test").materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_never_falls_back_to_local_dir():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert shared_folder(make_stub_session("local[2]"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))
