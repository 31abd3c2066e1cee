from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hirefunnel.schemas import EVENT_SCHEMA, POSITION_SCHEMA
from hirefunnel.session import CHECKPOINT_DIR_KEY, get_shared_dir, new_work_dir
from hirefunnel.sources import stored
from hirefunnel.sources.cassandra import with_write_time
from hirefunnel.sources.datasets import read_dataset
from hirefunnel.sources.folders import Folder
from hirefunnel.sources.locations import open_event_store
from hirefunnel.sources.replay import stream_dataset
from hirefunnel.sources.stored import MicroBatch, KeyedTable, StoredTable
from hirefunnel.streaming.runner import start_stream
from tests.support import (
    Stopped,
    at,
    make_event,
    make_df,
    inject_commit_failures,
    collect_sorted_tuples,
)

COUNTER_SCHEMA = {"dates": "date", "count": "bigint"}
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def make_counters_df(spark, *rows):
    return make_df(
        spark, [dict(zip(COUNTER_SCHEMA, row)) for row in rows], COUNTER_SCHEMA
    )


def make_delivered_events_df(spark, *offsets_and_bids):
    position = {"arrived_at": at("2025-03-01"), "partition_id": 0}
    rows = [
        make_event(1, bid=bid, msg_offset=offset, **position)
        for offset, bid in offsets_and_bids
    ]
    return make_df(spark, rows, {**EVENT_SCHEMA, **POSITION_SCHEMA})


def test_partition_overwrite_preserves_other_partitions_and_existing_snapshots(
    spark, tmp_path
):
    table = StoredTable(spark, tmp_path / "with space", COUNTER_SCHEMA, by="dates")
    table.append(make_counters_df(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)))
    snapshot_df = table.read()
    table.replace(make_counters_df(spark, (None, 4)), [MONDAY, None])
    assert collect_sorted_tuples(
        StoredTable(spark, table.path, COUNTER_SCHEMA, by="dates").read()
    ) == [(None, 4), (TUESDAY, 2)]
    assert collect_sorted_tuples(snapshot_df) == [(None, 3), (MONDAY, 1), (TUESDAY, 2)]
    assert all(
        "dates=2025-03-04/write=v1-" in path
        for path in table.read([TUESDAY]).inputFiles()
    )


def test_uncommitted_write_is_invisible_and_listed_as_unused(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, tmp_path, COUNTER_SCHEMA)
    table.append(make_counters_df(spark, (MONDAY, 1)))
    inject_commit_failures(monkeypatch, before=[1])
    with pytest.raises(Stopped):
        table.replace(make_counters_df(spark, (MONDAY, 2)))
    assert collect_sorted_tuples(table.read()) == [(MONDAY, 1)]
    assert [Path(path).name[:9] for path in table.unused_paths()] == ["write=v2-"]


def test_duplicate_commit_version_is_rejected(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_micro_batch_append_is_idempotent_per_query(spark, tmp_path):
    table = StoredTable(spark, tmp_path, COUNTER_SCHEMA)
    for batch in (
        MicroBatch("a", 0),
        MicroBatch("a", 0),
        MicroBatch("b", 0),
        MicroBatch("a", 1),
    ):
        table.append(make_counters_df(spark, (MONDAY, 1)), batch)
    assert table.read().count() == 3


def test_repeated_appends_are_compacted_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_WRITES", 1)
    table = StoredTable(spark, tmp_path, COUNTER_SCHEMA, by="dates")
    for count in range(4):
        table.append(make_counters_df(spark, (MONDAY, count)))
    assert collect_sorted_tuples(table.read(), "count") == [(0,), (1,), (2,), (3,)]
    assert len(table.read().inputFiles()) == 2


def test_compaction_preserves_rows_in_hot_and_cold_partitions(
    spark, tmp_path, monkeypatch
):
    def sum_counts(df):
        return df.groupBy("dates").agg(F.sum("count").alias("count"))

    def count_files_per_partition():
        return [len(table.read([day]).inputFiles()) for day in (None, MONDAY)]

    monkeypatch.setattr(stored, "MAX_WRITES", 2)
    table = KeyedTable(spark, tmp_path, COUNTER_SCHEMA, sum_counts, by="dates")
    table.upsert(make_counters_df(spark, (MONDAY, 1), (None, 1)))
    table.upsert(make_counters_df(spark, (MONDAY, 1), (None, 1)))
    assert table.upsert(make_counters_df(spark, (None, 1)), MicroBatch("a", 0)) == [
        None
    ]
    assert table.upsert(make_counters_df(spark, (None, 1)), MicroBatch("a", 0)) == [
        None
    ]
    assert (collect_sorted_tuples(table.read()), count_files_per_partition()) == (
        [(None, 3), (MONDAY, 2)],
        [1, 2],
    )
    table.upsert(make_counters_df(spark, (None, 1)))
    assert (collect_sorted_tuples(table.read()), count_files_per_partition()) == (
        [(None, 4), (MONDAY, 2)],
        [2, 1],
    )


def test_dataset_is_streamed_exactly_once_across_micro_batches(
    spark, awkward_dir, tmp_path
):
    batch_sizes = []
    for _ in range(2):
        stream = stream_dataset(
            spark, awkward_dir, "tracking_live", f"{tmp_path}/input"
        )
        start_stream(
            stream, lambda df, batch: batch_sizes.append(df.count()), tmp_path
        ).awaitTermination()
    assert sorted(batch_sizes) == [232, 234, 234]


def test_multi_file_dataset_is_streamed_without_staging(spark, awkward_dir, tmp_path):
    read_dataset(spark, awkward_dir, "tracking_live").repartition(8).write.parquet(
        f"{tmp_path}/tracking_live.parquet"
    )
    batch_sizes = []
    stream = stream_dataset(spark, tmp_path, "tracking_live", f"{tmp_path}/input")
    start_stream(
        stream, lambda df, batch: batch_sizes.append(df.count()), tmp_path
    ).awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 700)
    assert not (tmp_path / "input").exists()


def test_cassandra_write_deduplicates_by_key_and_uses_arrival_as_write_time(spark):
    assert open_event_store(spark, "cassandra://ads/events").options == {
        "keyspace": "ads",
        "table": "events",
    }
    df = with_write_time(make_delivered_events_df(spark, (2, 20), (1, 30)))
    assert collect_sorted_tuples(df, "bid", "write_time") == [
        (20, int(at("2025-03-01").timestamp()) * 1_000_000)
    ]


def test_cassandra_write_time_prioritizes_topic_messages_over_table_rows(spark):
    table_df = make_df(spark, [make_event(1)])
    topic_df = make_delivered_events_df(spark, (1, 1))
    assert (
        0
        < with_write_time(table_df).first().write_time
        < with_write_time(topic_df).first().write_time
    )
    assert (
        "(create_time timeuuid PRIMARY KEY, ts timestamp,"
        in open_event_store(spark, "cassandra://a/b").definition()
    )


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert new_work_dir(spark, "job").startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
