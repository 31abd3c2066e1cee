"""Test the output, atomicity and idempotency of the table maintenance jobs."""

from datetime import date

import pytest
from hirefunnel.plans import event_upkeep, fact_upkeep, queries
from hirefunnel.sources.datasets import read_dataset, read_jobs
from hirefunnel.sources.fact_tables import FactTable
from tests.support import (
    Stopped,
    assert_matches_sql_definition,
    assert_same_rows,
    at,
    make_event,
    make_df,
    inject_commit_failures,
    collect_sorted_tuples,
)


@pytest.fixture
def facts(spark, awkward_dir):
    return read_dataset(spark, awkward_dir, "warehouse_facts")


@pytest.fixture
def live_events(spark, awkward_dir):
    return read_dataset(spark, awkward_dir, "tracking_live")


@pytest.fixture
def warehouse(spark, facts, tmp_path):
    table = FactTable(spark, tmp_path / "facts")
    table.append(facts)
    return table


def test_failed_compaction_leaves_table_unchanged(
    spark, facts, awkward_dir, tmp_path, monkeypatch
):
    table = fact_upkeep.compact_fact_table(spark, tmp_path)
    fact_upkeep.compact_facts(facts, table)
    inject_commit_failures(monkeypatch, before=[1])
    with pytest.raises(Stopped):
        fact_upkeep.compact_facts(facts.filter("job_id = 2"), table)
    assert_matches_sql_definition(table.read(), "fact_compaction", awkward_dir)


def test_backfill_clears_partitions_without_events_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    events = read_dataset(spark, awkward_dir, "tracking")
    jobs = read_jobs(spark, awkward_dir)
    dates_without_events = [date(2025, 2, 13)]
    out_of_range_dates = [date(2025, 2, 17), None]
    out_of_range_files = warehouse.read(out_of_range_dates).inputFiles()
    assert not warehouse.read(dates_without_events).isEmpty()
    for _ in range(2):
        fact_upkeep.backfill_dates(
            events, jobs, warehouse, queries.BACKFILL_FROM, queries.BACKFILL_THROUGH
        )
    assert_matches_sql_definition(warehouse.read(), "fact_date_backfill", awkward_dir)
    assert warehouse.read(dates_without_events).isEmpty()
    assert warehouse.read(out_of_range_dates).inputFiles() == out_of_range_files


def test_restatement_updates_only_company_ids_and_is_idempotent(
    spark, warehouse, facts, awkward_dir
):
    jobs = read_jobs(spark, awkward_dir)
    fact_upkeep.restate_companies(warehouse, jobs)
    assert_same_rows(warehouse.read(), facts.drop("company_id"))
    assert_same_rows(
        warehouse.read().filter("job_id IN (4, 5)"), facts.filter("job_id IN (4, 5)")
    )
    assert set(
        collect_sorted_tuples(
            warehouse.read().filter("job_id IN (1, 3)"), "job_id", "company_id"
        )
    ) == {(1, 100), (3, 200)}
    version = warehouse.version
    assert fact_upkeep.restate_companies(warehouse, jobs).isEmpty()
    assert warehouse.version == version


def test_repair_restores_only_null_and_out_of_tolerance_timestamps(spark):
    events = [
        make_event(1, None),
        make_event(2, "2025-03-01 10:01:00"),
        make_event(3, "2025-03-01 10:01:00.000001", bid=None),
        make_event(4, "1970-01-01", create_time="no key"),
    ]
    repaired_fields = {"ts": at("2025-03-01 10:00")}
    expected = [
        events[0] | repaired_fields,
        events[1],
        events[2] | repaired_fields,
        events[3],
    ]
    assert collect_sorted_tuples(
        event_upkeep.repair_timestamps(make_df(spark, events))
    ) == collect_sorted_tuples(expected)
