from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from hirefunnel.plans import loads
from hirefunnel.plans.fact_upkeep import repair_dates
from hirefunnel.sources.database import (
    Database,
    DatabaseFactTable,
    DatabaseTable,
    open_embedded_database,
)
from hirefunnel.sources.fact_tables import FactTable
from tests.support import (
    Stopped,
    at,
    make_event,
    make_df,
    job_frame,
    collect_dicts,
    inject_commit_failures,
    collect_sorted_tuples,
)

EARLY_EVENTS = [
    make_event(1, "2025-03-09 02:10:00"),
    make_event(2, "2025-03-09 02:30:00.250"),
]
LATER_EVENTS = [
    make_event(3, "2025-03-09 02:30:00.750"),
    make_event(4, "2025-03-09 02:45:00.5"),
]


@pytest.fixture(params=["parquet", "database"])
def warehouse(request, spark, tmp_path):
    if request.param == "parquet":
        return FactTable(spark, tmp_path / "facts")
    return DatabaseFactTable(
        spark, open_embedded_database(spark, tmp_path / "database"), "facts"
    )


def run_load(load_fn, warehouse, events):
    return load_fn(
        make_df(warehouse.spark, events),
        job_frame(warehouse.spark, (1, 100)),
        warehouse,
    )


def get_clicks_per_load(warehouse):
    return collect_sorted_tuples(warehouse.read(), "latest_modified_time", "clicks")


def test_polling_reprocesses_events_in_watermark_second(warehouse):
    assert run_load(loads.poll, warehouse, []) is None
    assert run_load(loads.poll, warehouse, EARLY_EVENTS).low == at(
        "1998-01-01 23:59:59"
    )
    assert run_load(loads.poll, warehouse, EARLY_EVENTS + LATER_EVENTS[:1]) is None
    assert collect_sorted_tuples(
        run_load(loads.poll, warehouse, EARLY_EVENTS + LATER_EVENTS).facts, "clicks"
    ) == [(3,)]
    assert run_load(loads.poll, warehouse, EARLY_EVENTS + LATER_EVENTS) is None
    assert get_clicks_per_load(warehouse) == [
        (at("2025-03-09 02:30"), 2),
        (at("2025-03-09 02:45"), 3),
    ]


def test_incremental_loads_process_each_event_exactly_once(warehouse):
    run_load(loads.load_next, warehouse, EARLY_EVENTS)
    run_load(loads.load_next, warehouse, EARLY_EVENTS + LATER_EVENTS)
    assert run_load(loads.load_next, warehouse, EARLY_EVENTS + LATER_EVENTS) is None
    assert get_clicks_per_load(warehouse) == [
        (EARLY_EVENTS[-1]["ts"], 2),
        (LATER_EVENTS[-1]["ts"], 2),
    ]


def test_full_load_timestamp_is_latest_event_time_across_all_types(warehouse):
    run_load(
        loads.load_all,
        warehouse,
        [
            *EARLY_EVENTS,
            make_event(5, None),
            make_event(6, "2025-03-10", "alive", job_id=None),
        ],
    )
    assert get_clicks_per_load(warehouse) == [
        (at("2025-03-10"), 1),
        (at("2025-03-10"), 2),
    ]


def test_backfill_does_not_move_watermark_backwards(warehouse):
    run_load(loads.load_next, warehouse, LATER_EVENTS)
    run_load(loads.load_all, warehouse, EARLY_EVENTS)
    assert warehouse.mark() == LATER_EVENTS[-1]["ts"]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_retrying_interrupted_load_is_idempotent(spark, tmp_path, monkeypatch, moment):
    inject_commit_failures(monkeypatch, **{moment: [1]})
    with pytest.raises(Stopped):
        run_load(loads.load_next, FactTable(spark, tmp_path), EARLY_EVENTS)
    run_load(loads.load_next, FactTable(spark, tmp_path), EARLY_EVENTS)
    assert get_clicks_per_load(FactTable(spark, tmp_path)) == [
        (EARLY_EVENTS[-1]["ts"], 2)
    ]


def test_database_load_aborts_without_changes_on_duplicate_task_writes(
    spark, tmp_path, monkeypatch
):
    warehouse = DatabaseFactTable(
        spark, open_embedded_database(spark, tmp_path / "database"), "facts"
    )
    original_send = DatabaseTable._send
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="unchanged"):
        patch.setattr(
            DatabaseTable, "_send", lambda table, df: original_send(table, df.union(df))
        )
        run_load(loads.load_next, warehouse, EARLY_EVENTS)
    assert warehouse.mark() is None
    run_load(loads.load_next, warehouse, EARLY_EVENTS)
    assert get_clicks_per_load(warehouse) == [(EARLY_EVENTS[-1]["ts"], 2)]


def test_watermark_advances_when_events_produce_no_facts(spark, tmp_path):
    warehouse = FactTable(spark, tmp_path)
    assert run_load(
        loads.poll, warehouse, [make_event(1, kind="alive")]
    ).facts.isEmpty()
    assert run_load(loads.poll, warehouse, [make_event(1, kind="alive")]) is None


def test_repair_adds_late_events_and_corrects_double_counting_from_polling(
    spark, tmp_path
):
    warehouse = FactTable(spark, tmp_path)
    jobs = job_frame(spark, (1, 100))
    archived_events = [make_event(7, "2025-03-01")]
    late_events = [make_event(8, "2025-03-08", bid=5)]
    newest_events = [make_event(9, "2025-03-10")]
    run_load(loads.poll, warehouse, archived_events + EARLY_EVENTS)
    run_load(
        loads.poll, warehouse, EARLY_EVENTS + LATER_EVENTS + late_events + newest_events
    )
    events = make_df(
        spark,
        EARLY_EVENTS
        + LATER_EVENTS
        + late_events
        + newest_events
        + [make_event(10, "2025-03-01", "conversion")],
    )
    changes = collect_sorted_tuples(
        repair_dates(events, jobs, warehouse, date(2025, 3, 2))
    )
    assert [(event_date.day, *metrics) for event_date, *metrics in changes] == [
        (8, 1, 1, 5),
        (9, 1, -1, -1),
    ]
    assert [
        clicks
        for _, clicks in collect_sorted_tuples(warehouse.read(), "dates", "clicks")
    ] == [1, 1, 4, 1]
    assert repair_dates(events, jobs, warehouse, date(2025, 3, 2)).isEmpty()


def test_repair_detects_bid_changes_for_any_type_or_date_and_ignores_join_fan_out(
    spark, warehouse
):
    jobs = job_frame(spark, (1, 100), (1, 200))
    unchanged_events = [
        make_event(1, "2025-03-02"),
        make_event(2, "1970-01-01"),
        make_event(3, None),
        make_event(4, "9999-12-31"),
    ]
    loads.load_next(
        make_df(
            spark, [*unchanged_events, make_event(5, "2001-01-05", "conversion", bid=1)]
        ),
        jobs,
        warehouse,
    )
    events = make_df(
        spark,
        [
            *unchanged_events,
            make_event(5, "2001-01-05", "conversion", bid=9),
            make_event(6, "2025-03-03", bid=5),
        ],
    )
    assert collect_sorted_tuples(repair_dates(events, jobs, warehouse)) == [
        (date(2001, 1, 5), 1, 0, 0),
        (date(2025, 3, 3), 1, 1, 5),
    ]
    assert (
        collect_sorted_tuples(
            warehouse.read().filter("conversion > 0"), "bid_set", "spend_hour"
        )
        == [(9.0, 9)] * 2
    )
    assert repair_dates(events, job_frame(spark), warehouse).isEmpty()


def test_repair_covers_null_timestamp_events_after_full_load_includes_them(
    spark, warehouse
):
    null_ts_events = [make_event(1, None), make_event(2, None)]
    run_load(loads.load_all, warehouse, [make_event(0), null_ts_events[0]])
    assert collect_sorted_tuples(
        repair_dates(
            make_df(spark, [make_event(0), *null_ts_events]),
            job_frame(spark),
            warehouse,
        )
    ) == [(None, 1, 1, 1)]
    assert collect_sorted_tuples(warehouse.read(), "dates", "clicks") == [
        (None, 2),
        (date(2025, 3, 1), 1),
    ]


def test_polling_handles_last_second_of_timestamp_range(spark, tmp_path):
    warehouse = FactTable(spark, tmp_path)
    events = [make_event(1, "9999-12-31 23:59:59.5")]
    assert run_load(loads.poll, warehouse, events).facts.count() == 1
    assert (
        loads.get_poll_status(make_df(spark, events), warehouse.mark())
        .first()
        .boundary_events
        == 1
    )


def test_poll_status_without_event_timestamps_or_watermark(spark):
    (status,) = collect_dicts(
        loads.get_poll_status(make_df(spark, [make_event(1, None)]), None)
    )
    assert list(status.values()) == [None, "1998-01-01 23:59:59", False, None, 0, 0, 1]


def test_unreachable_database_raises_instead_of_appearing_empty(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="not found"):
        DatabaseFactTable(
            spark, Database(f"jdbc:derby:{tmp_path}/absent"), "facts"
        ).mark()


def test_database_repr_omits_connection_properties():
    # Dummy password used only for this test.
    assert "made-up" not in repr(
        Database("jdbc:mysql://host/ads", {"password": "made-up"})
    )
