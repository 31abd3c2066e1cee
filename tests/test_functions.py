import uuid
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, explode, expr, lit

from hirefunnel.functions import clock
from hirefunnel.functions.arithmetic import mean_to_cents
from hirefunnel.functions.timeuuid import is_time_uuid, time_uuid, uuid_time
from tests.support import at, make_df, make_time_uuid, collect_dicts

TIMESTAMPS = [
    at(text)
    for text in (
        "1600-02-29 05:00:00",
        "1969-12-31 23:59:59.999999",
        "1970-01-01 00:00:00",
        "2024-11-03 05:30:00.5",
        "2025-03-09 02:30:00",
        "2025-03-09 23:59:59.000001",
    )
]


def make_timestamps_df(spark):
    return make_df(spark, [{"ts": ts} for ts in TIMESTAMPS], {"ts": "timestamp"})


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    df = make_timestamps_df(spark).select(
        "ts",
        clock.utc_date("ts").alias("day"),
        clock.utc_hour("ts").alias("hour"),
        clock.week_start(clock.utc_date("ts")).alias("monday"),
        clock.floor_time("ts", clock.SECONDS_PER_HOUR).alias("hour_start"),
    )
    for row in collect_dicts(df):
        ts = row["ts"]
        assert (row["day"], row["hour"]) == (ts.date(), ts.hour)
        assert row["monday"] == ts.date() - timedelta(days=ts.weekday())
        assert row["hour_start"] == ts.replace(minute=0, second=0, microsecond=0)


def test_timestamps_round_trip_through_strings(spark):
    df = (
        make_timestamps_df(spark)
        .withColumn("text", clock.format_utc_timestamp("ts"))
        .withColumn("back", clock.parse_utc_timestamp("text"))
    )
    for row in collect_dicts(df):
        assert at(row["text"]) == row["back"] == row["ts"]


def test_whole_periods_between_floors_positive_and_negative_intervals(spark):
    df = make_timestamps_df(spark).select(
        "ts",
        clock.whole_periods_between(
            lit(clock.EPOCH), "ts", clock.SECONDS_PER_DAY
        ).alias("days"),
    )
    assert all(
        row["days"] == (row["ts"] - clock.EPOCH).days for row in collect_dicts(df)
    )


def test_max_timestamp_is_exact_or_none_for_empty_input(spark):
    assert clock.get_max_timestamp(make_timestamps_df(spark), "ts") == max(TIMESTAMPS)
    assert clock.get_max_timestamp(make_timestamps_df(spark).limit(0), "ts") is None


def test_mean_to_cents_rounds_half_away_from_zero(spark):
    totals = [*range(-210, 211), 2**45 + 1]
    pairs = [
        {"total": total, "count": count}
        for total in totals
        for count in (1, 3, 8, 40, 600)
    ]
    df = make_df(
        spark,
        [*pairs, {"total": 5, "count": 0}],
        {"total": "bigint", "count": "bigint"},
    )
    for row in collect_dicts(df.withColumn("mean", mean_to_cents("total", "count"))):
        if row["count"]:
            expected = (Decimal(row["total"]) / row["count"]).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            assert repr(row["mean"]) == repr(float(expected) + 0)
        else:
            assert row["mean"] is None


def test_time_uuid_generates_unique_v1_uuids_that_encode_timestamp(spark):
    df = make_timestamps_df(spark).withColumn(
        "serial", explode(expr(f"array(0L, 1, {2**48}, {2**62 - 1})"))
    )
    rows = collect_dicts(
        df.withColumn("key", time_uuid("ts", col("serial"))).withColumn(
            "back", uuid_time("key")
        )
    )
    assert len({row["key"] for row in rows}) == len(rows)
    for row in rows:
        key = uuid.UUID(row["key"])
        assert (str(key), key.version, key.time) == (
            row["key"],
            1,
            uuid.UUID(make_time_uuid(row["ts"], 0)).time,
        )
        assert row["back"] == row["ts"]


def test_only_well_formed_v1_uuids_are_valid_keys(spark):
    valid_uuid = make_time_uuid(TIMESTAMPS[-1], 0xABC)
    candidates = [
        valid_uuid,
        valid_uuid.upper(),
        f"{valid_uuid}\n",
        f" {valid_uuid}",
        valid_uuid[:-1],
        valid_uuid.replace("-", ""),
        str(uuid.uuid4()),
        "",
    ]
    df = make_df(
        spark, [{"key": candidate} for candidate in candidates], {"key": "string"}
    )
    results = df.select(is_time_uuid("key"), uuid_time("key").isNotNull()).collect()
    assert results == [(True, True)] * 2 + [(False, False)] * 6
