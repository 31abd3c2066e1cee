"""Tests for message parsing. Payloads are synthetic, and most are intentionally malformed."""

import json
import random
import uuid

import pytest
from pyspark.sql.functions import col, inline

from hirefunnel.functions.json_text import (
    json_array_head,
    split_json_array,
    infer_field_types,
    parse_json_object,
)
from hirefunnel.operators.messages import (
    complete_partial_events,
    mistyped_field_names,
    parse_messages,
)
from hirefunnel.schemas import MESSAGE_SCHEMA
from hirefunnel.sources.datasets import read_dataset
from tests.support import (
    at,
    make_df,
    make_time_uuid,
    make_message,
    make_messages_df,
    collect_dicts,
)

EVENT_KEY = make_time_uuid(at("2025-03-01"), 0xABC)


def make_json_with_field(name, value):
    return f'{{"create_time": "{EVENT_KEY}", "group_id": 5, "{name}": {value}, "publisher_id": 6}}'


def parse_json_strict(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_constant=reject_constant,
            parse_float=lambda literal: ("float", literal),
        )
    except ValueError:
        return None


def generate_corrupted_copies(text, count):
    rng = random.Random(1)
    tokens = [*"{}[]\",:\\ \t\n\f0-.eE/'", "null", "NaN", "é", "\\u12", ""]
    for _ in range(count):
        corrupted = text
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(corrupted) + 1)
            corrupted = (
                corrupted[:start]
                + rng.choice(tokens)
                + corrupted[start + rng.randint(0, 2) :]
            )
        yield corrupted


def make_text_df(spark, values):
    return make_df(spark, [{"text": text} for text in values], {"text": "string"})


def test_rejected_messages_report_first_applicable_reason(spark):
    cases = {
        None: "empty",
        b"": "empty",
        "not json": "not_object",
        "null": "not_object",
        f'[{{"create_time": "{EVENT_KEY}"}}]': "not_object",
        f'{{"create_time": "{EVENT_KEY}"}} trailing': "not_object",
        f'{{"create_time": "{EVENT_KEY}"}},{{"_seal": 1}}]': "not_object",
        f'{{"create_time": "{EVENT_KEY}",}}': "not_object",
        f"{{'create_time': '{EVENT_KEY}'}}": "not_object",
        make_json_with_field("bid", "NaN"): "not_object",
        make_json_with_field("note", '"?"')
        .encode()
        .replace(b"?", b"\xfe"): "not_object",
        "{}": "no_key",
        '{"create_time": null}': "no_key",
        f'{{"CREATE_TIME": "{EVENT_KEY}", "inner": {{"create_time": "{EVENT_KEY}"}}}}': "no_key",
        '{"create_time": 5}': "bad_key",
        '{"create_time": {"a": 1, "a": 2}}': "bad_key",
        f'{{"create_time": "{EVENT_KEY} "}}': "bad_key",
        f'\n{{"create\\u005ftime": "{EVENT_KEY.upper()}"}}\r\n': None,
        f'{{"create_time": 5, "create_time": "{EVENT_KEY}"}}': None,
    }
    parsed = collect_dicts(
        parse_messages(make_messages_df(spark, cases)).orderBy("msg_offset")
    )
    assert [row["rejection"] for row in parsed] == list(cases.values())
    assert {row["create_time"] for row in parsed if row["rejection"] is None} == {
        EVENT_KEY
    }


def test_mistyped_field_parses_as_null_without_affecting_other_fields(spark):
    cases = [
        ("bid", "-2147483648", -(2**31)),
        ("job_id", str(2**63 - 1), 2**63 - 1),
        ("custom_track", r'" clíck\n"', " clíck\n"),
        ("custom_track", '""', ""),
        ("ts", '"2025-03-09 02:30:00"', at("2025-03-09 02:30")),
        ("ts", '"2025-03-09T02:30:00.123456789Z"', at("2025-03-09 02:30:00.123456")),
        ("ts", '"2025-03-09 02:30:00-03:30"', at("2025-03-09 06:00")),
        *(
            ("bid", value, None)
            for value in ('"3"', '""', "2.5", "2.0", "1e2", "true", "[4]", str(2**31))
        ),
        *(
            ("job_id", value, None)
            for value in (str(2**63), '{"job_id": 5}', '{"a": 1, "a": 2}')
        ),
        *(("custom_track", value, None) for value in ("5", "false", '["click"]')),
        ("custom_track", '{"a": {"b": 1, "b": [2]}, "bid": 1}', None),
        ("custom_track", '"5"', "5"),
        ("custom_track", '"[true]"', "[true]"),
        *(
            ("ts", f'"{value}"', None)
            for value in (
                "2025-02-30 10:00:00",
                "2025-03-01",
                "2025-03-01 10:00:60",
                "now",
            )
        ),
        *(
            ("ts", f'"2025-03-01 10:00:00{suffix}"', None)
            for suffix in (" ", "\\n", ".", " UTC", "+0200", "+25:00")
        ),
        ("ts", "1740823200", None),
        ("bid", '1, "bid": 2', 2),
        ("bid", '1, "bid": "two"', None),
    ]
    parsed = parse_messages(
        make_messages_df(
            spark, [make_json_with_field(name, value) for name, value, _ in cases]
        )
    )
    rows = collect_dicts(
        parsed.withColumn("ill_typed", mistyped_field_names()).orderBy("msg_offset")
    )
    for (name, value, expected), row in zip(cases, rows, strict=True):
        assert (row[name], row["group_id"], row["publisher_id"], row["rejection"]) == (
            expected,
            5,
            6,
            None,
        ), value
        assert row["ill_typed"] == ([name] if expected is None else []), value


def test_fuzzed_object_validation_matches_strict_parser(spark):
    sample = '{"ts": [1, {"x": "y"}], "bid": 12, "custom_track": "a\\"b", "job_id": {"k": [2]}, "other": {"k": -0.5}}'
    payloads = list(generate_corrupted_copies(sample, 20_000))
    parsed = collect_dicts(
        parse_messages(make_messages_df(spark, payloads))
        .orderBy("msg_offset")
        .select("rejection")
    )
    for payload, row in zip(payloads, parsed, strict=True):
        assert (row["rejection"] != "not_object") == isinstance(
            parse_json_strict(payload), dict
        ), payload


def test_split_json_array_matches_strict_parser(spark):
    sample = '[{"a": [1, {"b": "]}"}], "c": "\\\\"}, "{\\"a\\": 1}" , null,0.10000000000000000000001, [[]], true]'
    for row in collect_dicts(
        make_text_df(spark, generate_corrupted_copies(sample, 10_000)).withColumn(
            "items", split_json_array(col("text"))
        )
    ):
        expected = parse_json_strict(row["text"])
        actual = row["items"] and [parse_json_strict(item) for item in row["items"]]
        assert actual == (expected if isinstance(expected, list) else None), row["text"]


@pytest.mark.parametrize(
    "first",
    ['{"a": 1.10, "b": "]\\"},"}', '{"a": [1e400, {"b": "]}"}]}', '"[1], 2"', "null"],
)
def test_json_array_head_returns_first_item(spark, first):
    df = make_text_df(
        spark,
        [
            *generate_corrupted_copies(f' [ {first} , {{"c": 2}}]', 1_000),
            f"[{first}]",
            "[]",
            "[ ]",
            "[[]]",
            "",
        ],
    )
    text_col = col("text")
    for row in collect_dicts(
        df.withColumns(
            {"head": json_array_head(text_col), "items": split_json_array(text_col)}
        )
    ):
        assert row["head"] == (row["items"] and row["items"][:1]), row["text"]


def test_split_json_array_does_not_truncate_large_or_deeply_nested_items(spark):
    items = [
        {"note": 'a"b\\' * 50_000},
        json.loads("[" * 200 + "1" + "]" * 200),
        {"after": 1},
    ]
    (row,) = collect_dicts(
        make_text_df(spark, [json.dumps(items)]).select(
            split_json_array(col("text")).alias("items")
        )
    )
    assert [json.loads(item) for item in row["items"]] == items


def test_split_json_array_preserves_raw_text_at_any_depth(spark):
    nested_json = (
        '{"a": [' * 50
        + '0.12345678901234567890123, 1e400, "],\\u00e9"'
        + '], "b": {}}' * 50
    )
    (row,) = collect_dicts(
        make_text_df(spark, [f" [ {nested_json} ,\n1.10,{nested_json}]"]).select(
            split_json_array(col("text")).alias("items")
        )
    )
    assert row["items"] == [nested_json, "1.10", nested_json]


def test_infer_field_types_uses_last_value_of_duplicate_key(spark):
    text = '{"a": 1, "b": {"c": 1, "c": 2}, "\\u0061": "1", "x\\": ": [], "d": null, '
    text += '"e": true, "f": 1e400, "g": "null"}'
    df = make_text_df(spark, [text]).filter(
        parse_json_object(col("text"), {"a": "string"}).isNotNull()
    )
    assert dict(df.select(inline(infer_field_types(col("text")))).collect()) == {
        "a": "string",
        "b": "object",
        'x": ': "array",
        "d": "null",
        "e": "boolean",
        "f": "number",
        "g": "string",
    }


def test_complete_partial_events_applies_defaults_only_to_missing_fields(spark):
    payload = (
        '{"ts": "2020-01-01 00:00:00", "job_id": 4, "bid": "free", "group_id": null}'
    )
    (row,) = collect_dicts(
        complete_partial_events(
            make_df(
                spark, [make_message(0, payload, "2025-03-14 08:00")], MESSAGE_SCHEMA
            )
        )
    )
    assert (row["ts"], row["job_id"], row["bid"], row["group_id"]) == (
        at("2025-03-14 08:00"),
        4,
        None,
        None,
    )
    assert (row["custom_track"], row["campaign_id"], row["publisher_id"]) == ("", 0, 0)


def test_generated_keys_are_unique_deterministic_and_encode_arrival_time(
    spark, awkward_dir
):
    messages = read_dataset(spark, awkward_dir, "topic_messages")
    original, repartitioned = (
        collect_dicts(complete_partial_events(df))
        for df in (messages, messages.repartition(5))
    )
    assert (
        len({row["create_time"] for row in original})
        == len(original)
        > len({row["ts"] for row in original})
    )
    assert {row["create_time"] for row in original} == {
        row["create_time"] for row in repartitioned
    }
    assert all(
        uuid.UUID(row["create_time"]).time
        == uuid.UUID(make_time_uuid(row["ts"], 0)).time
        for row in original
    )
