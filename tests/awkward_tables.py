"""Small synthetic tables covering edge cases that are rare in typical data.

IDs have low cardinality and timestamps cluster around second, hour, day and load boundaries, so ties, exact-threshold
gaps and shared grouping keys are common. The data is skewed: one job accounts for more than a third of all rows.
"""

import json
import random
from datetime import timedelta, timezone

from tests.support import at, make_event, make_time_uuid

HOT_JOB_ID = 1
_JOB_IDS = [HOT_JOB_ID] * 6 + [2, 2, 3, 4, 5, 6, 0, -7, 2**62, None]
_PUBLISHER_IDS = [1, 1, 1, 2, 2, 3, 4, 5, 0, None]
_CAMPAIGN_IDS_BY_JOB = {2: [20, 21], 3: [21, 22], 4: [22, 19], 0: [20, 30, 99]}
_EVENT_TYPES = [
    *["click"] * 12,
    *["conversion", "qualified", "unqualified"] * 3,
    *[
        "interview_scheduled",
        "alive",
        "Click ",
        "\tclick",
        "ｃlick",
        "",
        "0",
        'a "b"\n\\ 💼',
        "x" * 2000,
        None,
    ],
]
_BIDS = [0, 0, 1, 1, 2, 3, 7, 7, -7, -1, 400, 2**31 - 1, None]

_HISTORY_TIME_BOUNDARIES = [
    *(
        "1970-01-01",
        "1998-01-01 23:59:59",
        "2025-01-01",
        "2025-02-10",
        "2025-02-10 12:30",
        "2025-02-17",
    ),
    *("2025-02-24 12:30", "2025-03-03", "2025-03-09 07:00"),
]
_LIVE_TIME_BOUNDARIES = ["1970-01-01", "2025-03-03 12:30", "2025-03-10", "2025-03-10"]
_MICROSECOND = timedelta(microseconds=1)
_TIME_OFFSETS = [
    timedelta(seconds=seconds) + micros * _MICROSECOND
    for seconds in (0, 0, 1, -30, 60, 1800, -1800, 3600, 86400)
    for micros in (0, 0, 1, -1)
]

# Deliberately malformed payloads and invalid field values.
_MALFORMED_MESSAGE_VALUES = [None, b"", b" ", b"null", b"[{}]", b"7"]
_MALFORMED_MESSAGE_VALUES += [
    b'{"job_id": 1',
    b"{} {}",
    b'{"a": "\xff"}',
    b"{'a': 1}",
    b"{}",
]
_MALFORMED_RESPONSE_BODIES = [
    None,
    "",
    "[]",
    " [ ] ",
    "null",
    '{"error": "busy"}',
    "<html>",
]
_MALFORMED_RESPONSE_BODIES += ['[{"a": 1}', "[1] x", '["{}", 2]', "[[1]]"]
_INVALID_FIELD_VALUES = [
    *(("bid", value) for value in ("3", 2.5, 2.0, True, [4], 2**31)),
    *(("job_id", value) for value in (2**63, {"id": 5}, "")),
    *(
        ("ts", value)
        for value in (
            "2025-02-30 10:00:00",
            "2025-03-10",
            "2025-03-10 24:00:00",
            1741564800,
            "",
        )
    ),
    *(("custom_track", value) for value in (5, False, ["click"])),
    *(
        ("create_time", value)
        for value in (None, 5, "", "6658c651-008a-41f0-92ab-03d2e32c977b")
    ),
    *(
        ("Job_ID", 9),
        ("device", {"bid": 2, "ts": "x"}),
        ('odd "name": é', 'a": "b'),
        ("", []),
    ),
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    history, live = _generate_events(
        rng, 1500, _HISTORY_TIME_BOUNDARIES
    ), _generate_events(rng, 700, _LIVE_TIME_BOUNDARIES)
    history += rng.choices(history, k=100) + [history[0]] * 50 + live[:30]
    history += [
        {**event, "bid": rng.choice(_BIDS), "ts": None}
        for event in history[:20] + live[20:50]
    ]
    history += [
        make_event(
            n, "2025-02-01", job_id=2 + n % 2, publisher_id=6 + n, campaign_id=21
        )
        for n in range(3)
    ]
    history += [
        make_event(n, ["2025-02-01", "2025-02-20"][n % 2], "alive", publisher_id=9)
        for n in range(10, 40)
    ]
    return {
        "tracking": history,
        "tracking_live": live,
        "topic_messages": _generate_messages(
            rng, live[:60] + _generate_events(rng, 200, _LIVE_TIME_BOUNDARIES)
        ),
        "api_responses": _generate_responses(
            rng,
            _generate_events(rng, 150, _LIVE_TIME_BOUNDARIES + ["1998-01-01 23:59:59"]),
        ),
        "job": _make_jobs(),
        "warehouse_facts": _generate_facts(rng),
    }


def _generate_events(rng, count, time_boundaries):
    events = []
    for _ in range(count):
        boundary = at(rng.choice(time_boundaries))
        job_id = rng.choice(_JOB_IDS)
        events.append(
            {
                "create_time": (
                    make_time_uuid(boundary, rng.getrandbits(48))
                    if rng.random() < 0.97
                    else f"é{rng.random()}"
                ),
                "ts": (
                    boundary + rng.choice(_TIME_OFFSETS)
                    if rng.random() < 0.95
                    else None
                ),
                "job_id": job_id,
                "custom_track": rng.choice(_EVENT_TYPES),
                "bid": rng.choice(_BIDS),
                "campaign_id": rng.choice(
                    [*_CAMPAIGN_IDS_BY_JOB.get(job_id, [10, 10]), 0, None]
                ),
                "group_id": rng.choice([5, 0, None]),
                "publisher_id": rng.choice(_PUBLISHER_IDS),
            }
        )
    burst_fields = {
        "job_id": HOT_JOB_ID,
        "publisher_id": 1,
        "custom_track": "click",
        "bid": 3,
    }
    for i, event in enumerate(events[:40]):
        event.update(
            burst_fields,
            ts=at(time_boundaries[-2]) + timedelta(seconds=i // 2 * 12 - 120),
        )
    rng.shuffle(events)
    return events


def _to_payload(rng, event):
    fields = {
        name: value
        for name, value in event.items()
        if rng.random() < (0.5 if value is None else 0.98)
    }
    if fields.get("ts"):
        iso_with_offset = (
            event["ts"].astimezone(timezone(timedelta(minutes=-210))).isoformat()
        )
        naive_ts = event["ts"].replace(tzinfo=None)
        fields["ts"] = rng.choice(
            [naive_ts.isoformat(" "), f"{naive_ts.isoformat()}Z", iso_with_offset]
        )
    if rng.random() < 0.2:
        fields["create_time"] = event["create_time"].upper()
    if rng.random() < 0.25:
        fields.update([rng.choice(_INVALID_FIELD_VALUES)])
    return dict(rng.sample(list(fields.items()), len(fields)))


def _sample_event_version(rng, events):
    """Sample an event, biased toward the first, occasionally pairing its key with another event's values."""
    event = events[0] if rng.random() < 0.3 else rng.choice(events)
    return (
        {**rng.choice(events), "create_time": event["create_time"]}
        if rng.random() < 0.2
        else event
    )


def _generate_messages(rng, events):
    messages = []
    offsets = {0: 0, 1: 5, 70_000: 2**50}
    for _ in range(700):
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 20 + [2, 1000])
        payload = json.dumps(
            _to_payload(rng, _sample_event_version(rng, events)),
            indent=rng.choice([None, 1]),
            ensure_ascii=False,
        )
        messages.append(
            {
                "partition_id": partition,
                "msg_offset": offsets[partition],
                "arrived_at": at("2025-03-10")
                + rng.choice(_TIME_OFFSETS)
                + timedelta(hours=rng.choice([0, 0, 0, 0, 4])),
                "value": (
                    payload.encode()
                    if rng.random() < 0.92
                    else rng.choice(_MALFORMED_MESSAGE_VALUES)
                ),
            }
        )
    return [
        *messages,
        {
            "partition_id": 0,
            "msg_offset": 10**6,
            "arrived_at": at("2025-03-11 07:00"),
            "value": None,
        },
    ]


def _generate_responses(rng, events):
    responses = []
    for i in range(120):
        num_items = rng.randint(1, 4)
        items = [
            (
                _to_payload(rng, _sample_event_version(rng, events))
                if rng.random() < 0.95
                else None
            )
            for _ in range(num_items)
        ]
        body = (
            json.dumps(items)
            if i >= len(_MALFORMED_RESPONSE_BODIES)
            else _MALFORMED_RESPONSE_BODIES[i]
        )
        fetched_at = at("2025-03-17") + rng.choice(_TIME_OFFSETS)
        responses.append({"response_id": i - 5, "fetched_at": fetched_at, "body": body})
    return responses


def _make_jobs():
    rows = [
        (1, 100, 5, 10),
        (2, 100, 5, 20),
        (2, 100, 5, 20),
        (3, 300, None, 21),
        (3, 200, 6, None),
        (3, None, 5, 22),
    ]
    rows += [
        (4, None, 5, 40),
        (6, 100, 6, 11),
        (-7, 100, 0, 0),
        (8, 200, 5, 50),
        (2**62, 2**62, 5, 10),
    ]
    return [
        dict(zip(("id", "company_id", "group_id", "campaign_id"), row)) for row in rows
    ]


def _generate_facts(rng):
    days = [
        "1970-01-01",
        "2025-02-09",
        "2025-02-10",
        "2025-02-13",
        "2025-02-16",
        "2025-02-17",
        "2025-03-03",
        None,
    ]
    # The first two timestamps cover New York's DST transitions: a nonexistent local time and an ambiguous one.
    timestamps = [
        "2024-03-10 02:30",
        "2024-11-03 05:30",
        "2025-02-17 00:00:00.999999",
        "2025-03-03 12:30:00.000001",
    ]
    facts = []
    for _ in range(400):
        day = rng.choice(days)
        spend = rng.choice([0, 1, 7, 41, -41, 2**40])
        facts.append(
            {
                "job_id": rng.choice(_JOB_IDS) or 0,
                "dates": day and at(day).date(),
                "hours": day and rng.choice([12, 12, 13, None]),
                "publisher_id": rng.choice(_PUBLISHER_IDS) or 0,
                "campaign_id": rng.choice([10, 0]),
                "group_id": rng.choice([5, 0]),
                "bid_set": spend / 3,
                "spend_hour": spend,
                "clicks": rng.choice([0, 0, 1, 3, 40]),
                **{
                    name: rng.choice([0, 0, 1, 2])
                    for name in ("conversion", "qualified_application")
                },
                "disqualified_application": rng.choice([0, 1]),
                "sources": rng.choice(["Cassandra", "Cassandra", "", "archivé 💼 "]),
                "latest_modified_time": at(rng.choice(timestamps)),
                "company_id": rng.choice([100, 100, 200, -(2**63), None]),
            }
        )
    return facts + rng.choices(facts, k=40)
