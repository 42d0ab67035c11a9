"""A small, seeded dataset of edge cases: ties, nulls, empty strings and boundary values.

All users, accounts and malformed export lines are synthetic test data.
"""

import json
import random
import shutil
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from eventfold.functions.times import DAY, HOUR, MINUTE
from tests.helpers import CONFIGURATION, arrow_log, entry

EPOCH = datetime(1970, 1, 1)

# The last two strings sort in opposite orders by UTF-16 code unit and by code point.
TEXTS = ["", "a", "A", " a", "é", "～", "😀"]
USERS = ["shared"] * 6 + ["", "u1", "U1", "u2", "u3", "～", "😀", None]
NUMBERS = [0, 1, 2, 9, 10, -7]
ORDERS = ["", *"abcdefghijklmno"]
REQUESTS = [2**53 + 1, 2**53 + 2, 2**62]

# Offsets at and around the boundaries of sessions, tap matches and time slices, starting at 02:00.
TIME_OFFSETS = [
    2 * HOUR + m * MINUTE + delta
    for m in (0, 10, 20, 30, 60, 90, 600)
    for delta in (-1, 0, 1)
]

AD_PARAMS = {
    "requestId": REQUESTS,
    "adFormat": TEXTS,
    "placementId": NUMBERS,
    "adNetwork": TEXTS[:3],
}
PARAMS_BY_EVENT = {
    "first_launch": {"channel": TEXTS[:3], "campaign": TEXTS},
    "promo_open": {"campaign": TEXTS},
    "session_begin": {},
    "login": {"accountID": ["", "u1", "x", "y", "z", "w"]},
    "invite_accept": {"inviter": ["shared", "", "u1", "u2", "stranger"]},
    "screen_open": {
        "screen": TEXTS,
        "dwellMs": [
            "7",
            "+7",
            "007",
            " -3\t",
            "",
            "12.5",
            "1e3",
            "\x017",
            "٣",
            str(2**63),
            "7\n",
        ],
    },
    "heartbeat": {"engagedMs": NUMBERS},
    "app_error": {"errorCode": ["7", 7], "isFatal": [0, 1, 2]},
    "level_start": {"levelNo": NUMBERS},
    "level_end": {
        "levelNo": NUMBERS,
        "outcome": ["win", "Win", ""],
        "score": NUMBERS,
        "Stars": NUMBERS,
        "playSecs": [0.5, 2.25, 1e7, -0.0],
    },
    "ad_request": AD_PARAMS,
    "ad_tap": AD_PARAMS,
    "ad_view": {
        **AD_PARAMS,
        "placement_id": NUMBERS,
        "revenueMicros": NUMBERS,
        "loadSecs": [0.5, 1.0],
    },
    "store_open": {"groupId": TEXTS, "entryPoint": TEXTS, "countryHint": TEXTS},
    "checkout": {"itemId": NUMBERS, "countryHint": TEXTS},
    "purchase": {"itemId": range(12), "revenueCents": NUMBERS, "orderRef": ORDERS},
    "Purchase": {"revenueCents": NUMBERS},
    "ad-click": {"adNetwork": TEXTS[:3]},
    "app_remove": {},
}
UNKNOWN_PARAMS = {
    "": TEXTS,
    "Group_id": NUMBERS,
    "flag": ["true", "FALSE"],
    "ratio": ["1.5", "-2", 3],
}


def write_edge_case_dataset(folder, configuration):
    """Write the three event tables, and copy the catalog and rules from another data folder."""
    rng = random.Random(7)
    # New York skips 02:00 to 03:00 on 9 March (DST). Some days have no events at all.
    days = [date(2025, 3, day) for day in (2, 8, 9, 9, 9, 16, 23)]
    log = [_random_event(rng, days, list(PARAMS_BY_EVENT)) for _ in range(2500)]
    log += rng.sample(log, 150)
    erase_request = {**log[0], "event_name": "erase_request", "event_params": []}
    log += [{**erase_request, "user_pseudo_id": user} for user in ("u1", None)]
    log.append({**log[-1], "event_name": ""})
    increment_days = [date(2025, 3, day) for day in (9, 23, 24)]
    increment = [
        _random_event(rng, increment_days, [*PARAMS_BY_EVENT, "purchase", "purchase"])
        for _ in range(500)
    ]
    increment += [
        {**row, "event_date": rng.choice(increment_days)}
        for row in rng.sample(log, 100)
    ]
    arrival_times = [datetime(2025, 3, 24), datetime(2025, 3, 25)]
    increment = [{**row, "received_at": rng.choice(arrival_times)} for row in increment]
    increment += rng.sample(increment, 50)

    pq.write_table(arrow_log(log), folder / "event_log.parquet", row_group_size=500)
    pq.write_table(arrow_log(increment), folder / "event_increment.parquet")
    pq.write_table(
        _build_export_table(rng, increment[:100]), folder / "event_export.parquet"
    )
    for name in CONFIGURATION:
        shutil.copyfile(configuration / f"{name}.parquet", folder / f"{name}.parquet")
    # `key_rules_next` casts `groupId` to a number, but the edge-case strings here are not numeric.
    rules = pq.read_table(folder / "key_rules_next.parquet")
    patched_rules = [
        rule | {"cast_type": None} if rule["param_key"] == "groupId" else rule
        for rule in rules.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(patched_rules, rules.schema),
        folder / "key_rules_next.parquet",
    )


def _random_event(rng, days, event_names):
    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    event_name = rng.choice(event_names)
    day = rng.choice(days)
    timestamp = (day - EPOCH.date()).days * DAY + rng.choice(TIME_OFFSETS)
    clock_skew = rng.choice([0] * 30 + [2 * DAY, -7 * DAY, -21_000 * DAY])
    app_info = {
        "id": maybe_null(rng.choice(["app", "app", ""])),
        "version": rng.choice(TEXTS),
    }
    return {
        "event_date": day,
        "event_timestamp": timestamp + clock_skew,
        "event_name": event_name,
        "user_pseudo_id": rng.choice(USERS),
        "platform": maybe_null("IOS"),
        "app_info": maybe_null(app_info),
        "geo": maybe_null({"country": rng.choice([None, None, *TEXTS]), "city": None}),
        "device": maybe_null({"language": "en"}),
        "event_params": maybe_null(_random_params(rng, event_name)),
        "received_at": EPOCH
        + timedelta(microseconds=timestamp + rng.choice([0, HOUR, HOUR + 1])),
    }


def _random_params(rng, event_name):
    entries = []
    for key, values in {
        "group_id": NUMBERS[:5],
        "session_id": NUMBERS,
        **PARAMS_BY_EVENT[event_name],
    }.items():
        value = rng.choice(values)
        mistyped_value = 5 if isinstance(value, str) else "5"
        variants = [[entry(key, value)]] * 8 + [
            [],
            [entry(key)],
            [{"key": key, "value": None}],
        ]
        if key != "isFatal":
            variants += [
                [entry(key, mistyped_value)],
                [entry(key, value, mistyped_value)],
            ]
        if event_name == "screen_open":
            variants += [[entry(key), entry(key, value)]]
        entries += rng.choice(variants)
    for _ in range(rng.choice([0, 0, 1, 3])):
        key = rng.choice(list(UNKNOWN_PARAMS))
        entries.append(
            rng.choice(
                [entry(key, rng.choice(UNKNOWN_PARAMS[key])), entry(None, 1), None]
            )
        )
    rng.shuffle(entries)
    return entries


def _build_export_table(rng, events):
    lines = [json.dumps(row, default=lambda value: value.isoformat()) for row in events]
    lines += [None, "", "[]", lines[0][:-1], lines[0] + lines[1]]
    lines.append(lines[2].replace('"2025-03', '"2025-13'))
    rng.shuffle(lines)
    rows = [
        {"line_id": line_id, "file_name": "f", "line_text": text}
        for line_id, text in enumerate(lines)
    ]
    return pa.Table.from_pylist(rows)
