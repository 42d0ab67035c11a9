"""Test each audit query against hand-computed results on a small dataset."""

from datetime import date, datetime

import pytest

from eventfold.audits import queries
from eventfold.functions.params import INT_SLOT, STRING_SLOT
from eventfold.functions.times import DAY
from tests.helpers import DAY_1, DAY_2, assert_rows_are, entry, event, write_tables


def key_rule(rank, key, is_allowed=True, pin_slot=None):
    flags = {"is_allowed": is_allowed, "is_ignored": False, "report_dropped": False}
    return {"param_key": key, "list_rank": rank, "pin_slot": pin_slot, **flags}


LINES = [
    ("view", "size", INT_SLOT),
    ("view", "retired", STRING_SLOT),
    (None, "group_id", None),
]
TABLES = {
    "event_log": [
        event(at=1, size=7, stray="true"),
        event(at=2, size="7"),
        event(at=3, user=None, day=DAY_2, entries=[entry("size"), entry("size", 9)]),
    ],
    "event_increment": [
        event(at=1, day=DAY_2, size="8", stray="x"),
        event(at=2, size="7"),
    ],
    "param_catalog": [
        dict(
            zip(("event_name", "param_key", "value_type"), line, strict=True),
            line_no=line_no,
        )
        for line_no, line in enumerate(LINES)
    ],
    "key_rules": [key_rule(1, "size"), key_rule(2, "group_id", False, INT_SLOT)],
    "event_rules": [
        {
            "event_name": "view",
            "raw_excluded": False,
            "has_report": True,
            "dropped_keys": ["size"],
            "report_measures": [{"source_column": "size", "agg_func": "count"}],
        }
    ],
}
MIDNIGHT = (DAY_1 - date(1970, 1, 1)).days * DAY
VOLUMES = {1: 2, 2: 2, 4: 4, 5: 4, 6: 4, 7: 6, 8: 14, 9: 15}

# Maps each query to (overrides for TABLES, expected rows).
CASES = {
    queries.unknown_keys: ({}, [("retired",), ("group_id",)]),
    queries.unknown_key_usage: ({}, [("stray", 2, 1, 1, DAY_1, DAY_2, False)]),
    queries.catalog_drift: (
        {},
        [
            ("view", "size", INT_SLOT, 1, 2, "listed"),
            ("view", "size", STRING_SLOT, 0, 1, "missing"),
            ("view", "stray", STRING_SLOT, 0, 1, "missing"),
            ("view", "retired", STRING_SLOT, 1, 0, "stale"),
        ],
    ),
    queries.raw_schema_change_check: (
        {},
        [
            ("view", "size", INT_SLOT, "size", None),
            ("view", "size", STRING_SLOT, None, "size"),
        ],
    ),
    queries.slot_loss_audit: ({}, [("view", "size", INT_SLOT, 3, 1, 1, 1)]),
    queries.param_type_profile: (
        {},
        [
            ("view", "size", 4, 1, 2, 0, 1, 1, "BIGINT"),
            ("view", "stray", 1, 1, 0, 0, 0, 4, "BOOLEAN"),
        ],
    ),
    queries.param_coverage_by_version: ({}, [("app", "1", "view", "size", 3, 3, 1.0)]),
    queries.top_param_values: (
        {},
        [
            ("view", "size", 1, "7", 2, 2 / 3),
            ("view", "size", 2, "9", 1, 1 / 3),
            ("view", "stray", 1, "true", 1, 1.0),
        ],
    ),
    queries.unify_param_spellings: (
        {
            "event_log": [
                event("ad_view", placementId=0, revenueMicros=2),
                event("ad_view", placement_id=0),
                event("ad_view", placementId=5, placement_id=0, revenueMicros=3),
                event("ad_view"),
            ]
        },
        [(DAY_1, "app", 0, 3, 1, 1, 1, 5), (DAY_1, "app", None, 1, 0, 0, 0, None)],
    ),
    queries.validate_event_log: (
        {
            "event_log": [
                event(at=MIDNIGHT + 1, entries=None),
                event(at=MIDNIGHT - DAY, user=None, entries=[None, None]),
                event(at=MIDNIGHT - DAY - 1, entries=[entry("a"), entry("a")]),
                event(at=MIDNIGHT),
            ]
        },
        [("view", DAY_1, 4, 1, 2, 1, 1, 1, 1)],
    ),
    queries.identity_collision_audit: (
        {
            "event_log": [event(at=1, a=1, b=0.0), event(at=2, a=1), event(at=3)],
            "event_increment": [
                event(at=1, day=DAY_2, b=-0.0, a=1),
                event(at=2, a="1"),
            ],
        },
        [
            ("u1", "app", "IOS", "view", 1, 1, 1, 2, 1),
            ("u1", "app", "IOS", "view", 2, 1, 1, 1, 2),
        ],
    ),
    queries.merge_window_audit: ({}, [("view", 0, 1), ("view", 1, 1)]),
    queries.late_arrival_profile: (
        {"event_increment": [{**event(), "received_at": datetime(2025, 3, 4, 23)}]},
        [
            ("app", DAY_1, 0, 2, 2 / 3),
            ("app", DAY_1, 3, 1, 1.0),
            ("app", DAY_2, 0, 1, 1.0),
        ],
    ),
    queries.event_volume_anomalies: (
        {
            "event_log": [
                event(day=date(2025, 3, d))
                for d, n in VOLUMES.items()
                for _ in range(n)
            ]
        },
        [
            ("app", "view", date(2025, 3, 8), 14, 4, 2, False),
            ("app", "view", date(2025, 3, 9), 15, 4, 2, True),
        ],
    ),
    queries.report_restatement_diff: (
        {
            "event_log": [
                event("purchase", 5, "moves", group_id=1, revenueCents=3),
                event("purchase", 5, "stays", group_id=2),
                event("purchase", 5, "rests", group_id=4),
            ],
            "event_increment": [
                event("purchase", 1, "moves", group_id=3),
                event("purchase", 9, "stays", revenueCents=0),
            ],
        },
        [
            (DAY_1, "app", "IOS", None, 1, "removed", 1, None, 3, None),
            (DAY_1, "app", "IOS", None, 2, "changed", 1, 2, None, 0),
            (DAY_1, "app", "IOS", None, 3, "added", None, 2, None, 3),
        ],
    ),
    queries.raw_report_reconcile: (
        {"event_log": [event(at=1), event(at=2), event(at=3, user=None, day=DAY_2)]},
        [("view", DAY_1, 2, 2, 3, 1), ("view", DAY_2, 1, 0, 1, 1)],
    ),
    queries.backfill_effect_audit: (
        {
            "event_log": [
                event(at=ts, country=c) for ts, c in enumerate([None, "DE", "FR", "DE"])
            ]
        },
        [
            ("view", DAY_1, "country", 4, 2, 1, 1, 0),
            ("view", DAY_1, "group_id", 4, 0, 0, 0, 4),
        ],
    ),
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tmp_path, query):
    overrides, expected = CASES[query]
    write_tables(tmp_path, **TABLES | overrides)
    assert_rows_are(query(spark, str(tmp_path)), expected)
