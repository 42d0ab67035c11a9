"""Test each analytics query against hand-computed results on a small event log."""

from datetime import date

import pytest

from eventfold.analytics import queries
from eventfold.functions.times import DAY, MINUTE, SECOND
from tests.helpers import DAY_1, DAY_2, DAY_3, assert_rows_are, event, write_tables

APP = ("app", "IOS")

# Two users first launch on Saturday and one returns on Monday. Sunday's only event has a null user.
WEEKEND_EVENTS = [
    event("first_launch", 0, "a", DAY_1, channel="ads", group_id=2),
    event("purchase", 5, "a", DAY_1, "FR", revenueCents=300, group_id=1),
    event("ad_view", 3, "a", DAY_1, "DE", revenueMicros=20_000, adNetwork="n"),
    event("first_launch", 0, "b", DAY_1, channel="ads"),
    event("purchase", 0, None, DAY_2, "FR", revenueCents=50),
    event("purchase", 0, "a", DAY_3, revenueCents=-100),
    event("heartbeat", 1, "a", DAY_3, engagedMs=7),
]
FEB_24 = date(2025, 2, 24)

CASES = {
    queries.user_day_summary: (
        WEEKEND_EVENTS,
        [
            ("a", *APP, DAY_1, "DE", 2, 3, 1, 1, 300, 20_000, 0),
            ("a", *APP, DAY_3, None, None, 2, 0, 1, -100, 0, 7),
            ("b", *APP, DAY_1, None, None, 1, 0, 0, 0, 0, 0),
        ],
    ),
    queries.daily_app_overview: (
        WEEKEND_EVENTS,
        [
            (DAY_1, *APP, 2, 2, 1, 300, 20_000, 151.0),
            (DAY_2, *APP, 0, 0, 0, 50, 0, None),
            (DAY_3, *APP, 1, 0, 1, -100, 0, -100.0),
        ],
    ),
    queries.rolling_active_users: (
        [
            event(user="a"),
            event(user="b", day=DAY_2),
            event(user=None, day=date(2025, 3, 9)),
        ],
        [
            ("app", DAY_1, 1, 1, 1, 1.0),
            ("app", DAY_2, 1, 2, 2, 0.5),
            *[("app", date(2025, 3, day), 0, 2, 2, 0.0) for day in range(3, 8)],
            ("app", date(2025, 3, 8), 0, 1, 2, 0.0),
            ("app", date(2025, 3, 9), 0, 0, 2, 0.0),
        ],
    ),
    queries.ad_performance_daily: (
        [
            *[event("ad_request", adNetwork="n")] * 4,
            event("ad_view", adNetwork="n", revenueMicros=3),
            event("ad_view", user=None, adNetwork="n", revenueMicros=4),
            event("ad_tap"),
        ],
        [
            (DAY_1, "app", "n", 4, 1, 0, 7, 0.25, 0.0),
            (DAY_1, "app", None, 0, 0, 1, None, None, None),
        ],
    ),
    queries.weekly_report_rollup: (
        WEEKEND_EVENTS,
        [
            ("country", FEB_24, "app", "FR", 1, 350, 1),
            ("app", FEB_24, "app", None, 1, 350, 1),
            ("week", FEB_24, None, None, 1, 350, 1),
            ("country", DAY_3, "app", None, 1, -100, 1),
            ("app", DAY_3, "app", None, 1, -100, 1),
            ("week", DAY_3, None, None, 1, -100, 1),
            ("total", None, None, None, 2, 250, 1),
        ],
    ),
    queries.purchase_funnel: (
        [
            event(name, seconds * SECOND, user)
            for user, times in {
                "buys": (1, 1, 4),
                "early": (1, 5, 4),
                "skips": (2, 1, 4),
            }.items()
            for name, seconds in zip(
                ("store_open", "checkout", "purchase"), times, strict=True
            )
        ],
        [(DAY_1, *APP, 3, 2, 1, 3.0)],
    ),
    queries.purchase_attribution: (
        [
            event("first_launch", 0, campaign="older"),
            *[event("promo_open", 9, campaign=name) for name in "ba"],
            *[
                event("purchase", ts, revenueCents=1)
                for ts in (8, 7 * DAY + 9, 7 * DAY + 10)
            ],
        ],
        [
            ("u1", "app", 8, 1, "older", 0),
            ("u1", "app", 7 * DAY + 9, 1, "a", 9),
            ("u1", "app", 7 * DAY + 10, 1, None, None),
        ],
    ),
    queries.group_comparison: (
        [
            event(user="a", group_id=1),
            event("purchase", user="b", group_id=1, revenueCents=6),
            event(at=1, user="b", group_id=2),
            event("purchase", user="c", group_id=2, revenueCents=9),
            event("purchase", user="d", group_id=2, revenueCents=17),
        ],
        [("app", 1, 2, 1, 3.0, 18.0, None), ("app", 2, 2, 0, 13.0, 32.0, 2.0)],
    ),
    queries.cohort_retention: (
        WEEKEND_EVENTS,
        [
            ("app", DAY_1, 0, 2, 2, 1.0),
            ("app", DAY_1, 1, 2, 0, 0.0),
            ("app", DAY_1, 2, 2, 1, 0.5),
        ],
    ),
    queries.cohort_revenue: (
        WEEKEND_EVENTS,
        [
            ("app", "ads", day_no, 2, cents, 20_000)
            for day_no, cents in enumerate([300, 300, 200])
        ],
    ),
    queries.user_sessions: (
        [
            event("b", 0),
            event("a", 0),
            event("purchase", 30 * MINUTE, revenueCents=5),
            event("c", 60 * MINUTE + 1),
        ],
        [
            ("u1", *APP, 1, 0, 30 * MINUTE, 3, "a", "purchase", 5),
            ("u1", *APP, 2, 60 * MINUTE + 1, 60 * MINUTE + 1, 1, "c", "c", 0),
        ],
    ),
    queries.event_transitions: (
        [event("a", 0), event("a", 0), event("b", 3 * SECOND)],
        [
            ("app", "a", "a", 1, 0.5, 0.0),
            ("app", "a", "b", 1, 0.5, 3.0),
            ("app", "b", None, 1, 1.0, None),
        ],
    ),
    queries.stitch_identities: (
        [
            event("login", user=user, accountID=account)
            for user, account in ("ax", "bx", "by", "cy")
        ]
        + [event("login", user=user, accountID="") for user in "cx"],
        [("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("x", "x", 1, 0)],
    ),
    queries.referral_chains: (
        [
            event("invite_accept", user=user, inviter=inviter)
            for user, inviter in ("ba", "cb", "cz", "xy", "yx")
        ],
        [
            ("b", "a", "a", 1, 2),
            ("c", "b", "a", 2, 2),
            ("x", "y", None, None, None),
            ("y", "x", None, None, None),
        ],
    ),
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tmp_path, query):
    events, expected = CASES[query]
    write_tables(tmp_path, event_log=events)
    assert_rows_are(query(spark, str(tmp_path)), expected)
