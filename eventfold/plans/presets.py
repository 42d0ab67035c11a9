"""Predefined parameters, table plans and report plans for mobile game events."""

from dataclasses import replace

from eventfold.functions.params import DOUBLE_SLOT, INT_SLOT, STRING_SLOT
from eventfold.plans.reports import ReportPlan
from eventfold.plans.spec import USER, Measure, Param
from eventfold.plans.tables import TablePlan

GROUP_ID = Param("group_id", INT_SLOT, "BIGINT")
SESSION_ID = Param("session_id", INT_SLOT, "BIGINT")
ITEM_ID = Param("itemId", INT_SLOT, "BIGINT")
REVENUE_CENTS = Param("revenueCents", INT_SLOT)
ORDER_REF = Param("orderRef", STRING_SLOT)
REQUEST_ID = Param("requestId", INT_SLOT, "BIGINT")
REVENUE_MICROS = Param("revenueMicros", INT_SLOT)
AD_NETWORK = Param("adNetwork", STRING_SLOT)
AD_FORMATS = (Param("adFormat", STRING_SLOT), Param("ad_format", INT_SLOT))
PLACEMENT_IDS = (Param("placementId", INT_SLOT), Param("placement_id", INT_SLOT))
LEVEL_NO = Param("levelNo", INT_SLOT, "BIGINT")

PURCHASE = TablePlan(
    "purchase", (GROUP_ID, SESSION_ID, ITEM_ID, REVENUE_CENTS, ORDER_REF)
)

AD_VIEW = TablePlan(
    "ad_view",
    (
        GROUP_ID,
        SESSION_ID,
        *AD_FORMATS,
        Param("placement_idx", INT_SLOT),
        *PLACEMENT_IDS,
        AD_NETWORK,
        REQUEST_ID,
        REVENUE_MICROS,
        Param("loadSecs", DOUBLE_SLOT, "DOUBLE"),
    ),
)

STORE_OPEN = TablePlan(
    "store_open",
    (
        GROUP_ID,
        Param("groupId", STRING_SLOT),
        Param("entryPoint", STRING_SLOT),
        Param("countryHint", STRING_SLOT),
    ),
)

LEVEL_START = TablePlan("level_start", (GROUP_ID, LEVEL_NO))

REVENUE = Measure("revenue_cents", cast_type="BIGINT")
BUYERS = Measure(USER, "buyers", "count", distinct=True)

REVENUE_REPORT = ReportPlan(
    replace(PURCHASE, params=(GROUP_ID, REVENUE_CENTS)),
    dropped_keys=("revenueCents",),
    measures=(REVENUE, BUYERS),
)

PURCHASE_REPORT = ReportPlan(
    replace(PURCHASE, params=(GROUP_ID, ITEM_ID, REVENUE_CENTS)),
    dropped_keys=("itemId", "revenueCents"),
    measures=(REVENUE, BUYERS, Measure("item_id", "max_item_id", "max")),
)

ENGAGEMENT_REPORT = ReportPlan(
    TablePlan("heartbeat", (GROUP_ID, Param("engagedMs", INT_SLOT))),
    dropped_keys=("engagedMs",),
    measures=(Measure("engaged_ms", cast_type="BIGINT"),),
)
