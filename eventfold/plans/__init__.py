"""Configuration, and the table and report plans derived from it before any events are read."""

from eventfold.plans.reports import ReportPlan, plan_reports
from eventfold.plans.spec import (
    Match,
    Measure,
    Param,
    ReportRule,
    ReportShape,
    Spec,
    TableShape,
)
from eventfold.plans.tables import TablePlan, plan_event, plan_events, plan_raw_tables

__all__ = [
    "Match",
    "Measure",
    "Param",
    "ReportPlan",
    "ReportRule",
    "ReportShape",
    "Spec",
    "TablePlan",
    "TableShape",
    "plan_event",
    "plan_events",
    "plan_raw_tables",
    "plan_reports",
]
