"""Load the configuration from rule tables or a JSON file."""

import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from eventfold.errors import SpecError
from eventfold.plans import Match, Measure, ReportRule, ReportShape, Spec, TableShape
from eventfold.storage.paths import SharedPath

_SECTIONS = {"table_shape": TableShape, "report_shape": ReportShape, "match": Match}


def with_key_rules(spec: Spec, key_rules: DataFrame) -> Spec:
    """Return a copy of `spec` updated from a rule table with one row per parameter key."""
    rules = sorted(key_rules.collect(), key=lambda rule: rule.list_rank)
    return replace(
        spec,
        allowed_keys=tuple(rule.param_key for rule in rules if rule.is_allowed),
        ignored_keys=tuple(rule.param_key for rule in rules if rule.is_ignored),
        dropped_keys=tuple(rule.param_key for rule in rules if rule.report_dropped),
        pinned={rule.param_key: rule.pin_slot for rule in rules if rule.pin_slot},
        param_types={
            rule.param_key: rule.cast_type for rule in rules if rule.cast_type
        },
    )


def with_event_rules(spec: Spec, event_rules: DataFrame) -> Spec:
    """Return a copy of `spec` updated from a rule table with one row per event type."""
    rules = event_rules.collect()
    reports = {
        rule.event_name: ReportRule(
            tuple(key for key in rule.dropped_keys if key is not None),
            tuple(
                _parse_measure(entry)
                for entry in rule.report_measures
                if entry is not None
            ),
        )
        for rule in rules
        if rule.has_report
    }
    excluded = tuple(rule.event_name for rule in rules if rule.raw_excluded)
    return replace(spec, excluded_events=excluded, reports=reports)


def _parse_measure(entry: Row) -> Measure:
    return Measure(
        entry.source_column,
        entry.output_name,
        entry.agg_func or "sum",
        bool(entry.is_distinct),
        entry.cast_type,
    )


def read_spec(spark: SparkSession, path: str) -> Spec:
    """Read a spec from a JSON object whose keys match the fields of `Spec` and its sections."""
    try:
        config = json.loads(SharedPath(spark, path).read_text())
        sections = {
            name: cls(**config.get(name, {})) for name, cls in _SECTIONS.items()
        }
        reports = {
            name: _parse_report_rule(**rule)
            for name, rule in config.get("reports", {}).items()
        }
        return Spec(**{**config, **sections, "reports": reports})
    except (json.JSONDecodeError, TypeError, AttributeError) as error:
        raise SpecError(f"cannot use the configuration {path}: {error}") from error


def _parse_report_rule(
    dropped_keys: Sequence[str] = (), measures: Sequence[dict] = ()
) -> ReportRule:
    return ReportRule(dropped_keys, tuple(Measure(**measure) for measure in measures))
