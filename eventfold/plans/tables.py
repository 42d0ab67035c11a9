"""Schema planning for each event type's flat table."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, when

from eventfold.errors import SpecError
from eventfold.functions.names import (
    leaf_name,
    suffix_duplicate_names,
    require_distinct_names,
    safe_table_name,
    snake_case,
)
from eventfold.functions.params import SLOTS
from eventfold.plans.spec import Param, Spec, TableShape


@dataclass(frozen=True)
class TablePlan:
    """The flat table definition for one event type, with its parameters in column order."""

    event_name: str
    params: Sequence[Param] = ()
    shape: TableShape = TableShape()

    def __post_init__(self) -> None:
        if "" in self.column_names:
            raise SpecError(f"a column of {self.event_name} would have no name")
        require_distinct_names(self.column_names, f"column names for {self.event_name}")

    @property
    def table_name(self) -> str:
        """The name used for both the event type's flat table and its report."""
        return (
            safe_table_name(self.event_name)
            if self.shape.rename_unsafe
            else self.event_name
        )

    @cached_property
    def param_names(self) -> list[str]:
        """Parameter column names in snake_case, with numeric suffixes to resolve collisions."""
        return suffix_duplicate_names([snake_case(param.key) for param in self.params])

    @cached_property
    def param_columns(self) -> dict[str, Param]:
        """Mapping from column name to parameter."""
        return dict(zip(self.param_names, self.params, strict=True))

    @cached_property
    def base_columns(self) -> dict[str, str]:
        """Mapping from column name to SQL expression for the non-parameter columns."""
        trailing = {leaf_name(path): path for path in self.shape.trailing_paths}
        return dict(self.shape.leading_fields) | trailing

    @cached_property
    def column_names(self) -> list[str]:
        """All column names in schema order: leading fields, parameters, trailing fields."""
        leading = [name for name, _ in self.shape.leading_fields]
        return [*leading, *self.param_names, *map(leaf_name, self.shape.trailing_paths)]

    def column_metadata(self, name: str) -> dict[str, str]:
        """Return metadata with a parameter's source key and slot, which its column name omits."""
        param = self.param_columns.get(name)
        return {"comment": f"{param.slot} of {param.key}"} if param else {}

    def with_base_columns(self, names: Collection[str]) -> "TablePlan":
        """Return a copy with the same parameters and only the given leading and trailing fields."""
        shape = TableShape(
            tuple(
                (name, sql) for name, sql in self.shape.leading_fields if name in names
            ),
            tuple(
                path for path in self.shape.trailing_paths if leaf_name(path) in names
            ),
            tuple(name for name in self.shape.cluster if name in names),
            self.shape.on_repeat,
            self.shape.rename_unsafe,
        )
        return replace(self, shape=shape)


def is_valid_catalog_line(slots: Sequence[str] = SLOTS) -> Column:
    """Return a predicate for catalog rows with a non-null event name and key and a valid slot."""
    has_valid_slot = col("value_type").isin(list(slots)).eqNullSafe(True)
    return col("event_name").isNotNull() & col("param_key").isNotNull() & has_valid_slot


def plan_event(
    event_name: str, slots_by_key: Mapping[str, str], spec: Spec
) -> TablePlan:
    """Build the table plan for one event type.

    Pinned keys come first, in reverse config order, followed by the allowed keys in `slots_by_key`.
    A pinned key that is also cataloged with a different slot gets one column per slot.
    """
    pinned = reversed(list(spec.pinned.items()))
    allowed = [
        (key, slots_by_key[key]) for key in spec.allowed_keys if key in slots_by_key
    ]
    params = [
        Param(key, slot, spec.param_types.get(key, "STRING"))
        for key, slot in dict.fromkeys([*pinned, *allowed])
    ]
    return TablePlan(event_name, tuple(params), spec.table_shape)


def cataloged_slots(catalog: DataFrame, spec: Spec) -> dict[str, dict[str, str]]:
    """Map each cataloged event type's allowed keys to the slot of their last valid catalog row.

    All other keys are grouped under null before collecting, so unknown keys in a discovered
    catalog do not inflate the result sent to the driver.
    """
    allowed_key = when(col("param_key").isin(list(spec.allowed_keys)), col("param_key"))
    last_slots_df = (
        catalog.filter(is_valid_catalog_line(spec.slots))
        .groupBy("event_name", allowed_key)
        .agg(max_by("value_type", "line_no"))
    )
    slots_by_event: dict[str, dict[str, str]] = {}
    for event_name, key, slot in last_slots_df.collect():
        slots_by_key = slots_by_event.setdefault(event_name, {})
        if key is not None:
            slots_by_key[key] = slot
    return slots_by_event


def plan_events(catalog: DataFrame, spec: Spec) -> list[TablePlan]:
    """Build a table plan for every cataloged event type, sorted by event name."""
    slots = cataloged_slots(catalog, spec)
    return [
        plan_event(event_name, slots[event_name], spec) for event_name in sorted(slots)
    ]


def plan_raw_tables(catalog: DataFrame, spec: Spec) -> list[TablePlan]:
    """Build the flat table plans, skipping excluded event types."""
    return [
        p
        for p in plan_events(catalog, spec)
        if p.event_name not in spec.excluded_events
    ]
