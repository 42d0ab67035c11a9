"""Column expressions that extract and validate event parameters for one or more table plans."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    create_map,
    format_string,
    lit,
    raise_error,
    transform,
    try_element_at,
    when,
)

from eventfold.functions.casts import text_or_null
from eventfold.functions.params import (
    KEYS,
    SLOT_TYPES,
    STRING_SLOT,
    param,
    has_duplicate_key,
)
from eventfold.plans import TablePlan

OK = "ok"
REPEATED_KEY = "repeated_key"
BAD_CAST = "bad_cast"

# Above this many lookups, a whole-stage codegen method can be too large for the JVM to compile.
MAX_FUSED_LOOKUPS = 6


@dataclass
class _Lookup:
    """Extracts and casts one value slot. `keys` maps each event type to its parameter key."""

    name: str
    slot: str
    cast_type: str
    keys: dict[str, str] = field(default_factory=dict)

    @property
    def can_fail(self) -> bool:
        return self.cast_type not in ("STRING", SLOT_TYPES.get(self.slot))

    def value(self, fused: bool) -> Column:
        return self._cast(self._raw(fused))

    def fails(self) -> Column:
        raw = self._raw(fused=False)
        is_applicable = col("event_name").isin(list(self.keys))
        return is_applicable & self._cast(raw).isNull() & raw.isNotNull()

    def _raw(self, fused: bool) -> Column:
        # A lambda disables whole-stage codegen for its operator, so Spark splits the generated code.
        param_keys = KEYS if fused else transform(KEYS, lambda key: key)
        return param(by_event(self.keys), self.slot, param_keys)

    def _cast(self, raw: Column) -> Column:
        if self.slot == STRING_SLOT:
            return text_or_null(raw, self.cast_type)
        return raw.try_cast(self.cast_type)


@dataclass(frozen=True)
class _ValidationCheck:
    """A validation failure condition, with its status and the parameter keys to report."""

    status: str
    is_found: Column
    keys: Column


class Lookups:
    """Parameter lookups shared by a set of table plans.

    The n-th parameter of a given slot and type uses the same lookup in all plans, with the key
    chosen by the row's event type. Even with many event types, the projection is therefore barely
    wider than the widest plan.
    """

    def __init__(self, plans: Sequence[TablePlan]) -> None:
        lookups: dict[tuple[str, str, int], _Lookup] = {}
        self._names: dict[tuple[str, str], str] = {}
        for plan in plans:
            param_counts = Counter()
            for column_name, source in plan.param_columns.items():
                slot_and_type = (source.slot, source.cast_type.upper())
                param_counts[slot_and_type] += 1
                new_lookup = _Lookup(f"lookup_{len(lookups)}", *slot_and_type)
                lookup = lookups.setdefault(
                    (*slot_and_type, param_counts[slot_and_type]), new_lookup
                )
                lookup.keys[plan.event_name] = source.key
                self._names[plan.event_name, column_name] = lookup.name

        fused = len(lookups) <= MAX_FUSED_LOOKUPS
        self.values = {lookup.name: lookup.value(fused) for lookup in lookups.values()}
        all_keys = array_join(KEYS, ", ")
        self._defects = [
            _ValidationCheck(REPEATED_KEY, _has_duplicate_selected_key(plans), all_keys)
        ]
        for lookup in lookups.values():
            if lookup.can_fail:
                self._defects.append(
                    _ValidationCheck(BAD_CAST, lookup.fails(), by_event(lookup.keys))
                )

    def name_for(self, plan: TablePlan, column_name: str) -> str:
        """Return the name of the lookup in `values` that populates a plan's parameter column."""
        return self._names[plan.event_name, column_name]

    def status(self) -> Column:
        """Return the validation status: `repeated_key`, `bad_cast` or `ok`, in that precedence."""
        return self._at_first_defect(lambda check: lit(check.status)).otherwise(OK)

    def unless_defective(self, value: Column) -> Column:
        """Return `value` for a valid event, or fail the job with an error identifying the event."""
        event_cols = ("event_name", col("event_date").cast("string"), "event_timestamp")

        def build_error(check: _ValidationCheck) -> Column:
            message = f"{check.status} in %s of %s at timestamp %d: %s"
            return raise_error(format_string(message, *event_cols, check.keys))

        return self._at_first_defect(build_error).otherwise(value)

    def _at_first_defect(
        self, on_failure: Callable[[_ValidationCheck], Column]
    ) -> Column:
        first_check, *other_checks = self._defects
        case_expr = when(first_check.is_found, on_failure(first_check))
        for check in other_checks:
            case_expr = case_expr.when(check.is_found, on_failure(check))
        return case_expr


def by_event(values_by_event: Mapping[str, object]) -> Column:
    """Return the value mapped to the row's event type, or null if there is none."""
    literals = [lit(item) for pair in values_by_event.items() for item in pair]
    return try_element_at(create_map(*literals), col("event_name"))


def _has_duplicate_selected_key(plans: Sequence[TablePlan]) -> Column:
    selected_keys = {
        plan.event_name: [source.key for source in plan.params]
        for plan in plans
        if plan.params and plan.shape.on_repeat == "fail"
    }
    return has_duplicate_key(by_event(selected_keys)) if selected_keys else lit(False)
