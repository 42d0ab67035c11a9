"""Configuration for parameter columns, merge conditions and report aggregations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

from eventfold.errors import SpecError
from eventfold.functions.names import require_safe_name
from eventfold.functions.params import SLOTS
from eventfold.functions.times import EPOCH

# Key columns that identify a user, an installation, a user-day and an event. `id` is the app ID.
USER = "user_pseudo_id"
INSTALLATION = (USER, "id", "platform")
USER_DAY = (*INSTALLATION, "event_date")
IDENTITY = (*INSTALLATION, "event_name", "event_timestamp")

EQUALITIES = ("=", "<=>")
INEQUALITIES = ("<", "<=", ">", ">=", "!=", "<>")

# `event_timestamp` as a TIMESTAMP_NTZ in UTC.
EVENT_TIME = f"timestampadd(MICROSECOND, event_timestamp, {EPOCH})"


class _ConfigSection:
    """Base class for config sections. Rejects a bare string where a list is expected."""

    def __post_init__(self) -> None:
        for setting in fields(self):
            if isinstance(setting.default, tuple) and isinstance(
                getattr(self, setting.name), str
            ):
                raise SpecError(f"{setting.name} must be a list, not text")


@dataclass(frozen=True)
class Param:
    """An event parameter's key, the value slot to read and the Spark type to cast it to."""

    key: str
    slot: str
    cast_type: str = "STRING"


@dataclass(frozen=True)
class TableShape(_ConfigSection):
    """Schema and layout settings shared by all flat tables.

    `leading_fields` are (name, SQL expression) pairs placed before the parameter columns.
    `trailing_paths` are nested fields placed after them and named after their last path segment.
    A selected key that is duplicated within an event fails the job, unless `on_repeat` is `first`,
    which keeps the first entry. An event name that is unsafe as a table name, or that differs from
    another only in case, also fails the job, unless `rename_unsafe` enables hash-based table names.
    """

    leading_fields: Sequence[tuple[str, str]] = (
        ("event_date", "event_date"),
        ("ts", EVENT_TIME),
        ("event_timestamp", "event_timestamp"),
        ("event_name", "event_name"),
        (USER, USER),
        ("platform", "platform"),
    )
    trailing_paths: Sequence[str] = (
        "app_info.id",
        "app_info.version",
        "geo.city",
        "device.mobile_brand_name",
        "device.mobile_model_name",
        "device.language",
        "geo.country",
    )
    cluster: Sequence[str] = (*INSTALLATION, "country")
    on_repeat: str = "fail"
    rename_unsafe: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.on_repeat not in ("fail", "first"):
            raise SpecError(
                f"unknown on_repeat {self.on_repeat!r}: use 'fail' or 'first'"
            )


@dataclass(frozen=True)
class ReportShape(_ConfigSection):
    """Schema and layout settings shared by all daily reports.

    `fields` are base columns included in every report. `backfill_prefixes` select the columns to
    backfill with their earliest value by `order` within a `user_day`. `non_dimensions` are
    available to measures but never used as grouping keys.
    """

    fields: Sequence[str] = ("event_date", *INSTALLATION)
    backfill_prefixes: Sequence[str] = ("country", "group_id")
    non_dimensions: Sequence[str] = (USER,)
    user_day: Sequence[str] = USER_DAY
    order: Sequence[str] = ("event_timestamp",)
    cluster: Sequence[str] = ("id", "platform", "country", "group_id")


@dataclass(frozen=True)
class Measure:
    """A Spark aggregate over a column or SQL expression, optionally cast before aggregation."""

    source: str
    name: str | None = None
    func: str = "sum"
    distinct: bool = False
    cast_type: str | None = None

    def __post_init__(self) -> None:
        if not self.source:
            raise SpecError("a measure needs a source column or expression")
        require_safe_name(self.func, "aggregate name")
        object.__setattr__(self, "func", self.func.lower())
        object.__setattr__(self, "name", self.name or self.source)


@dataclass(frozen=True)
class ReportRule(_ConfigSection):
    """Report config for one event type: its measures and the keys excluded from its dimensions."""

    dropped_keys: Sequence[str] = ()
    measures: Sequence[Measure] = ()


@dataclass(frozen=True)
class Match(_ConfigSection):
    """The merge condition between existing and incoming rows: `target.c <comparator> source.c`.

    `comparator` is either a single operator or one per column. With `=`, null keys never match, so
    every merge inserts those rows again. Use `<=>` for null-safe equality.
    """

    columns: Sequence[str] = IDENTITY
    comparator: str | Sequence[str] = "="
    connective: str = "and"

    def __post_init__(self) -> None:
        super().__post_init__()
        if not self.columns:
            raise SpecError("a match needs at least one column")
        if self.connective not in ("and", "or"):
            raise SpecError(
                f"unknown connective {self.connective!r}: use 'and' or 'or'"
            )
        if not isinstance(self.comparator, str) and len(self.comparator) != len(
            self.columns
        ):
            raise SpecError("give one comparator, or one for each match column")
        for _, comparator in self.terms:
            if comparator not in EQUALITIES + INEQUALITIES:
                raise SpecError(f"unknown comparator {comparator!r}")

    @property
    def terms(self) -> list[tuple[str, str]]:
        """The (column, comparator) pairs of the merge condition."""
        if isinstance(self.comparator, str):
            return [(name, self.comparator) for name in self.columns]
        return list(zip(self.columns, self.comparator, strict=True))


@dataclass(frozen=True)
class Spec(_ConfigSection):
    """Top-level config that, together with the parameter catalog, defines the tables and reports.

    `allowed_keys` may become columns, in the order listed. `ignored_keys` are skipped silently.
    `pinned` maps keys included for every event type to their value slots. `param_types` overrides
    the default STRING type per key. `excluded_events` get no flat table but can have a report.
    `dropped_keys` are excluded from the dimensions of every report. Catalog rows are used only if
    their value type is in `slots`.
    """

    allowed_keys: Sequence[str] = ()
    ignored_keys: Sequence[str] = ()
    pinned: Mapping[str, str] = field(default_factory=dict)
    param_types: Mapping[str, str] = field(default_factory=dict)
    excluded_events: Sequence[str] = ()
    dropped_keys: Sequence[str] = ()
    reports: Mapping[str, ReportRule] = field(default_factory=dict)
    slots: Sequence[str] = SLOTS
    table_shape: TableShape = TableShape()
    report_shape: ReportShape = ReportShape()
    match: Match = Match()

    def __post_init__(self) -> None:
        super().__post_init__()
        if len(set(self.allowed_keys)) < len(self.allowed_keys):
            raise SpecError("a key is allowed twice, so its column has no single place")

    @property
    def known_keys(self) -> list[str]:
        """Allowed and ignored keys, which audits do not flag. Pinning a key does not add it."""
        return sorted({*self.allowed_keys, *self.ignored_keys})
