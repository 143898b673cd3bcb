"""Warehouse data quality checks and snapshot settings, loaded from a TOML file.

    [checks.fact_events]
    event_id = ["unique", "not_null"]
    quantity = [{ accepted_values = [0, 1, 2, 3, 4, 5] }]

    [snapshots.dim_user_snapshot]
    key = "user_key"
    checked = ["segment", "user_name"]

If the file defines any checks, they replace the defaults. Configured snapshots are added alongside
the default ``dim_user_snapshot``, which the file may also override.
"""

import re
import tomllib
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from pathlib import Path

from tillhouse import schema
from tillhouse.operators.checks import AcceptedValues, Check, NotNull, Unique
from tillhouse.plans.models import STAGING_COLUMNS
from tillhouse.plans.warehouse import MART_CHECKS, RAW_CHECKS

_COLUMNS = {
    "raw_events": schema.EVENT.names,
    "stg_events": [column.rpartition(" ")[2] for column in STAGING_COLUMNS],
    "fact_events": schema.FACT_EVENT.names,
    "dim_product": schema.PRODUCT.names,
    "dim_date": schema.DATE.names,
}


class SettingsError(ValueError):
    """Raised when a setting is malformed or references an unknown name."""


def _require_known(
    names: Iterable[str], allowed_names: Collection[str], kind: str
) -> None:
    for name in names:
        if name not in allowed_names:
            raise SettingsError(
                f"unknown {kind} {name!r}; expected one of {', '.join(allowed_names)}"
            )


@dataclass(frozen=True)
class UserSnapshot:
    """Config for an SCD Type 2 user snapshot, keyed by `key` and versioned only when a `checked` column changes."""

    name: str
    key: str
    checked: tuple[str, ...]

    def __post_init__(self) -> None:
        if (
            not re.fullmatch(r"(?!rejected_)[a-z][a-z0-9_]*", self.name)
            or self.name in _COLUMNS
        ):
            raise SettingsError(f"{self.name!r} cannot be the name of a snapshot")
        if not self.checked:
            raise SettingsError(f"the snapshot {self.name} checks no column")
        _require_known([self.key], schema.USER.names, "key column")
        _require_known(
            self.checked,
            [name for name in schema.USER.names if name != self.key],
            "checked column",
        )


USER_SEGMENTS = UserSnapshot("dim_user_snapshot", "user_key", ("segment",))


@dataclass(frozen=True)
class Settings:
    """Data quality checks and snapshots configured for a warehouse."""

    checks: tuple[Check, ...] = RAW_CHECKS + MART_CHECKS
    snapshots: tuple[UserSnapshot, ...] = (USER_SEGMENTS,)

    def __post_init__(self) -> None:
        columns = _COLUMNS | {
            snapshot.name: schema.USER_VERSION.names for snapshot in self.snapshots
        }
        for check in self.checks:
            _require_known([check.relation], columns, "relation")
            _require_known(
                [check.column], columns[check.relation], f"column of {check.relation}"
            )

    @classmethod
    def from_file(cls, path: str | Path) -> "Settings":
        """Load settings from a local TOML file, deduplicating repeated checks."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        _require_known(config, ("checks", "snapshots"), "section")
        checks = [
            _parse_check(relation, column, entry)
            for relation, columns in config.get("checks", {}).items()
            for column, entries in columns.items()
            for entry in (entries if isinstance(entries, list) else [entries])
        ]
        snapshots = {USER_SEGMENTS.name: USER_SEGMENTS}
        for name, options in config.get("snapshots", {}).items():
            _require_known(options, ("key", "checked"), "snapshot option")
            snapshots[name] = UserSnapshot(
                name,
                options.get("key"),
                tuple(dict.fromkeys(options.get("checked", ()))),
            )
        return cls(
            tuple(dict.fromkeys(checks)) or cls.checks, tuple(snapshots.values())
        )


DEFAULT_SETTINGS = Settings()


def _parse_check(relation: str, column: str, entry: object) -> Check:
    match entry:
        case Unique.name:
            return Unique(relation, column)
        case NotNull.name:
            return NotNull(relation, column)
        case {AcceptedValues.name: [*values], **others} if not others:
            return AcceptedValues(relation, column, tuple(values))
    raise SettingsError(f"unknown check {entry!r} on {relation}.{column}")
