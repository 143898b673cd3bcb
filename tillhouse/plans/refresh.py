"""Hourly refresh: rebuild everything downstream of the raw table and run data quality checks on each relation."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.checks import FAIL, Check, run_checks
from tillhouse.plans.marts import rebuild_marts
from tillhouse.plans.models import stage
from tillhouse.plans.settings import DEFAULT_SETTINGS, Settings, UserSnapshot
from tillhouse.plans.snapshots import snapshot_users
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schema import struct_of
from tillhouse.session import create_local_df, run_concurrently
from tillhouse.sources.tables import ParquetTable, Snapshot

log = logging.getLogger(__name__)

MARTS = ("fact_events", "dim_product", "dim_date")
BUILD = "build"
SUCCESS = "success"
SKIPPED = "skipped"

_REPORT = struct_of(
    relation="string", column_name="string", action="string", status="string", n="long"
)


class Step(NamedTuple):
    """The result of a build or check. `n` is the row count or failure count, or None if the step was skipped."""

    relation: str
    column_name: str
    action: str
    status: str
    n: int | None


@dataclass(frozen=True)
class RefreshReport:
    """The results of all refresh steps, including skipped ones."""

    steps: tuple[Step, ...]

    @property
    def built(self) -> bool:
        """True if no relation was skipped because of a failed check."""
        return all(step.status != SKIPPED for step in self.steps)

    @property
    def succeeded(self) -> bool:
        return _all_passed(self.steps)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.steps, _REPORT)


def refresh(
    warehouse: Warehouse,
    run_at: datetime,
    source: ParquetTable | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> RefreshReport:
    """Rebuild staging and the marts from `source` (the raw table by default) and snapshot users as of `run_at`.

    Staging and the history tables depend on the raw table, and the marts depend on staging. A failed check fails the
    run and skips all downstream relations, leaving them unchanged; everything else is still built and checked.
    Each table is replaced atomically, so rerunning an interrupted refresh produces the same final state.
    """
    source = source or warehouse.existing_raw_events()
    # Use one snapshot of the raw table for the whole run so that events arriving mid-run cannot bypass the checks.
    raw = source.snapshot()
    completed_steps = _run_check_steps({"raw_events": raw.rows}, settings.checks)
    if _all_passed(completed_steps):
        branches = [partial(_build_marts, warehouse, source, raw, settings.checks)]
        for snapshot in settings.snapshots:
            branches.append(
                partial(
                    _build_history, warehouse, raw, run_at, snapshot, settings.checks
                )
            )
        completed_steps += chain.from_iterable(
            run_concurrently(warehouse.spark, branches)
        )

    processed = {"raw_events", *(step.relation for step in completed_steps)}
    planned = [
        (name, "", BUILD)
        for name in (
            "stg_events",
            *MARTS,
            *(config.name for config in settings.snapshots),
        )
    ]
    planned += [(check.relation, check.column, check.name) for check in settings.checks]
    report = RefreshReport(
        (
            *completed_steps,
            *(
                Step(*step, SKIPPED, None)
                for step in planned
                if step[0] not in processed
            ),
        )
    )
    for step in report.steps:
        log.log(
            logging.WARNING if step.status == FAIL else logging.INFO,
            "%s %s %s: %s (%s)",
            *step
        )
    return report


def check_warehouse(
    warehouse: Warehouse,
    source: ParquetTable | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> RefreshReport:
    """Run the checks on `source` (the raw table by default) and the stored relations without rebuilding them."""
    raw = (source or warehouse.existing_raw_events()).read()
    histories = {
        snapshot.name: warehouse.history(snapshot.name).read()
        for snapshot in settings.snapshots
    }
    relations = {
        "raw_events": raw,
        "stg_events": stage(raw),
        **warehouse.marts(),
        **histories,
    }
    return RefreshReport(tuple(_run_check_steps(relations, settings.checks)))


def _all_passed(steps: Sequence[Step]) -> bool:
    return all(step.status != FAIL for step in steps)


def _run_check_steps(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> list[Step]:
    """Run the `checks` that apply to the given relations and return one step per check."""
    checks = [check for check in checks if check.relation in relations]
    results = run_checks(relations, checks).collect() if checks else []
    return [
        Step(row.relation, row.column_name, row.check_name, row.status, row.failures)
        for row in results
    ]


def _build_marts(
    warehouse: Warehouse, source: ParquetTable, raw: Snapshot, checks: Sequence[Check]
) -> list[Step]:
    def publish_staging() -> list[Step]:
        warehouse.publish_staging(source)
        return [Step("stg_events", "", BUILD, SUCCESS, raw.rows.count())]

    def check_and_build() -> list[Step]:
        staged_df = stage(raw.rows)
        steps = _run_check_steps({"stg_events": staged_df}, checks)
        if _all_passed(steps):
            row_counts = rebuild_marts(warehouse, staged_df, raw.position)
            steps += [
                Step(name, "", BUILD, SUCCESS, row_counts[name]) for name in MARTS
            ]
            steps += _run_check_steps(warehouse.marts(), checks)
        return steps

    staging_steps, mart_steps = run_concurrently(
        warehouse.spark, [publish_staging, check_and_build]
    )
    return staging_steps + mart_steps


def _build_history(
    warehouse: Warehouse,
    raw: Snapshot,
    run_at: datetime,
    snapshot: UserSnapshot,
    checks: Sequence[Check],
) -> list[Step]:
    build_step = Step(
        snapshot.name,
        "",
        BUILD,
        SUCCESS,
        snapshot_users(warehouse, raw.rows, run_at, snapshot),
    )
    return [
        build_step,
        *_run_check_steps(
            {snapshot.name: warehouse.history(snapshot.name).read()}, checks
        ),
    ]
