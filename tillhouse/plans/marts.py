"""Full rebuilds of the marts from staging, and incremental updates from new raw loads.

Each write to the fact table stores the raw table position it covers (its high-water mark) as the load id, so
the rows and the high-water mark are committed atomically.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.events import filter_events_with_id
from tillhouse.operators.joins import null_safe_join
from tillhouse.plans import models
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import StoredTable

_POSITION_PREFIX = "through-"


def rebuild_fact(
    warehouse: Warehouse, staged_df: DataFrame, raw_position: int = 0
) -> int:
    """Overwrite the fact table and return its row count.

    Leave `raw_position` at 0 unless `staged_df` comes from the warehouse's own raw table.
    """
    return warehouse.fact_events.replace(
        _partition_fact_by_date(staged_df), f"{_POSITION_PREFIX}{raw_position}"
    )


def rebuild_products(warehouse: Warehouse, staged_df: DataFrame) -> int:
    """Overwrite the product dimension and return its row count."""
    return warehouse.dim_product.replace(models.product_dimension(staged_df))


def rebuild_dates(warehouse: Warehouse, staged_df: DataFrame) -> int:
    """Overwrite the date dimension and return its row count."""
    return warehouse.dim_date.replace(models.date_dimension(staged_df))


def rebuild_marts(
    warehouse: Warehouse, staged_df: DataFrame, raw_position: int = 0
) -> dict[str, int]:
    """Rebuild both dimensions and then the fact table from staged events, and return row counts by table name."""
    product_count, date_count = run_concurrently(
        warehouse.spark,
        [
            lambda: rebuild_products(warehouse, staged_df),
            lambda: rebuild_dates(warehouse, staged_df),
        ],
    )
    return {
        "dim_product": product_count,
        "dim_date": date_count,
        "fact_events": rebuild_fact(warehouse, staged_df, raw_position),
    }


def update_marts(warehouse: Warehouse) -> int:
    """Incrementally update the marts and return the number of fact rows written.

    The result matches a full rebuild from the raw rows with a non-null id. Only new raw loads are read,
    regardless of event time, and existing fact rows are neither read nor rewritten. Falls back to a full rebuild
    if the marts do not exist yet or were stale when the raw table was rewritten. Dimension members are written
    before the fact rows that reference them, and retries are idempotent.
    """
    high_water_mark = _last_built_position(warehouse.fact_events)
    raw_snapshot = warehouse.existing_raw_events().snapshot(since=high_water_mark)
    staged_df = models.stage(filter_events_with_id(raw_snapshot.rows))
    if raw_snapshot.is_whole:
        return rebuild_marts(warehouse, staged_df, raw_snapshot.position)["fact_events"]
    if raw_snapshot.position == high_water_mark:
        return 0

    run_concurrently(
        warehouse.spark,
        [
            lambda: _insert_new_members(
                warehouse.dim_product,
                models.product_dimension(staged_df),
                "product_key",
            ),
            lambda: _insert_new_members(
                warehouse.dim_date, models.date_dimension(staged_df), "event_date"
            ),
        ],
    )
    return warehouse.fact_events.append(
        _partition_fact_by_date(staged_df), f"{_POSITION_PREFIX}{raw_snapshot.position}"
    )


def _last_built_position(fact_table: StoredTable) -> int:
    loads = fact_table.loads()
    return int(loads[-1].load_id.removeprefix(_POSITION_PREFIX)) if loads else 0


def _insert_new_members(
    dim_table: StoredTable, members_df: DataFrame, key: str
) -> None:
    dim_table.append(
        null_safe_join(members_df, dim_table.read().select(key), [key], "left_anti")
    )


def _partition_fact_by_date(staged_df: DataFrame) -> DataFrame:
    """Build the fact rows and rebalance them by date to avoid small files. Large date partitions are split.

    Assumes unique event ids, as in the raw table.
    """
    return models.event_fact(staged_df, ids_are_unique=True).hint(
        "rebalance", "date_key"
    )
