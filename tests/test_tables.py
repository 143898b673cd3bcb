"""Tests for stored and keyed tables: atomic writes, idempotent retries and catalog views."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    Outage,
    assert_same_rows,
    failing,
    create_df,
    get_physical_plan,
)
from tillhouse.schema import struct_of
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.tables import StoredTable

ROW_SCHEMA = struct_of(id="long", day="date")
ROWS = [(1, date(2024, 1, 1)), (2, date(1, 1, 1)), (3, None)]


@pytest.fixture(params=[None, "day"])
def table(request, spark, warehouse, tmp_path):
    path = tmp_path / "a table [with] {odd} 'signs'"
    return StoredTable(
        spark,
        str(path),
        ROW_SCHEMA,
        partition_by=request.param,
        view=warehouse.view("raw", "rows"),
    )


def test_create_if_absent_preserves_existing_table(spark, table):
    assert not table.exists() and table.read().count() == 0
    table.create_if_absent()
    assert table.exists() and table.view.read().count() == 0

    table.append(create_df(spark, ROWS, ROW_SCHEMA))
    table.create_if_absent()
    assert_same_rows(table.read(), ROWS)
    assert_same_rows(table.view.read(), ROWS)


def test_append_is_idempotent_per_load_id_even_after_replace(spark, table):
    assert table.append(create_df(spark, ROWS, ROW_SCHEMA), "first") == 3
    assert table.append(create_df(spark, ROWS, ROW_SCHEMA), "first") == 0
    table.replace(table.read().where("id > 1"))
    assert table.append(create_df(spark, ROWS, ROW_SCHEMA), "first") == 0
    assert_same_rows(table.view.read(), ROWS[1:])


def test_read_has_snapshot_isolation(spark, table):
    table.append(create_df(spark, ROWS[:1], ROW_SCHEMA))
    before = table.read()
    table.append(create_df(spark, ROWS[1:], ROW_SCHEMA))
    after = table.read()
    table.replace(create_df(spark, [], ROW_SCHEMA))
    assert_same_rows(
        before.groupBy().count().union(after.groupBy().count()), [(1,), (3,)]
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(create_df(spark, ROWS, ROW_SCHEMA))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "id", "date(if(id = 3, raise_error('lost'), NULL)) AS day"
    )
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException):
            write(failing_df, "second")
        with failing(table.folder, "rename"), pytest.raises(Outage):
            write(create_df(spark, ROWS, ROW_SCHEMA), "second")

    assert not table.has_load("second")
    assert_same_rows(table.read(), ROWS)
    assert_same_rows(table.view.read(), ROWS)


def test_superseded_folders_are_listed_and_retained(spark, warehouse):
    table = warehouse.table("marts", "rows", ROW_SCHEMA)
    table.replace(create_df(spark, ROWS, ROW_SCHEMA))
    assert warehouse.superseded() == []
    table.replace(create_df(spark, ROWS[:1], ROW_SCHEMA))
    (old_path,) = warehouse.superseded()
    assert Path(old_path.removeprefix("file:")).is_dir()
    assert not any(
        old_path.removeprefix("file:") in path for path in table.read().inputFiles()
    )


def test_view_prunes_partitions(spark, warehouse):
    table = warehouse.table("marts", "rows", ROW_SCHEMA, partition_by="day")
    table.replace(create_df(spark, ROWS, ROW_SCHEMA))
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        table.view.read().where("day = DATE '2024-01-01'")
    )


def test_rejects_path_traversal_in_load_id(spark, table):
    with pytest.raises(ValueError):
        table.append(create_df(spark, ROWS, ROW_SCHEMA), "../elsewhere")


def test_keyed_table_keeps_latest_change_across_compactions(spark, warehouse, tmp_path):
    schema = struct_of(key="string", value="long")
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        warehouse.view("live", "values"),
        max_updates=2,
    )
    updates = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2}, ["b"]),
        ({None: 3}, ["a"]),
        ({"b": 4}, []),
        ({"a": 5}, [None]),
    ]
    expected = {}
    for i, (upserts, deletes) in enumerate(updates):
        table.upsert(
            create_df(spark, upserts.items(), schema),
            f"u{i}",
            create_df(spark, zip(deletes), "key string"),
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.view.read(), expected.items())
        assert len(table.changes.loads()) <= 2

    table.upsert(create_df(spark, [("a", 99)], schema), "u1")
    assert_same_rows(table.read(), expected.items())


def test_upsert_can_be_reapplied_after_rollback(spark, tmp_path):
    schema = struct_of(key="string", value="long")
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_updates=2)
    table.upsert(create_df(spark, [("a", 1), ("b", 1)], schema), "first")
    for value in (2, 3):
        table.upsert(
            create_df(spark, [("a", value)], schema),
            "second",
            create_df(spark, [("b",)], "key string"),
        )
        assert_same_rows(table.read(), [("a", value)])
        table.undo_last_update()
        table.undo_last_update()
        assert_same_rows(table.read(), [("a", 1), ("b", 1)])


def test_compacting_small_loads_preserves_rows_ids_and_positions(
    spark, warehouse, tmp_path
):
    table = StoredTable(
        spark,
        str(tmp_path / "odd {a,b}"),
        ROW_SCHEMA,
        warehouse.view("raw", "rows"),
        max_loads=3,
    )
    rows = [(i, None) for i in range(1, 11)]
    for row in rows:
        table.append(create_df(spark, [row], ROW_SCHEMA), f"batch-{row[0]}")
        assert len(table.loads()) <= 5

    assert_same_rows(table.read(), rows)
    assert_same_rows(table.view.read(), rows)
    assert [table.count_loads(f"batch-{i}") for i in range(12)] == [0] + [1] * 10 + [0]
    for since in (1, 4, 9, 10):
        assert_same_rows(table.snapshot(since).rows, rows[since:])
    active_paths = {f"{table.folder.path}/{load.folder}" for load in table.loads()}
    assert table.superseded() and not any(
        path.startswith(old_path)
        for old_path in table.superseded()
        for path in active_paths
    )


def test_small_upserts_do_not_rewrite_keyed_table_base_load(spark, warehouse, tmp_path):
    schema = struct_of(key="long", value="long")
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        warehouse.view("live", "values"),
        max_updates=3,
    )
    table.upsert(spark.range(50_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    base_load = table.changes.loads()[0]
    for value in range(6):
        table.upsert(create_df(spark, [(7, value)], schema), f"u{value}")
    assert table.changes.loads()[0] == base_load and len(table.changes.loads()) <= 4
    assert_same_rows(table.view.read().where("key = 7"), [(7, 5)])
    table.undo_last_update()
    assert_same_rows(table.view.read().where("key = 7"), [(7, 4)])
