"""Test that the single-pass SCD Type 2 merge matches applying each extract sequentially."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.support import (
    Outage,
    assert_same_rows,
    failing,
    create_df,
    collect_dicts,
    collect_tuples,
    utc,
)
from tillhouse.operators.scd2 import CONFLICTING_ROWS, NOT_AFTER_OPEN_VERSION
from tillhouse.plans.queries import declared_snapshots, scd2_apply
from tillhouse.plans.snapshots import apply_extracts
from tillhouse.schema import USER, USER_EXTRACT, USER_VERSION
from tillhouse.sources.inputs import USER_EXTRACTS, USER_HISTORY


def apply_extracts_sequentially(
    history: list[dict],
    extracts: list[tuple],
    key_column: str = "user_key",
    tracked_columns: tuple[str, ...] = ("segment",),
) -> tuple[list[tuple], list[tuple]]:
    """Apply extracts one run and one key at a time, returning the final history and the rejected records."""
    users_by_run_and_key = defaultdict(set)
    for *user, run_at in extracts:
        users_by_run_and_key[run_at, user[USER.names.index(key_column)]].add(
            tuple(user)
        )

    rejected = []
    for (run_at, key), users in sorted(
        users_by_run_and_key.items(), key=lambda entry: entry[0][0]
    ):
        open_versions = [
            version
            for version in history
            if version[key_column] == key and version["valid_to"] is None
        ]
        if len(users) > 1 or any(
            version["valid_from"] >= run_at for version in open_versions
        ):
            rejected.append(
                (
                    key,
                    run_at,
                    CONFLICTING_ROWS if len(users) > 1 else NOT_AFTER_OPEN_VERSION,
                )
            )
            continue
        user = dict(zip(USER.names, *users))
        for version in open_versions:
            if any(version[name] != user[name] for name in tracked_columns):
                version["valid_to"] = run_at
        if all(version["valid_to"] for version in open_versions):
            scd_id = hashlib.md5(
                f"{'' if key is None else key}|{run_at:%Y-%m-%d %H:%M:%S.%f}".encode()
            ).hexdigest()
            history.append(
                user
                | {
                    "scd_id": scd_id,
                    "updated_at": run_at,
                    "valid_from": run_at,
                    "valid_to": None,
                }
            )
    return [
        tuple(version[name] for name in USER_VERSION.names) for version in history
    ], rejected


def test_single_pass_merge_matches_sequential_runs(spark, data_dir):
    history_df = USER_HISTORY.read(spark, data_dir)
    extracts_df = USER_EXTRACTS.read(spark, data_dir)
    expected, _ = apply_extracts_sequentially(
        collect_dicts(history_df), collect_tuples(extracts_df)
    )
    assert_same_rows(scd2_apply(spark, data_dir), expected)


def test_custom_keys_and_tracked_columns_match_sequential_runs(spark, data_dir):
    history = collect_dicts(USER_HISTORY.read(spark, data_dir))
    extracts = collect_tuples(USER_EXTRACTS.read(spark, data_dir))
    profile_history, _ = apply_extracts_sequentially(
        history, extracts, "user_key", ("segment", "user_name")
    )
    name_history, _ = apply_extracts_sequentially(
        [], extracts, "user_id", ("user_name",)
    )
    expected = [("profiles", *row) for row in profile_history] + [
        ("names", *row) for row in name_history
    ]
    assert_same_rows(declared_snapshots(spark, data_dir), expected)


def test_merge_is_incremental_recoverable_and_idempotent(
    spark, awkward_data, warehouse
):
    history_df = USER_HISTORY.read(spark, awkward_data)
    extracts_df = USER_EXTRACTS.read(spark, awkward_data)
    expected, rejected = apply_extracts_sequentially(
        collect_dicts(history_df), collect_tuples(extracts_df)
    )
    snapshot_table = warehouse.dim_user_snapshot
    in_first_batch = col("extracted_at") < utc(2024, 3, 14)
    snapshot_table.append(history_df)

    with failing(snapshot_table.folder, "rename"), pytest.raises(Outage):
        apply_extracts(warehouse, extracts_df.where(in_first_batch))
    assert_same_rows(snapshot_table.read(), history_df)

    apply_extracts(warehouse, extracts_df.where(in_first_batch))
    apply_extracts(warehouse, extracts_df.where(~in_first_batch))
    assert_same_rows(snapshot_table.read(), expected)
    assert_same_rows(warehouse.rejected_users.read(), rejected)
    assert {reason for *_, reason in rejected} == {
        CONFLICTING_ROWS,
        NOT_AFTER_OPEN_VERSION,
    }

    apply_extracts(warehouse, extracts_df)
    assert_same_rows(snapshot_table.read(), expected)


def test_only_segment_changes_create_new_versions(spark, warehouse):
    t1, t2, t3 = (utc(2024, 1, day) for day in (1, 2, 3))
    extracts = [
        *(
            (1, "U1", "One", segment, run_at)
            for segment, run_at in (("New", t1), ("Active", t2), ("New", t3))
        ),
        *(
            (2, "U2", name, "Active", run_at)
            for name, run_at in (("Two", t1), ("Renamed", t2), ("Renamed", t3))
        ),
        (3, "U3", "Three", "Premium", t1),
        *(
            (None, None, None, segment, run_at)
            for segment, run_at in ((None, t2), ("Active", t3))
        ),
    ]
    apply_extracts(warehouse, create_df(spark, extracts, USER_EXTRACT))
    assert_same_rows(
        warehouse.dim_user_snapshot.read().select(
            "user_key", "user_name", "segment", "valid_from", "valid_to"
        ),
        [
            (1, "One", "New", t1, t2),
            (1, "One", "Active", t2, t3),
            (1, "One", "New", t3, None),
            (2, "Two", "Active", t1, None),
            (3, "Three", "Premium", t1, None),
            (None, None, None, t2, t3),
            (None, None, "Active", t3, None),
        ],
    )
