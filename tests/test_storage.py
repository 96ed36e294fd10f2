"""Tests for scratch storage, versioned tables and persisted running totals."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_rows_equal,
    create_df,
    month,
    make_order,
    create_orders_df,
    count_scanned_rows,
)
from tillroll import filesystem, workspace
from tillroll.plans.sales.refresh import RunningTotals
from tillroll.sources.logs import TOMBSTONE, BucketedLog, KeyedTable


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "estimate, files", [(None, 20), (0, 1), (100, 1), (1_200_000, 3)]
)
def test_row_estimate_controls_file_count_without_changing_rows(spark, estimate, files):
    materialized_df = workspace.materialize(
        spark.range(0, 100, 1, 20), "numbers", estimate
    )
    assert len(materialized_df.inputFiles()) == files
    assert_rows_equal(materialized_df, [(number,) for number in range(100)])


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(cluster_session)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = workspace.materialize(spark.range(3), "outside")
    with workspace.scratch_scope(spark):
        scoped_file = workspace.materialize(spark.range(3), "inside").inputFiles()[0]
        assert filesystem.exists(spark, scoped_file)
    assert not filesystem.exists(spark, scoped_file)
    assert unscoped_df.count() == 3


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.OwnedFolder(spark, str(tmp_path.parent), tmp_path.name)


def test_keyed_table_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], fan_in=2), {}
    rng = random.Random(5)
    for version in range(7):
        changes = [
            (key, version, rng.random() < 0.3)
            for key in rng.sample([None, *range(8)], 4)
        ]
        table.upsert(
            create_df(spark, changes, f"key int, value int, {TOMBSTONE} boolean"),
            version,
        )
        if version:
            assert_rows_equal(table.read(before=version), expected.items())
        expected |= {key: value for key, value, _ in changes}
        expected = dict(
            item for item in expected.items() if (*item, True) not in changes
        )
        assert_rows_equal(table.read(), expected.items())
    segment_dirs = {Path(file).parent for file in table.read().inputFiles()}
    assert len(segment_dirs) == 3


def test_interrupted_log_compaction_preserves_all_rows(
    spark, tmp_path, stop_before_commit
):
    log = BucketedLog(spark, str(tmp_path), "id", fan_in=2)
    log.append(spark.range(1), 0)
    with stop_before_commit("merged"):
        log.append(spark.range(2), 1)
    assert log.read().count() == 3
    for version in (2, 3, 3):
        log.append(spark.range(version + 1), version)
    assert_rows_equal(
        log.read().groupBy("id").count(), [(0, 4), (1, 3), (2, 2), (3, 1)]
    )
    assert_rows_equal(log.look_up(spark.range(1, 2), before=3), [(1,), (1,)])
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 1


@pytest.mark.parametrize("estimate, scanned", [(None, 2), (2, 2), (1_000_000, 0)])
def test_lookup_skips_key_scan_when_estimate_is_large(
    spark, tmp_path, estimate, scanned
):
    log = BucketedLog(spark, str(tmp_path), "id")
    log.append(spark.range(10), 0)
    keys_df = log.append(spark.range(9, 11), 1)
    assert (
        count_scanned_rows(spark, lambda: log.touched_by(keys_df, estimate)) == scanned
    )
    assert_rows_equal(log.look_up(keys_df, 1, estimate), [(9,)])


MONTHS = ["2025-01", "2025-02", "2025-03", "2025-04"]
CUSTOMER_SPEND = [
    (0, 1, 50),
    (0, 2, 40),
    (0, None, 30),
    (0, 3, None),
    (1, 1, -45),
    (2, 3, 35),
    (3, 1, 90),
]
EXPECTED_TOP_CUSTOMERS = [
    (month(MONTHS[index]), rank, customer_id, total)
    for index, top_customers in enumerate(
        [[(1, 50), (2, 40)], [(2, 40), (None, 30)], [(2, 40), (3, 35)]]
    )
    for rank, (customer_id, total) in enumerate(top_customers, start=1)
] + [(month("2025-04"), 1, 1, 95), (month("2025-04"), 2, 2, 40)]


def create_monthly_orders_df(spark, month_indexes):
    return create_orders_df(
        spark,
        [
            make_order(customer=c, price=p, arrived=MONTHS[i])
            for i, c, p in CUSTOMER_SPEND
            if i in month_indexes
        ],
    )


@pytest.mark.parametrize(
    "runs", [[[0, 1, 2, 3]], [[0], [1], [2], [3]], [[0, 1], [0, 1], [1, 2, 3]]]
)
def test_running_totals_are_independent_of_batching(spark, tmp_path, runs):
    for month_indexes in runs:
        totals = RunningTotals(spark, str(tmp_path), count=2)
        totals.refresh(create_monthly_orders_df(spark, month_indexes))
    assert_rows_equal(totals.leaders(), EXPECTED_TOP_CUSTOMERS)
    assert_rows_equal(totals.totals(), [(1, 95), (2, 40), (3, 35), (None, 30)])
    assert totals.applied_months() == [month(text) for text in MONTHS]


def test_retry_after_interrupted_refresh_does_not_double_count(
    spark, tmp_path, stop_before_commit
):
    totals = RunningTotals(spark, str(tmp_path), count=2)
    totals.refresh(create_monthly_orders_df(spark, [0]))
    with stop_before_commit(str(tmp_path)):
        totals.refresh(create_monthly_orders_df(spark, [0, 1, 2]))
    assert_rows_equal(totals.leaders(), EXPECTED_TOP_CUSTOMERS[:2])
    totals.refresh(create_monthly_orders_df(spark, [0, 1]))
    totals.refresh(create_monthly_orders_df(spark, [0, 1, 2, 3]))
    assert_rows_equal(totals.leaders(), EXPECTED_TOP_CUSTOMERS)


def test_refresh_rejects_out_of_order_month(spark, tmp_path):
    totals = RunningTotals(spark, str(tmp_path))
    totals.refresh(create_monthly_orders_df(spark, [1]))
    with pytest.raises(ValueError, match="2025-01-01 arrived after 2025-02-01"):
        totals.refresh(create_monthly_orders_df(spark, [0, 1]))
