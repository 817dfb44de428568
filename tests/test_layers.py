"""Test the persisted output of jobs downstream of Bronze: reruns, failures and deliveries with overlapping IDs."""

import json
from datetime import date
from decimal import Decimal

import pytest
from tests.support.compare import assert_same_rows, run_sql
from tests.support.failures import fail_before_commit
from tests.support.files import InboxBuilder, make_branch_sheets, with_cell_value
from tillhouse import catalog
from tillhouse.operators.rules import CheckFailed
from tillhouse.plans import bronze
from tillhouse.plans.consolidate import consolidate
from tillhouse.plans.layers import bronze_to_gold, run_layers
from tillhouse.plans.sql import DAILY_STORE_REPORT
from tillhouse.silver.master_history import (
    apply_deliveries,
    backfill_history,
    history_table,
)
from tillhouse.silver.sql import MASTER_PERIODS
from tillhouse.sinks.table import Table
from tillhouse.sources.inputs import read_inputs, read_master_deliveries


def test_layers_reconcile_row_counts_and_recover_from_failure(
    spark, sample_dir, target
):
    with fail_before_commit("silver/orders"):
        bronze_to_gold(spark, sample_dir, target)
    assert_same_rows(
        bronze_to_gold(spark, sample_dir, target),
        run_sql(sample_dir, DAILY_STORE_REPORT)[1],
    )
    reconciliation = {
        row.table_name: row
        for row in Table(spark, f"{target}/silver/accounts").read().collect()
    }
    assert set(reconciliation) == set(catalog.BRONZE_TABLES) and all(
        row.passed for row in reconciliation.values()
    )
    assert all(
        reconciliation[name].superseded and reconciliation[name].quarantined
        for name in ("orders", "products", "weather")
    )


def test_layers_fail_on_missing_bronze_tables(spark, awkward_dir, target):
    sources = [
        bronze.frame_source(*table)
        for table in read_inputs(spark, awkward_dir, catalog.MASTER).items()
    ]
    with pytest.raises(
        CheckFailed, match="customers, orders, order_items, payments, weather"
    ):
        run_layers(spark, sources, target)


def test_incremental_history_matches_full_rebuild_and_rejects_late_delivery(
    spark, awkward_dir, target
):
    deliveries_df = read_master_deliveries(spark, awkward_dir, catalog.STORES)
    history = history_table(spark, target)
    backfill_history(history, deliveries_df, catalog.STORES, batches=99)
    backfill_version = history.version().number
    apply_deliveries(history, deliveries_df, catalog.STORES)
    assert history.version().number == backfill_version == 5
    query = f"SELECT entity_id, period_no, valid_from, valid_to FROM ({MASTER_PERIODS}) WHERE entity = 'store'"
    stored_df = history.read().select("store_id", "period_no", "valid_from", "valid_to")
    assert_same_rows(stored_df, run_sql(awkward_dir, query)[1])
    with pytest.raises(CheckFailed, match="came after"):
        apply_deliveries(
            history,
            deliveries_df.withColumn("delivery_date", deliveries_df.delivery_date - 1),
            catalog.STORES,
        )


def test_consolidate_isolates_overlapping_ids_and_skips_rejected_branches(
    spark, target
):
    inbox = InboxBuilder()
    inbox.add_workbook(make_branch_sheets())
    inbox.add_workbook(
        with_cell_value(make_branch_sheets(), "products", 1, "product_id", "P1")
    )
    inbox.add_workbook(
        with_cell_value(make_branch_sheets(), "payments", 1, "order_id", "O2")
    )
    inbox.add_workbook(make_branch_sheets(), [("customers", 3)])
    consolidate(inbox.frame(spark), target)
    june = date(2026, 6, 1)
    expected = [
        (june, "Drinks", 1, 1, 1, 1, Decimal(4)),
        (june, None, 2, 2, 2, 5, Decimal(16)),
    ]
    assert_same_rows(consolidate(inbox.frame(spark), target), expected)
    assert_same_rows(
        Table(spark, f"{target}/orders").read().select("branch_id", "order_id"),
        [(1, "O1"), (2, "O1")],
    )
    causes = dict(
        Table(spark, f"{target}/branches").read().select("branch_id", "cause").collect()
    )
    assert causes == {
        1: None,
        2: None,
        3: "payments: foreign_key",
        4: "customers: count_mismatch",
    }


def _read_stored_table(spark, target, name):
    return Table(spark, f"{target}/{name}").read().drop("currency_code")
