"""Tests that streaming results match batch results when rows arrive out of order across micro-batches and restarts."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.support.compare import assert_same_rows, run_sql
from tests.support.failures import fail_before_commit
from tests.support.tables import make_dataframe
from tillhouse.catalog import EVENT_DELIVERIES, ORDERS, PAYMENTS, PRODUCTS, STORES
from tillhouse.formats import CSV_OPTIONS
from tillhouse.sinks.table import Table, get_partition_label
from tillhouse.sources.inputs import read_input_list, read_input, stream_input
from tillhouse.sql_terms import current, money_sum
from tillhouse.streaming import carts, sql
from tillhouse.streaming.events import deduplicate_events, unique_events_table
from tillhouse.streaming.ingest import route_events, stream_csv_to_bronze
from tillhouse.streaming.orders import status_totals_table, track_order_status
from tillhouse.streaming.payments import (
    start_payment_matching,
    get_payment_matches_table,
)

NUM_BATCHES = 3


def select_batch(df, batch_index):
    return df.filter(
        pmod(xxhash64(*df.columns), lit(NUM_BATCHES)) == batch_index
    ).coalesce(1)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Provide a function that appends a third of a table (split by hash, not time) and returns its stream."""

    def append_batch(dataset, batch_index):
        batch_df = select_batch(read_input(spark, awkward_dir, dataset), batch_index)
        batch_df.write.parquet(
            f"{tmp_path}/inbox/{dataset.table}.parquet", mode="append"
        )
        return stream_input(spark, f"{tmp_path}/inbox", dataset)

    return append_batch


def test_deduplicated_events_and_downstream_tables_match_batch_results(
    spark, awkward_dir, deliver, target
):
    def run_stream(stream_df):
        callbacks = [
            carts.refresh_hourly_additions,
            carts.refresh_carts,
            carts.refresh_sessions,
        ]
        deduplicate_events(stream_df, target, callbacks).awaitTermination()

    run_stream(deliver(EVENT_DELIVERIES, 0))
    for batch_index, stop_at in ((1, "/events"), (2, "/carts")):
        stream_df = deliver(EVENT_DELIVERIES, batch_index)
        with fail_before_commit(stop_at):
            run_stream(stream_df)
        unique_events_table(spark, target).compact()
        run_stream(stream_df)

    def get_expected_rows(statement):
        return run_sql(awkward_dir, statement)[1]

    def read_output(name):
        return Table(spark, f"{target}/{name}").read().drop("first_event_ts")

    assert_same_rows(
        unique_events_table(spark, target).read(),
        get_expected_rows(sql.DEDUPLICATED_EVENTS),
    )
    assert_same_rows(
        read_output("without_id"),
        get_expected_rows("SELECT * FROM stream_events WHERE event_id IS NULL"),
    )
    assert_same_rows(
        read_output("hourly_additions"), get_expected_rows(sql.HOURLY_ADDITIONS)
    )
    assert_same_rows(
        read_output("carts"), [row[:-1] for row in get_expected_rows(sql.CART_CONTENTS)]
    )
    assert_same_rows(read_output("sessions"), get_expected_rows(sql.CUSTOMER_SESSIONS))


def test_late_event_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, target
):
    def make_event(key, event_ts, received_ts=datetime(2026, 10, 1), **overrides):
        base = {
            "event_type": "item_added",
            "customer_id": "C",
            "store_id": "S",
            "product_id": "P",
            "quantity": 1,
        }
        return {
            **base,
            "event_id": key,
            "event_ts": event_ts,
            "order_id": key,
            "received_ts": received_ts,
            **overrides,
        }

    def process_events(*events):
        make_dataframe(spark, EVENT_DELIVERIES, *events).write.parquet(
            f"{tmp_path}/stream_events.parquet", mode="append"
        )
        callbacks = [
            carts.refresh_hourly_additions,
            carts.refresh_carts,
            carts.refresh_sessions,
        ]
        deduplicate_events(
            stream_input(spark, str(tmp_path), EVENT_DELIVERIES), target, callbacks
        ).awaitTermination()

    process_events(
        *(
            make_event(f"{day}{time}", datetime(2026, 9, day, *time))
            for day in range(10, 20)
            for time in ((0, 20), (23, 40))
        )
    )
    with patch.object(
        Table, "_load", autospec=True, side_effect=Table._load
    ) as load_spy:
        process_events(
            make_event("late", datetime(2026, 9, 14, 23, 55), order_id="14(23, 40)")
        )
    reads = [call.args[:2] for call in load_spy.call_args_list]
    days_read = {
        get_partition_label(folder)
        for table, folders in reads
        for folder in folders
        if table.path.endswith("/events")
    }
    assert days_read == {"2026-09-14", "2026-09-15"}
    table_names = ("events", "hourly_additions", "carts", "sessions")
    assert [
        Table(spark, f"{target}/{name}").version().rows_written for name in table_names
    ] == [1, 2, 2, 3]
    assert Table(spark, f"{target}/sessions").read().count() == 19

    process_events(
        make_event(
            "12(0, 20)", datetime(2026, 9, 12, 0, 25), received_ts=datetime(2026, 9, 30)
        )
    )
    assert [
        Table(spark, f"{target}/{name}").version().rows_written
        for name in table_names[:3]
    ] == [2, 0, 2]


def test_events_are_routed_exactly_once(spark, awkward_dir, deliver, target):
    dim_dfs = read_input_list(spark, awkward_dir, PRODUCTS, STORES)
    with fail_before_commit("/clean"):
        route_events(deliver(EVENT_DELIVERIES, 0), *dim_dfs, target).awaitTermination()
    deliver(EVENT_DELIVERIES, 1)
    route_events(deliver(EVENT_DELIVERIES, 2), *dim_dfs, target).awaitTermination()
    columns, expected = run_sql(awkward_dir, sql.EVENT_VALIDATION_RESULTS)
    for name, is_valid in (("clean", True), ("quarantine", False)):
        actual_df = Table(spark, f"{target}/{name}").read().select(*columns)
        assert_same_rows(
            actual_df, [row for row in expected if (row[-1] == "ok") == is_valid]
        )


def test_event_files_are_ingested_to_bronze_exactly_once(
    spark, awkward_dir, tmp_path, target
):
    events_df = read_input(spark, awkward_dir, EVENT_DELIVERIES)
    inbox = f"{tmp_path}/inbox"
    bronze = Table(spark, target)
    for batch_index in range(NUM_BATCHES):
        select_batch(events_df, batch_index).write.options(**CSV_OPTIONS).csv(
            inbox, mode="append"
        )
        if batch_index == 1:
            with fail_before_commit(target):
                stream_csv_to_bronze(inbox, bronze).awaitTermination()
        else:
            stream_csv_to_bronze(inbox, bronze).awaitTermination()
    assert_same_rows(
        bronze.read().select(*events_df.columns), events_df.replace("", None)
    )
    assert (
        bronze.read().select("_source_object").dropna().distinct().count()
        == NUM_BATCHES
    )


def test_bronze_preserves_raw_text_of_malformed_record(spark, tmp_path, target):
    record = "E1,item_added,yesterday,O1,C1,S1,P1,1,4.00,PKR,2026-09-01 10:00:00"
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "events.csv").write_text(
        f"{','.join(EVENT_DELIVERIES.columns)}\n{record}\n"
    )
    stream_csv_to_bronze(f"{tmp_path}/inbox", Table(spark, target)).awaitTermination()
    (row,) = Table(spark, target).read().collect()
    assert (row.event_id, row.event_ts, row._malformed) == ("E1", None, record)


def test_stale_and_duplicate_order_updates_do_not_affect_totals(
    spark, awkward_dir, deliver, target
):
    track_order_status(deliver(ORDERS, 0), target).awaitTermination()
    with fail_before_commit("/status_totals"):
        track_order_status(deliver(ORDERS, 1), target).awaitTermination()
    deliver(ORDERS, 0)
    track_order_status(deliver(ORDERS, 2), target).awaitTermination()
    totals_sql = f"""SELECT store_id, status, count(*), {money_sum("total_amount")}
                 FROM {current("shop_orders")} GROUP BY ALL"""
    assert_same_rows(
        status_totals_table(spark, target).read(), run_sql(awkward_dir, totals_sql)[1]
    )


@pytest.mark.parametrize("stop_at", ["/waiting", "/matches"])
def test_orders_and_payments_are_matched_across_batches(
    spark, awkward_dir, deliver, target, stop_at
):
    start_payment_matching(
        deliver(ORDERS, 0), deliver(PAYMENTS, 0), target
    ).awaitTermination()
    with fail_before_commit(stop_at):
        start_payment_matching(
            deliver(ORDERS, 1), deliver(PAYMENTS, 1), target
        ).awaitTermination()
    deliver(PAYMENTS, 0)
    start_payment_matching(
        deliver(ORDERS, 2), deliver(PAYMENTS, 2), target
    ).awaitTermination()
    assert_same_rows(
        get_payment_matches_table(spark, target).read(),
        run_sql(awkward_dir, sql.PAYMENT_MATCHES)[1],
    )


def test_deduplication_uses_rocksdb_state_store_and_restores_session_conf(
    spark, deliver, target
):
    original_conf = spark.conf.getAll
    query = deduplicate_events(deliver(EVENT_DELIVERIES, 0), target, state_partitions=3)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 3
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf
