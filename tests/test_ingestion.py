"""Test the persisted output of ingestion jobs on initial runs, reruns and restarts after failure."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import (
    INJECTED_FAILURE_MESSAGE,
    make_failing_ids,
    fail_before_commit,
)
from tests.support.files import (
    HEADERS,
    InboxBuilder,
    make_branch_sheets,
    with_cell_value,
    csv_bytes,
    weather_line,
)
from tests.support.sessions import hadoop_only_path
from tillhouse import catalog, mounted
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.rows import LINEAGE_COLUMNS, add_lineage
from tillhouse.operators.rules import CheckFailed
from tillhouse.plans import bronze, scans
from tillhouse.plans.audit import run_audit
from tillhouse.plans.chain import run_pipeline
from tillhouse.plans.incremental import extract_changes, ingest_new_files
from tillhouse.plans.split import read_exported, split
from tillhouse.sinks.journal import Journal
from tillhouse.sinks.table import Table
from tillhouse.sources.inputs import read_inputs


def assert_files_match_manifest(spark, exports_dir):
    manifest = Table(spark, f"{exports_dir}/manifest").read().collect()
    for entry in manifest:
        (part_file,) = Path(exports_dir, entry.file).glob("part-*")
        header, *records = plain.parse_csv_rows(part_file.read_bytes())
        assert (
            f"source_group={plain.DATASET_GROUPS[entry.sheet_name]}" in part_file.parts
        )
        assert (header, len(records)) == (entry.columns, entry.rows)
        assert all(len(record) >= len(header) for record in records)
    return manifest


def test_exported_files_match_manifest_columns_and_row_counts(spark, target):
    irregular_sheets = with_cell_value(
        make_branch_sheets(), "orders", 0, "status", "order_id"
    )
    irregular_sheets = with_cell_value(
        irregular_sheets, "products", 1, "product_name", 'Tea, "green"\nloose'
    )
    irregular_sheets["customers"][1].append("surplus")
    irregular_sheets["stores"][0] = []
    inbox = InboxBuilder()
    valid_ids = {
        inbox.add_workbook(sheets)
        for sheets in (make_branch_sheets(), make_branch_sheets(), irregular_sheets)
    }
    inbox.add_workbook(make_branch_sheets(), [("customers", 2)])
    split(inbox.frame(spark), target)

    manifest = assert_files_match_manifest(spark, target)
    assert len(manifest) == 30 and {entry.file_id for entry in manifest} == valid_ids
    product_names = dict(
        read_exported(spark, target, catalog.PRODUCTS)
        .select("file_id", "product_name")
        .collect()
    )
    assert product_names[max(valid_ids)] == 'Tea, "green"\nloose'


def make_edge_case_workbooks(spark):
    inbox = InboxBuilder()
    # Synthetic names that require CSV quoting or could be lost in a round trip.
    for name in ('Tea, "green"\nloose', " چائے ", "#1\\", '""', None, "x" * 140_000):
        sheets = with_cell_value(
            make_branch_sheets(), "products", 1, "product_name", name
        )
        sheets["customers"][1].append("surplus")
        sheets["stores"][:2] = [], [name or " "]
        inbox.add_workbook(sheets)
    return inbox.frame(spark)


def test_mounted_export_matches_hadoop_export_without_sidecar_files(spark, tmp_path):
    def read_contents(exports_dir, pattern):
        files = (
            file
            for file in (tmp_path / exports_dir / "files").rglob(pattern)
            if file.is_file()
        )
        return sorted((file.parts[-4:-1], file.read_bytes()) for file in files)

    split(make_edge_case_workbooks(spark), f"file:{tmp_path}/on disk")
    split(
        make_edge_case_workbooks(spark), f"{hadoop_only_path(spark, tmp_path)}/remote"
    )
    assert len(read_contents("on disk", "*")) == 60
    assert read_contents("on disk", "*") == read_contents("remote", "part-*")


def test_task_retry_writes_one_complete_part_file_per_folder(tmp_path):
    batch = pa.record_batch({"folder": ["a", "b", "b"], "line": [b"1", b"2", b"3"]})

    def yield_batch_then_fail():
        yield batch
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with pytest.raises(OSError, match=INJECTED_FAILURE_MESSAGE):
        list(mounted.write_parts(yield_batch_then_fail(), str(tmp_path)))
    assert not list(tmp_path.glob("b/part-*"))
    list(mounted.write_parts([batch[:2], batch[2:]], str(tmp_path)))
    assert [file.read_bytes() for file in sorted(tmp_path.glob("*/part-*"))] == [
        b"1\n",
        b"2\n3\n",
    ]


def test_mounted_read_matches_spark_reader_without_file_listing(spark, tmp_path):
    mounted_dir = f"{tmp_path}/exports"
    remote_dir = f"{hadoop_only_path(spark, tmp_path)}/exports"
    split(make_edge_case_workbooks(spark), mounted_dir)
    for dataset in (catalog.PRODUCTS, catalog.CUSTOMERS, catalog.STORES):
        actual_df, expected_df = (
            read_exported(spark, path, dataset) for path in (mounted_dir, remote_dir)
        )
        assert len(expected_df.inputFiles()) == 6 and not [
            path for path in actual_df.inputFiles() if "file_id=" in path
        ]
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df.drop("source_file"), expected_df.drop("source_file"))


def test_rerun_overwrites_export(spark, target):
    first_inbox = InboxBuilder()
    second_inbox = InboxBuilder()
    first_inbox.add_workbook(
        with_cell_value(make_branch_sheets(), "payments", 1, "payment_id", "earlier")
    )
    second_inbox.add_workbook(make_branch_sheets())
    split(first_inbox.frame(spark), target)
    split(second_inbox.frame(spark), target)
    (payment,) = read_exported(spark, target, catalog.PAYMENTS).collect()
    content = Path(payment.source_file.removeprefix("file:")).read_bytes()
    expected_record = ["Y1", "O1", "2026-06-02 12:00:00", "cash", "paid", 11.01, "PKR"]
    assert content == csv_bytes([HEADERS["payments"], expected_record])


def test_failed_files_and_corrupt_lines_are_quarantined(spark, target):
    inbox = InboxBuilder()
    invalid_file_id = inbox.add(
        csv_bytes(
            with_cell_value(make_branch_sheets(), "orders", 1, "subtotal", "12,50")[
                "orders"
            ]
        ),
        "csv",
        "orders",
    )
    weather_file_id = inbox.add_lines(weather_line(), "", '{"cut": ')
    failed_df = scans.scan_typed_csv(
        inbox.frame(spark), catalog.ORDERS, f"{target}/failed"
    ).rejected
    assert collect_rows(failed_df) == [(invalid_file_id, 1, 1, "unreadable subtotal")]
    corrupt_df = scans.scan_landed_weather(inbox.frame(spark), target).rejected
    assert collect_rows(corrupt_df.select("file_id", "line_no", "corrupt_line")) == [
        (weather_file_id, 3, '{"cut": ')
    ]


def test_saved_audit_sorts_row_counts_by_table_name(spark, awkward_dir, target):
    run_audit(
        read_inputs(spark, awkward_dir, catalog.OPERATIONAL),
        catalog.FOREIGN_KEYS,
        target,
    )
    (audit_file,) = Path(*Table(spark, target).data_paths()).glob("*.json")
    names = [
        record["name"] for record in plain.parse_json_records(audit_file.read_bytes())
    ]
    assert (
        names[:4] == ["customers", "order_items", "orders", "payments"]
        and len(names) == 7
    )


@pytest.mark.parametrize("links", [0, 1])
def test_audit_counts_tables_without_foreign_key_relationships(
    spark, awkward_dir, target, links
):
    tables = read_inputs(
        spark, awkward_dir, (catalog.CUSTOMERS, catalog.ORDERS, catalog.STORES)
    )
    report_df = run_audit(tables, catalog.FOREIGN_KEYS[:links], target)
    expected_counts = [("row_count", name, df.count()) for name, df in tables.items()]
    assert_same_rows(report_df.filter("kind = 'row_count'"), expected_counts)
    assert report_df.filter("kind = 'orphans'").count() == links


def test_refresh_resumes_after_failure_and_supports_single_source_rerun(spark, target):
    def refresh(run_id, **dataframes):
        sources = [
            bronze.frame_source(name, df, origin=run_id)
            for name, df in dataframes.items()
        ]
        return bronze.ingest(spark, sources, target, run_id=run_id, at_once=1)

    def count_by_source():
        return [
            collect_rows(
                Table(spark, f"{target}/{name}")
                .read()
                .groupBy("_source_object")
                .count()
            )
            for name in "abc"
        ]

    old_df, new_df = spark.range(1), spark.range(2)
    refresh("old", a=old_df, b=old_df, c=old_df)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        refresh("new", a=new_df, b=make_failing_ids(spark), c=new_df)
    assert count_by_source() == [[("new", 2)], [("old", 1)], [("old", 1)]]
    refresh("new", a=new_df, b=new_df, c=new_df)
    manifest_df = refresh("fix", c=spark.range(3))
    assert count_by_source() == [[("new", 2)], [("new", 2)], [("fix", 3)]]
    assert Table(spark, f"{target}/a").version().number == 2
    assert_same_rows(
        manifest_df.select("table_name", "row_count"), [("a", 2), ("b", 2), ("c", 3)]
    )
    assert (
        Table(spark, f"{target}/c")
        .read()
        .select(*LINEAGE_COLUMNS)
        .dropna()
        .distinct()
        .count()
        == 1
    )


def test_verification_saves_all_failure_causes_before_raising(spark, target):
    valid_df = add_lineage(spark.range(2), "system", "object")
    tables = {
        "sound": valid_df,
        "doubled": valid_df.union(valid_df),
        "narrow": valid_df.drop("_ingestion_ts"),
        "blank": valid_df.withColumn(
            "_source_object", expr("if(id = 0, 'object', NULL)")
        ),
    }
    for name, df in tables.items():
        Table(spark, f"{target}/{name}").replace(df)
    assert bronze.verify_tables(spark, target, {"sound": 2}).first().overall_passed
    with pytest.raises(CheckFailed):
        bronze.verify_tables(spark, target, dict.fromkeys([*tables, "absent"], 2))
    report = Journal(spark, f"{target}/_verification").latest()
    assert not report["overall_passed"] and report["generated_at_utc"].endswith(
        "+00:00"
    )
    causes = [None, "count_mismatch", "missing_column", "null_lineage", "missing_table"]
    assert {entry["table_name"]: entry["cause"] for entry in report["tables"]} == dict(
        zip([*tables, "absent"], causes)
    )


def test_compare_content_detects_mismatches_despite_equal_row_counts(spark, target):
    schema = (
        "id int, same string, swapped string, padded string, emptied int, dropped int"
    )
    source_df = literal_frame(
        spark, [(1, None, "a", "x", 5, 0)] * 2 + [(2, "s", "b", "y", 6, 0)] * 2, schema
    )
    stored_df = literal_frame(
        spark, [(2, "s", "a", "y", 6, 0), (1, None, "b", "x ", None, 0)] * 2, schema
    )
    Table(spark, f"{target}/rows").replace(
        add_lineage(stored_df.drop("dropped"), "system", "object")
    )
    report_df = bronze.compare_content(
        spark, [bronze.frame_source("rows", source_df)], target
    )
    assert_same_rows(
        report_df.drop("table_name"),
        [
            ("id", 4, 4, True),
            ("same", 2, 2, True),
            ("swapped", 4, 4, False),
            ("padded", 4, 4, False),
            ("emptied", 4, 2, False),
            ("dropped", 4, None, False),
            ("*", 4, 4, False),
        ],
    )


def test_compare_content_detects_values_swapped_between_record_versions(spark, target):
    schema = "id int, version int, status string"
    source_df = literal_frame(spark, [(1, 1, "completed"), (1, 2, "returned")], schema)
    stored_df = literal_frame(spark, [(1, 1, "returned"), (1, 2, "completed")], schema)
    Table(spark, f"{target}/rows").replace(add_lineage(stored_df, "system", "object"))
    report_df = bronze.compare_content(
        spark, [bronze.frame_source("rows", source_df)], target
    )
    assert collect_rows(report_df.filter("NOT passed").select("column_name")) == [
        ("*",)
    ]


def test_pipeline_can_be_rerun_after_failure(spark, target):
    inbox = InboxBuilder()
    inbox.add_workbook(
        with_cell_value(
            make_branch_sheets(), "customers", 1, "join_date", datetime(2021, 1, 31)
        )
    )
    with fail_before_commit("bronze/payments"):
        run_pipeline(inbox.frame(spark), target)
    assert collect_rows(run_pipeline(inbox.frame(spark), target)) == [(1, None, 11, 2)]
    assert len(assert_files_match_manifest(spark, f"{target}/sources")) == 10
    product = Table(spark, f"{target}/bronze/products").read().first()
    assert (product.product_id, product._source_system) == ("007", "flat_file")
    assert Path(product._source_object.removeprefix("file:")).is_file()
    assert Journal(spark, f"{target}/bronze/_verification").latest()["overall_passed"]


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
def test_incremental_extraction_is_exactly_once_after_failure(spark, target, kind):
    timestamps = [
        None,
        *[datetime(2026, 6, 1, 0, 0, 0, micros) for micros in (1, 1, 2, 3)],
    ]
    table = Table(spark, target)

    def extract(source_row_count):
        source_df = literal_frame(
            spark, enumerate(timestamps[:source_row_count]), f"id int, changed {kind}"
        )
        return extract_changes(bronze.frame_source("rows", source_df), table, "changed")

    assert [extract(1), extract(1), extract(3)] == [1, 0, 2]
    with fail_before_commit(target):
        extract(4)
    assert [extract(5), extract(5)] == [2, 0]
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4]


def test_files_are_ingested_exactly_once_when_more_arrive_before_restart(spark, target):
    table = Table(spark, f"{target}/weather")
    log = Table(spark, f"{target}/log")
    inbox = InboxBuilder()
    inbox.add_lines(weather_line(), weather_line(), "corrupt")
    with fail_before_commit("log"):
        ingest_new_files(inbox.frame(spark), table, log)
    inbox.add_lines(weather_line(store_id="S2"))
    ingest_new_files(inbox.frame(spark), table, log)
    inbox.add_lines(weather_line(store_id="S2"))
    inbox.add_lines("corrupt")
    for _ in range(2):
        ingest_new_files(inbox.frame(spark), table, log)
    expected = [
        (1, "ingested", None, 2),
        (2, "ingested", None, 1),
        (3, "duplicate", 2, 0),
        (4, "empty", None, 0),
    ]
    assert_same_rows(
        log.read().select("file_id", "action", "duplicate_of", "rows_added"), expected
    )
    assert_same_rows(
        table.read().groupBy("_source_object").count(),
        [("inbox/1.jsonl", 2), ("inbox/2.jsonl", 1)],
    )
