"""Report the individual records that cause a delivery to be rejected, so the sender knows what to fix."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tillhouse import catalog
from tillhouse.functions.aggregates import row_count
from tillhouse.functions.conditions import all_matching_labels, quote_identifier
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import FOREIGN_KEY, PRIMARY_KEY
from tillhouse.plans.load import check_records, typed_deliveries
from tillhouse.schema import Dataset, Relationship
from tillhouse.sources.csv import ERROR_COLUMN
from tillhouse.sources.inputs import read_delivered_files

_FILE_KEYS = ["delivery_id", "file_id"]


def find_invalid_records(
    files: DataFrame, datasets: Sequence[Dataset], relationships: Sequence[Relationship]
) -> DataFrame:
    """Return delivered CSV records with type, rule or key violations, along with their file position and ``faults``.

    Unlike a load, this doesn't stop at a delivery's first invalid dataset. Keys are checked within each delivery.
    """
    checked_tables = check_records(
        typed_deliveries(files, datasets, _FILE_KEYS), datasets
    )
    return union_with_label(
        {
            dataset.name: _find_violations(checked_tables, dataset, relationships)
            for dataset in datasets
        },
        "dataset",
    )


def _find_violations(
    checked_tables: Mapping[str, DataFrame],
    dataset: Dataset,
    relationships: Sequence[Relationship],
) -> DataFrame:
    records = checked_tables[dataset.name]
    key_columns = ["delivery_id", dataset.key]
    duplicate_keys = (
        records.groupBy(*key_columns)
        .agg((row_count() > 1).alias("_repeated"))
        .filter("_repeated")
    )
    records = lookup_join(records, duplicate_keys, key_columns)
    key_violations = {
        f"{dataset.key}:{PRIMARY_KEY}": f"{quote_identifier(dataset.key)} IS NULL OR _repeated"
    }
    for fk in relationships:
        if fk.child.name == dataset.name:
            parent_keys = checked_tables[fk.parent.name].select(
                "delivery_id", col(fk.parent.key).alias(fk.column)
            )
            records = lookup_join(
                records,
                parent_keys.distinct().withColumn(fk.name, lit(True)),
                parent_keys.columns,
            )
            key_violations[f"{fk.column}:{FOREIGN_KEY}"] = (
                f"{quote_identifier(fk.column)} IS NOT NULL AND {fk.name} IS NULL"
            )
    violations = concat_ws(
        ",", ERROR_COLUMN, all_matching_labels(key_violations)
    ).alias("faults")
    return records.select(
        *_FILE_KEYS, "record_no", col(dataset.key).alias("row_id"), violations
    ).filter("faults != ''")


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that cause rejections in the constrained load, identified by file and record number."""
    return find_invalid_records(
        read_delivered_files(spark, data_dir), catalog.OPERATIONAL, catalog.FOREIGN_KEYS
    )
