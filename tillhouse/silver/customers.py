"""Build the Silver customers table, with one standardised, valid row per account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when

from tillhouse.catalog import CUSTOMERS, LOYALTY_TIERS
from tillhouse.functions.text import lower_ascii, phone_digits, trim_to_null
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.rules import violated_rules
from tillhouse.sinks.quarantine import Verdicts, publish_or_quarantine, rows_without_id
from tillhouse.sources.inputs import read_input
from tillhouse.workspace import make_scratch_path


def standardise_customers(customers: DataFrame) -> DataFrame:
    """Trim strings, lowercase emails, reduce phone numbers to digits and normalise loyalty tier casing. Idempotent."""
    tier = trim_to_null("loyalty_tier")
    canonical_tiers = [
        when(lower_ascii(tier) == name.lower(), name) for name in LOYALTY_TIERS
    ]
    return customers.withColumns(
        {
            **{
                name: trim_to_null(name) for name in ("first_name", "last_name", "city")
            },
            "email": lower_ascii(trim_to_null("email")),
            "phone": phone_digits("phone"),
            "loyalty_tier": coalesce(*canonical_tiers, tier),
        }
    )


def publish_customers(customers: DataFrame, target: str) -> Verdicts:
    """Overwrite the Silver customers table, quarantining accounts that still violate a rule after standardisation."""
    checked_df = standardise_customers(
        get_latest_records(customers, CUSTOMERS)
    ).withColumn("reject_reason", violated_rules(CUSTOMERS.rules))
    missing_id_df = rows_without_id(customers, CUSTOMERS.key, "reject_reason")
    return publish_or_quarantine(
        checked_df, "reject_reason", target, CUSTOMERS.name, also_rejected=missing_id_df
    )


def silver_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return the accounts that are valid once deduplicated and standardised."""
    return publish_customers(
        read_input(spark, data_dir, CUSTOMERS),
        target or make_scratch_path(spark, "silver"),
    ).accepted
