"""Identity resolution: find customer accounts that likely belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    instr,
    least,
    length,
    levenshtein,
    lit,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
    when,
)

from tillhouse.catalog import CUSTOMERS
from tillhouse.functions.aggregates import zero_if_null, row_count, total
from tillhouse.functions.text import lower_ascii, phone_digits, trim_to_null
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import repartition_for_fan_out
from tillhouse.operators.joins import lookup_join, generate_pairs_by_block
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.sources.inputs import read_current, read_input
from tillhouse.workspace import materialize_with_metrics

# An email or phone shared by more accounts than this is treated as a placeholder entered at checkout.
MAX_ACCOUNTS_PER_CONTACT = 5


def build_contact_edges(
    customers: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Build an edge from each ``customer_id`` to the minimum ID (``least_id``) for each email or phone it shares."""
    email = lower_ascii(trim("email"))
    valid_email = when(instr(email, "@").between(2, length(email) - 1), email)
    # Emails contain an @ and phones only digits, so they can share a column without collisions.
    contact = explode(array(valid_email, phone_digits("phone"))).alias("contact")
    customer_contacts = customers.select("customer_id", contact).dropna().distinct()
    # Cap each contact at max_accounts + 1 rows: enough to detect a placeholder without skewing one task.
    contact_window = Window.partitionBy("contact")
    return (
        get_top_n_per_key(
            customer_contacts,
            ["contact"],
            ["customer_id"],
            max_accounts + 1,
            "holder_no",
        )
        .withColumns(
            {
                "accounts": F.max("holder_no").over(contact_window),
                "least_id": F.min("customer_id").over(contact_window),
            }
        )
        .filter(col("accounts").between(2, max_accounts))
        .select("customer_id", "least_id")
    )


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Assign each account to a cluster: its connected component in the graph of shared contacts."""
    members = connected_components(
        build_contact_edges(customers), "customer_id", "least_id"
    )
    members = members.toDF("customer_id", "cluster_id")
    non_root_counts = members.groupBy("cluster_id").agg(row_count().alias("others"))
    accounts = (
        customers.select("customer_id")
        .dropna()
        .distinct()
        .join(members, "customer_id", "left")
    )
    accounts = accounts.withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    cluster_size = (zero_if_null("others") + 1).alias("cluster_size")
    return lookup_join(accounts, non_root_counts, "cluster_id").select(
        "customer_id", "cluster_id", cluster_size
    )


def find_fuzzy_matches(customers: DataFrame) -> DataFrame:
    """Return pairs of current accounts in the same city whose full names are within edit distance 1.

    City is the blocking key, so accounts in different cities are never compared. Distinct names are
    matched first and then joined back to accounts, so the cost scales with the output size.
    """
    first_name, last_name, city = (
        lower_ascii(trim_to_null(name)) for name in ("first_name", "last_name", "city")
    )
    normalized = customers.select(
        "customer_id",
        city.alias("city"),
        concat(first_name, lit(" "), last_name).alias("name"),
    )
    normalized = normalized.dropna().withColumn(
        "name_id", unhex(sha2(to_json(struct("city", "name")), 256))
    )
    accounts, metrics = materialize_with_metrics(
        normalized, "named-accounts", letters=total(length("name"))
    )

    exact_matches = generate_pairs_by_block(
        accounts, ["name_id", "city"], "customer_id"
    )
    exact_matches = exact_matches.select(
        "first", "second", "city", lit(0).alias("distance")
    )

    pairs = find_names_one_edit_apart(
        repartition_for_fan_out(
            accounts.drop("customer_id").distinct(), ["name_id"], 2 * metrics["letters"]
        )
    )
    for side in ("first", "second"):
        side_accounts = accounts.select(
            "name_id", struct("customer_id", "city", "name")
        ).toDF(side, f"{side}_account")
        pairs = lookup_join(side_accounts, pairs, side, "inner")
    left = col("first_account")
    right = col("second_account")
    # Candidates were matched on hashes, so filter out the rare false positives from hash collisions.
    confirmed = pairs.filter(
        (left["city"] == right["city"])
        & (levenshtein(left["name"], right["name"], 1) == 1)
    )
    ids = left["customer_id"], right["customer_id"]
    fuzzy_matches = confirmed.select(least(*ids), greatest(*ids), left["city"], lit(1))
    return exact_matches.union(fuzzy_matches).toDF(
        "customer_a", "customer_b", "city", "distance"
    )


def find_names_one_edit_apart(names: DataFrame) -> DataFrame:
    """Return the ID pairs (``first``, ``second``) of names in the same city with edit distance 1.

    Each name gets a blocking key for every split into a prefix and a suffix with at most one character
    skipped between them. Two distinct names share a split if and only if they are one edit apart.

    A split's hash is the XOR of its prefix characters hashed by offset from the start and its suffix
    characters hashed by offset from the end. Advancing the split is therefore O(1) for any name length.
    """
    # The leading space is a sentinel for the split before the first character.
    chars = names.selectExpr(
        "name_id",
        "xxhash64(city) AS city",
        "length(name) + 1 AS length",
        "posexplode(split(' ' || name, '')) AS (place, letter)",
    )
    char_hashes = chars.selectExpr(
        "name_id",
        "place",
        "xxhash64(city, place, letter) AS in_head",
        "xxhash64(place - length, letter) AS in_tail",
    )
    running_window = (
        Window.partitionBy("name_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_hash = (
        bit_xor("in_tail")
        .over(full_window)
        .bitwiseXOR(expr("bit_xor(in_head ^ in_tail)").over(running_window))
    )
    # Never skip the sentinel: when the prefix is empty, only the sentinel's hash encodes the city.
    blocking_keys_sql = "stack(2, after, if(place > 0, after ^ in_head, NULL)) AS cut"
    blocking_keys = (
        char_hashes.withColumn("after", split_hash)
        .selectExpr("name_id", blocking_keys_sql)
        .dropna()
    )
    return (
        generate_pairs_by_block(blocking_keys, ["cut"], "name_id")
        .drop("cut")
        .distinct()
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by shared email or phone, so a customer with duplicate accounts is counted once."""
    return build_identity_clusters(read_input(spark, data_dir, CUSTOMERS))


def customer_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts by name and city, to catch those with no shared contact details."""
    return find_fuzzy_matches(
        read_current(spark, data_dir, CUSTOMERS, "first_name", "last_name", "city")
    )
