"""Exact data profiling: column statistics, daily volumes and event lateness."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    date_sub,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    to_date,
    when,
)

from tillhouse import catalog
from tillhouse.functions.aggregates import zero_if_null, row_count
from tillhouse.functions.conditions import first_matching_label, quote_identifier
from tillhouse.functions.times import hour_start, whole_seconds
from tillhouse.operators.frames import (
    literal_frame,
    row_counts,
    union_all,
    union_with_label,
)
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.keys import check_grain
from tillhouse.operators.latest import get_latest_records, get_top_n_per_key
from tillhouse.operators.ordered import OrderedGroups, running_max
from tillhouse.sources.inputs import read_input, read_inputs, read_response_log
from tillhouse.weather.records import GRAIN, array_size_or_zero, parse_payloads
from tillhouse.workspace import materialize

# Below this baseline, changes in a store's daily order count are treated as noise.
MIN_BASELINE_ORDERS = 4
LAG_LIMITS = {"behind_1m": "1 MINUTE", "behind_1h": "1 HOUR", "behind_1d": "24 HOURS"}


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null, exact distinct, top-value and blank counts, and its maximum string length.

    Each column is read once, and columns of the same type share a single value-count aggregation.
    """
    column_metadata = []
    unpivoted_by_type = defaultdict(list)
    for table, df in tables.items():
        columns_by_type = defaultdict(list)
        for column, dtype in df.dtypes:
            label = str(len(column_metadata))
            column_metadata.append((label, table, column, dtype == "string"))
            columns_by_type[dtype].append(col(quote_identifier(column)).alias(label))
        for dtype, columns in columns_by_type.items():
            unpivoted_by_type[dtype].append(df.unpivot([], columns, "label", "value"))
    value_counts = union_all(
        _count_values(union_all(dfs), dtype) for dtype, dfs in unpivoted_by_type.items()
    )
    profiles = value_counts.groupBy("label").agg(
        expr("sum(rows) AS row_count"),
        expr("sum(rows) FILTER (WHERE is_null) AS null_count"),
        expr("count_if(NOT is_null) AS distinct_count"),
        expr("max(rows) FILTER (WHERE NOT is_null) AS top_count"),
        expr("sum(rows) FILTER (WHERE trim(text) = '') AS blank_count"),
        expr("max(length(text)) AS max_length"),
    )
    metadata_df = literal_frame(
        spark,
        column_metadata,
        "label string, table_name string, column_name string, is_text boolean",
    )
    return metadata_df.join(profiles, "label", "left").select(
        "table_name",
        "column_name",
        *[
            zero_if_null(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count", "top_count")
        ],
        when(col("is_text"), zero_if_null("blank_count")).alias("blank_count"),
        "max_length",
    )


def _count_values(unpivoted_df: DataFrame, dtype: str) -> DataFrame:
    text_expr = "value" if dtype == "string" else "string(NULL)"
    counts = unpivoted_df.groupBy("label", "value").count()
    return counts.selectExpr(
        "label", "count AS rows", "value IS NULL AS is_null", f"{text_expr} AS text"
    )


def flag_daily_volumes(orders: DataFrame) -> DataFrame:
    """Flag each store's daily order count against the median for the same weekday over the previous four weeks."""
    store_window = Window.partitionBy("store_id")
    gap_fill_end = coalesce(
        date_sub(lead("day").over(store_window.orderBy("day")), 1), "day"
    )
    weekly_lags = [
        F.lag("order_count", days).over(store_window.orderBy("order_date"))
        for days in (7, 14, 21, 28)
    ]
    flag_conditions = {
        "normal": f"baseline < {MIN_BASELINE_ORDERS}",
        "low": "order_count * 3 < baseline",
        "high": "order_count >= baseline * 2",
    }
    return (
        orders_per_store_day(orders)
        .withColumn("last_day", gap_fill_end)
        .withColumn("order_date", explode(sequence("day", "last_day")))
        .withColumn("order_count", expr("if(order_date = day, orders, 0)"))
        .withColumn("earlier", sort_array(array(*weekly_lags)))
        .filter("earlier[0] IS NOT NULL")
        .selectExpr(
            "store_id",
            "order_date",
            "order_count",
            "(earlier[1] + earlier[2]) / 2 AS baseline",
        )
        .withColumn("flag", first_matching_label(flag_conditions, "normal"))
    )


def orders_per_store_day(orders: DataFrame) -> DataFrame:
    """Count distinct ``orders`` per store and ``day`` across all versions and statuses, omitting days with none."""
    dated_orders = orders.select(
        "store_id", to_date("order_ts").alias("day"), "order_id"
    ).dropna()
    return dated_orders.groupBy("store_id", "day").agg(
        count_distinct("order_id").alias("orders")
    )


def measure_lateness(events: DataFrame) -> DataFrame:
    """Count out-of-order events and compute the maximum arrival delay per store.

    Lag is measured from the latest event time seen so far; a watermark would drop events whose lag exceeds
    its threshold. Ties on arrival time are ordered by event time, so tied events never lag each other.
    """
    event_counts = (
        events.dropna(subset="event_ts")
        .groupBy("store_id", "received_ts", "event_ts")
        .count()
    )
    event_counts = event_counts.withColumn("hour", hour_start(col("received_ts")))
    arrival_groups = OrderedGroups(
        ["store_id"], ["received_ts", "event_ts"], piece="hour"
    )
    metric_conditions = {
        "row_count": "true",
        "early_rows": "received_ts < event_ts",
        **{
            name: f"newest_seen - event_ts > INTERVAL {lag}"
            for name, lag in LAG_LIMITS.items()
        },
    }
    return (
        arrival_groups.before(event_counts, newest_seen=running_max(col("event_ts")))
        .groupBy("store_id")
        .agg(
            *[
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            ],
            whole_seconds(F.max(col("received_ts") - col("event_ts"))).alias(
                "max_delay_seconds"
            ),
        )
    )


def stratified_sample(
    df: DataFrame, key: str, strata: Sequence[str], size: int, seed: str
) -> DataFrame:
    """Sample up to ``size`` rows per stratum, deterministically by key hash, and add their sampling ``weight``."""
    key_hash = sha2(concat(lit(seed), key), 256)
    sample_df = get_top_n_per_key(df, strata, [key_hash, key], size, "draw_no")
    sample_with_sizes = null_safe_join(
        sample_df, df.groupBy(*strata).agg(row_count().alias("stratum_size")), strata
    )
    return sample_with_sizes.withColumn(
        "weight", col("stratum_size") / least("stratum_size", lit(size))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and string length of every operational column, to help choose rules and keys."""
    return profile_columns(
        spark,
        {
            dataset.table: read_input(spark, data_dir, dataset)
            for dataset in catalog.OPERATIONAL
        },
    )


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily store volumes that suggest missing or duplicated orders when no expected count is available."""
    return flag_daily_volumes(read_input(spark, data_dir, catalog.ORDERS))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order cart events per store."""
    return measure_lateness(read_input(spark, data_dir, catalog.EVENT_DELIVERIES))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to ten current orders per store and status for manual review."""
    orders = read_input(spark, data_dir, catalog.ORDERS)
    latest_orders = get_latest_records(
        orders, catalog.ORDERS, "store_id", "status", "total_amount"
    )
    return stratified_sample(
        latest_orders, "order_id", ["store_id", "status"], size=10, seed="audit:"
    )


def weather_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the weather sample has one row per store and day."""
    return check_grain(read_input(spark, data_dir, catalog.WEATHER_SAMPLE), GRAIN)


def weather_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sources in the weather sample, sorted."""
    return (
        read_input(spark, data_dir, catalog.WEATHER_SAMPLE)
        .select("source")
        .dropna()
        .distinct()
        .orderBy("source")
    )


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source table, each weather response and all of each store's responses are non-empty.

    A store's ``n`` is the minimum day count across its responses, or 0 if its weather was never requested.
    """
    tables = read_inputs(
        spark, data_dir, (*catalog.OPERATIONAL, *catalog.MASTER, catalog.WEATHER_SAMPLE)
    )
    day_count = array_size_or_zero("daily.time").cast("bigint").alias("n")
    responses = parse_payloads(read_response_log(spark, data_dir)).select(
        "response_id", "store_id", day_count
    )
    responses = materialize(responses, "answer-sizes")
    stores = responses.unionByName(
        tables["stores"].select("store_id").dropna(), allowMissingColumns=True
    )
    counts_by_kind = {
        "table": row_counts(tables).toDF("name", "n"),
        "response": responses.selectExpr("string(response_id) AS name", "n"),
        "store_weather": stores.groupBy("store_id")
        .agg(zero_if_null(F.min("n")))
        .toDF("name", "n"),
    }
    return union_with_label(counts_by_kind, "kind").withColumn("passed", col("n") > 0)
