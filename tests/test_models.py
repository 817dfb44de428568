"""Test that models outperform simple baselines on holdout dates and return complete results for edge-case data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    spark_partition_id,
    to_date,
    when,
    xxhash64,
)

from tests.support.compare import assert_same_rows, run_sql
from tests.support.sessions import get_max_operator_rows
from tests.support.tables import make_dataframe
from tillhouse.catalog import ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, WEATHER_SAMPLE
from tillhouse.functions.times import Period
from tillhouse.gold.sql import CUSTOMER_ACTIVITY
from tillhouse.models import anomalies, demand, recommendations, returns, segments
from tillhouse.operators.frames import literal_frame
from tillhouse.sources.inputs import read_current, read_input_list
from tillhouse.sql_terms import COMPLETED_ORDERS, breaks_row_rule, current

SEPTEMBER = date(2026, 9, 1)


def test_forecast_outperforms_per_store_trailing_mean(spark, data_dir):
    query = """SELECT store_id, order_ts::DATE, count(DISTINCT order_id) FROM shop_orders
                   WHERE order_id NOTNULL AND store_id NOTNULL AND order_ts NOTNULL GROUP BY ALL"""
    order_counts = Counter(
        {(store, day): count for store, day, count in run_sql(data_dir, query)[1]}
    )
    stores = {store for store, day in order_counts if day < SEPTEMBER}
    days = [SEPTEMBER + timedelta(offset) for offset in range(30)]
    rows = demand.store_demand_forecast(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(store, day, order_counts[store, day]) for store in stores for day in days],
    )
    actual, predicted = np.array([row[2:] for row in rows], dtype=float).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if actual.sum() >= 1000:
        trailing_means = {
            store: np.mean(
                [order_counts[store, SEPTEMBER - timedelta(n)] for n in range(1, 29)]
            )
            for store in stores
        }
        baseline = np.array([trailing_means[row.store_id] for row in rows])
        assert np.linalg.norm(actual - predicted) <= 0.9 * np.linalg.norm(
            actual - baseline
        )


def test_forecast_does_not_leak_holdout_orders(spark, awkward_dir):
    orders_df, weather_df = read_input_list(spark, awkward_dir, ORDERS, WEATHER_SAMPLE)
    train_only_forecast_df = demand.forecast_demand(
        orders_df.filter(to_date("order_ts") < str(SEPTEMBER)), weather_df
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual_orders"),
        demand.forecast_demand(orders_df, weather_df).drop("actual_orders"),
    )


def test_daily_store_features_are_partitioned_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(demand, "_DAYS_PER_TASK", 200, raising=False)
    orders = (
        {"order_id": str(i), "store_id": str(i), "order_ts": datetime(2026, 8, 1)}
        for i in range(100)
    )
    september = Period(SEPTEMBER, date(2026, 9, 30))
    features_df = demand._build_daily_store_features(
        make_dataframe(spark, ORDERS, *orders),
        make_dataframe(spark, WEATHER_SAMPLE),
        september,
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in features_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 3_100 and max(partition_sizes.values()) <= 400


def test_returned_orders_have_higher_risk_scores(spark, data_dir):
    query = f"""SELECT order_id, status = 'returned' FROM {current("shop_orders")}
                    WHERE status IN ('completed', 'returned') AND order_ts >= '{SEPTEMBER}'"""
    rows = returns.return_risk_scores(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], run_sql(data_dir, query)[1])
    risk = np.array([row.risk for row in rows])
    returned = np.array([row.returned for row in rows])
    assert ((risk >= 0) & (risk <= 1)).all()
    if min(returned.sum(), (~returned).sum()) >= 100:
        assert (np.sign(risk[returned, None] - risk[~returned]).mean() + 1) / 2 >= 0.66
        assert abs(risk.mean() - returned.mean()) <= 0.03


def test_return_risk_is_low_without_historical_returns(spark, awkward_dir):
    orders_df, *other_dfs = (
        read_current(spark, awkward_dir, dataset)
        for dataset in (ORDERS, ORDER_ITEMS, PRODUCTS)
    )
    risks = {
        row.risk
        for row in returns.score_return_risk(
            orders_df.filter("status = 'completed'"), *other_dfs
        ).collect()
    }
    assert len(risks) == 1 and 0 < risks.pop() < 0.05


def test_return_risk_distinguishes_high_cardinality_categories(spark):
    def make_order(i):
        order_ts = datetime(2026, 9 if i >= 1_000 else 8, 1)
        return {
            "order_id": str(i),
            "order_ts": order_ts,
            "status": "returned" if i % 2 else "completed",
        }

    order_items = [
        {"order_item_id": str(i), "order_id": str(i), "product_id": str(i % 200)}
        for i in range(1_200)
    ]
    products_df = make_dataframe(
        spark,
        PRODUCTS,
        *({"product_id": str(i), "category": f"kind {i}"} for i in range(200)),
    )
    orders_df = make_dataframe(spark, ORDERS, *map(make_order, range(1_200)))
    rows = returns.score_return_risk(
        orders_df, make_dataframe(spark, ORDER_ITEMS, *order_items), products_df
    ).collect()
    assert len(rows) == 200 and all(row.returned == (row.risk > 0.5) for row in rows)


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(5)
    samples = zip(rng.zipf(1.5, 4_000) % 40, rng.zipf(1.1, 4_000) % 1_300)
    purchases = {(f"C{customer}", f"P{product:04d}") for customer, product in samples}
    buyer_counts = Counter(product for _, product in purchases)
    ranked = sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product))
    families = {product: int(product[1:]) % 9 for product in ranked}
    family_totals = Counter(families[product] for _, product in purchases)
    customer_family_counts = Counter(
        (customer, families[p]) for customer, p in purchases
    )

    def get_top_products(customer):
        def score(product):
            return buyer_counts[product] * (
                customer_family_counts[customer, families[product]]
                / family_totals[families[product]]
                + 10 / len(purchases)
            )

        unpurchased = sorted(
            (product for product in ranked if (customer, product) not in purchases),
            key=lambda p: (-score(p), p),
        )
        return [
            (customer, rank, product) for rank, product in enumerate(unpurchased[:5], 1)
        ]

    rows = [
        (product, buyer_counts[product], rank, families[product])
        for rank, product in enumerate(ranked, 1)
    ]
    products_df = literal_frame(
        spark, rows, "product_id string, buyers bigint, place bigint, family int"
    )
    purchases_df = literal_frame(
        spark, purchases, "customer_id string, product_id string"
    )
    expected = [
        row
        for customer in {customer for customer, _ in purchases}
        for row in get_top_products(customer)
    ]
    assert_same_rows(
        recommendations.rank_unpurchased_products(
            purchases_df, len(purchases), products_df, 5, 10
        ),
        expected,
    )


def test_recommendations_prune_candidates_that_cannot_reach_top_k(spark):
    rows = [(f"P{i:03d}", 1_000 - i, i + 1, i % 20) for i in range(600)]
    products_df = literal_frame(
        spark, rows, "product_id string, buyers bigint, place bigint, family int"
    )
    purchases = [
        (f"C{customer}", f"P{customer * 20 + family:03d}")
        for customer in range(30)
        for family in range(20)
    ]
    purchases_df = literal_frame(
        spark, purchases, "customer_id string, product_id string"
    )
    recommendations_df = recommendations.rank_unpurchased_products(
        purchases_df, len(purchases), products_df, 10, 10
    )
    unpruned_row_count = len(purchases) * (1 + 10)
    assert get_max_operator_rows(recommendations_df) < unpruned_row_count / 2
    assert recommendations_df.count() == 300


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    rows = segments.customer_segments(spark, data_dir).collect()
    query = f"SELECT customer_id, order_count, greatest(spend, 0), recency_days FROM ({CUSTOMER_ACTIVITY})"
    assert_same_rows([row[:4] for row in rows], run_sql(data_dir, query)[1])
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})
    points, labels = np.log1p(
        np.array([row[1:4] for row in rows], dtype=float)
    ), np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    if len(np.unique(points, axis=0)) >= 100:
        points = (points - points.mean(0)) / points.std(0)
        distances = np.stack(
            [
                ((points - points[labels == label].mean(0)) ** 2).sum(1)
                for label in range(5)
            ],
            1,
        )
        assert distances[np.arange(len(rows)), labels].sum() <= 0.35 * (points**2).sum()
        assert (distances.argmin(1) == labels).mean() >= 0.97


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    query = f"""SELECT DISTINCT customer_id, product_id, order_ts < '{SEPTEMBER}'
                    FROM {COMPLETED_ORDERS} JOIN {current("order_items")} USING (order_id)
                    WHERE customer_id NOTNULL AND product_id NOTNULL AND order_ts NOTNULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    for customer, product, is_training in run_sql(data_dir, query)[1]:
        (train if is_training else holdout)[customer].add(product)
    for customer, rank, product in recommendations.product_recommendations(
        spark, data_dir
    ).collect():
        assert product not in recommended[customer]
        recommended[customer][product] = rank
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    assert set(recommended) <= set(train)
    evaluated_count = hits = baseline_hits = 0
    for customer, purchased in train.items():
        unpurchased = [product for product in best_sellers if product not in purchased]
        assert sorted(recommended[customer].values()) == list(
            range(1, min(10, len(unpurchased)) + 1)
        )
        assert set(recommended[customer]) <= set(unpurchased)
        evaluated_count += bool(holdout[customer] - purchased)
        hits += not holdout[customer].isdisjoint(recommended[customer])
        baseline_hits += not holdout[customer].isdisjoint(unpurchased[:10])
    assert evaluated_count < 300 or hits > 1.1 * baseline_hits


def test_anomaly_ranking_covers_exactly_the_valid_orders(spark, data_dir):
    rows = sorted(
        anomalies.order_anomaly_scores(spark, data_dir).collect(),
        key=lambda row: row.anomaly_rank,
    )
    valid_orders_query = f"SELECT order_id FROM {current('shop_orders')} WHERE NOT {breaks_row_rule('shop_orders')}"
    assert_same_rows(
        [row[:1] for row in rows], run_sql(data_dir, valid_orders_query)[1]
    )
    assert [row.anomaly_rank for row in rows] == list(range(1, len(rows) + 1))
    assert (np.diff([row.anomaly_score for row in rows]) <= 0).all()


@pytest.mark.parametrize("slipped", ["total_amount", "tax_amount"])
def test_misplaced_decimal_point_ranks_among_top_anomalies(spark, sample_dir, slipped):
    orders_df, *other_dfs = (
        read_current(spark, sample_dir, dataset)
        for dataset in (ORDERS, ORDER_ITEMS, PAYMENTS)
    )
    is_injected = pmod(xxhash64("order_id"), lit(500)) == 0
    corrupted_amount = when(
        is_injected, (col(slipped) * 100).try_cast("decimal(14,2)")
    ).otherwise(col(slipped))
    scored_df = anomalies.score_anomalies(
        orders_df.withColumn(slipped, corrupted_amount), *other_dfs
    )
    ranks = [row.anomaly_rank for row in scored_df.filter(is_injected).collect()]
    assert len(ranks) >= 5 and np.median(ranks) <= 0.02 * scored_df.count()


@pytest.mark.parametrize(
    "model",
    [
        demand.store_demand_forecast,
        returns.return_risk_scores,
        segments.customer_segments,
        recommendations.product_recommendations,
        anomalies.order_anomaly_scores,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []
