"""Forecast daily orders per store from baseline demand, weekday and rainfall.

The model is a Poisson regression with a log link: expected orders are the store's baseline times a
weekday and rainfall factor shared by all stores. Both features are categorical, so the regression
is fitted to one aggregated row per combination, regardless of the number of stores and days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    log,
    sequence,
    when,
)

from tillhouse.catalog import ORDERS, WEATHER_SAMPLE
from tillhouse.functions.aggregates import total
from tillhouse.functions.times import Period, date_literal
from tillhouse.models.training import DEFAULT_CUTOFF, weighted_sum_sql
from tillhouse.operators.frames import repartition_for_fan_out
from tillhouse.operators.joins import flag_matched_keys
from tillhouse.quality.profiles import orders_per_store_day
from tillhouse.sources.inputs import read_input_list
from tillhouse.weather.records import get_sample_daily_max
from tillhouse.workspace import materialize, materialize_with_metrics

# Cumulative rainfall thresholds, each with its own indicator feature.
RAIN_STEPS_MM = (1, 5, 8, 12, 20)
_FEATURES = (
    *(f"int(dayofweek(day) = {weekday})" for weekday in range(2, 8)),
    *(f"int(coalesce(rain, 0) >= {threshold})" for threshold in RAIN_STEPS_MM),
    "int(rain IS NULL)",
)
_L2_PENALTY = 1e-4
_DAYS_PER_TASK = 500_000


def forecast_demand(
    orders: DataFrame, sample: DataFrame, cutoff: date = DEFAULT_CUTOFF, days: int = 30
) -> DataFrame:
    """Return predicted and actual orders for ``days`` days from ``cutoff``, for each store with an earlier order."""
    is_training = col("day") < date_literal(cutoff)
    store_window = Window.partitionBy("store_id")
    store_days = materialize(
        _build_daily_store_features(
            orders, sample, Period(cutoff, cutoff + timedelta(days - 1))
        ),
        "store-days",
    )
    store_days = store_days.withColumn(
        "factor", _fit_demand_factor(store_days.filter(is_training))
    )
    order_sum, factor_sum = (
        F.sum(when(is_training, col(name))).over(store_window)
        for name in ("orders", "factor")
    )
    predictions = store_days.withColumn(
        "predicted_orders", order_sum / factor_sum * col("factor")
    ).filter(~is_training)
    return predictions.selectExpr(
        "store_id",
        "day AS forecast_date",
        "orders AS actual_orders",
        "predicted_orders",
    )


def _fit_demand_factor(history: DataFrame) -> Column:
    """Fit the weekday and rainfall multiplier shared by all stores and return it as a column expression."""
    with_baseline = history.withColumn(
        "usual", avg("orders").over(Window.partitionBy("store_id"))
    )
    feature_groups = with_baseline.groupBy(
        expr(f"array({', '.join(_FEATURES)})").alias("conditions")
    )
    feature_groups = feature_groups.agg(
        F.sum("orders").alias("label"), log(F.sum("usual")).alias("offset")
    )
    feature_groups, metrics = materialize_with_metrics(feature_groups, "demand-cells")
    if metrics["rows"] < 2:
        return lit(1.0)
    regression = GeneralizedLinearRegression(
        family="poisson", offsetCol="offset", regParam=_L2_PENALTY, tol=1e-4
    )
    weights = regression.fit(
        feature_groups.withColumn("features", array_to_vector("conditions"))
    ).coefficients
    return expr(f"exp({weighted_sum_sql(weights, _FEATURES)})")


def _build_daily_store_features(
    orders: DataFrame, sample: DataFrame, forecast_period: Period
) -> DataFrame:
    """Return each store's ``orders`` and ``rain`` for chain-wide trading days since its first order, plus forecast days."""
    first_day = date_literal(forecast_period.start)
    last_day = date_literal(forecast_period.end)
    demand = materialize(orders_per_store_day(orders), "demand")
    history = demand.filter(col("day") < first_day)
    opening_dates = history.groupBy("store_id").agg(F.min("day").alias("opened"))
    opening_dates, metrics = materialize_with_metrics(
        opening_dates, "openings", days=total(datediff(last_day, "opened") + 1)
    )
    opening_dates = repartition_for_fan_out(
        opening_dates, ["store_id"], metrics["days"], _DAYS_PER_TASK
    )
    date_spine = opening_dates.select(
        "store_id", explode(sequence("opened", last_day)).alias("day")
    )
    # Limit history to trading days so one very old order cannot add years of zero-order days to its store.
    date_spine = flag_matched_keys(date_spine, "day", history, "day", "trading")
    date_spine = date_spine.filter(col("trading") | forecast_period.covers(col("day")))
    rainfall = get_sample_daily_max(sample, "rainfall_mm").toDF(
        "store_id", "day", "rain"
    )
    # Union instead of join: store-day rows compress so well that a join would underestimate them and load them in one task.
    facts = date_spine.unionByName(demand, allowMissingColumns=True).unionByName(
        rainfall, allowMissingColumns=True
    )
    store_days = repartition_for_fan_out(
        facts, ["store_id", "day"], metrics["days"], _DAYS_PER_TASK
    ).groupBy("store_id", "day")
    store_days = store_days.agg(
        total("orders").alias("orders"),
        F.max("rain").alias("rain"),
        count("trading").alias("listed"),
    )
    return store_days.filter("listed > 0").drop("listed")


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily September orders from earlier months, for staffing and inventory planning."""
    return forecast_demand(*read_input_list(spark, data_dir, ORDERS, WEATHER_SAMPLE))
