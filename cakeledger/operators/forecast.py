"""Weekly request volume: history and a trend forecast.

The weekly series has one row per week, so after the (distributed) grouping of
orders into requests and weeks everything here is tiny.  The model is a least-squares
line over the most recent training weeks, fitted with Spark's ``regr_slope`` and
``regr_intercept`` aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cakeledger.functions.columns import week_start
from cakeledger.operators.latest import latest_stored_orders

EPOCH_MONDAY = "1970-01-05"


def weekly_requests(orders: DataFrame) -> DataFrame:
    """Requests (orders sharing customer and pickup) per Monday of the UTC pickup date."""
    reqs = (latest_stored_orders(orders, ["customer_id", "pickup_date"])
            .filter(F.col("customer_id").isNotNull() & F.col("pickup_date").isNotNull())
            .select("customer_id", "pickup_date").distinct())
    return reqs.groupBy(week_start(F.to_date("pickup_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("actual_requests"))


def _week_index(c) -> F.Column:
    return (F.datediff(c, F.lit(EPOCH_MONDAY).cast("date")) / 7).cast("double")


def forecast_weeks(spark: SparkSession, weekly: DataFrame, train_before: dt.date, horizon: int) -> DataFrame:
    """Forecast ``horizon`` weeks from ``train_before`` using all weeks before it."""
    cut = F.lit(train_before.isoformat()).cast("date")
    recent = weekly.filter(F.col("week_start") < cut)
    fit = recent.agg(F.regr_slope("actual_requests", _week_index(F.col("week_start"))).alias("slope"),
                     F.regr_intercept("actual_requests", _week_index(F.col("week_start"))).alias("intercept"),
                     F.avg("actual_requests").alias("level")).first()
    weeks = spark.range(horizon).select(F.date_add(cut, (F.col("id") * 7).cast("int")).alias("week_start"))
    # The fitted model is three numbers; it travels as literals.
    if fit["slope"] is not None and fit["intercept"] is not None:
        predicted = F.lit(fit["intercept"]) + F.lit(fit["slope"]) * _week_index(F.col("week_start"))
    else:
        predicted = F.lit(fit["level"] if fit["level"] is not None else 0.0)
    return (weeks
            .select("week_start", F.greatest(predicted.cast("double"), F.lit(0.0)).alias("predicted_requests"))
            .join(weekly, "week_start", "left")
            .select("week_start", "predicted_requests",
                    F.coalesce("actual_requests", F.lit(0)).cast("bigint").alias("actual_requests")))
