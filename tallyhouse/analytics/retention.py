"""Repeat purchase propensity scoring."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_diff,
    isnotnull,
    lit,
    log,
    log1p,
    median,
    when,
)

from tallyhouse.operators.selection import drop_null_keys
from tallyhouse.storage.scratch import checkpoint_table

# Unlike tenure or lifetime counts, these features do not grow just because the history gets longer.
_FEATURES = ("log_silence", "log_recent_days")
_RIDGE_PENALTY = 1e-3


def repeat_purchase_scores(
    sales: DataFrame, cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Score customers seen before ``cutoff`` on buying again within ``horizon_days`` of it.

    A logistic regression is trained on the window ending at the cutoff. The window matches the
    horizon, but is shortened if it would contain most purchases and leave too little training data.
    Odds from a shorter window are scaled up in proportion to the horizon. Sales on or after the
    cutoff are used only for the ``bought_again`` label, against which scores can be evaluated.
    """
    purchases = checkpoint_table(
        drop_null_keys(sales, ["sls_cust_id", "sls_order_dt"])
        .selectExpr("sls_cust_id AS customer_id", "sls_order_dt AS day")
        .distinct()
    )
    age_days = date_diff(lit(cutoff), "day")
    median_age_days = int(
        purchases.filter(age_days > 0).agg(median(age_days)).first()[0] or 1
    )
    window_days = min(median_age_days - 1, horizon_days) or horizon_days
    train_df = checkpoint_table(
        _build_feature_snapshot(
            purchases, cutoff - timedelta(days=window_days), window_days, window_days
        )
    )
    predictions = _fit_and_score(
        train_df, _build_feature_snapshot(purchases, cutoff, window_days, horizon_days)
    )
    prob = col("chance")
    score = prob * horizon_days / (prob * horizon_days + (1 - prob) * window_days)
    return predictions.select(
        "customer_id", "last_order_date", "bought_again", score.alias("score")
    )


def _build_feature_snapshot(
    purchases: DataFrame, snapshot_date: date, lookback_days: int, horizon_days: int
) -> DataFrame:
    """Build each customer's features from before ``snapshot_date`` and a repeat purchase label."""
    order_date = col("day")
    as_of = lit(snapshot_date)
    age_days = date_diff(as_of, order_date)
    return (
        purchases.groupBy("customer_id")
        .agg(
            F.max(when(age_days > 0, order_date)).alias("last_order_date"),
            log1p(count_if(age_days.between(1, lookback_days))).alias(
                "log_recent_days"
            ),
            bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter(isnotnull("last_order_date"))
        .withColumn("log_silence", log(date_diff(as_of, "last_order_date")))
    )


def _fit_and_score(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    # One synthetic row per class keeps the fit finite for any training set, even an empty one.
    synthetic_df = train_df.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label"), *(lit(0.0).alias(name) for name in _FEATURES)
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4, predictionCol="chance"
    )
    labelled_df = train_df.selectExpr(
        "double(bought_again) AS label", *_FEATURES
    ).union(synthetic_df)
    return regression.fit(assembler.transform(labelled_df)).transform(
        assembler.transform(scoring_df)
    )
