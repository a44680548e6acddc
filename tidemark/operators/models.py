"""Models over the lifetime-value features: churn propensity and future revenue.

Both are Spark ML pipelines (categorical indexing and one-hot encoding, a
vector assembler and a distributed learner), so training data never leaves
the executors. Users whose id is divisible by five are held out from
training, and the held-out score quality is reported beside the scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import cents, from_cents

C = F.col

CATEGORICAL = ("account_tier", "company_size", "industry", "signup_source")
NUMERIC = (
    "total_subscriptions",
    "active_subscriptions",
    "current_mrr",
    "account_age_days",
    "total_active_days",
    "total_events",
    "avg_daily_events",
    "total_sub_events",
    "subscription_starts",
    "subscription_cancels",
    "subscription_churns",
    "total_revenue",
    "annualized_revenue",
)
HOLDOUT_MODULUS = 5


def _feature_stages(numeric: tuple[str, ...], categorical: tuple[str, ...] = CATEGORICAL) -> list:
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    return [
        StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, *encoded], outputCol="features", handleInvalid="keep"),
    ]


def _one_row_per_user(features: DataFrame) -> DataFrame:
    """Customer rows repeat for users with two billing customers; the rows are equal."""
    prepared = features.select("user_id", *CATEGORICAL, *[C(c).cast("double").alias(c) for c in NUMERIC])
    return prepared.dropDuplicates(["user_id"])


def churn_propensity(features: DataFrame, statuses: DataFrame, seed: int = 7) -> tuple[DataFrame, float | None]:
    """Score each user's likelihood of being churned; return (scores, held-out ROC AUC).

    ``statuses`` holds ``user_id`` and ``account_status``; the label is status
    ``churned``. The status and the active flag are not features.
    """
    data = (
        _one_row_per_user(features)
        .join(statuses.select("user_id", "account_status").dropDuplicates(["user_id"]), "user_id", "inner")
        .withColumn("label", (C("account_status") == F.lit("churned")).cast("double"))
        .withColumn("held_out", (C("user_id") % HOLDOUT_MODULUS) == 0)
    )
    learner = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=seed)
    model = Pipeline(stages=[*_feature_stages(NUMERIC), learner]).fit(data.filter(~C("held_out")))
    scored = model.transform(data).withColumn("churn_score", vector_to_array(C("probability"))[1])
    held = scored.filter(C("held_out"))
    auc = None
    if held.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(held)
    return scored.select("user_id", "churn_score", "held_out"), auc


PROFILE = ("company_size", "industry", "signup_source")
PAST = ("age_days", "active_days", "events", "starts", "stops", "mrr", "past_revenue")


def revenue_outlook(
    users: DataFrame, engagement: DataFrame, events: DataFrame, revenue: DataFrame, subs: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Per user that existed at ``cutoff``: what was known by then, and ``future_revenue`` from that day on.

    MRR at the cut-off is the sum of all lifecycle changes before it, so no
    later status enters the features. Users without a creation time count as
    existing, with an age of 0 days.
    """
    day = F.lit(cutoff)
    activity = engagement.filter(C("activity_date") < day).groupBy("user_id").agg(
        F.count_distinct("activity_date").alias("active_days"), F.sum("event_count").alias("events")
    )
    lifecycle = events.filter(C("event_date") < day).groupBy("user_id").agg(
        F.count_if(C("event_type") == "new").alias("starts"),
        F.count_if(C("event_type") != "new").alias("stops"),
        F.sum("mrr_change").alias("mrr"),
    )
    past = C("revenue_date") < day
    paid = revenue.groupBy("stripe_subscription_id").agg(
        F.sum(F.when(past, cents(C("net_revenue")))).alias("past_c"), F.sum(F.when(~past, cents(C("net_revenue")))).alias("future_c")
    )
    owners = subs.select("stripe_subscription_id", "user_id").distinct()
    earned = paid.join(owners, "stripe_subscription_id").groupBy("user_id").agg(F.sum("past_c").alias("past_c"), F.sum("future_c").alias("future_c"))
    known = users.filter(F.coalesce(C("created_at") < day, F.lit(True))).dropDuplicates(["user_id"])
    joined = known.join(activity, "user_id", "left").join(lifecycle, "user_id", "left").join(earned, "user_id", "left")
    numbers = {
        "age_days": F.coalesce(F.datediff(day, "created_at"), F.lit(0)),
        "past_revenue": from_cents(F.coalesce("past_c", F.lit(0))),
        "future_revenue": from_cents(F.coalesce("future_c", F.lit(0))),
    } | {c: F.coalesce(c, F.lit(0)) for c in ("active_days", "events", "starts", "stops", "mrr")}
    return joined.select("user_id", *PROFILE, *[c.cast("double").alias(n) for n, c in numbers.items()])


def revenue_model(outlook: DataFrame, current: DataFrame | None = None, seed: int = 7) -> tuple[DataFrame, float | None, float | None]:
    """Learn revenue after the cut-off of ``outlook`` and predict it for each user of ``current``, by default the same users.

    ``current`` is a ``revenue_outlook`` with a later cut-off, such as today;
    its predictions are for a period after that day as long as the one learned
    from. Its ``future_revenue`` is not read.

    A few accounts pay hundreds of times what others do, so the model learns
    the logarithm of revenue. Returns the predictions, the root mean squared
    error of that logarithm on held-out users, and the error of predicting the
    training mean for everyone.
    """
    data = outlook.withColumn("held_out", (C("user_id") % HOLDOUT_MODULUS) == 0).withColumn(
        "log_revenue", F.log1p(F.greatest("future_revenue", F.lit(0.0)))
    )
    training = data.filter(~C("held_out"))
    learner = GBTRegressor(featuresCol="features", labelCol="log_revenue", maxIter=20, maxDepth=4, seed=seed)
    model = Pipeline(stages=[*_feature_stages(PAST, PROFILE), learner]).fit(training)
    mean = training.agg(F.avg("log_revenue")).first()[0]
    error = F.sqrt(F.avg((C("log_revenue") - C("prediction")) ** 2))
    plain = F.sqrt(F.avg((C("log_revenue") - F.lit(mean)) ** 2))
    rmse, mean_rmse = model.transform(data.filter("held_out")).agg(error, plain).first()
    predicted = model.transform(outlook if current is None else current)
    return predicted.select("user_id", F.expm1("prediction").alias("predicted_revenue")), rmse, mean_rmse
