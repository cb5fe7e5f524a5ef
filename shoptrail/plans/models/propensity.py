"""Propensity models for session conversion and user retention."""

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    signed_in_user_id,
    has_session,
    is_order,
    is_payment,
    is_signed_in,
    action_type_counts,
)
from shoptrail.functions.times import DAY, MINUTE, floor_to, start_of_day
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sequences import filter_valid_times
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.plans.models import DEFAULT_TEST_FROM
from shoptrail.sources.scratch import materialize, materialize_with_metrics
from shoptrail.sources.tables import read_actions, read_users

_WEEK = 7 * DAY
_PROFILE_FEATURES = {
    "age": "if(age between 0 and 100, (age - 40) / 20, 0)",
    "female": "sex = 'female'",
    "male": "sex = 'male'",
}


def assign_train_test_split() -> Column:
    """Assign every fifth user id to `test` and the rest to `train`. Both splits are scored."""
    return F.expr("if(user_id % 5 = 0, 'test', 'train')")


def fit_and_score_logistic_regression(
    examples: DataFrame,
    key_column: str,
    label_column: str,
    features: Mapping[str, str],
    score_column: str,
) -> DataFrame:
    """Fit a logistic regression for the boolean `label_column` where `data_split` is train, and score every row.

    `features` maps names to SQL expressions, with nulls imputed as 0. Iteratively reweighted least squares
    converges in a few passes. If the label or all features are constant, every row gets the training base rate.
    """
    feature_exprs = [
        f"coalesce(double({sql}), 0D) as {name}" for name, sql in features.items()
    ]
    train_exprs = {
        name: f"if(data_split = 'train', double({name}), null)"
        for name in [label_column, *features]
    }
    dataset, metrics = materialize_with_metrics(
        examples.selectExpr(key_column, "data_split", label_column, *feature_exprs),
        rate=F.expr(f"coalesce(avg({train_exprs[label_column]}), 0D)"),
        **{
            name: F.expr(f"min({train_exprs[name]}) < max({train_exprs[name]})")
            for name in features
        },
    )
    nonconstant_features = [name for name in features if metrics[name]]
    probability = F.lit(metrics["rate"])
    if nonconstant_features and 0 < metrics["rate"] < 1:
        vectors = VectorAssembler(
            inputCols=nonconstant_features, outputCol="features"
        ).transform(dataset.filter("data_split = 'train'"))
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3
        )
        model = estimator.fit(
            vectors.selectExpr("features", f"double({label_column}) as label")
        )
        terms = [
            f"{float(weight)!r}D * {name}"
            for weight, name in zip(model.coefficients, nonconstant_features)
        ]
        probability = F.expr(
            f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))"
        )
    return dataset.select(
        key_column, "data_split", label_column, probability.alias(score_column)
    )


def session_order_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: str = DEFAULT_TEST_FROM,
    opening_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Predict the probability that each session contains an order from its early activity.

    Features use only the searches, clicks and views in the first `opening_seconds`, plus the profile
    of the user signed in during that window. The model trains on sessions that start before `test_from`.
    """
    actions = read_actions(spark, data_dir).filter(has_session())
    sessions = summarize_sessions(actions, F.max(is_order()).alias("has_order")).filter(
        "start_second is not null"
    )
    sessions = materialize(sessions.select("session_id", "start_second", "has_order"))
    early_activity = (
        lookup_join(
            filter_valid_times(actions.filter(~is_order() & ~is_payment())),
            sessions.drop("has_order"),
            "session_id",
        )
        .filter(F.col("second") <= F.col("start_second") + opening_seconds)
        .groupBy("session_id")
        .agg(
            F.min(signed_in_user_id()).alias("user_id"),
            F.count("*").alias("steps"),
            F.expr("max(second) - min(second) as seconds"),
            *action_type_counts(),
        )
    )
    with_profile = lookup_join(
        early_activity, read_users(spark, data_dir, "age", "sex"), "user_id", "left"
    )
    examples = sessions.join(with_profile, "session_id", "left")
    features = {
        "browsed": "steps > 0",
        "stayed": "steps > 1",
        "searched": "search_rows > 0",
        "clicked": "click_rows > 0",
        "signed_in": "user_id is not null",
        **{
            f"log_{name}": f"log1p({name})"
            for name in ("steps", "seconds", "search_rows", "click_rows")
        },
        **_PROFILE_FEATURES,
    }
    split = F.when(F.col("start_second") < start_of_day(test_from), "train").otherwise(
        "test"
    )
    return fit_and_score_logistic_regression(
        examples.withColumn("data_split", split),
        "session_id",
        "has_order",
        features,
        "order_score",
    )


def user_return_prediction(
    spark: SparkSession, data_dir: str, *, week_from: str = "2024-03-04"
) -> DataFrame:
    """Predict the probability that each user returns in the week starting on `week_from`.

    Features are the recency and frequency of activity before that date, plus the user's profile.
    """
    is_before_cutoff = F.col("idle") > 0
    session_days = (
        filter_valid_times(read_actions(spark, data_dir).filter(is_signed_in()))
        .filter(F.col("second") < start_of_day(week_from) + _WEEK)
        .groupBy("user_id", "session_id", floor_to(F.col("second"), DAY).alias("day"))
        .agg(
            F.count("*").alias("steps"),
            (start_of_day(week_from) - F.max("second")).alias("idle"),
            *action_type_counts(),
        )
    )
    user_days = session_days.groupBy("user_id", "day").agg(
        F.lit(1).alias("days"),
        F.count("session_id").alias("sessions"),
        F.sum("steps").alias("steps"),
        F.sum("order_rows").alias("orders"),
        F.min("idle").alias("idle"),
    )
    count_columns = ("days", "sessions", "steps", "orders")
    examples = (
        user_days.groupBy("user_id")
        .agg(
            F.max(~is_before_cutoff).alias("returned"),
            F.min(F.when(is_before_cutoff, F.col("idle") / DAY)).alias("idle_days"),
            *[
                F.sum(F.when(is_before_cutoff, F.col(name))).alias(name)
                for name in count_columns
            ],
        )
        .filter("days > 0")
        .join(read_users(spark, data_dir, "age", "sex"), "user_id", "left")
        .withColumn("data_split", assign_train_test_split())
    )
    features = {
        "idle_days": "least(idle_days, 30)",
        **{f"log_{name}": f"log1p({name})" for name in (*count_columns, "idle_days")},
        **_PROFILE_FEATURES,
    }
    return fit_and_score_logistic_regression(
        examples, "user_id", "returned", features, "return_score"
    )
