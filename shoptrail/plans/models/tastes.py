"""Age estimation and recommendations based on users' category preferences."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click, is_signed_in
from shoptrail.functions.times import start_of_day
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.sequences import filter_valid_times
from shoptrail.plans.models import DEFAULT_TEST_FROM
from shoptrail.plans.models.propensity import assign_train_test_split
from shoptrail.sources.scratch import materialize, materialize_with_metrics
from shoptrail.sources.tables import read_actions, read_users

# Ridge penalty in units of users: a category needs about this many users to affect an estimate.
_RIDGE_PENALTY = 2.0


def compute_user_preferences(actions: DataFrame) -> DataFrame:
    """Return each signed-in user's clicked `categories`, plus `terms` with each category repeated by weight.

    Click counts are log-scaled, so even a bot's `terms` array is not much longer than the category catalogue.
    """
    clicks = (
        actions.filter(is_click() & is_signed_in())
        .groupBy("user_id", "click_category_id")
        .count()
    )
    return (
        clicks.repartition("user_id")
        .groupBy("user_id")
        .agg(
            F.collect_list("click_category_id").alias("categories"),
            F.expr(
                "flatten(collect_list(array_repeat(string(click_category_id), 1 + int(log2(count))))) as terms"
            ),
        )
    )


def user_age_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ages of users in the user table by ridge regression on their clicked categories.

    A missing age passes every age filter, so an imputed age is preferable. Ages outside 0 to 100
    are treated as missing.
    """
    preferences = compute_user_preferences(read_actions(spark, data_dir)).drop(
        "categories"
    )
    ages = read_users(spark, data_dir, "age").selectExpr(
        "user_id", "if(age between 0 and 100, age, null) as known_age"
    )
    split = F.when(F.isnull("known_age"), "missing").otherwise(
        assign_train_test_split()
    )
    training_age = F.expr("if(data_split = 'train', known_age, null)")
    users, metrics = materialize_with_metrics(
        preferences.join(ages, "user_id").withColumn("data_split", split),
        users=F.count(training_age),
        mean=F.coalesce(F.avg(training_age), F.lit(50.0)),
        spread=F.stddev_pop(training_age),
    )
    if metrics["spread"]:
        vectors = _vectorize_preferences(users, users.filter("data_split = 'train'"))
        # Rescale the penalty because Spark averages the loss and scales the label by its standard deviation.
        penalty = _RIDGE_PENALTY * metrics["spread"] / metrics["users"]
        estimator = LinearRegression(
            labelCol="known_age",
            regParam=penalty,
            standardization=False,
            solver="l-bfgs",
        )
        predictions = estimator.fit(vectors.filter("data_split = 'train'")).transform(
            vectors
        )
    else:
        predictions = users.withColumn("prediction", F.lit(metrics["mean"]))
    clamped_age = "greatest(0D, least(100D, prediction)) as estimated_age"
    return predictions.selectExpr("user_id", "data_split", "known_age", clamped_age)


def user_category_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: str = DEFAULT_TEST_FROM,
    slots: int = 10,
    segments: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Recommend to each user the unclicked categories that are most popular among similar users.

    Users are segmented by k-means on clicks before `test_from`, and a category's `score` is the share
    of the segment that clicked it. For a user who clicked n categories, only the segment's top
    n + `slots` are candidates, which avoids scoring every user against the whole catalogue.
    """
    history = filter_valid_times(read_actions(spark, data_dir)).filter(
        F.col("second") < start_of_day(test_from)
    )
    preferences, metrics = materialize_with_metrics(
        compute_user_preferences(history).sortWithinPartitions("user_id"),
        users=F.count("*"),
    )
    if metrics["users"]:
        vectors = _vectorize_preferences(preferences, preferences)
        estimator = KMeans(
            k=segments, seed=seed, maxIter=10, solver="row", predictionCol="segment"
        )
        segmented = estimator.fit(vectors).transform(vectors)
    else:
        segmented = preferences.withColumn("segment", F.lit(0))
    users = materialize(segmented.select("user_id", "segment", "categories"))
    clicked = users.select(
        "user_id", "segment", F.explode("categories").alias("category_id")
    )

    # Encode (rank, segment) as a single join key.
    join_key = F.col("place") * segments + F.col("segment")
    segment_rankings = materialize(
        _rank_categories_by_segment(users, clicked).select(
            join_key.alias("shelf"), "category_id", "score"
        )
    )
    candidate_ranks = users.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.size("categories") + slots))
    )
    candidates = lookup_join(
        candidate_ranks.select("user_id", join_key.alias("shelf")),
        segment_rankings,
        "shelf",
    )
    unclicked = candidates.join(clicked, ["user_id", "category_id"], "left_anti")
    recommendations = top_per_group(unclicked, ["user_id"], ["shelf"], slots, "slot")
    return recommendations.select("user_id", "slot", "category_id", "score")


def _vectorize_preferences(preferences: DataFrame, training: DataFrame) -> DataFrame:
    """Add `features`: an L2-normalized sparse vector over all categories in `training`."""
    vocab_size = training.select(F.explode("terms")).distinct().count()
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="counts", vocabSize=vocab_size
    ).fit(training)
    return Normalizer(inputCol="counts", outputCol="features").transform(
        vectorizer.transform(preferences)
    )


def _rank_categories_by_segment(users: DataFrame, clicked: DataFrame) -> DataFrame:
    """Compute each category's `score` and rank (`place`) within each segment.

    Scores are smoothed with one average user per segment, so its unclicked categories rank by global popularity.
    """
    segment_sizes = dict(users.groupBy("segment").count().collect()) or {0: 1}
    popularity = f"count(*) / {sum(segment_sizes.values())}"
    scores = [
        f"{segment}, (count_if(segment = {segment}) + {popularity}) / {size + 1}"
        for segment, size in segment_sizes.items()
    ]
    return (
        clicked.groupBy("category_id")
        .agg(F.expr(f"map({', '.join(scores)}) as scores"))
        .select("category_id", F.explode("scores").alias("segment", "score"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("segment").orderBy(F.desc("score"), "category_id")
            ),
        )
    )
