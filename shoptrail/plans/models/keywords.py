"""Classification of search keywords by the category clicked next."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import has_session, is_click, is_search, keyword
from shoptrail.functions.times import start_of_day
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sequences import fill_as_of, filter_valid_times
from shoptrail.plans.models import DEFAULT_TEST_FROM
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_actions

# Unicode letter or digit runs; ASCII letter runs, so accented variants still share tokens; and Han bigrams.
_TOKEN_PATTERNS = (r"([\p{L}\p{M}]+|\p{N}+)", r"([a-z]+)", r"(?=(\p{IsHan}{2}))")
# Pseudocount added to each token's total to down-weight rare tokens.
_SMOOTHING = 2


def label_searches(actions: DataFrame) -> DataFrame:
    """Return searches as `keyword`, `second` and an `examples` count, with the next clicked category as `label`.

    Ties within a second go to the smallest category id. Searches with no subsequent click are dropped.
    """
    events = (
        filter_valid_times(actions.filter(has_session() & (is_search() | is_click())))
        .groupBy("session_id", "second", keyword().alias("keyword"))
        .agg(
            F.count("*").alias("examples"),
            F.expr("~min(click_category_id) as inverted"),
        )
    )
    # `fill_as_of` breaks ties by the largest value, so the id is bitwise inverted to select the smallest.
    with_next_click = fill_as_of(events, ["session_id"], "inverted", look_ahead=True)
    searches = with_next_click.dropna(subset=["keyword", "inverted"])
    return searches.selectExpr("keyword", "second", "examples", "~inverted as label")


def keyword_category_classifier(
    spark: SparkSession, data_dir: str, *, test_from: str = DEFAULT_TEST_FROM
) -> DataFrame:
    """Predict the next clicked category from each keyword's text, training on searches before `test_from`.

    Prediction uses weighted token voting, so unseen keywords are classified by the tokens they share
    with known ones. Weights are squared category shares, so one discriminative token can outweigh
    several ambiguous ones. The model is a token-category table with no limit on vocabulary or classes.
    """
    is_training = F.col("second") < start_of_day(test_from)
    examples = materialize(
        label_searches(read_actions(spark, data_dir))
        .groupBy("keyword", "label")
        .agg(
            F.sum(F.when(is_training, F.col("examples")).otherwise(0)).alias(
                "train_examples"
            ),
            F.sum(F.when(is_training, 0).otherwise(F.col("examples"))).alias(
                "test_examples"
            ),
        )
        .withColumn("text", F.lower(F.trim("keyword")))
    )
    training = examples.filter("train_examples > 0")
    token_weights = materialize(
        training.withColumn("token", _explode_tokens())
        .groupBy("token", "label")
        .agg(F.sum("train_examples").alias("seen"))
        .withColumn(
            "share",
            F.col("seen")
            / (F.sum("seen").over(Window.partitionBy("token")) + _SMOOTHING),
        )
        .selectExpr("token", "label", "ceil(1e12 * share * share) as vote")
    )
    predictions = (
        lookup_join(
            examples.select("text").distinct().withColumn("token", _explode_tokens()),
            token_weights,
            "token",
        )
        .groupBy("text", "label")
        .agg(F.sum("vote").alias("vote"))
        .groupBy("text")
        .agg(F.expr("min_by(label, (-vote, label)) as prediction"))
    )
    label_counts = training.groupBy("label").agg(F.sum("train_examples").alias("seen"))
    majority_class = label_counts.orderBy(F.desc("seen"), "label").first()
    keywords = examples.groupBy("keyword", "text").agg(
        F.sum("train_examples").alias("train_examples"),
        F.sum("test_examples").alias("test_examples"),
    )
    return keywords.join(predictions, "text", "left").select(
        F.col("keyword").alias("search_keyword"),
        "train_examples",
        "test_examples",
        F.coalesce(
            "prediction", F.lit(majority_class.label if majority_class else None)
        ).alias("predicted_category_id"),
    )


def _explode_tokens() -> Column:
    token_arrays = [
        F.regexp_extract_all("text", F.lit(pattern), 1) for pattern in _TOKEN_PATTERNS
    ]
    return F.explode(
        F.array_distinct(F.concat(F.expr("array('=' || text)"), *token_arrays))
    )
