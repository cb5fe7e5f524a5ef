"""Approximate quantiles and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_search
from shoptrail.functions.times import format_date
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.sources.tables import read_actions

PERCENTILES = [50, 90, 99]

# A quantile's rank error is at most the day's session count divided by this value.
_QUANTILE_ACCURACY = 2000


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of visit length and step length per start day."""
    measures = ["visit_length", "step_length"]
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        summarize_sessions(read_actions(spark, data_dir))
        .filter("start_second is not null")
        .groupBy(format_date(F.col("start_second")).alias("start_day"))
        .agg(
            F.count("*").alias("session_count"),
            *[
                F.percentile_approx(measure, probabilities, _QUANTILE_ACCURACY).alias(
                    measure
                )
                for measure in measures
            ],
        )
        .unpivot(["start_day", "session_count"], measures, "measure", "estimates")
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(PERCENTILES), "estimates")).alias(
                "percentile", "estimate"
            ),
        )
        .select("start_day", "measure", "percentile", "session_count", "estimate")
    )


def approx_heavy_keywords(
    spark: SparkSession, data_dir: str, *, one_search_in: int = 200
) -> DataFrame:
    """Return the keywords that account for at least `1 / one_search_in` of all searches, with their counts.

    The first pass finds candidates using a fixed number of counters per Spark task, with no false negatives.
    The second counts only those candidates, so the long tail of rare keywords is never shuffled.
    """
    searches = (
        read_actions(spark, data_dir).filter(is_search()).select("search_keyword")
    )
    num_counters = 2 * one_search_in
    candidates = searches.freqItems(["search_keyword"], 1 / num_counters).select(
        F.explode("search_keyword_freqItems").alias("candidate")
    )
    # There are at most `num_counters` candidates, which bounds the size of the broadcast and the window.
    return (
        searches.join(
            F.broadcast(candidates), F.expr("search_keyword = candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("search_keyword"))
        .agg(F.count("*").alias("count_estimate"))
        .withColumn(
            "total_searches", F.sum("count_estimate").over(Window.partitionBy())
        )
        .filter(F.col("count_estimate") * one_search_in >= F.col("total_searches"))
        .filter("search_keyword is not null")
    )
