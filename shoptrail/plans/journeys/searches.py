"""Reports on search behavior and search-to-order attribution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.frames import with_column_no_inline
from shoptrail.functions.actions import has_session, is_order, is_search, keyword
from shoptrail.functions.numbers import id_count
from shoptrail.functions.times import MINUTE
from shoptrail.operators.categories import LEADERBOARD_SIZE
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.sequences import (
    fill_as_of,
    session_steps,
    filter_valid_times,
    with_next_step,
)
from shoptrail.operators.spelling import find_fuzzy_matches
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_actions


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, sessions and sessions with an order for each search term.

    A term is a normalized keyword: lowercased and trimmed, with runs of spaces and tabs collapsed to one space.
    """
    actions = read_actions(spark, data_dir)
    order_sessions = (
        actions.filter(has_session() & is_order())
        .select("session_id", F.lit(True).alias("ordered"))
        .distinct()
    )
    searches = lookup_join(
        actions.filter(is_search()).select("session_id", "search_keyword"),
        order_sessions,
        "session_id",
        "left",
    )
    return (
        with_column_no_inline(searches, "term", _normalize_search_keyword())
        .filter("term <> ''")
        .groupBy("term", "session_id", "ordered")
        .count()
        .groupBy("term")
        .agg(
            F.sum("count").alias("search_count"),
            F.count("session_id").alias("session_count"),
            F.count("ordered").alias("ordering_sessions"),
        )
    )


def search_spelling_corrections(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2, commoner: int = 5
) -> DataFrame:
    """Build a "did you mean" table mapping search terms to similarly spelled, much more frequent terms.

    The edit distance must be at most `max_edits` and less than half the term's length. A correction must
    appear in at least `commoner` sessions and in at least `commoner` times as many sessions as the term.
    The candidate with the smallest distance is chosen, with ties broken by highest session count.
    """
    searches = with_column_no_inline(
        read_actions(spark, data_dir).filter(is_search()),
        "term",
        _normalize_search_keyword(),
    ).filter("term <> ''")
    terms = materialize(
        searches.groupBy("term").agg(F.count_distinct("session_id").alias("sessions"))
    )
    texts = terms.selectExpr(
        "term as text",
        "sessions",
        f"least({max_edits:d}, (length(term) - 1) div 2) as edits",
    )
    candidates = terms.filter(F.col("sessions") >= commoner).toDF(
        "candidate", "candidate_sessions"
    )
    return (
        find_fuzzy_matches(texts.filter("edits > 0"), candidates, max_edits)
        .filter(f"distance > 0 and candidate_sessions >= {commoner:d} * sessions")
        .groupBy("text", "sessions")
        .agg(
            F.expr(
                "min(struct(distance, -candidate_sessions as rarity, candidate)) as best"
            )
        )
        .selectExpr(
            "text", "best.candidate", "best.distance", "sessions", "-best.rarity"
        )
        .toDF(
            "term",
            "correction",
            "edit_distance",
            "term_sessions",
            "correction_sessions",
        )
    )


def order_keyword_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per keyword using last-touch attribution.

    Each order is attributed to the session's latest search at or before the order time, or to '' if
    there is none. Ties within a second go to the lexicographically smallest keyword.
    """
    activity_per_second = (
        filter_valid_times(
            read_actions(spark, data_dir).filter(
                has_session() & (is_search() | is_order())
            )
        )
        .groupBy("session_id", "second")
        .agg(
            F.min(keyword()).alias("keyword"),
            F.count("order_category_ids").alias("order_rows"),
            F.sum(id_count(F.col("order_category_ids"))).alias("ordered_items"),
        )
    )
    return (
        fill_as_of(activity_per_second, ["session_id"], "keyword")
        .filter("order_rows > 0")
        .groupBy(F.expr("coalesce(keyword, '') as search_keyword"))
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.sum("ordered_items").alias("ordered_items"),
            F.count_distinct("session_id").alias("session_count"),
        )
    )


def search_refinements(
    spark: SparkSession, data_dir: str, *, within_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Return each keyword's top ten refinements by session count.

    A refinement is a different keyword searched next, at most `within_seconds` later. Refinements can
    indicate missing synonyms or poor results. Searches in the same second are ordered by keyword.
    """
    searches = session_steps(
        filter_valid_times(read_actions(spark, data_dir).filter(is_search())),
        "search_keyword",
    )
    refinements = (
        with_next_step(searches.drop("copies"))
        .filter(
            (F.col("item") != F.col("next_item"))
            & (F.expr("next_second - second") <= within_seconds)
        )
        .groupBy(
            F.col("item").alias("search_keyword"),
            F.col("next_item").alias("next_keyword"),
        )
        .agg(F.count_distinct("session_id").alias("session_count"))
    )
    sort_order = [F.desc("session_count"), "next_keyword"]
    return top_per_group(
        refinements, ["search_keyword"], sort_order, LEADERBOARD_SIZE, "refinement_rank"
    )


def _normalize_search_keyword() -> Column:
    return F.lower(F.trim(F.regexp_replace("search_keyword", r"[ \t]+", " ")))
