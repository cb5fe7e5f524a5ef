"""Analyze the navigation graph built from observed page transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import has_session, is_order
from shoptrail.operators.graph.absorption import success_chances
from shoptrail.operators.graph.search import breadth_first_search
from shoptrail.operators.joins import SaltingSpec, lookup_join
from shoptrail.operators.sequences import session_steps, filter_valid_times
from shoptrail.plans.journeys.pages import count_page_transitions
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_actions


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's depth and parent in a breadth-first search from the most common entry page."""
    transitions = materialize(
        count_page_transitions(
            session_steps(filter_valid_times(read_actions(spark, data_dir)), "page_id")
        )
    )
    # Every view has exactly one outgoing transition, so outgoing minus incoming gives a page's session entries.
    pages = (
        transitions.selectExpr(
            "stack(2, from_page, move_count, to_page, -move_count) as (node, entries)"
        )
        .filter("node is not null")
        .groupBy("node")
        .agg(F.sum("entries").alias("entries"))
    )
    root_ids = [page.node for page in pages.orderBy(F.desc("entries"), "node").take(1)]
    edges = transitions.filter("from_page <> to_page").selectExpr(
        "from_page as source", "to_page as target"
    )
    tree = breadth_first_search(
        pages.withColumn("is_root", F.col("node").isin(root_ids)), edges
    )
    return tree.toDF("page_id", "depth", "parent_page")


def page_order_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor on each page places an order before exiting.

    Transition probabilities come from sessions truncated at their first order. They define an
    absorbing Markov chain in which a random walk ends in either an order or an exit.
    """
    actions = read_actions(spark, data_dir).filter(has_session())
    first_orders = (
        filter_valid_times(actions.filter(is_order()))
        .groupBy("session_id")
        .agg(F.min("second").alias("first_order"))
    )
    # Aggregate views before joining to orders, so that no task has to both sort them for the join and count them.
    steps = session_steps(filter_valid_times(actions), "page_id")
    steps_before_order = (
        lookup_join(
            steps,
            first_orders,
            "session_id",
            "left",
            spread=SaltingSpec("second", actions),
        )
        .filter("first_order is null or second < first_order")
        .withColumn("success", F.col("first_order").isNotNull())
    )
    transitions = count_page_transitions(
        steps_before_order.drop("first_order"), "success"
    )
    edges = transitions.selectExpr(
        "from_page as source", "to_page as target", "move_count as weight", "success"
    )
    return success_chances(edges).toDF("page_id", "move_count", "order_probability")
