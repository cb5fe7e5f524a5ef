"""Column expressions for the action log. A row may match several action types, or none."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.times import parse_time


def action_epoch_seconds() -> Column:
    """Return the action time in epoch seconds, or null if it is invalid."""
    return parse_time(F.col("action_time"))


def signed_in_user_id() -> Column:
    """Return the signed-in user's id, or null for guests (logged as 0 or null)."""
    return F.expr("nullif(user_id, 0)")


def keyword() -> Column:
    """Return the search keyword, or null if it is missing or empty."""
    return F.expr("nullif(search_keyword, '')")


def has_session() -> Column:
    return F.expr("session_id is not null")


def is_signed_in() -> Column:
    return F.expr("user_id <> 0")


def is_search() -> Column:
    return F.expr("search_keyword is not null and search_keyword <> ''")


def is_click() -> Column:
    return F.expr("click_category_id is not null")


def is_order() -> Column:
    return F.expr("order_category_ids is not null")


def is_payment() -> Column:
    return F.expr("pay_category_ids is not null")


def action_type_counts() -> list[Column]:
    """Return aggregate expressions that count searches, clicks, orders and payments per group."""
    return [
        F.count_if(is_search()).alias("search_rows"),
        F.count_if(is_click()).alias("click_rows"),
        F.count_if(is_order()).alias("order_rows"),
        F.count_if(is_payment()).alias("pay_rows"),
    ]
