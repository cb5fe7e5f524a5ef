"""Pagination over the user table."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.ranking import paginate
from shoptrail.sources.schemas import PROFILE_SCHEMA
from shoptrail.sources.tables import read_users


def user_info_page(
    spark: SparkSession, data_dir: str, *, offset: int = 97, limit: int = 3
) -> DataFrame:
    """Return one page of users ordered by `user_id`. Consecutive pages neither overlap nor leave gaps."""
    users = read_users(spark, data_dir, *PROFILE_SCHEMA)
    return paginate(users, ["user_id"], offset, limit, "row_position").select(
        "row_position", *users.columns
    )
