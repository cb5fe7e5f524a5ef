import pytest
from pyspark.sql import functions as F

from shoptrail.operators.ranking import paginate, with_global_row_number
from tests.support import overridden, rows


def test_row_numbers_are_consecutive_across_partitions(spark):
    scores_df = spark.range(5000).selectExpr("id", "id % 7 as score")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = rows(
            with_global_row_number(scores_df, [F.desc("score"), "id"], "place"),
            "place",
            "id",
        )
    assert actual == list(
        enumerate(
            sorted(range(5000), key=lambda row_id: (-(row_id % 7), row_id)), start=1
        )
    )


@pytest.mark.parametrize("offset", [0, 9997, 9998, 19_998, 20_000])
def test_paginate_handles_small_and_large_offsets(spark, offset):
    actual = rows(
        paginate(spark.range(20_000).repartition(4), ["id"], offset, 3, "place")
    )
    assert actual == [
        (row_id, row_id + 1) for row_id in range(20_000)[offset : offset + 3]
    ]


def test_paginate_rejects_negative_offset(spark):
    with pytest.raises(ValueError):
        paginate(spark.range(3), ["id"], -1, 3, "place")
