import pytest
from pyspark.sql import functions as F

from shoptrail.operators.bloom import bloom_prefilter, bloom_anti_join
from shoptrail.operators.joins import SaltingSpec, lookup_join, repeated_lookup
from shoptrail.sources.scratch import materialize, materialize_if_needed
from tests.support import overridden, rows


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates with key 7, and a third have a null key."""
    key_expr = "case id % 3 when 0 then 7 when 1 then id % 1000 end as key"
    return materialize(
        spark.range(30_000).selectExpr(key_expr, "if(id % 3 = 1, id, 0) as amount")
    )


@pytest.fixture(scope="module")
def dimension(spark):
    return materialize(
        spark.range(1000).selectExpr("id % 700 as key", "string(id) as label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, dimension, no_broadcast, how):
    assert rows(lookup_join(facts, dimension, "key", how)) == rows(
        facts.join(dimension, "key", how)
    )


def test_hot_and_null_keys_are_distributed_across_all_partitions(
    spark, facts, dimension, no_broadcast
):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(facts, dimension, "key", "left")
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


@pytest.mark.parametrize(
    "limit, join", [("10m", "BroadcastHashJoin Inner"), ("1k", "SortMergeJoin Inner")]
)
def test_dimension_is_broadcast_only_within_threshold(
    spark, facts, dimension, capsys, limit, join
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        lookup_join(facts, dimension, "key").explain("formatted")
    assert join in capsys.readouterr().out


def test_only_shuffled_dataframes_are_materialized_for_reuse(facts):
    scan_df = facts.filter("key > 1").select("key")
    shuffled_df = facts.distinct()
    assert materialize_if_needed(scan_df) is scan_df
    assert set(materialize_if_needed(shuffled_df).inputFiles()).isdisjoint(
        facts.inputFiles()
    )


def test_repeated_lookup_matches_plain_join_on_every_call(
    facts, dimension, no_broadcast
):
    with repeated_lookup(facts, "key") as join:
        for subset_df in (dimension.filter("key < 10"), dimension.filter("key > 500")):
            assert rows(join(subset_df)) == rows(facts.join(subset_df, "key"))


def test_derived_facts_are_salted_by_column_without_materialization(
    spark, dimension, no_broadcast
):
    source_df = materialize(
        spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 7, id % 700) as key")
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            source_df.distinct(),
            dimension,
            "key",
            "left_semi",
            spread=SaltingSpec("id", source_df),
        )
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert set(joined_df.inputFiles()) == {
        *source_df.inputFiles(),
        *dimension.inputFiles(),
    }
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 0.25 * sum(
        partition_sizes
    )


def test_selective_join_matches_plain_join(facts, dimension, no_broadcast):
    subset_df = dimension.filter("key < 10")
    assert rows(lookup_join(facts, subset_df, "key", selective=True)) == rows(
        facts.join(subset_df, "key")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probe_df = spark.range(400_000)
    keys_df = spark.range(0, 4_000_000, 4)
    filtered_df = bloom_prefilter(probe_df, keys_df, "id")
    assert (
        filtered_df.filter("id % 4 = 0").count()
        == 100_000
        < filtered_df.count()
        < 102_000
    )
    assert rows(
        bloom_anti_join(probe_df, keys_df, "id").groupBy(F.col("id") % 4 == 0).count()
    ) == [(False, 300_000)]
