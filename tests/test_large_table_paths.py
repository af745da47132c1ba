"""Test the operators' large-table code paths by lowering the size thresholds that trigger them."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from forecourt.operators import frequencies, joins, ordering
from forecourt.operators.joins import Lookup
from forecourt.plans import components, exploration, features, feed, per_model
from forecourt.streaming import upsert
from tests.support import assert_matches_sql, get_physical_plan
from tests.test_jobs_match_sql import SQL_BY_JOB


@pytest.fixture
def low_limits(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(frequencies, "LEVELS_PER_TASK", -1)
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 7)
    monkeypatch.setattr(upsert, "MIN_ROWS_PER_BUCKET", 100)


@pytest.mark.parametrize("source", ["awkward", "empty"], indirect=True)
@pytest.mark.parametrize(
    "job",
    [
        exploration.sort_listings,
        exploration.exact_medians,
        exploration.price_correlations,
        features.string_index,
        features.wide_features,
        feed.index_round_trip,
        feed.unseen_levels,
        per_model.per_model_mean_fill,
        per_model.per_model_top_priced,
        upsert.stream_upsert_listings,
    ],
    ids=lambda job: job.__name__,
)
def test_large_table_paths_match_reference_sql(spark, source, job, low_limits):
    assert_matches_sql(job(spark, source), source, SQL_BY_JOB[job])


def test_pca_scores_are_unchanged_when_loadings_use_shuffle_join(spark, small, request):
    expected = components.pca_project(spark, small).orderBy("listing_id").toPandas()
    request.getfixturevalue("low_limits")
    actual = components.pca_project(spark, small).orderBy("listing_id").toPandas()
    assert actual.to_numpy() == pytest.approx(expected.to_numpy())


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    df = spark.range(100).selectExpr("id % 10 AS key")
    small_df, large_df = (
        spark.range(10).selectExpr("id AS key", f"repeat('x', {n}) AS text")
        for n in (1, 4000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        Lookup.measure(small_df).attach_to(df, ["key"])
    )
    assert "Broadcast" not in get_physical_plan(
        Lookup.measure(large_df).attach_to(df, ["key"])
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(20_000, "ShuffledHashJoin"), (5000, "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_if_lookup_partition_exceeds_memory(
    spark, low_limits, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "HASH_TABLE_BYTES", limit)
    lookup = Lookup.measure(
        spark.range(10).selectExpr("id AS key", "repeat('x', 4000) AS text")
    )
    joined_df = lookup.attach_to(
        spark.range(100).selectExpr("id % 20 AS key"), ["key"], "left"
    )
    assert strategy in get_physical_plan(joined_df)
    assert tuple(joined_df.agg(count("*"), count("text")).first()) == (100, 50)


def test_skewed_join_key_is_salted_across_partitions(spark, low_limits):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(0, 6400, numPartitions=64).selectExpr(
        "IF(id % 10 = 0, id, NULL) AS key"
    )
    lookup = Lookup.measure(
        df.distinct().selectExpr("key", "zeroifnull(key) + 1 AS found")
    )
    joined_df = lookup.attach_to(df, ["key"], match_nulls=True)
    assert (
        joined_df.where("found = zeroifnull(key) + 1").count()
        == joined_df.count()
        == 6400
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 6400 / 3
    )


def test_row_numbering_spans_partitions_despite_skew(spark, low_limits):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(3000).selectExpr(
        "id", "CASE least(id % 10, 2) WHEN 2 THEN 'hot' WHEN 1 THEN 'é' END AS text"
    )
    ranked_df = ordering.with_running_totals(
        df, {"place": [col("text"), col("id")]}, 3000
    )
    actual = ranked_df.withColumn("task", spark_partition_id()).toPandas()
    assert list(actual.sort_values(["text", "id"], na_position="first").place) == list(
        range(1, 3001)
    )
    assert actual.task.value_counts().max() < 3000 / 2
