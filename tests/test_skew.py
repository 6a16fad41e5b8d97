"""Data skew tests: a hot key with a third of all rows must be spread across tasks without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from gradewright.frames import create_local_dataframe
from gradewright.operators.asof import asof_join
from gradewright.operators.duplicates import deduplicate_within_batches
from gradewright.operators.ranking import value_counts, with_ranks
from gradewright.operators.skew import (
    repartition_by_key,
    find_hot_keys,
    lookup_join,
    split_hot_keys,
    with_group_aggregates,
)
from gradewright.session import ROWS_PER_TASK_KEY, settings

pytestmark = pytest.mark.usefixtures("at_scale")

NUM_ROWS = 6000
NUM_PARTITIONS = 16


@pytest.fixture(params=["-1", "NULL"])
def skewed(spark, request) -> DataFrame:
    key_expr = f"IF(id % 3 = 0, {request.param}, id % 500) AS key"
    return spark.range(0, NUM_ROWS, numPartitions=NUM_PARTITIONS).selectExpr(
        key_expr, "double(id) AS value", "id % 3 = 0 AS is_hot"
    )


def assert_hot_key_distributed(df: DataFrame) -> None:
    rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len(rows) == NUM_ROWS
    assert (
        max(Counter(row.task for row in rows if row.is_hot).values())
        <= NUM_ROWS / 3 / 2
    )


def test_detects_only_the_hot_key(spark, skewed):
    with settings(spark, {ROWS_PER_TASK_KEY: "500"}):
        (hot_key_row,) = find_hot_keys(skewed, ["key"]).largest.collect()
    assert hot_key_row.key in (-1, None) and hot_key_row["_tasks"] in (4, 5)


def test_hot_keys_beyond_broadcast_limit_are_also_split(spark, monkeypatch):
    monkeypatch.setattr("gradewright.operators.skew._BROADCAST_KEYS", 2)
    df = spark.range(0, NUM_ROWS, numPartitions=NUM_PARTITIONS).selectExpr(
        "IF(id % 2 = 0, id % 10, id) AS key"
    )
    regular_df, hot_df = split_hot_keys(df, ["key"])
    assert Counter(row.key for row in hot_df.collect()) == dict.fromkeys(
        range(0, 10, 2), NUM_ROWS / 10
    )
    assert regular_df.count() == NUM_ROWS / 2
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        key_partition_counts = Counter(
            repartition_by_key(df, ["key"])
            .selectExpr("key", "spark_partition_id()")
            .collect()
        )
    assert (
        key_partition_counts.total() == NUM_ROWS
        and max(key_partition_counts.values()) <= NUM_ROWS / 10 / 2
    )


def test_repartition_colocates_regular_keys_and_distributes_hot_key(skewed):
    repartitioned_df = repartition_by_key(skewed, ["key"])
    assert_hot_key_distributed(repartitioned_df)
    key_partitions = {
        (row.key, row.task)
        for row in repartitioned_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).collect()
    }
    assert all(
        count == 1
        for key, count in Counter(key for key, _ in key_partitions).items()
        if key not in (-1, None)
    )


def test_shuffled_lookup_join_matches_each_row_once(spark, skewed):
    lookup_df = create_local_dataframe(
        spark,
        [(key, str(key)) for key in (None, *range(-1, 500))],
        "key bigint, name string",
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"])
    assert_hot_key_distributed(joined_df)
    assert all(row.name == str(row.key) for row in joined_df.collect())


def test_group_aggregates_are_correct_when_group_spans_partitions(skewed):
    result_df = with_group_aggregates(skewed, ["key"], size="count(*)")
    assert_hot_key_distributed(result_df)
    expected_sizes = Counter(row.key for row in skewed.collect())
    assert all(row.size == expected_sizes[row.key] for row in result_df.collect())


def test_batch_deduplication_preserves_keys_and_reduces_duplicates(skewed):
    rows = deduplicate_within_batches(skewed, ["key"]).collect()
    assert {row.key for row in rows} == {row.key for row in skewed.collect()}
    assert sum(row.is_hot for row in rows) == NUM_PARTITIONS


def test_ranks_are_continuous_across_partitions(skewed):
    ranked_df = with_ranks(value_counts(skewed, ["key"], is_hot="any(is_hot)"), ["key"])
    assert_hot_key_distributed(ranked_df)
    assert all(
        (row.below, row.total) == (row.value / 3, NUM_ROWS / 3)
        for row in ranked_df.collect()
        if row.is_hot
    )


def test_asof_join_matches_brute_force_search(spark):
    rng = random.Random(0)
    keys = [1] * 8 + [2, 3, None]
    times = [*range(30), *[15] * 30, None]
    left, right = (
        [(rng.choice(keys), rng.choice(times), row_id) for row_id in range(n)]
        for n in (300, 120)
    )
    joined_df = asof_join(
        create_local_dataframe(spark, left, "key int, asked int, question int"),
        create_local_dataframe(spark, right, "key int, offered int, offer int"),
        ["key"],
        "asked",
        "offered",
        "offer",
    )

    def find_asof_match(key: int | None, left_ts: int | None) -> int | None:
        candidates = [
            (ts, right_id)
            for right_key, ts, right_id in right
            if right_key == key and None not in (key, left_ts, ts)
        ]
        eligible = [(ts, right_id) for ts, right_id in candidates if ts <= left_ts]
        return max(eligible)[1] if eligible else None

    actual = sorted((row.question, row.offer) for row in joined_df.collect())
    assert actual == [
        (left_id, find_asof_match(key, left_ts)) for key, left_ts, left_id in left
    ]
