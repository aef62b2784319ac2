"""Tests that hot groups are detected, split across tasks and match standard window results."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    length,
    lit,
    spark_partition_id,
    when,
)

from botsift.operators import ordering, skew
from botsift.operators.documents import Documents
from botsift.session import create_local_dataframe
from tests.support import assert_same_rows

SCHEMA = "key string, step int, kind string, amount bigint, items array<string>"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 120 + [None] * 30 + [f"k{n // 2}" for n in range(40)]
    records = [
        (
            key,
            step,
            rng.choice("ab"),
            rng.randint(-5, 5),
            [f"{step}.{n}" for n in range(size)],
        )
        for step, key in enumerate(keys)
        for size in [0 if 40 < step < 80 else rng.choice([0, 0, 1, 3])]
    ]
    return rng.sample(records, len(records))


@pytest.fixture
def copies(spark):
    """Return a skewed DataFrame of 300,000 rows, a third of which are identical."""
    key = when(col("id") < 100_000, -1).otherwise(col("id"))
    return spark.range(300_000).select(key.alias("key"), lit("same").alias("text"))


def test_only_large_groups_are_hot(copies):
    detected_groups = skew.find_hot_groups(copies, ["key"])
    assert copies.filter(detected_groups.contains).select(
        "key"
    ).distinct().collect() == [(-1,)]
    assert detected_groups.rows == pytest.approx(100_000, rel=0.3)
    assert skew.find_hot_groups(copies.filter("key >= 0"), ["key"]) is None
    assert skew.find_hot_groups(copies, []).rows == pytest.approx(300_000, rel=0.3)


def test_group_smaller_than_a_partition_is_hot_only_above_size_threshold(spark):
    def make_skewed_df(group_size):
        return spark.range(8_000_000).select(
            greatest("id", lit(group_size)).alias("key")
        )

    assert skew.find_hot_groups(make_skewed_df(100_000), ["key"]) is None
    assert skew.find_hot_groups(make_skewed_df(700_000), ["key"]) is not None


def test_detects_hot_groups_in_highly_compressed_input(spark, tmp_path):
    spark.range(2_000_000).select(lit("same").alias("key")).write.parquet(
        f"{tmp_path}/rows"
    )
    detected_groups = skew.find_hot_groups(
        spark.read.parquet(f"{tmp_path}/rows"), ["key"]
    )
    assert detected_groups.rows == pytest.approx(2_000_000, rel=0.2)


def test_speaker_with_few_large_messages_is_split(spark):
    messages = spark.range(400).selectExpr(
        "string(greatest(id, 39)) AS dialog_id",
        "0 AS participant_index",
        "id AS pos",
        "repeat('word ', if(id < 40, 100000, 2)) AS text",
    )
    passages = Documents.of_speakers(messages).passages
    assert passages.select("dialog_id").distinct().collect() == [("39",)]
    assert passages.agg(F.max(length("text"))).first()[0] < 2_000_000


def test_balanced_sort_distributes_duplicates_across_partitions(spark, copies):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sorted_table = (
            skew.sort_balanced(copies, ["key"])
            .select("key", spark_partition_id())
            .toArrow()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    keys, partition_ids = (column.to_pylist() for column in sorted_table.columns)
    assert keys == [-1] * 100_000 + list(range(100_000, 300_000))
    assert max(Counter(partition_ids).values()) < 75_000


def test_top_rows_are_correct_with_capped_partition_count(copies, monkeypatch):
    monkeypatch.setattr(skew, "_MAX_TOP_PARTITIONS", 2)
    top_df = skew.top_rows(copies, [desc("key")], 3)
    assert [row.key for row in top_df.collect()] == [299_999, 299_998, 299_997]


def test_duplicate_rows_are_numbered_without_gaps(copies):
    numbered_df = ordering.number_rows(copies, ["key"], ["text"], "n").filter(
        "key = -1"
    )
    assert sorted(numbered_df.toArrow()["n"].to_pylist()) == list(range(1, 100_001))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, rows, hot_groups, how):
    left = create_local_dataframe(spark, rows + rows[:20], SCHEMA)
    right = create_local_dataframe(
        spark, [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "key string, n int"
    )
    assert_same_rows(
        skew.salted_join(left, right, ["key"], how), left.join(right, "key", how)
    )


def test_row_numbering_without_partition_keys_is_global(spark, rows, any_group_size):
    numbered_df = ordering.number_rows(
        create_local_dataframe(spark, rows, SCHEMA), [], ["step"], "n"
    )
    assert_same_rows(
        numbered_df.select("step", "n"), [(n, n + 1) for n in range(len(rows))]
    )


def test_running_sums(spark, rows, any_group_size):
    def add_running_total(df, order):
        return order.running_sums(df, {"total": col("amount")}, within=["kind"])

    totals, expected = Counter(), []
    for key, step, kind, amount, _ in sorted(rows, key=lambda row: row[1]):
        totals[key, kind] += amount
        expected.append((step, totals[key, kind]))
    groups = skew.split_groups(create_local_dataframe(spark, rows, SCHEMA), ["key"])
    assert_same_rows(
        ordering.transform_ordered_groups(groups, ["step"], add_running_total).select(
            "step", "total"
        ),
        expected,
    )


@pytest.mark.parametrize("count", [1, 4])
def test_preceding_items_carry_across_empty_blocks(spark, rows, any_group_size, count):
    def add_preceding_items(df, order):
        return order.preceding_items(df, "items", count, "before")

    items_by_key, expected = defaultdict(list), []
    for key, step, _, _, items in sorted(rows, key=lambda row: row[1]):
        expected.append((step, items_by_key[key][-count:]))
        items_by_key[key] += items
    groups = skew.split_groups(create_local_dataframe(spark, rows, SCHEMA), ["key"])
    result_df = ordering.transform_ordered_groups(groups, ["step"], add_preceding_items)
    assert_same_rows(result_df.select("step", "before"), expected)
