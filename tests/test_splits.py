"""Tests for train/validation splits and class weights."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from botsift.operators import splits
from botsift.plans import preparation, preparation_sql
from botsift.session import create_local_dataframe
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

SCHEMA = "dialog_id string, participant_index int, is_bot int"


def examples(spark, num_bots, num_humans):
    return create_local_dataframe(
        spark,
        [(f"d{n:05}", 0, int(n < num_bots)) for n in range(num_bots + num_humans)],
        SCHEMA,
    )


def held_out(split_df, split_col="split"):
    return Counter(row.is_bot for row in split_df.collect() if row[split_col] == "val")


@pytest.mark.parametrize(
    ("size", "val_rows"), [(0, 0), (100, 30), (500, 100), (1572, 158)]
)
def test_holdout_size(spark, size, val_rows):
    plan = splits.split_plan(examples(spark, size, 0)).first()
    assert (plan.val_rows, plan.train_rows, plan.stratified) == (
        val_rows,
        size - val_rows,
        False,
    )


@pytest.mark.parametrize(
    ("bots", "humans", "expected"),
    [
        (523, 1049, {1: 53, 0: 105}),
        (1, 9, {0: 3}),
        (2, 8, {1: 1, 0: 2}),
        (10, 0, {1: 3}),
        (0, 0, {}),
    ],
)
def test_stratified_split_uses_largest_remainder_allocation(
    spark, bots, humans, expected
):
    assert held_out(splits.stratified_splits(examples(spark, bots, humans))) == expected


def test_split_depends_on_seed_but_not_on_partitioning(spark, request):
    df = examples(spark, 100, 200)
    df = df.union(create_local_dataframe(spark, [("copied", 0, 1)] * 150, SCHEMA))
    expected = collect_sorted_rows(splits.stratified_splits(df))
    assert collect_sorted_rows(splits.stratified_splits(df, seed=7)) != expected
    assert collect_sorted_rows(splits.stratified_splits(df.repartition(5))) == expected
    assert 20 < expected.count(("copied", 0, 1, "val")) < 47
    request.getfixturevalue("hot_groups")
    assert collect_sorted_rows(splits.stratified_splits(df)) == expected


def test_validation_rows_are_uniform_across_id_ranges(spark):
    val_df = splits.stratified_splits(examples(spark, 0, 20_000)).filter(
        "split = 'val'"
    )
    quartile_counts = Counter(
        int(row.dialog_id[1:]) // 5_000 for row in val_df.collect()
    )
    assert all(420 < quartile_counts[quartile] < 580 for quartile in range(4))


def test_subset_splits_match_standalone_splits(spark, any_group_size):
    df = examples(spark, 150, 250)
    subset_filter = ~col("dialog_id").endswith("7")
    splits_df = splits.stratified_splits(df, {"all": lit(True), "some": subset_filter})
    assert_same_rows(splits_df.drop("some"), splits.stratified_splits(df))
    assert_same_rows(
        splits_df.drop("all").dropna(),
        splits.stratified_splits(df.filter(subset_filter)),
    )


def test_fold_sizes_are_approximately_equal(spark, data):
    dialogs_df = preparation.training_set(spark, data).select("dialog_id").distinct()
    fold_sizes = dict(
        dialogs_df.groupBy(splits.assign_fold(["dialog_id"], 5)).count().collect()
    )
    assert all(
        0.14 < fold_sizes[fold] / sum(fold_sizes.values()) < 0.26 for fold in range(5)
    )


def test_split_job_returns_full_training_set(spark, data):
    split_df = preparation.stratified_split(spark, data)
    expected = run_sql(data, preparation_sql.TRAINING_SET).drop_columns("text_concat")
    assert_same_rows(split_df.drop("split"), expected)
    assert (
        held_out(split_df).total()
        == preparation.split_plan(spark, data).first().val_rows
    )


@pytest.mark.parametrize(
    ("bots", "humans", "weights"), [(1, 3, {2.0, 2 / 3}), (0, 2, {1.0})]
)
def test_balanced_class_weights(spark, bots, humans, weights):
    weighted_df = splits.with_class_weights(examples(spark, bots, humans))
    assert {row.weight for row in weighted_df.collect()} == weights
