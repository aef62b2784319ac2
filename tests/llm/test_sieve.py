"""The Bloom filter in front of joins with tables that are too large to broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from botsift.llm import sieve
from botsift.llm.frames import materialize_with_stats
from botsift.session import create_local_dataframe
from tests.support import assert_same_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    lookup_table = materialize_with_stats(spark.range(0, 200_000, 20), "wanted")
    candidates_df, _ = sieve.split_by_bloom_filter(
        spark.range(200_000), lookup_table, ["id"]
    )
    num_matches, num_candidates = candidates_df.agg(
        count_if(col("id") % 20 == 0), F.count("*")
    ).first()
    assert num_matches == 10_000 and num_candidates - num_matches < 0.015 * 190_000


@pytest.mark.parametrize(
    "wanted", [[], [None, *range(-900, 900, 2), 0]], ids=["empty", "full"]
)
def test_saturated_bloom_filter_preserves_join_results(
    spark, nothing_fits, monkeypatch, wanted
):
    monkeypatch.setattr(sieve, "_BITS_PER_KEY", 1)
    ids = [None, 4, 5, *range(-1_000, 1_000)]
    conflicting_columns = [lit(name).alias(name) for name in ("block", "words", "a.b")]
    left_df = create_local_dataframe(spark, [(key,) for key in ids], "id int").select(
        *conflicting_columns, "id"
    )
    lookup_table = materialize_with_stats(
        create_local_dataframe(spark, [(key,) for key in wanted], "id long"), "wanted"
    )
    match_counts = {key: 0 if key is None else wanted.count(key) for key in ids}
    multiplicity_by_join_type = {
        "inner": int,
        "left_semi": bool,
        "left_anti": lambda count: not count,
    }
    for how, multiplicity in multiplicity_by_join_type.items():
        joined_df = sieve.bloom_filter_join(left_df, lookup_table, ["id"], how)
        expected = [
            (i, "block", "words", "a.b")
            for i in ids
            for _ in range(multiplicity(match_counts[i]))
        ]
        assert_same_rows(joined_df, expected)
