"""Tests for the fixed-size Bloom filter that prefilters rows before a join."""

import pytest

from offerlens.llm.key_filter import FILTER_WORDS_CONF, split_by_bloom_filter


@pytest.mark.parametrize(("keys_per_word", "max_share"), [(2, 0.004), (19, 0.25)])
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, configure, keys_per_word, max_share
):
    configure({FILTER_WORDS_CONF: "512"})
    n_keys, n_absent = 512 * keys_per_word, 20_000
    splits = split_by_bloom_filter(
        spark.range(n_keys + n_absent), spark.range(n_keys), "id"
    )
    assert not any(
        "hashpartitioning" in df._jdf.queryExecution().executedPlan().toString()
        for df in splits
    )
    candidate_ids, unmatched_ids = ([row.id for row in df.collect()] for df in splits)
    assert (
        sorted(candidate_ids + unmatched_ids) == list(range(n_keys + n_absent))
        and min(unmatched_ids) >= n_keys
    )
    assert len(candidate_ids) - n_keys < max_share * n_absent


@pytest.mark.parametrize(("wanted", "n_passed"), [([], 0), ([None, None], 2)])
def test_handles_null_keys_empty_key_set_and_conflicting_columns(
    spark, wanted, n_passed
):
    df = spark.createDataFrame(
        [(None, 1, 2), (None, 1, 2), ("a", 1, 2)], "name string, word int, bits int"
    )
    candidates, unmatched = split_by_bloom_filter(
        df, spark.createDataFrame([(name,) for name in wanted], "name string"), "name"
    )
    assert (
        candidates.collect() == [(None, 1, 2)] * n_passed
        and unmatched.count() == 3 - n_passed
    )
