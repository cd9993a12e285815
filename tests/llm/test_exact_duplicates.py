"""Test that exact deduplication finds all duplicates while shuffling few unique rows."""

import random
from collections import Counter

import pytest

from hireloom.llm import queries, queries_sql
from hireloom.llm.bloom import BloomFilter
from hireloom.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from hireloom.sources.tables import create_local_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_matches_corpus_sql,
    documents,
    with_conflicting_columns,
)
from tests.support import executed_plan, rows

LONG_TEXT = "x" * 2_000_000
EDGE_CASE_ROWS = [
    *[(1, "same"), (5, "same"), (5, "same"), (None, "same"), (6, "Same"), (7, "same ")],
    *[
        (2, None),
        (3, ""),
        (None, "no id"),
        (8, LONG_TEXT + "a"),
        (9, LONG_TEXT + "b"),
        (10, LONG_TEXT + "a"),
    ],
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, example_data, data):
    data_dir = example_data(data)
    result_df = queries.query_exact_duplicates(spark, data_dir)
    assert_matches_corpus_sql(result_df, data_dir, queries_sql.EXACT_DUPLICATES)
    assert "Python" not in executed_plan(result_df)


@pytest.mark.parametrize(
    ("max_words", "most_suspects"), [(1 << 22, 0.1), (700, 0.3), (1, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_words, most_suspects
):
    rng = random.Random(1)
    key_counts = {
        key: rng.choice([2, 2, 3, 4, 5, 64]) if key % 50 == 0 else 1
        for key in range(20_000)
    }
    keys_df = create_local_df(
        spark, [(key,) for key in Counter(key_counts).elements()], "key int"
    )
    candidates_df, unique_df = BloomFilter.of_repeats(keys_df, "key", max_words).split(
        keys_df, "key"
    )
    unique_keys = [key for (key,) in rows(unique_df)]
    assert all(key_counts[key] == 1 for key in unique_keys)
    assert len(unique_keys) + candidates_df.count() == sum(key_counts.values())
    assert len(unique_keys) >= (1 - most_suspects) * len(key_counts)


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(2)
    texts = [rng.choice([None, "", "hot", str(rng.randrange(200))]) for _ in range(900)]
    groups = [
        [i for i, other in enumerate(texts) if (other or "") == (text or "")]
        for text in texts
    ]
    actual = rows(
        find_exact_duplicates(documents(spark, texts)),
        "doc_id",
        "keep_id",
        "group_size",
    )
    assert sorted(actual) == [(i, max(ids), len(ids)) for i, ids in enumerate(groups)]


def test_rows_marked_unique_by_bloom_filter_are_not_shuffled(spark):
    df = documents(spark, ["a", "a", "b"])
    _, unique_df = BloomFilter.of_repeats(df, "text").split(df, "text")
    assert "hashpartitioning" not in executed_plan(unique_df)


def test_annotates_every_edge_case_row(spark):
    result_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert Counter(
        rows(result_df, "doc_id", "keep_id", "group_size", "kept")
    ) == Counter(
        [
            *[(1, 5, 4, False), (5, 5, 4, True), (5, 5, 4, True), (None, 5, 4, False)],
            *[(6, 6, 1, True), (7, 7, 1, True), (2, 3, 2, False), (3, 3, 2, True)],
            *[
                (None, None, 1, True),
                (8, 10, 2, False),
                (9, 9, 1, True),
                (10, 10, 2, True),
            ],
        ]
    )


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns
    actual = rows(deduped_df)
    assert Counter(row[0] for row in actual) == Counter([5, 6, 7, 3, None, 9, 10])
    assert {row[2:] for row in actual} == {CONFLICTING_COLUMNS}


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
