"""Test near-duplicate detection against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hireloom.llm import near_duplicates, queries, queries_sql
from hireloom.llm.minhash import MinHash
from hireloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from hireloom.operators.graphs import connected_components
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_matches_corpus_sql,
    documents,
    random_text,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_by_key, measured, rows


def shingles(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_components(texts, threshold_percent):
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return dict(enumerate(labels))


def edited(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], [f"w{rng.random()}"]]
        )
    return words


def make_near_duplicate_texts():
    """Build near-threshold clusters (with and without originals), a chain and shared-prefix texts."""
    rng, texts = random.Random(1), []
    for cluster_id, size in enumerate([120, 60, 5, 3, 2, 2]):
        original = random_words(150, cluster_id)
        texts += [
            edited(original, rng.randint(cluster_id % 2, 5), rng) for _ in range(size)
        ]
        texts += [original[: rng.randint(100, 149)] for _ in range(size // 10)]
    chain_words = random_words(600, "chain")
    texts += [chain_words[start : start + 150] for start in range(0, 400, 8)]
    shared_prefix = random_words(100, "passage")
    texts += [
        shared_prefix + random_words(rng.randint(5, 40), f"own {i}") for i in range(60)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, example_data, data):
    data_dir = example_data(data)
    result_df = queries.query_near_duplicates(spark, data_dir)
    assert_matches_corpus_sql(result_df, data_dir, queries_sql.NEAR_DUPLICATES)


@pytest.mark.parametrize(
    ("percent", "tile_load"), [(85, 500_000), (85, 6_000), (80, 15_000)]
)
def test_components_match_brute_force_for_any_tile_size(spark, percent, tile_load):
    texts = make_near_duplicate_texts()
    result_df = find_near_duplicates(
        documents(spark, texts), MinHash(percent / 100), tile_load
    )
    assert collect_by_key(
        result_df, "doc_id", "component_id"
    ) == brute_force_components(texts, percent)


def test_edge_count_is_linear_in_cluster_size(spark, monkeypatch):
    original, edge_counts = random_words(300, 0), []
    texts = [" ".join([*original, f"ending{i}"]) for i in range(1_500)]

    def spy_connected_components(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(
        near_duplicates, "connected_components", spy_connected_components
    )
    result_df = find_near_duplicates(documents(spark, texts), tile_load=50_000)
    assert set(rows(result_df, "component_id")) == {(0,)}
    assert edge_counts == [len(texts) - 1]


@pytest.fixture
def shipped(monkeypatch):
    """Record how many shingle sets each run sends to the tiled outlier-candidate comparison."""
    counts = []
    original_link_tiles = near_duplicates._link_tiles

    def spy_link_tiles(tiles, shingle_sets, minhash):
        counts.append(tiles.count())
        return original_link_tiles(tiles, shingle_sets, minhash)

    monkeypatch.setattr(near_duplicates, "_link_tiles", spy_link_tiles)
    return counts


def test_work_scales_linearly_with_cluster_size(spark, shipped, monkeypatch):
    shingle_counts = []
    original_reaches = near_duplicates._reaches

    def spy_reaches(shingle_sets, minhash):
        shingle_counts.append(
            sum(size for (size,) in rows(shingle_sets.select("n_shingles")))
        )
        return original_reaches(shingle_sets, minhash)

    monkeypatch.setattr(near_duplicates, "_reaches", spy_reaches)
    rng = random.Random(2)
    original = random_words(200, 0)
    sizes = (1_000, 4_000)
    shuffle_sizes = []
    for size in sizes:
        cluster = [
            original,
            *(edited(original, rng.randint(1, 8), rng) for _ in range(size)),
        ]
        with measured(spark) as metrics:
            find_near_duplicates(documents(spark, list(map(" ".join, cluster)))).count()
        shuffle_sizes.append(metrics["shuffled"])
    assert (
        shingle_counts[1] < 4.2 * shingle_counts[0]
        and shingle_counts[1] <= 200 * sizes[1]
    )
    assert shuffle_sizes[1] < 5 * shuffle_sizes[0]
    assert all(count < 1.5 * size for count, size in zip(shipped, sizes, strict=True))


def test_single_outlier_requires_one_pass_over_large_cluster(spark, shipped):
    original = random_words(204, 0)
    suffix = random_words(45, 1)
    variants = [[*original, f"ending{i}"] for i in range(600)]
    # The longest text is connected to the cluster only through the second longest.
    variants += [original + suffix[:20], original + suffix]
    texts = [" ".join(words) for words in variants]
    result_df = find_near_duplicates(
        documents(spark, texts), MinHash(0.85), tile_load=2_000
    )
    assert set(rows(result_df, "component_id")) == {(0,)}
    assert 0 < sum(shipped) < 1.1 * len(texts)


def test_texts_sharing_only_a_passage_skip_tiled_comparison(spark, shipped):
    passage = random_words(150, "passage")
    texts = [" ".join(passage + random_words(35, i)) for i in range(400)]
    result_df = find_near_duplicates(
        documents(spark, texts), MinHash(0.85), tile_load=5_000
    )
    assert set(rows(result_df, "kept")) == {(True,)}
    assert shipped == [0]


def test_preserves_edges_for_outliers_at_threshold_or_with_duplicate_ids(spark):
    passage = random_words(80, "passage")
    texts = [(i, passage + random_words(18, i)) for i in range(200)]
    # Each pair has 85 and 100 shingles, with exactly 15 unique to the larger set.
    for doc_id in range(200, 240, 2):
        longer = passage + random_words(24, doc_id)
        texts += [(doc_id, longer[:89]), (doc_id + 1, longer)]
    texts += [(doc_id, random_words(100, -doc_id)) for doc_id in range(220, 240)]
    df = documents(spark, [(doc_id, " ".join(words)) for doc_id, words in texts])
    result_df = find_near_duplicates(df, MinHash(0.85), tile_load=2_000)
    expected = {(i, i if i < 200 else i - i % 2) for i in range(240)}
    assert set(rows(result_df, "doc_id", "component_id")) == expected


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = random_words(104, 1)
    long_text = random_text(300_000, 2)
    df = with_conflicting_columns(
        documents(
            spark,
            [
                *[
                    (1, None),
                    (2, ""),
                    (3, " \t\n"),
                    (4, ""),
                    (None, "a b"),
                    (None, "a b"),
                ],
                *[
                    (5, "a b"),
                    (5, "a b"),
                    (6, " A\x0bB\r\n"),
                    (7, "a\xa0b"),
                    (8, "É"),
                    (9, "é"),
                ],
                *[
                    (10, " ".join(words)),
                    (11, " ".join(words[:89])),
                    (12, " ".join(words[16:])),
                ],
                *[(-13, long_text), (14, f"another start {long_text}")],
            ],
        )
    )
    minhash = MinHash(0.85)
    assert Counter(rows(find_near_duplicates(df, minhash))) == Counter(
        [
            *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4)),
            *[(None, 1, None, True), (5, 1, 5, True)] * 2,
            *[(6, 1, 5, False), (7, 1, 7, True), (8, 1, 8, True), (9, 1, 9, True)],
            *[(10, 100, 10, True), (11, 85, 10, False), (12, 84, 12, True)],
            *[(-13, 299_996, -13, True), (14, 299_998, -13, False)],
        ]
    )
    deduped_rows = rows(drop_near_duplicates(df, minhash))
    assert Counter(row[0] for row in deduped_rows) == Counter(
        [1, 2, 3, 4, None, None, 5, 5, 7, 8, 9, 10, 12, -13]
    )
    assert {row[2:] for row in deduped_rows} == {CONFLICTING_COLUMNS}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@given(st.text("abAB é\n\x0b\x1c\xa0", max_size=40))
def test_hashed_shingle_count_matches_reference(text):
    assert len(MinHash().shingles(text.encode())) == len(shingles(text))


def test_signature_matches_have_expected_mean_and_variance():
    minhash, match_counts = MinHash(0.85), []
    for seed in range(1_500):
        words = random_words(104, seed)
        texts = (" ".join(variant).encode() for variant in (words, words[:89]))
        left_signature, right_signature = (
            minhash.signature(minhash.shingles(text)) for text in texts
        )
        match_counts.append((left_signature == right_signature).sum())
    assert np.mean(match_counts) == pytest.approx(64 * 0.85, abs=0.3)
    assert np.var(match_counts) <= 1.15 * 64 * 0.85 * 0.15
    assert min(match_counts) >= minhash.min_matches == 39


def test_rejects_too_few_signature_coordinates():
    with pytest.raises(ValueError, match="coordinates"):
        MinHash(0.5, coordinates=4)
