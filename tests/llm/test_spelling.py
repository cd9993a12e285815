"""Test spelling variant grouping against brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hireloom.llm.spelling import group_variants, word_occurrences
from hireloom.llm.tries import with_trie_path
from hireloom.session import configured
from hireloom.sources.tables import create_local_df
from tests.llm.support import documents, with_conflicting_columns
from tests.support import collect_by_key, rows

# Keep small inputs in multiple range partitions, so trie nodes must be merged across them.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
RESULT_COLUMNS = ("form", "root", "n", "n_near", "form_n")


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if left == right or len(longer) > len(shorter) + 1:
        return False
    prefix_len = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return longer[prefix_len + 1 :] == shorter[prefix_len + (len(left) == len(right)) :]


def brute_force_variants(counts):
    preferred_forms, neighbour_counts = {}, {}
    for word, count in counts.items():
        neighbours = sorted(
            other for other in counts if is_within_one_edit(word, other)
        )
        most_frequent, neighbour_counts[word] = max(
            neighbours, key=counts.get, default=None
        ), len(neighbours)
        preferred_forms[word] = (
            most_frequent if neighbours and counts[most_frequent] >= 2 * count else None
        )

    def find_root(word):
        return (
            word if preferred_forms[word] is None else find_root(preferred_forms[word])
        )

    return {
        word: (
            form,
            find_root(word),
            counts[word],
            neighbour_counts[word],
            counts.get(form),
        )
        for word, form in preferred_forms.items()
    }


def make_words_df(spark, counts):
    return create_local_df(
        spark, [(word,) for word in Counter(counts).elements()], "word string"
    )


def test_trie_nodes_map_one_to_one_to_prefixes(spark):
    rng = random.Random(1)
    strings = [
        "",
        "b",
        "b",
        *("a" * 9 + "".join(rng.choices("aé😀", k=i % 6)) for i in range(300)),
    ]
    df = create_local_df(spark, [(string,) for string in strings], "path string")
    with configured(spark, NO_COALESCE_CONF):
        paths = rows(with_trie_path(df, F.col("path"), "nodes"))
    assert Counter(string for string, _ in paths) == Counter(strings)
    prefix_nodes = {
        (string[:depth], node)
        for string, nodes in paths
        for depth, node in enumerate(nodes)
    }
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len({node for _, node in prefix_nodes})
    )
    assert len({node >> 40 for _, node in prefix_nodes}) > 4
    terminal_nodes = [nodes[len(string)] for string, nodes in sorted(paths)]
    assert terminal_nodes == sorted(terminal_nodes)


def test_dense_vocabulary_grouping_matches_brute_force(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abÿ😀", k=rng.randint(0, 6))) for _ in range(1_500)}
    counts = {word: rng.choice([1, 1, 2, 3, 4, 8, 16, 40]) for word in sorted(words)}
    with configured(spark, NO_COALESCE_CONF):
        grouped_df = group_variants(
            make_words_df(spark, counts), min_length=0, min_count=1
        )
        assert collect_by_key(
            grouped_df, "word", *RESULT_COLUMNS
        ) == brute_force_variants(counts)


def test_handles_edge_case_words_ties_and_transitive_variants(spark):
    long_word = "ab" * 50_000
    counts = {None: 9, "": 9, "tiny": 9, "seldom": 2, long_word: 3, long_word + "a": 6}
    counts |= {"leter": 3, "letter": 6, "better": 12, "latter": 12, "lonely": 5}
    df = with_conflicting_columns(make_words_df(spark, counts).toDF("given")).drop(
        "word"
    )
    grouped_df = group_variants(
        df.withColumnRenamed("given", "word").withColumn("n", F.lit(0))
    )
    assert collect_by_key(grouped_df, "word", *RESULT_COLUMNS) == {
        "leter": ("letter", "better", 3, 1, 6),
        "letter": ("better", "better", 6, 3, 12),
        "better": (None, "better", 12, 1, None),
        "latter": (None, "latter", 12, 1, None),
        "lonely": (None, "lonely", 5, 0, None),
        long_word: (long_word + "a", long_word + "a", 3, 1, 6),
        long_word + "a": (None, long_word + "a", 6, 1, None),
    }


def test_lowercases_only_ascii_letters(spark):
    df = with_conflicting_columns(documents(spark, ["ÉCOLE d'Été×2 Œuf", None, ""]))
    assert rows(word_occurrences(df)) == [
        (0, "d"),
        (0, "uf"),
        (0, "École"),
        (0, "Été×"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_variants(word_occurrences(documents(spark, []))).isEmpty()


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="ratio"):
        group_variants(make_words_df(spark, {}), ratio=1)
