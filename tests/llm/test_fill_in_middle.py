"""Test that fill-in-the-middle (FIM) examples match a list-based reference and are reversible."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hireloom.llm import queries, queries_sql
from hireloom.llm.fill_in_middle import FillInMiddleConfig
from hireloom.llm.text_index import FenwickTree, TextIndex
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_matches_corpus_sql,
    documents,
    with_conflicting_columns,
)
from tests.support import executed_plan, rows

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^\x20\x09-\x0d]*[\x20\x09-\x0d]+|[^\x20\x09-\x0d]+",
    "character": r"(?s).",
}
EXAMPLE = ("doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output")


def reference_fim_example(doc_id, text, config):
    text, doc_key = text or "", "" if doc_id is None else doc_id
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(f"{config.seed}:{doc_key}".encode()).hexdigest()
    split_draw_a, split_draw_b, fim_draw, spm_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    has_sentinel = any(sentinel in text for sentinel in config.sentinels)
    if not text or has_sentinel or fim_draw % 100 >= config.percent:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(
        draw % (len(units) + 1) for draw in (split_draw_a, split_draw_b)
    )
    parts = ["".join(part) for part in (units[:start], units[end:], units[start:end])]
    prefix, suffix, middle = map(str.__add__, config.sentinels, parts)
    form = "spm" if spm_draw % 100 < config.spm_percent else "psm"
    output = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
    return doc_id, len(units), form, len(parts[0]), len(parts[2]), output


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=40)
)
def test_fenwick_tree_matches_prefix_sums(blocks):
    tree = FenwickTree(np.array(blocks))
    prefix_sums = np.cumsum([(0, 0), *blocks], axis=0)
    assert np.array_equal(tree.totals_before(np.arange(len(prefix_sums))), prefix_sums)
    targets = np.arange(1, prefix_sums[-1, 0] + 1)
    block_indices, preceding_totals = tree.descend(targets)
    assert np.array_equal(block_indices, prefix_sums[:, 0].searchsorted(targets) - 1)
    assert np.array_equal(preceding_totals, prefix_sums[block_indices])


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
@given(st.lists(st.text("a \n\r\xa0é€😀", max_size=20), max_size=5), st.integers(1, 9))
def test_split_offsets_are_correct_for_any_block_size(unit, texts, block_bytes):
    index = TextIndex(pa.array(texts, pa.string()), unit, block_bytes)
    units_per_text = [re.findall(UNIT_PATTERNS[unit], text) for text in texts]
    assert index.unit_counts.tolist() == [len(units) for units in units_per_text]
    for count in range(21):
        offsets = index.characters_in(np.minimum(index.unit_counts, count))
        assert offsets.tolist() == [
            len("".join(units[:count])) for units in units_per_text
        ]


@pytest.mark.parametrize(
    "infilling",
    [
        FillInMiddleConfig(percent=100, seed=7),
        FillInMiddleConfig("word", 80, 10),
        FillInMiddleConfig("character", 90, 90, sentinels=("«pre»", "«suf»", "«mid»")),
    ],
)
def test_edge_case_rows_match_reference_and_round_trip(spark, infilling):
    rng = random.Random(3)
    fragments = [
        "\n",
        "\r\n",
        " ",
        "<",
        "<S",
        "P>",
        "M",
        ">",
        "😀",
        "e\u0301",
        "\u2028",
        "«",
        "\0",
    ]
    input_rows = [
        (i, "".join(rng.choices(fragments, k=i % 30))) for i in range(-50, 400)
    ]
    input_rows += [
        (1, None),
        (None, "no\nid"),
        *[(2, "twice\nover")] * 2,
        (3, "a<M>\n«mid»"),
    ]
    input_rows += [(2**62, "a long text ü\n" * 200_000), (5, "x" * 1_000_000)]
    df = with_conflicting_columns(documents(spark, input_rows)).selectExpr(
        "*", "1 AS whole", "2 AS cuts", "3 AS form"
    )
    examples = infilling.apply(df).withColumn("restored", infilling.restore()).toArrow()
    expected = [reference_fim_example(*row, infilling) for row in input_rows]
    assert Counter(rows(examples, *EXAMPLE)) == Counter(expected)
    assert all(
        restored == (text or "")
        for text, restored in rows(examples, "text", "restored")
    )
    assert set(rows(examples, "whole", "cuts", *CONFLICTING_COLUMNS)) == {
        (1, 2, *CONFLICTING_COLUMNS)
    }


def test_replaces_invalid_utf8_bytes(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF0A62' AS string) AS text")
    config = FillInMiddleConfig(percent=100)
    examples_df = config.apply(malformed_df).select(*EXAMPLE)
    assert rows(examples_df) == [reference_fim_example(1, "a\ufffd\nb", config)]


def test_indexes_once_without_shuffle_and_handles_empty_input(spark):
    plan = executed_plan(FillInMiddleConfig().apply(documents(spark, ["a\nb"])))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert FillInMiddleConfig().apply(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>", "<M>"), ("ab", "bc", "d"), ("aa", "b", "c")]
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        FillInMiddleConfig(sentinels=marks)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, example_data, data):
    data_dir = example_data(data)
    result_df = queries.query_infilling_examples(spark, data_dir)
    assert_matches_corpus_sql(result_df, data_dir, queries_sql.INFILLING_EXAMPLES)
