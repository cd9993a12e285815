"""Test that each corpus pipeline stage processes the previous stage's output."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hireloom.llm.corpus import read_corpus_table
from hireloom.sources.scratch import materialize, scratch_scope
from tests.llm.support import CONFLICTING_COLUMNS
from tests.llm.test_near_duplicates import brute_force_components
from tests.support import collect_by_key, local_path, records


def test_each_stage_produces_expected_output(spark, example_data):
    data_dir = example_data("sf0.01")
    stage_dfs = [read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, exact_deduped, near_deduped = (
        collect_by_key(df, "doc_id", "text") for df in stage_dfs[:4]
    )

    labels = collect_by_key(f"{data_dir}/labels.parquet", "doc_id", "toxic")
    retained_counts = Counter(labels[i] for i in filtered if i in labels)
    label_counts = Counter(labels.values())
    assert (
        retained_counts[0] >= 0.99 * label_counts[0]
        and retained_counts[1] <= 0.15 * label_counts[1]
    )

    assert set(exact_deduped) == set(
        {text: doc_id for doc_id, text in sorted(filtered.items())}.values()
    )
    doc_ids, texts = zip(*sorted(exact_deduped.items()))
    assert set(near_deduped) == {
        doc_ids[root] for root in brute_force_components(texts, 80).values()
    }

    copy_counts = Counter(row["doc_id"] for row in records(stage_dfs[4]))
    assert set(copy_counts) < set(near_deduped) and 1 < max(copy_counts.values()) <= 3
    encoded_rows = records(stage_dfs[5])
    assert Counter(row["doc_id"] for row in encoded_rows) == copy_counts
    for row in encoded_rows:
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(near_deduped[row["doc_id"]].encode()).hexdigest()
        )
        assert row["n_tokens"] == len(row["token_ids"])


LONG_TEXT = " ".join(map(str, range(100_000)))
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, LONG_TEXT),
        (5, f"{LONG_TEXT}!"),
    ],
    *[(7, "blockhead blockhead")] * 2,  # Synthetic toxic text
]


@pytest.mark.parametrize(
    ("given", "expected"),
    [([], []), (EDGE_CASE_ROWS, [2, None, 3, 4])],
    ids=["empty", "odd"],
)
def test_pipeline_handles_edge_case_inputs(spark, tmp_path, given, expected):
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "score", "n_tokens", "decoded"], "own"
    )
    column_types = {"doc_id": pa.int64()} | dict.fromkeys(
        ["text", "source", *extra_columns], pa.string()
    )
    input_rows = [
        {"doc_id": doc_id, "text": text, **extra_columns} for doc_id, text in given
    ]
    pq.write_table(
        pa.Table.from_pylist(input_rows, pa.schema(column_types)),
        tmp_path / "documents.parquet",
    )
    labels = {"doc_id": [1, 2, 3, 4, 7, None], "toxic": [0, 0, 0, None, 1, 1]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    with scratch_scope(spark):
        encoded_df = corpus_pipeline.run(spark, str(tmp_path))
        result_rows = records(encoded_df)
        scratch_dir = local_path(encoded_df.inputFiles()[0]).parents[1]
        assert len(list(scratch_dir.iterdir())) == 1
    assert all(
        row[name] == "own"
        for row in result_rows
        for name in (*CONFLICTING_COLUMNS, "score")
    )
    assert Counter(row["doc_id"] for row in result_rows) == Counter(expected)
