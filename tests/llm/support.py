"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb

from hireloom.sources.tables import create_local_df
from tests.support import assert_same_rows, rows

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "word",
    "bits",
    "row",
    "key",
    "rank",
    "group",
    "copies",
    "_key_hash",
    "size",
    "a.b",
)


def documents(spark, texts):
    """Create a DataFrame from (doc_id, text) pairs, or from texts assigned IDs starting at 0."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_local_df(spark, pairs, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def random_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubcdfghlmnprst", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def random_text(count, seed):
    return " ".join(random_words(count, seed))


def assert_matches_corpus_sql(result_df, data_dir, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(data_dir) / "documents.parquet")).to_view(
            "documents"
        )
        expected = conn.sql(sql).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(rows(result_df), rows(expected))
