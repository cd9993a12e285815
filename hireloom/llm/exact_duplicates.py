"""Exact deduplication using two-pass Bloom filtering, with no Python UDFs.

The first pass builds a filter of potentially duplicated hashes. The second probes it with each row.
Duplicate candidates are shuffled and compared by SHA-256, while all other rows skip the shuffle.

Text is compared in full without normalization, and null equals the empty string. Among duplicates,
the row with the largest `doc_id` is kept (null ids sort lowest). Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import fill_null
from hireloom.llm.bloom import MAX_WORDS, BloomFilter
from hireloom.operators.joins import skew_join
from hireloom.session import prepare_session
from hireloom.sources.scratch import materialize


def find_exact_duplicates(
    documents_df: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Rows with the same id and text each count towards `group_size` and get the same `kept` flag.
    Other input columns are ignored.
    """
    prepare_session(documents_df.sparkSession)
    digests_df = materialize(
        documents_df.select("doc_id", _text_sha256().alias("text_sha256"))
    )
    duplicate_filter = BloomFilter.of_repeats(
        digests_df, "text_sha256", max_filter_words
    )
    candidates_df, unique_df = duplicate_filter.split(digests_df, "text_sha256")

    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons_df = unique_df.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("bigint")}
    )
    annotated_df = skew_join(candidates_df, groups_df, ["text_sha256"]).unionByName(
        singletons_df
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return annotated_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    documents_df: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Keep exactly one row per distinct text, preserving all columns regardless of their names.

    Ties on id and text are broken deterministically by a hash of the full row.
    """
    prepare_session(documents_df.sparkSession)
    text_col = fill_null("text", "")
    candidates_df, unique_df = BloomFilter.of_repeats(
        documents_df, text_col, max_filter_words
    ).split(documents_df, text_col)

    row_struct = F.struct("*")
    ranked_df = candidates_df.select(
        _text_sha256().alias("digest"),
        F.struct("doc_id", F.xxhash64(F.to_json(row_struct))).alias("rank"),
        row_struct.alias("row"),
    )
    # Partial aggregation keeps one row per text in each task before the shuffle.
    deduplicated_df = ranked_df.groupBy("digest").agg(
        F.max_by("row", "rank").alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _text_sha256() -> Column:
    return F.sha2(fill_null("text", ""), 256)
