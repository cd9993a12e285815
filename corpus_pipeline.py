"""Corpus pipeline that filters, deduplicates, resamples and tokenizes raw documents for training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables, and
processes the full output of the previous stage. All stages but the last return rows of `docs` with
the schema unchanged, including any extra columns. Text is never truncated, null text is treated as
empty, and empty input produces empty output.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hireloom import build_session
from hireloom.llm import mixing, queries
from hireloom.llm.corpus import read_corpus_table
from hireloom.llm.exact_duplicates import drop_exact_duplicates
from hireloom.llm.minhash import MinHash
from hireloom.llm.near_duplicates import drop_near_duplicates
from hireloom.llm.toxicity import drop_toxic
from hireloom.sources.scratch import new_scratch_path, scratch_scope
from hireloom.sources.tables import repartition_across_cores

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.7, using a model trained on the labelled data in `sf_dir`.

    The score depends only on the text, so rows with identical text are kept or dropped together.
    """
    return drop_toxic(
        repartition_across_cores(docs), queries.build_toxicity_model(spark, sf_dir)
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Identical rows collapse to one."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (similarity >= 0.8 on five-word shingles).

    Rows with a null id or no words never match and are always kept. Rows that share an id are kept
    or dropped together.
    """
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights 1, 2, 3, assigned round-robin with a null source last.

    The total size is roughly preserved. Each document appears at most three times, and copies keep
    the original id.
    """
    source_weights_df = mixing.assign_round_robin_weights(
        mixing.compute_source_sizes(docs), queries.SOURCE_WEIGHTS
    )
    return mixing.resample_documents(
        docs, mixing.compute_sampling_rates(source_weights_df)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, a token count and digests of the encode/decode round trip.

    Duplicate rows are kept and get the same token ids. New columns overwrite any of the same name.
    """
    return queries.encode_and_decode(docs).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared scratch space."""
    return _run_stages(spark, sf_dir, [stage for _, stage in STAGES])


def _run_stages(spark: SparkSession, sf_dir: str, stages: list[Stage]) -> DataFrame:
    """Run the stages, deleting each one's scratch input and tables once its output is written."""
    if not stages:
        return read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, last_stage = stages
    output_path = new_scratch_path(spark, last_stage.__name__)
    with scratch_scope(spark):
        result_df = last_stage(
            spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir
        )
        result_df.write.parquet(output_path)
    return spark.read.schema(result_df.schema).parquet(output_path)


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn a corpus into training tokens.")
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
