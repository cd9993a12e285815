"""Queries that run each corpus operator on a full table.

Each is called as `query(spark, folder)` and returns a DataFrame. Long outputs are replaced with
digests to keep the results compact enough to compare between runs.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm import mixing, toxicity, warc
from hireloom.llm.byte_bpe import ByteBpe
from hireloom.llm.corpus import read_corpus_table, word_count
from hireloom.llm.exact_duplicates import find_exact_duplicates
from hireloom.llm.fill_in_middle import FillInMiddleConfig
from hireloom.llm.license_scan import scan_licenses
from hireloom.llm.minhash import MinHash
from hireloom.llm.near_duplicates import find_near_duplicates
from hireloom.llm.neighbours import nearest_neighbours
from hireloom.llm.secret_scan import PATTERN_KINDS, scan_secrets
from hireloom.llm.subword_model import SubwordModel
from hireloom.llm.token_files import TokenLayout, read_token_files, write_token_files
from hireloom.llm.url_filter import Rule, filter_urls
from hireloom.llm.word_bpe import WordBpe
from hireloom.sources.scratch import materialize, new_scratch_path
from hireloom.sources.tables import repartition_across_cores

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# WARC records require a capture timestamp, which the pages don't have.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)


def query_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by five-word shingles at a Jaccard similarity threshold of 0.85."""
    return find_near_duplicates(_read_documents(spark, folder), MinHash(threshold=0.85))


def query_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with pattern match counts and a digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return _format_structs(spans, "kind", "start", "end")

    return scan_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def query_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by `URL_RULES`, falling back to keywords."""
    without_tags = F.regexp_replace("html", "<[^<>]*>", " ")
    classified = filter_urls(
        read_corpus_table(spark, folder, "pages"), URL_RULES, text=without_tags
    )
    return classified.withColumn("tokens", F.array_join("tokens", " "))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's top licence match (or null) and all matches as `license:start:end`."""
    best_match = F.get("licenses", 0)
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        F.size("licenses").cast("bigint").alias("n_matches"),
        _format_structs(F.col("licenses"), "license", "start", "end").alias("matches"),
    )


def query_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document, using round-robin source weights of 1, 2, 3."""
    size = word_count("text").alias("size")
    doc_sizes = materialize(
        _read_documents(spark, folder).select("doc_id", "source", size)
    )
    weighted_sources = mixing.assign_round_robin_weights(
        mixing.compute_source_sizes(doc_sizes, "size"), SOURCE_WEIGHTS
    )
    copy_counts = mixing.assign_copy_counts(
        doc_sizes, mixing.compute_sampling_rates(weighted_sources)
    )
    sampled_words = (F.col("copies") * F.col("document.size")).alias("taken")
    return copy_counts.select(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        sampled_words,
        "copies",
    )


def query_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained when deduplicating by exact text."""
    return find_exact_duplicates(read_corpus_table(spark, folder, "documents"))


def query_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def query_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files in the scratch folder and read the records back."""
    archive_path = new_scratch_path(spark, "archives")
    pages = read_corpus_table(spark, folder, "pages")
    warc.write_archives(pages, archive_path, warc.ArchiveLayout(UNKNOWN_CAPTURE_TIME))
    return warc.read_archives(spark, archive_path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "archive",
    )


def query_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenized = encode_and_decode(_read_documents(spark, folder))
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def query_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, folder), build_toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def query_infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build line-level fill-in-the-middle examples with digests of the output and restored text."""
    fim_config = FillInMiddleConfig(unit="line", percent=100, spm_percent=50, seed=7)
    return fim_config.apply(_read_documents(spark, folder)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fim_config.restore(), 256).alias("restored_sha256"),
    )


def query_stored_token_ids(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write scratch token files and return each document's offset, token count and checksum."""
    tokenizer = WordBpe(spark, _tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE))
    encoded = tokenizer.encode(_read_documents(spark, folder), end_id=END_OF_DOCUMENT)
    output_path = new_scratch_path(spark, "token-files")
    write_token_files(encoded, output_path, TokenLayout(tokenizer.size))
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> SubwordModel:
    """Train a toxicity model on the folder's labels, holding out a third for evaluation."""
    labels = read_corpus_table(spark, folder, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(
        read_corpus_table(spark, folder, "documents"), labels
    )


def encode_and_decode(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and SHA-256 digests of the token ids and decoded bytes."""
    tokenizer = ByteBpe(
        documents.sparkSession, _tokenizer_path(tokenizer_dir, RANK_FILE)
    )
    digests = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return tokenizer.round_trip(documents).withColumns(digests).drop("decoded")


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    """Resolve a tokenizer file's path, defaulting to the `TOKENIZER_DIR` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_across_cores(read_corpus_table(spark, folder, "documents"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _format_structs(structs: Column, *fields: str) -> Column:
    def format_struct(struct: Column) -> Column:
        return F.concat_ws(":", *(struct[field] for field in fields))

    return F.array_join(F.transform(structs, format_struct), ",")
