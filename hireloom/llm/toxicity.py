"""Score document toxicity with a bag-of-subwords model trained on labelled documents."""

from __future__ import annotations

from collections import Counter
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.llm.corpus import sanitize_utf8
from hireloom.llm.subword_model import SubwordModel
from hireloom.operators.joins import matching
from hireloom.session import prepare_session
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import create_local_df

THRESHOLD = 0.7


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 24 << 20,
    seed: int = 0,
) -> SubwordModel:
    """Train a model on the full text of documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Documents are sampled by id hash, so runs are deterministic. The sample is capped at `max_rows`
    rows and `max_bytes` of text, each split evenly between the classes. Null ids and other label
    values are ignored. Duplicate ids are deduplicated by taking the maximum label and text. If no
    documents are labelled, the model classifies nothing as toxic.
    """
    spark = prepare_session(documents.sparkSession)
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = materialize(matching(deduped_labels, documents, ["doc_id"]))
    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    class_dfs = (matched_labels.filter(F.col("toxic") == label) for label in (0, 1))
    sampled_labels = reduce(
        DataFrame.union,
        (df.orderBy(sort_keys).limit(max_rows // 2) for df in class_dfs),
    )

    # Safe to broadcast: at most `max_rows` ids.
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(
        texts.groupBy("doc_id", "toxic").agg(F.max(sanitize_utf8("text")).alias("text"))
    )
    doc_sizes = (
        sample.select("doc_id", "toxic", F.octet_length("text"))
        .orderBy(sort_keys)
        .limit(max_rows)
    )
    selected_ids = create_local_df(
        spark,
        _select_within_byte_budget(doc_sizes.collect(), max_bytes),
        "doc_id bigint",
    )
    train_table = (
        sample.join(F.broadcast(selected_ids), "doc_id").toArrow().sort_by("doc_id")
    )
    model = SubwordModel.fit(
        train_table["text"].combine_chunks(), train_table["toxic"].to_numpy(), seed=seed
    )
    # Release minibatch memory, which Arrow would otherwise retain for the life of the process.
    pa.default_memory_pool().release_unused()
    return model


def _select_within_byte_budget(
    doc_sizes: list[tuple[int, int, int]], max_bytes: int
) -> list[tuple[int]]:
    """Greedily select ids from (id, label, size) tuples, up to half of `max_bytes` per class."""
    bytes_by_label, selected_ids = Counter(), []
    for doc_id, label, size in doc_sizes:
        if bytes_by_label[label] + size <= max_bytes // 2:
            bytes_by_label[label] += size
            selected_ids.append((doc_id,))
    return selected_ids


def score_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Add `score`, the probability that a document is toxic, based only on its full `text`.

    Requires no shuffle and preserves all rows, including duplicates. Empty input gives empty
    output, and null text is treated as empty. The score depends on the proportion of toxic words,
    so a few of them are diluted in a very long text. An existing `score` column is overwritten.
    """
    prepare_session(documents.sparkSession)
    return documents.withColumn("score", _toxicity_score(model))


def drop_toxic(
    documents: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring below `threshold`, preserving all input columns regardless of name.

    Null and long texts are scored as in `score_toxicity`. Duplicate rows are kept or dropped
    together, and empty input gives empty output.
    """
    prepare_session(documents.sparkSession)
    return documents.filter(_toxicity_score(model) < threshold)


def _toxicity_score(model: SubwordModel) -> Column:
    """Build the score column. The model ships in the UDF closure; bucket count bounds its size."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    # Mark as nondeterministic so the optimizer doesn't re-evaluate the UDF for each reference.
    return F.arrow_udf(score_batch, "double").asNondeterministic()(
        sanitize_utf8("text")
    )
