"""Evaluate the toxicity model on held-out rows. The insults are synthetic test data."""

import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hireloom.llm import queries
from hireloom.llm.subword_model import NgramBags, SubwordModel
from hireloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from hireloom.sources.tables import create_local_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_by_key, records, rows

INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def text(seed, *extra_words):
    rng = random.Random(seed)
    return " ".join([*rng.choices(random_words(500, "vocabulary"), k=50), *extra_words])


def labels(spark, pairs):
    return create_local_df(spark, pairs, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model():
    texts = [text(n, INSULTS[n % 3]) if n % 5 == 0 else text(n) for n in range(400)]
    return SubwordModel.fit(pa.array(texts), (np.arange(400) % 5 == 0).astype(int))


@pytest.mark.parametrize(
    ("data", "recall"), [("sf0.01", 0.7), ("odd", 0.7), ("sf0.1", 0.9)]
)
def test_meets_held_out_recall_and_false_positive_targets(
    spark, example_data, data, recall
):
    true_labels = collect_by_key(
        f"{example_data(data)}/labels.parquet", "doc_id", "toxic"
    )
    scored = records(queries.query_toxicity_scores(spark, example_data(data)))
    for row in scored:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    clean_predictions, toxic_predictions = (
        [
            row["predicted"]
            for row in scored
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) >= recall and np.mean(clean_predictions) <= 0.02


def test_scores_ignore_held_out_labels_and_extra_columns(spark, example_data, tmp_path):
    data_dir = example_data("sf0.01")
    baseline = collect_by_key(
        queries.query_toxicity_scores(spark, data_dir), "doc_id", "held_out", "score"
    )
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ baseline[row["doc_id"]][0]}
        for row in records(f"{data_dir}/labels.parquet")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    projected = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(projected[::-1], tmp_path / "documents.parquet")
    rescored_df = queries.query_toxicity_scores(spark, str(tmp_path))
    assert collect_by_key(rescored_df, "doc_id", "held_out", "score") == baseline


def test_detects_unseen_misspellings(model):
    misspelt = ["BLOCKHEADS!", "nincompooop", "sccoundrel", "scoundrelz"]
    texts = [
        text(f"new {n}", word) for n, word in enumerate([*misspelt, "garden", "table"])
    ]
    assert list(model.probabilities(pa.array(texts)) >= 0.7) == [True] * 4 + [False] * 2


def test_learns_large_insult_vocabulary():
    rng = random.Random(1)
    words = [word for word in random_words(4_000, "large") if len(word) > 3]
    insults, harmless = words[:600], words[600:]
    is_toxic = (np.arange(7_500) % 3 == 0).astype(int)
    texts = pa.array(
        " ".join(
            rng.choices(harmless, k=rng.randint(30, 90)) + rng.choices(insults, k=count)
        )
        for count in is_toxic
    )
    model = SubwordModel.fit(texts[:6_000], is_toxic[:6_000])
    y_pred = model.probabilities(texts[6_000:]) >= 0.7
    y_true = is_toxic[6_000:] == 1
    assert y_pred[y_true].mean() >= 0.9 and y_pred[~y_true].mean() <= 0.02


def reference_score(model, text):
    embeddings = dict(zip(model.buckets, model.embeddings))
    vectors = []
    for word in (
        f"<{token.strip(string.punctuation)}>" for token in text.lower().split()
    ):
        for ngram in (
            word[i : i + n] for n in range(3, 7) for i in range(len(word) - n + 1)
        ):
            hashed = 0
            for char in ngram:
                hashed = (hashed * 16777619 ^ ord(char)) % 2**32
            bucket = hashed * 2654435761 % 2**32 >> 11
            vectors.append(embeddings.get(bucket, np.zeros(len(model.weights))))
    mean_embedding = np.mean(
        vectors or [np.zeros(len(model.weights))], axis=0, dtype=float
    )
    logits = mean_embedding @ model.weights + model.biases
    exp_logits = np.exp(logits - logits.max())
    return exp_logits[1] / exp_logits.sum()


def test_scores_match_mean_embedding_reference(model):
    texts = [
        "",
        "!? a",
        "É 😀x",
        *(text(n, "block!ead"[:n], "Scoundrel"[n:]) for n in range(10)),
    ]
    expected = [reference_score(model, doc) for doc in texts]
    assert model.probabilities(pa.array(texts)) == pytest.approx(expected)


def test_backward_pass_is_transpose_of_mean_pooling():
    bags = NgramBags.of(pa.array(["ab cd ab", "", "é, cde x"]))
    rng = np.random.default_rng(1)
    feature_values = rng.random(1 << 21)
    text_grads = rng.random(3)
    feature_grads = bags.share_out(text_grads, 1 << 21)
    assert bags.average(feature_values) @ text_grads == pytest.approx(
        feature_grads @ feature_values
    )


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    toxic_tail = " ".join([text(1)] * 4_000 + INSULTS * 4_000)
    docs = [
        (None, None),
        (1, ""),
        (2, toxic_tail),
        (2, toxic_tail),
        (3, "x" * 10**6),
        (None, text(2)),
    ]
    df = with_conflicting_columns(documents(spark, docs)).selectExpr(
        "*", "'own' AS score"
    )
    scores = [
        row["score"] for row in records(score_toxicity(df, model).select("score"))
    ]
    assert scores[0] == scores[1] and [score >= 0.7 for score in scores] == [
        0,
        0,
        1,
        1,
        0,
        0,
    ]
    assert [row[2:] for row in rows(drop_toxic(df, model))] == [
        (*CONFLICTING_COLUMNS, "own")
    ] * 4
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("known", "is_toxic"),
    [
        ([], False),
        ([(0, None), (None, 1), (1, 7), (9, 1)], False),
        ([(0, 0), (0, 1)], True),
    ],
)
def test_prediction_is_constant_when_a_class_is_missing(spark, known, is_toxic):
    df = documents(spark, ["a", None])
    scored_df = score_toxicity(df, train_toxicity(df, labels(spark, known)))
    assert [score >= 0.7 for (score,) in rows(scored_df, "score")] == [is_toxic] * 2


def test_featureless_texts_score_one_half(spark):
    df = documents(spark, ["", None])
    scored_df = score_toxicity(df, train_toxicity(df, labels(spark, [(0, 0), (1, 1)])))
    assert rows(scored_df, "score") == [(0.5,), (0.5,)]


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    df = documents(
        spark, [random_text(10_000 if n % 7 == 0 else 10, n) for n in range(200)]
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(200)])
    monkeypatch.setattr(
        SubwordModel, "fit", lambda texts, y, seed: (texts.to_pylist(), y)
    )
    texts, targets = train_toxicity(df, labels_df, max_rows=40, max_bytes=20_000)
    assert (
        25 <= len(texts) <= 40
        and sum(map(len, texts)) <= 20_000
        and set(targets) == {0, 1}
    )
