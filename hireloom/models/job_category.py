"""Naive Bayes classifier that predicts a job's category from its ad text.

The model is a table with one row per observed (token, category) pair. At prediction time, each
token's rows are collected into a sparse vector, and the vectors are summed per ad. The join
therefore produces one row per ad token, regardless of the number of categories.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.numbers import round_estimate
from hireloom.functions.text import is_filled
from hireloom.models.features import word_tokens
from hireloom.operators.joins import skew_join
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import repartition_across_cores

# Pseudo-count of ads added to each token, distributed across categories by their priors.
SMOOTHING = 10.0
# Description words are correlated, so their total weight is capped at this many title words.
DESCRIPTION_WORDS = 10.0


def examples(jobs: DataFrame) -> DataFrame:
    """Build one example per job: `creation`, `designation`, and title and description `tokens`."""
    tokens = F.concat(word_tokens("job_title"), word_tokens("description"))
    return repartition_across_cores(jobs).select(
        "job_id", "creation", "designation", tokens.alias("tokens")
    )


def train(training_data: DataFrame) -> DataFrame:
    """Fit a `weight` per `token` and `category`, and a `prior` per category, on labelled examples.

    A weight is the token's log-likelihood ratio against a category in which it never occurred.
    """
    labelled = training_data.filter(is_filled("designation")).withColumnRenamed(
        "designation", "category"
    )
    ad_count = labelled.agg(F.count("*")).scalar()
    priors = (
        labelled.groupBy("category")
        .count()
        .select("category", F.col("count") / ad_count)
    )
    counts = labelled.select("category", F.explode("tokens").alias("token"))
    counts = counts.groupBy("token", "category").count()
    weight = F.log1p(F.col("count") / (SMOOTHING * F.col("prior"))).alias("weight")
    priors = materialize(priors.toDF("category", "prior"))
    # The left join keeps categories whose ads have no words, as rows with a null token.
    joined = skew_join(priors, counts, ["category"], "left")
    return joined.select("token", "category", "prior", weight)


def predict(model: DataFrame, new: DataFrame) -> DataFrame:
    """Return each example's `predicted_category` and `confidence`, or nulls if the model is empty.

    Only categories that share a token with the ad are scored. The fallback is the majority class.
    """
    in_title = F.col("token").startswith("job_title:")
    description_size = F.size(
        F.filter("tokens", lambda token: token.startswith("description:"))
    )
    tokens = new.withColumn(
        "size", F.greatest(description_size, F.lit(DESCRIPTION_WORDS))
    )
    tokens = tokens.select("job_id", "size", F.explode("tokens").alias("token"))
    token_weight = F.when(in_title, 1.0).otherwise(DESCRIPTION_WORDS / F.col("size"))
    entry = F.struct("category", "prior", "weight")
    vectors = model.groupBy("token").agg(F.collect_list(entry).alias("vector"))
    ads = skew_join(tokens, vectors, ["token"]).groupBy("job_id")
    ads = ads.agg(
        F.collect_list(F.struct(token_weight.alias("say"), "vector")).alias("words")
    )
    predict_udf = F.arrow_udf(
        _predict_categories, "category string, confidence double"
    ).asNondeterministic()
    predictions = ads.select("job_id", predict_udf("words").alias("best")).select(
        "job_id", "best.*"
    )

    majority_class = model.agg(F.max(F.struct("prior", "category"))).scalar()
    return new.join(predictions, "job_id", "left").select(
        "job_id",
        "designation",
        F.coalesce("category", majority_class["category"]).alias("predicted_category"),
        round_estimate(F.coalesce("confidence", majority_class["prior"])).alias(
            "confidence"
        ),
    )


def _predict_categories(ads: pa.Array) -> pa.Array:
    """Sum each ad's token vectors and return the top category. Ties go to the last by name."""
    tokens = ads.flatten()
    entries = tokens.field("vector").flatten()
    token_idx = pc.list_parent_indices(tokens.field("vector"))
    contributions = pc.multiply(
        tokens.field("say").take(token_idx), entries.field("weight")
    )
    terms = {
        "ad": pc.list_parent_indices(ads).take(token_idx),
        "category": entries.field("category"),
        "prior": entries.field("prior"),
        # Fixed-point sums are order-independent, which keeps tie-breaking deterministic.
        "millionths": pc.round(pc.multiply(contributions, 1e6)),
    }
    sums = pa.table(terms).group_by(["ad", "category", "prior"], use_threads=False)
    sums = sums.aggregate([("millionths", "sum")])
    score = pc.add(pc.ln(sums["prior"]), pc.divide(sums["millionths_sum"], 1e6))
    sort_keys = [
        ("ad", "ascending"),
        ("score", "descending"),
        ("category", "descending"),
    ]
    ranked = sums.append_column("score", score).sort_by(sort_keys)

    ad_idx = ranked["ad"].to_numpy()
    scores = ranked["score"].to_numpy()
    best_idx = ad_idx.searchsorted(np.arange(len(ads)))
    confidence = 1 / np.bincount(ad_idx, np.exp(scores - scores[best_idx][ad_idx]))
    columns = [ranked["category"].take(best_idx).combine_chunks(), pa.array(confidence)]
    return pa.StructArray.from_arrays(columns, ["category", "confidence"])


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and accuracy of predictions for jobs with a designation."""
    is_correct = F.col("predicted_category") == F.col("designation")
    return predictions.filter(is_filled("designation")).agg(
        F.count("*").alias("held_out"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )
