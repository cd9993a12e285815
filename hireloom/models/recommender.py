"""Recommend open jobs to existing candidates.

Candidates tend to stay within their occupation and country, and there favour recently popular jobs.
Jobs are therefore grouped into markets, from narrow segments to a global market of all jobs, and a
job's score is the sum over its markets of:

    weight of the market type
    x share of the candidate's past applications in the market
    x the job's expected share of the market's future applications

To avoid a cross join of candidates and jobs, each market contributes only its top jobs that the
candidate hasn't applied to. The global market does too, so it backfills any short list.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.dates import hours_between
from hireloom.functions.terms import email_key
from hireloom.functions.text import is_filled, fill_null
from hireloom.operators.joins import skew_join
from hireloom.operators.ranking import top_n_per_key
from hireloom.operators.sequences import row_number, with_running_aggregates
from hireloom.sources.scratch import materialize

DEFAULT_RECOMMENDATION_LIMIT = 5
# Weight of each market type, keyed by the job fields that define it.
MARKET_WEIGHTS = {
    ("department", "country"): 0.5,
    ("designation", "country"): 0.4,
    (): 0.1,
}
# Half-life of an ad's application rate.
HALF_LIFE_DAYS = 6
# Cold-start prior: assume one application over this fraction of an ad's lifetime exposure.
PRIOR_EXPOSURE = 0.15
# Shares are summed as integer multiples of these units, so row order can't affect tie-breaking.
_DRAW_UNIT, _SCORE_UNIT = 1e-6, 1e-15


def recommend(
    applicants: DataFrame,
    jobs: DataFrame,
    eligible_jobs: DataFrame,
    now: datetime,
    limit: int = DEFAULT_RECOMMENDATION_LIMIT,
) -> DataFrame:
    """Return the top unseen `eligible_jobs` for each candidate who applied before `now`."""
    interactions = (
        applicants.filter(F.col("creation") < now)
        .select(email_key(), "job_id")
        .dropna()
    )
    history = materialize(
        skew_join(
            interactions.distinct(),
            jobs.select("job_id", _job_markets().alias("markets")),
            ["job_id"],
        )
    )
    rankings = materialize(_rank_jobs_by_market(eligible_jobs, history, now))
    unseen_jobs = skew_join(
        _select_unseen_ranks(history, rankings, limit), rankings, ["market", "rank"]
    )
    scaled_score = F.floor(F.col("affinity") * F.col("share") / _SCORE_UNIT)
    scores = unseen_jobs.groupBy("email_key", "job_id").agg(
        (F.sum(scaled_score) * _SCORE_UNIT).alias("score")
    )
    top_jobs = top_n_per_key(scores, ["email_key"], [F.desc("score"), "job_id"], limit)
    return top_jobs.select("email_key", "position", "job_id", "score")


def _job_markets() -> Column:
    """Build a job's array of (`market`, `weight`) structs, skipping markets with missing fields."""
    markets = []
    for market_type, (fields, weight) in enumerate(MARKET_WEIGHTS.items()):
        market = F.xxhash64(F.lit(market_type), *fields).alias("market")
        has_all_fields = F.lit(True)
        for field in fields:
            has_all_fields &= is_filled(field)
        markets.append(
            F.when(has_all_fields, F.struct(market, F.lit(weight).alias("weight")))
        )
    return F.array_compact(F.array(*markets))


def _rank_jobs_by_market(
    eligible_jobs: DataFrame, history: DataFrame, now: datetime
) -> DataFrame:
    """Compute each eligible job's `rank` and `share` per market by expected future applications."""
    age_days = F.greatest(hours_between("creation", F.lit(now)) / 24, F.lit(0.0))
    decay = F.pow(0.5, age_days / HALF_LIFE_DAYS)
    expected_demand = (fill_null("count", 0) + 1) * decay / (1 - decay + PRIOR_EXPOSURE)
    market_jobs = materialize(
        eligible_jobs.join(history.groupBy("job_id").count(), "job_id", "left").select(
            "job_id",
            F.ceil(expected_demand / _DRAW_UNIT).alias("draw"),
            F.inline(_job_markets()),
        )
    )
    totals = market_jobs.groupBy("market").agg(F.sum("draw").alias("market_draw"))
    ranked = with_running_aggregates(
        market_jobs.withColumn("order", -F.col("draw")),
        ["market"],
        ["order", "job_id"],
        rank=row_number(),
    )
    return skew_join(ranked, totals, ["market"]).select(
        "market",
        "rank",
        "job_id",
        (F.col("draw") / F.col("market_draw")).alias("share"),
    )


def _select_unseen_ranks(
    history: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Return the `affinity` and top ranks of jobs not yet applied to, per candidate and market.

    Usually these are the first `limit` ranks. For a candidate who applied to n of a market's jobs,
    they lie within the first n + `limit`, each at most `limit` after the top or after an applied
    job. Ranks are therefore generated per application, which also avoids skew from mass applicants.
    """
    keys = ["email_key", "market"]
    application_counts = history.groupBy("email_key").agg(
        F.count("*").alias("applications")
    )
    market_applications = skew_join(history, application_counts, ["email_key"]).select(
        "email_key", "applications", "job_id", F.inline("markets")
    )
    affinities = materialize(
        skew_join(market_applications, rankings, ["market", "job_id"], "left")
        .groupBy(*keys)
        .agg(
            (F.max("weight") * F.count("*") / F.max("applications")).alias("affinity"),
            (F.count_if(F.col("rank") <= limit) > 0).alias("knows_the_best"),
            (F.count("rank") + limit).alias("last_rank"),
        )
    )
    top_ranks = F.sequence(F.lit(1).cast("bigint"), F.lit(limit))
    default_ranks = affinities.filter(~F.col("knows_the_best")).withColumn(
        "rank", F.explode(top_ranks)
    )

    applied_to_top = affinities.filter("knows_the_best")
    applied_ranks = skew_join(history, rankings, ["job_id"]).select(*keys, "rank")
    excluded_ranks = skew_join(applied_ranks, applied_to_top, keys).filter(
        F.col("rank") <= F.col("last_rank")
    )
    rank_range = F.sequence("rank", F.least(F.col("rank") + limit, "last_rank"))
    unseen_ranks = (
        excluded_ranks.unionByName(applied_to_top.withColumn("rank", F.lit(0)))
        .select(*keys, "affinity", F.posexplode(rank_range).alias("steps", "rank"))
        .groupBy(*keys, "affinity", "rank")
        .agg(F.min("steps").alias("steps"))
        .filter(F.col("steps") > 0)
    )
    return default_ranks.select(*keys, "affinity", "rank").union(
        unseen_ranks.drop("steps")
    )
