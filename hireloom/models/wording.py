"""Estimate the effect of individual words on an ad's application rate across all A/B tests.

Both arms of a test advertise the same job at the same time, so a word present in only one arm is a
trial of that word. Each word's trials are pooled as in a meta-analysis: a precision-weighted mean
of the log ratios of the arms' applications per view, shrunk towards zero.
Words that always co-occur are confounded and get the same effect estimate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import fill_null, words
from hireloom.operators import experiments
from hireloom.operators.campaigns import ARMS, get_arm_jobs
from hireloom.operators.joins import matching, skew_join
from hireloom.operators.sequences import row_number, with_running_aggregates
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import repartition_across_cores

# Prior standard deviation of a word's effect on the log scale.
PRIOR_STDDEV = 0.25
# Thousands of words are tested at once, so cap the expected share of false discoveries.
FALSE_DISCOVERY_RATE = 0.05
# Minimum number of A/B tests before a word is evaluated for significance.
MIN_TESTS = 3

_WORD_KEYS = ["field", "word"]
_EVIDENCE_COLUMNS = (
    "word",
    "lift_pct",
    "z_score",
    "tests",
    "category_tests",
    "example_title",
)


def _extract_field_words(jobs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per job and `field` (title or description) with its distinct `words`."""

    def tokenize(name: str) -> Column:
        # Drop numbers and very short words, which carry no signal about wording.
        return F.filter(
            F.array_distinct(words(name)), lambda word: word.rlike(r"\p{L}{3}")
        )

    fields = F.create_map(
        F.lit("title"),
        tokenize("job_title"),
        F.lit("description"),
        tokenize("description"),
    )
    return jobs.select(*keep_cols, F.explode(fields).alias("field", "words"))


def _category() -> Column:
    """Normalize `designation` into `category`. Jobs without one form their own category."""
    return F.lower(F.trim(fill_null("designation", ""))).alias("category")


def _arm_a_traffic_share() -> Column:
    """Return arm A's traffic share from views, else the planned split; null if neither is valid."""
    a, b, planned = map(F.col, ("variant_a_views", "variant_b_views", "traffic_split"))
    observed_share = F.when((a > 0) & (b > 0), a / (a.cast("double") + b))
    return observed_share.when(planned.between(1, 99), planned / 100)


def _compute_log_rate_ratios(
    campaigns: DataFrame, jobs: DataFrame, applicants: DataFrame
) -> DataFrame:
    """Compute the `log_ratio` of B's rate to A's and its `weight` for tests where both ads exist.

    Arms vary more than sampling noise and any single word explain. This between-test variance is
    estimated from all tests and lowers their weights, so chance isn't mistaken for an effect.
    """
    results = experiments.evaluate(experiments.filter_two_armed(campaigns), applicants)
    job_cols = [f"variant_{arm}_job" for arm in ARMS]
    for job_col in job_cols:
        results = skew_join(
            results, jobs.select(F.col("job_id").alias(job_col)), [job_col], "left_semi"
        )
    # Add a pseudo-count of one, split by traffic share, so zero counts don't bias the ratio.
    share = _arm_a_traffic_share()
    a = F.col("a_applications") + share
    b = F.col("b_applications") + (1 - share)
    log_ratio = F.log((b / (1 - share)) / (a / share)).alias("log_ratio")
    sampling_variance = (1 / ((a + b) * share * (1 - share))).alias("noise")
    nonempty_tests = results.filter(a + b > 1.5)
    ratios = materialize(
        nonempty_tests.select("campaign_id", *job_cols, log_ratio, sampling_variance)
    )
    excess_variance = F.avg(F.col("log_ratio") ** 2 - F.col("noise"))
    between_test_variance = ratios.agg(F.greatest(excess_variance, F.lit(0.0))).scalar()
    return ratios.withColumn("weight", 1 / (F.col("noise") + between_test_variance))


def build_word_trials(
    campaigns: DataFrame, jobs: DataFrame, applicants: DataFrame
) -> DataFrame:
    """Return one row per test, field and word unique to one arm, with that arm's data in `arm`."""
    sign = F.when(F.col("variant") == ARMS["b"], 1).otherwise(-1)
    weighted_effect = (sign * F.col("log_ratio") * F.col("weight")).alias("evidence")
    arms = get_arm_jobs(_compute_log_rate_ratios(campaigns, jobs, applicants))
    job_texts = jobs.select("job_id", "job_title", "description", _category())
    ads = skew_join(arms, job_texts, ["job_id"])
    ads = ads.withColumn(
        "arm", F.struct(weighted_effect, "weight", "job_title", "category")
    )
    return materialize(
        _extract_field_words(ads, "campaign_id", "arm")
        .withColumn("word", F.explode("words"))
        .groupBy("campaign_id", *_WORD_KEYS)
        .agg(F.count("*").alias("arms"), F.max("arm").alias("arm"))
        .filter(F.col("arms") == 1)
    )


def estimate_word_effects(trials: DataFrame) -> DataFrame:
    """Estimate the `lift_pct` in applications per view and its significance, per field and word.

    Effects are marked `significant` by the Benjamini-Hochberg procedure: all up to the largest
    p-value that is at most `FALSE_DISCOVERY_RATE` * rank / number of hypotheses.
    """
    weighted_sum = F.sum("arm.evidence")
    weight = F.sum("arm.weight")
    # Widen the prior for effects far above their standard error to avoid over-shrinking them.
    prior_variance = F.greatest(
        F.lit(PRIOR_STDDEV**2), (weighted_sum / weight) ** 2 - 9 / weight
    )
    effects = trials.groupBy(*_WORD_KEYS).agg(
        (F.expm1(weighted_sum / (weight + 1 / prior_variance)) * 100).alias("lift_pct"),
        (weighted_sum / F.sqrt(weight)).alias("z_score"),
        F.count("*").alias("tests"),
    )
    # Tight upper bound on the two-tailed p-value under the normal distribution.
    z, p_value = F.abs("z_score"), F.col("p_value")
    tail_bound = (
        math.sqrt(8 / math.pi) * F.exp(-z * z / 2) / (z + F.sqrt(z * z + 8 / math.pi))
    )
    effects = materialize(effects.withColumn("p_value", tail_bound))

    has_min_tests = F.col("tests") >= MIN_TESTS
    eligible = effects.filter(has_min_tests).withColumn("all", F.lit(0))
    ranked = with_running_aggregates(
        eligible, ["all"], ["p_value", *_WORD_KEYS], rank=row_number()
    )
    critical_value = (
        FALSE_DISCOVERY_RATE * F.col("rank") / eligible.agg(F.count("*")).scalar()
    )
    threshold = ranked.filter(p_value <= critical_value).agg(F.max("p_value")).scalar()
    return effects.withColumn(
        "significant", fill_null(has_min_tests & (p_value <= threshold), False)
    )


def summarize_trials_by_category(trials: DataFrame) -> DataFrame:
    """Return the test count and best-performing job title per field, word and job `category`."""
    return trials.groupBy(*_WORD_KEYS, "arm.category").agg(
        F.count("*").alias("category_tests"),
        F.max("arm")["job_title"].alias("example_title"),
    )


def suggest_word_changes(
    jobs: DataFrame, effects: DataFrame, category_stats: DataFrame
) -> DataFrame:
    """Suggest one word to `add` and one to `drop` per job and field, by largest absolute z-score.

    Only significant words are suggested, and only for job categories in which they were tested.
    """
    z_score = F.col("z_score")
    action = F.col("action")
    rank = F.col("rank")
    significant = skew_join(category_stats, effects.filter("significant"), _WORD_KEYS)
    ranking_cols = {
        "action": F.when(z_score > 0, "add").otherwise("drop"),
        "doubt": -F.abs(z_score),
    }
    group_keys = ["category", "field", "action"]
    ranked = with_running_aggregates(
        materialize(significant.withColumns(ranking_cols)),
        group_keys,
        ["doubt", "word"],
        rank=row_number(),
    )
    eligible_jobs = matching(
        repartition_across_cores(jobs).select("*", _category()),
        significant,
        ["category"],
    )
    job_words = _extract_field_words(eligible_jobs, "job_id", "category").select(
        "job_id",
        "category",
        "field",
        F.posexplode_outer("words").alias("index", "word"),
    )
    # Always keep each field's first word so that ads without matches still reach the aggregation.
    field_ranks = (
        skew_join(job_words, ranked, ["category", *_WORD_KEYS], "left")
        .filter(rank.isNotNull() | (fill_null("index", 0) == 0))
        .groupBy("job_id", "category", "field")
        .agg(
            F.collect_list(F.when(action == "add", rank)).alias("helpful"),
            F.min(F.when(action == "drop", rank)).alias("worst"),
        )
    )
    top_ranks = F.sequence(F.lit(1), F.size("helpful").cast("bigint") + 1)
    best_missing_rank = F.array_min(F.array_except(top_ranks, "helpful"))
    rank_by_action = F.create_map(
        F.lit("add"), best_missing_rank, F.lit("drop"), "worst"
    )
    suggestions = field_ranks.select(
        "*", F.explode(rank_by_action).alias("action", "rank")
    )
    return skew_join(suggestions, ranked, [*group_keys, "rank"]).select(
        "job_id", *group_keys, *_EVIDENCE_COLUMNS
    )
