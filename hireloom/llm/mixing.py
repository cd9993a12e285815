"""Mix sources to target weights by upsampling or downsampling their documents.

    sizes = compute_source_sizes(documents)
    weighted = assign_round_robin_weights(sizes, (1, 2, 3))  # or join your own `weight`
    mixed = resample_documents(documents, compute_sampling_rates(weighted))

Only per-source totals are shuffled, and they stay in a DataFrame, so `source` can be a
high-cardinality key such as a web domain. A null source forms its own group, a null text has size
0, and empty input yields empty output. Texts are counted in full and never truncated, so a very
long one can push a small source over its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import fill_null
from hireloom.llm.corpus import word_count
from hireloom.operators.joins import skew_join
from hireloom.operators.sequences import (
    RunningAggregate,
    row_number,
    with_running_aggregates,
)
from hireloom.session import prepare_session
from hireloom.sources.scratch import materialize


def compute_source_sizes(
    documents: DataFrame, size: Column | str | None = None
) -> DataFrame:
    """Sum `size` per `source` as `source_size`. Defaults to the word count of `text`."""
    prepare_session(documents.sparkSession)
    total = F.sum(word_count("text") if size is None else size)
    return materialize(
        documents.groupBy("source").agg(fill_null(total, 0).alias("source_size"))
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    flagged = sources.select(
        "source", "source_size", F.isnull("source").alias("unnamed")
    )
    ranked = _with_global_running_columns(
        flagged, ["unnamed", "source"], place=row_number()
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
    return materialize(ranked.select("source", "source_size", weight.alias("weight")))


def compute_sampling_rates(
    sources: DataFrame, budget_ratio: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Compute the `target` size and sampling `rate` per `source` from `source_size` and `weight`.

    A budget of `budget_ratio` times the total size is allocated by weight. Each target is capped at
    `max_rate` times its source's size, and the excess is redistributed by weight until no target
    exceeds its cap. Sources with no size or no positive weight get a target and rate of 0.
    """
    if budget_ratio < 0 or max_rate < 0:
        raise ValueError("share and max_rate can't be negative")
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_rate)
    active = sources.filter(weight > 0)
    budget = sources.agg(F.sum("source_size") * float(budget_ratio)).scalar()
    total_weight = active.agg(F.sum("weight")).scalar()

    # Water-filling: sources saturate in order of cap / weight. Assuming all preceding sources are
    # capped never overestimates the allocation per unit weight, and is exact for one source.
    running_totals = _with_global_running_columns(
        active.select(
            "source", "source_size", "weight", (cap / weight).alias("full_at")
        ),
        ["full_at", "source"],
        used=_exclusive_prefix_sum(cap),
        settled=_exclusive_prefix_sum(weight),
    )
    levels = running_totals.select(
        F.try_divide(budget - F.col("used"), total_weight - F.col("settled"))
    )
    size_per_weight = levels.toDF("level").agg(F.max("level")).scalar()

    target = F.when(weight > 0, F.least(size_per_weight * weight, cap)).otherwise(0.0)
    targets = sources.select("source", "source_size", target.alias("target"))
    rate = fill_null(F.try_divide("target", "source_size"), 0.0)
    return materialize(targets.withColumn("rate", rate))


def assign_copy_counts(
    documents: DataFrame, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Return each row as a `document` struct with `source_size`, `target` and a `copies` count.

    The count is the source's rate, stochastically rounded: its floor, plus one with probability
    equal to the fractional part. The random draw is a hash of the seed and `doc_id`, so it is the
    same across reruns and for rows sharing an ID (including null). Sources missing from `rates`
    get zero copies.
    """
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("key")
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(
        1 << 53
    )
    keyed = documents.select(
        F.struct("*").alias("document"), join_key, uniform_draw.alias("draw")
    )
    joined = skew_join(
        keyed, rates.select(join_key, "source_size", "target", "rate"), ["key"], "left"
    )

    rate = fill_null("rate", 0.0)
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("bigint")
    return joined.select("document", "source_size", "target", copies.alias("copies"))


def resample_documents(
    documents: DataFrame, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Repeat or drop rows per `assign_copy_counts`, preserving all columns regardless of name."""
    with_counts = assign_copy_counts(documents, rates, seed)
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return with_counts.select("document", exploded_copies).select("document.*")


def _exclusive_prefix_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda a, b: fill_null(a, 0) + fill_null(b, 0)
    )


def _with_global_running_columns(
    df: DataFrame, order_by: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the entire DataFrame, splitting large inputs across tasks."""
    return with_running_aggregates(
        df.withColumn("whole", F.lit(0)), ["whole"], order_by, **aggregates
    )
