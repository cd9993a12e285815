"""Classify URLs with allow/block rules and naive Bayes over host and path tokens.

Host names often concatenate words, so a unigram model segments them first: "bestcasinobonus"
becomes "best", "casino", "bonus". The lexicon and classifier are both fitted on all rows and
applied through DataFrame joins, so neither has a size limit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import fill_null
from hireloom.llm.segmentation import Lexicon
from hireloom.operators.joins import skew_join
from hireloom.session import prepare_session
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import create_local_df, repartition_across_cores

# Keywords used to label hosts as blocked when no labelled URLs are provided: gambling, drugs sold
# without a prescription, pornography, fraud and advertising.
BLOCKED_WORDS = """
    casino poker roulette jackpot slots bets betting gambling
    pills viagra cialis steroids
    adult porn xxx escort nude
    spam scam phishing warez keygen payday
    ads adserver popunder
""".split()
# Common host name words that seed the lexicon so segmentation also works on a small corpus.
HOST_WORDS = """
    best big blog book buy cheap city club daily deal easy fast free game guide health home hot info
    life live mail market media money my net new news now online play shop site store the top web
    win world your
""".split()

# Short segments often match by chance, such as "ads" in "threads". These are the minimum lengths
# to treat a segment as a word: the first if the name consists of known words, the second otherwise.
TELLING_AMONG_WORDS, TELLING_ALONE = 4, 6
# Shorter segments get this prefix so the classifier weights them separately from the real word.
FRAGMENT_MARK = "~"


class Rule(NamedTuple):
    """An allow/block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    examples: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    text: Column | str | None = None,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `block_score` and `tokens` per page.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches,
    the URL is blocked when `block_score`, the classifier's probability, exceeds 0.5.

    The classifier is trained on `examples` (`url`, `blocked`) if provided. Otherwise weak labels
    are derived from the pages: blocked if the host contains one of `blocked_words` as a delimited
    word, allowed if no token matches any of them. The remaining URLs are unlabelled and left to
    the classifier.

    The lexicon is built from word counts in the URLs and, if provided, the pages' full `text`.

    URLs are never truncated. A URL that is null or lacks `://` gets an empty host and path and is
    scored by the prior. Duplicate rows and null ids are preserved, empty input gives empty output,
    and other columns are ignored.
    """
    prepare_session(pages.sparkSession)
    urls = materialize(pages.select("page_id", *split_url("url")))
    words = _extract_delimited_words(urls)
    if text is not None:
        words = words.union(_explode_words(repartition_across_cores(pages), text))
    if examples is None:
        tokenized = tokenize(urls, Lexicon.count(words, [*blocked_words, *HOST_WORDS]))
        labelled = _label_by_words(tokenized, blocked_words)
    else:
        example_urls = examples.select("blocked", *split_url("url"))
        lexicon = Lexicon.count(
            words.union(_extract_delimited_words(example_urls)), HOST_WORDS
        )
        tokenized = tokenize(urls, lexicon)
        labelled = tokenize(example_urls, lexicon)

    scored = (
        NaiveBayes.fit(labelled)
        .score(tokenized)
        .withColumn("fit", _longest_matching_rule(rules))
    )
    predicted_verdict = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    verdict = F.coalesce("fit.verdict", predicted_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "block_score", "tokens"
    )


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased `host` and the `path`, excluding the query and fragment."""
    host, path = (
        F.regexp_extract(fill_null(url, ""), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block: {rule}")
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        result = F.struct(name.alias("rule"), verdict.alias("verdict"))
        return F.when(in_domain & F.col("path").startswith(rule.path), result)

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(match_rule, sorted_rules), no_match)


def _extract_delimited_words(urls: DataFrame) -> DataFrame:
    """Extract explicitly delimited words from paths and hyphenated host labels."""
    hyphenated = F.filter(F.split("host", r"\."), lambda label: label.contains("-"))
    return _explode_words(urls, F.concat_ws(" ", hyphenated, "path"))


def _explode_words(df: DataFrame, text: Column | str) -> DataFrame:
    return df.select(F.explode(_extract_letter_runs(text)).alias("word")).filter(
        F.length("word") > 1
    )


def tokenize(urls: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `tokens`: the segmented words of `host`, followed by the words of `path`.

    Each distinct host is segmented only once.
    """

    def mark_fragments(segmentation: Column) -> Column:
        words = segmentation["words"]
        is_clean_split = segmentation["all_known"] & F.forall(
            words, lambda word: F.length(word) > 2
        )
        min_length = F.when(is_clean_split, TELLING_AMONG_WORDS).otherwise(
            TELLING_ALONE
        )

        def to_token(word: Column) -> Column:
            is_fragment = (F.size(words) > 1) & (F.length(word) < min_length)
            return F.when(is_fragment, F.concat(F.lit(FRAGMENT_MARK), word)).otherwise(
                word
            )

        return F.transform(words, to_token)

    hosts = lexicon.split(urls.select("host").distinct(), _extract_letter_runs("host"))
    segmented = hosts.select(
        "host", F.flatten(F.transform("splits", mark_fragments)).alias("tokens")
    )
    joined = skew_join(urls.drop("tokens"), materialize(segmented), ["host"])
    return materialize(
        joined.withColumn("tokens", F.concat("tokens", _extract_letter_runs("path")))
    )


def _extract_letter_runs(text: Column | str) -> Column:
    """Extract runs of Unicode letters, lowercasing only ASCII characters."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(r"\p{L}+"), 0)


def _label_by_words(tokenized: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    blocklist = F.lit(list(blocked_words)).cast("array<string>")
    is_blocked = F.when(
        F.arrays_overlap(_extract_letter_runs("host"), blocklist), True
    ).when(~F.arrays_overlap("tokens", blocklist), False)
    # Add each blocked word as its own example, in case no host contains it as a delimited word.
    seed_examples = [([word], True) for word in blocked_words]
    return tokenized.select("tokens", is_blocked.alias("blocked")).union(
        create_local_df(
            tokenized.sparkSession,
            seed_examples,
            "tokens array<string>, blocked boolean",
        )
    )


@dataclass(frozen=True)
class NaiveBayes:
    """A multinomial classifier with the prior log odds of blocking and a `weight` per `token`."""

    prior: float
    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 0.01) -> NaiveBayes:
        """Fit on the `tokens` of all examples, ignoring rows where `blocked` is null.

        Each token's pseudo-count is split between the classes in proportion to their size. Equal
        pseudo-counts would bias every rare token towards the minority class.
        """
        is_blocked = F.col("blocked")
        examples = examples.filter(is_blocked.isNotNull())
        n_blocked_urls, n_allowed_urls, n_blocked_tokens, n_allowed_tokens = (
            examples.agg(
                *(F.count_if(in_class) for in_class in (is_blocked, ~is_blocked)),
                *(
                    fill_null(F.sum(F.when(in_class, F.size("tokens"))), 0)
                    for in_class in (is_blocked, ~is_blocked)
                ),
            ).first()
        )

        epsilon = smoothing / max(n_blocked_tokens + n_allowed_tokens, 1)
        blocked_likelihood = F.count_if(is_blocked) / max(n_blocked_tokens, 1) + epsilon
        allowed_likelihood = (
            F.count_if(~is_blocked) / max(n_allowed_tokens, 1) + epsilon
        )
        occurrences = examples.select("blocked", F.explode("tokens").alias("token"))
        weights = occurrences.groupBy("token").agg(
            F.log(blocked_likelihood / allowed_likelihood).alias("weight")
        )
        return cls(
            math.log((n_blocked_urls + 1) / (n_allowed_urls + 1)), materialize(weights)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `block_score`, the probability that a URL is blocked given its `tokens`.

        Out-of-vocabulary tokens are ignored.
        """
        keyed = df.withColumn("bag_key", F.md5(F.array_join("tokens", " ")))
        bags = keyed.select("bag_key", "tokens").distinct()
        tokens = bags.select("bag_key", F.explode("tokens").alias("token"))
        # Decimal sums are order-independent, so scores near 0.5 are classified deterministically.
        weight_sums = (
            skew_join(tokens, self.weights, ["token"])
            .groupBy("bag_key")
            .agg(
                F.sum(F.col("weight").cast("decimal(8, 6)"))
                .cast("double")
                .alias("evidence")
            )
        )
        log_odds = fill_null("evidence", 0.0) + self.prior
        scored = skew_join(keyed, weight_sums, ["bag_key"], "left")
        probability = 1 / (1 + F.exp(-log_odds))
        return scored.withColumn("block_score", probability).drop("bag_key", "evidence")
