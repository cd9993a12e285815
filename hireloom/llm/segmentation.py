"""Word segmentation of concatenated names, using Viterbi search under a unigram model.

The lexicon stays in a DataFrame, so its size is not limited. Words and names may have any length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hireloom.operators.joins import skew_join
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import create_local_df

# Probability that a word is out of vocabulary.
UNKNOWN_WORD_PROBABILITY = 0.01
# Probability added to each listed word, regardless of its corpus frequency. It is roughly that of
# a four- or five-letter sequence, so unknown words are rarely split into shorter listed ones.
LISTED_WORD_PROBABILITY = 4e-6
# Smoothing term added to the total word count, so a small corpus doesn't inflate probabilities.
PRIOR_WORDS = 100_000
# Maximum length of the word prefix used as the lexicon join key. Affects performance only.
_MAX_PREFIX_LENGTH = 12
_SEGMENTATIONS_TYPE = pa.list_(
    pa.struct({"words": pa.list_(pa.string()), "all_known": pa.bool_()})
)


@dataclass(frozen=True)
class SpellingModel:
    """Cost model for unknown words, in nats: a fixed cost per word plus a cost per letter."""

    word: float
    letters: Mapping[str, float]
    unseen_letter: float

    @classmethod
    def of(cls, letter_counts: Mapping[str, int], n_words: int) -> SpellingModel:
        """Build the model from the letter counts of `n_words` distinct words."""
        total = sum(letter_counts.values()) + len(ascii_lowercase) + n_words + 1
        letter_costs = {
            letter: math.log(total / (n + 1)) for letter, n in letter_counts.items()
        }
        return cls(
            math.log(total / (n_words + 1) / UNKNOWN_WORD_PROBABILITY),
            letter_costs,
            math.log(total),
        )


@dataclass(frozen=True)
class Lexicon:
    """A table of known words (`word`, `cost` in nats) and a spelling model for unknown words."""

    words: DataFrame
    spelling: SpellingModel

    @classmethod
    def count(cls, occurrences: DataFrame, listed_words: Sequence[str] = ()) -> Lexicon:
        """Build a lexicon from one row per `word` occurrence and an optional word list."""
        spark = occurrences.sparkSession
        listed_df = create_local_df(
            spark,
            [(word, True) for word in listed_words],
            "word string, listed boolean",
        )
        counts = materialize(
            listed_df.union(occurrences.select("word", F.lit(False)))
            .groupBy("word")
            .agg(
                F.count_if(~F.col("listed")).alias("n"),
                F.bool_or("listed").alias("listed"),
            )
        )
        total, n_distinct = counts.agg(F.sum("n"), F.count("*")).first()
        corpus_probability = F.col("n") / ((total or 0) + PRIOR_WORDS)
        cost = -F.log(
            corpus_probability + F.col("listed").cast("int") * LISTED_WORD_PROBABILITY
        )
        # Safe to collect: at most one row per code point.
        letter_counts = (
            counts.select(F.explode(F.split("word", "")))
            .groupBy("col")
            .count()
            .collect()
        )
        return cls(
            counts.select("word", cost.alias("cost")),
            SpellingModel.of(dict(letter_counts), n_distinct),
        )

    def split(self, df: DataFrame, names: Column) -> DataFrame:
        """Add a `splits` column with the segmented `words` and an `all_known` flag for each name.

        A join on word prefixes selects the few lexicon entries that can occur in a row's names,
        which are the only ones the search needs.
        """
        spelling = self.spelling
        keyed_df = df.withColumn("names", names).withColumn(
            "key", F.md5(F.array_join("names", " "))
        )
        prefixes = keyed_df.select("key", F.explode("names").alias("name")).select(
            "key", F.explode(_candidate_prefixes(F.col("name"))).alias("head")
        )
        words_by_prefix = self.words.withColumn(
            "head", F.left("word", F.lit(_MAX_PREFIX_LENGTH))
        )
        candidates = (
            skew_join(prefixes, words_by_prefix, ["head"])
            .groupBy("key")
            .agg(
                F.map_from_entries(F.collect_set(F.struct("word", "cost"))).alias(
                    "costs"
                )
            )
        )

        def split_name(name: str, costs: dict[str, float]) -> tuple[list[str], bool]:
            words = segment(name, costs, spelling)
            return words, costs.keys() >= set(words)

        @F.arrow_udf(from_arrow_type(_SEGMENTATIONS_TYPE))
        def segment_names(name_lists: pa.Array, costs: pa.Array) -> pa.Array:
            lexicons = (dict(entries or ()) for entries in costs.to_pylist())
            pairs = zip(name_lists.to_pylist(), lexicons, strict=True)
            return pa.array(
                [
                    [split_name(n, lexicon) for n in row_names]
                    for row_names, lexicon in pairs
                ],
                _SEGMENTATIONS_TYPE,
            )

        joined_df = keyed_df.join(candidates, "key", "left")
        return joined_df.select(
            *df.columns, segment_names("names", "costs").alias("splits")
        )


def segment(
    name: str, costs: Mapping[str, float], spelling: SpellingModel
) -> list[str]:
    """Return the minimum-cost segmentation of a name into words.

    An unknown word's cost is additive over its letters, so only its best start position is
    tracked, which keeps the search linear in the name's length.
    """
    lengths = sorted({len(word) for word in costs})
    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for end, letter in enumerate(name, start=1):
        path_cost, start = min(best_unknown, (best[-1][0] + spelling.word, end - 1))
        best_unknown = (
            path_cost + spelling.letters.get(letter, spelling.unseen_letter),
            start,
        )
        starts = (end - length for length in lengths if length <= end)
        known_paths = [
            (best[pos][0] + costs.get(name[pos:end], math.inf), pos) for pos in starts
        ]
        best.append(min([best_unknown, *known_paths]))

    words, end = [], len(name)
    while end:
        _, start = best[end]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _candidate_prefixes(name: Column) -> Column:
    """Return a name's distinct substrings of up to `_MAX_PREFIX_LENGTH` characters."""

    def prefixes(text: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(text)), lambda n: F.left(text, n)
        )

    sliding_windows = F.regexp_extract_all(
        name, F.lit(f"(?=(.{{1,{_MAX_PREFIX_LENGTH}}}))."), 1
    )
    return F.array_distinct(F.flatten(F.transform(sliding_windows, prefixes)))
