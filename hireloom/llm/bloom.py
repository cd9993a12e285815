"""Bloom filters built from native DataFrame operations, used to prune rows before a shuffle.

These are blocked Bloom filters: all bits for a key fall in one 64-bit word. A filter is stored as a
table of non-zero words, built with one aggregation and probed with one broadcast join lookup.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import fill_null
from hireloom.llm.corpus import unique_column_name
from hireloom.sources.scratch import materialize

# Maximum number of rows to broadcast: 32 MB of bits (several times that as a hash table), enough
# for about 40 million keys. Beyond that the false positive rate rises, so more rows are shuffled,
# but results are unaffected.
MAX_WORDS = 1 << 22
KEYS_PER_WORD = 2
BITS_PER_KEY = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of `size` words. `words` holds each non-zero `word` index and its `bits`."""

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column | str, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter containing every key in `df`. Null is treated as a regular key."""
        size = min(_required_word_count(df.count()), max_words)
        return cls._merge(_marks(df, key, size), size)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column | str, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter containing every key that occurs more than once.

        Each task pre-aggregates its keys into words, so only words are shuffled and merged. Each
        word tracks a bitwise OR, a bitwise XOR and a key count. If the counts show that no bit was
        set more than twice, the even-parity bits are exactly those set twice. Otherwise all set
        bits remain candidates. The result is sparse, so it is then folded to the target size.
        """
        required_words = _required_word_count(df.count())
        size = min(required_words, max_words)
        word_stats_df = (
            _marks(df, key, required_words // size * size)
            .groupBy("word")
            .agg(
                F.bit_or("bits").alias("seen"),
                F.bit_xor("bits").alias("odd"),
                F.count("*").alias("keys"),
            )
        )
        even_bits = F.col("seen").bitwiseXOR(F.col("odd"))
        counts_match = (
            F.bit_count("odd") + 2 * F.bit_count(even_bits)
            == F.col("keys") * BITS_PER_KEY
        )
        duplicate_masks_df = word_stats_df.select(
            (F.col("word") % size).alias("word"),
            F.when(counts_match, even_bits).otherwise(F.col("seen")).alias("bits"),
        )
        return cls._merge(
            duplicate_masks_df.filter(F.bit_count("bits") >= BITS_PER_KEY), size
        )

    @classmethod
    def _merge(cls, masks_df: DataFrame, size: int) -> BloomFilter:
        return cls(
            materialize(masks_df.groupBy("word").agg(F.bit_or("bits").alias("bits"))),
            size,
        )

    def split(self, df: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches on `key`, without a shuffle."""
        temp_cols = hash_col, word_col, bits_col = [
            unique_column_name(df, name) for name in ("hash", "word", "bits")
        ]
        words_df = F.broadcast(self.words.toDF(word_col, bits_col))
        probed_df = df.withColumn(hash_col, F.xxhash64(key)).join(
            words_df, F.col(word_col) == _word(hash_col, self.size), "left"
        )
        might_contain = fill_null(bits_col, 0).bitwiseAND(_bits(hash_col)) == _bits(
            hash_col
        )
        return probed_df.filter(might_contain).drop(*temp_cols), probed_df.filter(
            ~might_contain
        ).drop(*temp_cols)


def _required_word_count(num_keys: int) -> int:
    return num_keys // KEYS_PER_WORD + 1


def _marks(df: DataFrame, key: Column | str, size: int) -> DataFrame:
    hashes_df = df.select(F.xxhash64(key).alias("hash"))
    return hashes_df.select(
        _word("hash", size).alias("word"), _bits("hash").alias("bits")
    )


def _word(hash_col: str, size: int) -> Column:
    return F.shiftrightunsigned(hash_col, 4 * BITS_PER_KEY) % size


def _bits(hash_col: str) -> Column:
    """Build a mask with one bit per 16-bit lane, each selected by four low-order hash bits."""

    def build_lane_mask(lane: int) -> Column:
        bit_offset = F.shiftright(hash_col, 4 * lane).bitwiseAND(15).cast("int")
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), bit_offset + 16 * lane
        )

    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(build_lane_mask, range(BITS_PER_KEY))
    )
