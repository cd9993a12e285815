"""Group rare spelling variants under a more frequent word at edit distance 1.

Every prefix of a word is a node in the forward trie, and every suffix a node in the reversed trie.
A *deletion key* is a (prefix, suffix) pair that represents a word with one wildcard position. A
word *fills* a key if one of its code points lies between the prefix and suffix, and *closes* it if
the two are adjacent. Words that fill the same key differ from each other by a substitution, and
from the word that closes it by an insertion. Nodes have unique ids rather than hashes, so no
pairwise comparison is needed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.text import fill_null
from hireloom.llm.tries import with_trie_path
from hireloom.operators.graphs import find_roots
from hireloom.operators.joins import skew_join
from hireloom.session import prepare_session
from hireloom.sources.scratch import materialize

# Matches runs of ASCII letters and code points from À to ÿ.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def word_occurrences(
    documents: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each match in the full text, lowercasing only A to Z.

    Null texts yield no rows, duplicate rows are not deduplicated, and other columns are ignored.
    """
    matches = F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("run")
    # For ASCII input, `lower` is equivalent to `translate` and much faster.
    word = F.when(F.length("run") == F.octet_length("run"), F.lower("run")).otherwise(
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    )
    return documents.select("doc_id", matches).select("doc_id", word.alias("word"))


def group_variants(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2
) -> DataFrame:
    """Return each distinct `word` with its `form`, `root`, count `n`, `n_near` and `form_n`.

    Only words with at least `min_length` code points and `min_count` occurrences are included;
    there is no maximum length. Two words are neighbours if they differ by one inserted, deleted or
    substituted code point. A word's `form` is its most frequent neighbour (ties broken by code
    point order) if that is at least `ratio` times as frequent, and null otherwise. Its `root` is
    the last word in the chain of forms.

    Null words and invalid UTF-8 are dropped, other columns are ignored, and empty input yields no
    rows.
    """
    if ratio <= 1:
        raise ValueError("The ratio must exceed 1, or forms could lead in a circle")
    prepare_session(occurrences.sparkSession)
    counts = occurrences.filter(F.length("word") >= min_length).groupBy("word").count()
    frequent = counts.filter(
        F.when(F.col("count") >= min_count, F.is_valid_utf8("word"))
    )
    words = materialize(frequent.toDF("word", "n"))
    words = with_trie_path(words, F.reverse("word"), "suffixes")
    words = with_trie_path(words, F.col("word"), "prefixes")
    words = words.withColumn("node", F.element_at("prefixes", -1))

    neighbours = materialize(_aggregate_neighbours(_build_deletion_keys(words), ratio))
    roots = find_roots(
        neighbours.select("node", F.col("form").alias("parent")).dropna()
    )
    grouped = words.join(neighbours, "node", "left").join(roots, "node", "left")
    for node_col in ("form", "root"):
        word_lookup = words.select(
            F.col("node").alias(node_col), F.col("word").alias(f"{node_col}_word")
        )
        grouped = grouped.withColumn(node_col, F.coalesce(node_col, "node"))
        grouped = skew_join(grouped, word_lookup, [node_col])
    return grouped.select(
        "word",
        F.nullif("form_word", "word").alias("form"),
        F.col("root_word").alias("root"),
        "n",
        fill_null("n_near", 0).alias("n_near"),
        "form_n",
    )


def _build_deletion_keys(words: DataFrame) -> DataFrame:
    """Return each word's (`prefix`, `suffix`) keys and whether it `fills` or closes each one.

    Deleting any code point from a run of identical ones gives the same word, so `extends` is set
    only on the key at the start of the run, to avoid double counting.
    """
    suffixes = F.reverse("suffixes")
    letters = F.split("word", "")

    def drop_first(items: Column) -> Column:
        return F.slice(items, 2, F.size(items))

    positions = F.arrays_zip(
        F.col("prefixes").alias("prefix"),
        suffixes.alias("from_here"),
        drop_first(suffixes).alias("after_here"),
        letters.alias("letter"),
        F.array_prepend(letters, "").alias("letter_before"),
    )
    fills = F.explode(F.array(F.lit(False), F.lit(True))).alias("fills")
    suffix = F.when(F.col("fills"), F.col("after_here")).otherwise(F.col("from_here"))
    extends = F.col("fills") & (F.col("letter") != F.col("letter_before"))
    return (
        words.select("node", "n", F.inline(positions))
        .select("*", fills)
        .select(
            "node",
            "n",
            "prefix",
            suffix.alias("suffix"),
            "fills",
            extends.alias("extends"),
        )
        .dropna(subset="suffix")
    )


def _aggregate_neighbours(deletion_keys: DataFrame, ratio: float) -> DataFrame:
    """Return `n_near` for each `node` with neighbours, plus the node and count of any `form`.

    A key has at most one word per code point, plus one that closes it. Window aggregates give each
    word its neighbour count and the top-ranked candidate without a self-join. That candidate may
    be the word itself, in which case no other is frequent enough to be its form.
    """
    window = Window.partitionBy("prefix", "suffix")
    fills, extends = F.col("fills"), F.col("extends")
    rank_key = F.struct("n", (-F.col("node")).alias("earliness"))

    def best_where(condition: Column) -> Column:
        return F.max(F.when(condition, rank_key)).over(window)

    deletion = F.when(extends, best_where(~fills))
    n_substitutions = F.count_if(fills).over(window) - 1
    n_insertions = F.count_if(extends).over(window)
    n_neighbours = F.when(
        fills, n_substitutions + deletion.isNotNull().cast("int")
    ).otherwise(n_insertions)
    best = F.when(fills, F.greatest(best_where(fills), deletion)).otherwise(
        best_where(extends)
    )
    form = F.max(F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best")))
    return (
        deletion_keys.select(
            "node", "n", n_neighbours.alias("near"), best.alias("best")
        )
        .filter(F.col("near") > 0)
        .groupBy("node")
        .agg(
            F.sum("near").alias("n_near"),
            (-form["earliness"]).alias("form"),
            form["n"].alias("form_n"),
        )
    )
