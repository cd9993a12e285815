"""License detection using Dice similarity between the word bigrams of texts and templates.

A license rarely spans a whole document, so every passage (a run of consecutive sentences or lines)
is compared. For bigram multisets of sizes `a` and `b`, Dice is `2 * shared / (a + b)`. It can reach
a threshold `t` only if both the smaller size and the overlap are at least `t / (2 - t)` times the
larger size. These bounds prune nearly all templates and passages without changing the result.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hireloom.llm.corpus import sanitize_utf8
from hireloom.llm.license_templates import (
    RIGHTS_RESERVED,
    LicenseTemplate,
    common_templates,
)
from hireloom.session import prepare_session

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_PATTERN = re.compile(r"\S(?:[^\n.!?]++|[.!?](?!\s))*+[.!?]?")
# The SPDX tag, and a pattern for the individual license identifiers in its OR/AND expression.
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_ID_PATTERN = re.compile(
    r"(?<![\w.-])(?!(?:OR|AND|WITH)\b)([\w.-]+?)(?:-only|-or-later)?(?![\w.-])"
)
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "dice": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class LicenseMatch(NamedTuple):
    """A passage matching a license. Offsets are zero-based code points; `end` is exclusive."""

    license: str
    dice: float
    start: int
    end: int


class _NormalizedTemplate(NamedTuple):
    """A normalized template with the minimum and maximum bigram counts of a possible match."""

    license: str
    bigrams: Counter
    size: int
    key: frozenset[str]
    fewest: int
    most: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
    text: Column | str = "text",
) -> DataFrame:
    """Scan each text in full and add a `licenses` column of template matches, best first.

    Overlapping matches are resolved by highest similarity, then longest passage, earliest position
    and template order. "All rights reserved" is listed after all actual licenses.

    No shuffle is required: all rows are preserved, including duplicates, and empty input yields
    empty output. Null or empty texts have no matches. An existing `licenses` column is overwritten.
    The templates default to `common_templates()` and are serialized with the UDF closure.
    """
    prepare_session(documents.sparkSession)
    matcher = LicenseMatcher(
        common_templates() if templates is None else templates, threshold
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.find(doc_text) for doc_text in texts.to_pylist()], _MATCHES_TYPE
        )

    # Mark as nondeterministic so the optimizer doesn't re-evaluate the UDF for each reference.
    scan_udf = F.arrow_udf(
        scan_batch, from_arrow_type(_MATCHES_TYPE)
    ).asNondeterministic()
    return documents.withColumn("licenses", scan_udf(sanitize_utf8(text)))


def normalize_words(text: str) -> list[str]:
    """Tokenize into lowercase words, dropping punctuation and ".0" and respelling "licence"."""
    normalized = unicodedata.normalize("NFKC", text).lower()
    return _WORD_PATTERN.findall(
        normalized.replace("licenc", "licens").replace(".0", ".")
    )


class LicenseMatcher:
    """Matches texts against license templates using an inverted index of bigrams."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must lie above 0 and not above 1")
        self._threshold = threshold
        self._wordings: list[_NormalizedTemplate] = []
        index = defaultdict(list)
        # Lower the ratio slightly so rounding error can't exclude a passage exactly on a bound.
        ratio = threshold / (2 - threshold) * (1 - 1e-9)
        for template_id, template in enumerate(templates):
            bigrams = Counter(pairwise(normalize_words(template.text)))
            size = bigrams.total()
            keywords = frozenset(normalize_words(template.key))
            bounds = math.ceil(size * ratio), math.floor(size / ratio)
            self._wordings.append(
                _NormalizedTemplate(template.license, bigrams, size, keywords, *bounds)
            )
            for bigram, count in bigrams.items():
                index[bigram].append((template_id, count))
        self._index = dict(index)
        self._known = frozenset(index)

    def find(self, text: str) -> list[LicenseMatch]:
        """Return the license matches in a text, best first."""
        overlaps: dict[int, int] = defaultdict(int)
        for bigram in self._known.intersection(pairwise(normalize_words(text))):
            for template_id, count in self._index[bigram]:
                overlaps[template_id] += count
        candidates = [
            i for i, count in overlaps.items() if count >= self._wordings[i].fewest
        ]
        matches = self._best_passages(text, candidates) if candidates else ()
        return sorted(matches, key=lambda match: match.license == RIGHTS_RESERVED)

    def _best_passages(
        self, text: str, candidates: list[int]
    ) -> Iterator[LicenseMatch]:
        sentences = [sentence for sentence in _split_sentences(text) if sentence[2]]
        words = [word for _, _, sentence_words in sentences for word in sentence_words]
        offsets = np.cumsum(
            [0, *(len(sentence_words) for _, _, sentence_words in sentences)]
        )
        bigrams = [
            (pos, pair)
            for pos, pair in enumerate(pairwise(words))
            if pair in self._known
        ]
        passages = sorted(
            (-dice, offsets[first] - offsets[stop], first, template_id, stop)
            for template_id in candidates
            for dice, first, stop in self._similar(
                self._wordings[template_id], bigrams, offsets
            )
        )

        matched = bytearray(len(sentences))
        for neg_dice, _, first, template_id, stop in passages:
            template = self._wordings[template_id]
            is_disjoint = matched.find(1, first, stop) < 0
            if is_disjoint and template.key.issubset(
                words[offsets[first] : offsets[stop]]
            ):
                matched[first:stop] = b"\1" * (stop - first)
                yield LicenseMatch(
                    template.license,
                    -neg_dice,
                    sentences[first][0],
                    sentences[stop - 1][1],
                )

    def _similar(
        self,
        template: _NormalizedTemplate,
        bigrams: list[tuple[int, tuple[str, str]]],
        offsets: np.ndarray,
    ) -> Iterator[tuple[float, int, int]]:
        """Yield the sentence spans within the size bounds that meet the similarity threshold.

        If a bigram occurs n times in the template, only its first n occurrences in a passage count
        as overlap. An occurrence thus counts only for passages starting after its n-th predecessor.
        """
        cutoffs = np.full(offsets[-1], offsets[-1])
        positions = defaultdict(list)
        for pos, bigram in bigrams:
            if max_count := template.bigrams.get(bigram):
                previous = positions[bigram]
                cutoffs[pos] = (
                    previous[-max_count] if len(previous) >= max_count else -1
                )
                previous.append(pos)
        hits = np.flatnonzero(cutoffs < offsets[-1])
        window_hits = hits.searchsorted(offsets + template.most) - hits.searchsorted(
            offsets
        )

        for first in np.flatnonzero(window_hits >= template.fewest).tolist():
            start = offsets[first]
            stops = np.arange(
                *offsets.searchsorted(start + 1 + [template.fewest, template.most + 1])
            )
            sizes = offsets[stops] - 1 - start
            overlaps = (cutoffs[start : start + template.most] < start).cumsum()[
                sizes - 1
            ]
            scores = 2 * overlaps / (sizes + template.size)
            is_match = scores >= self._threshold
            for dice, stop in zip(
                scores[is_match].tolist(), stops[is_match].tolist(), strict=True
            ):
                yield dice, first, stop


def _split_sentences(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Yield `(start, end, words)` per sentence, expanding SPDX tags to one tag per license."""
    for sentence in _SENTENCE_PATTERN.finditer(text):
        start = sentence.start()
        end = sentence.start() + len(sentence[0].rstrip())
        tag_pos = text.find(_SPDX_TAG, start, end)
        spdx_ids = (
            list(_SPDX_ID_PATTERN.finditer(text, tag_pos + len(_SPDX_TAG), end))
            if tag_pos >= 0
            else []
        )
        for i, match in enumerate(spdx_ids):
            yield match.start() if i else tag_pos, match.end(), normalize_words(
                _SPDX_TAG + match[1]
            )
        if not spdx_ids:
            yield start, end, normalize_words(sentence[0])
