"""A text classifier that averages character n-gram embeddings (after Joulin et al., 2017)."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 21
# Stripped from both ends of a word but kept inside it, as in "id!ot".
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_BATCH_BYTES = 1 << 21
_MINIBATCH_SIZE = 256
_MIN_STEPS = 100

# Penalty on an embedding's norm: a constant plus a fraction of its accumulated gradient magnitude.
_PENALTY, _PENALTY_SHARE = 30.0, 0.6
# Growth rate and cap of the multiplier that upweights later gradients while errors remain.
_EMPHASIS_GROWTH, _MAX_EMPHASIS = 25.0, 35.0
# Learning rates for the embeddings, softmax weights and biases. A single n-gram contributes little
# to a text's average, so its vector must grow large.
_EMBEDDING_STEP = 100.0
_WEIGHT_STEP = 0.05
_BIAS_STEP = 0.1
# Predictions within this distance of the label contribute no gradient.
_TOLERANCE = 0.05
_MOMENTUM = 0.9
# Maps the two class logits to their difference, which is all the softmax depends on.
_CLASS_CONTRAST = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class NgramBags:
    """Bags of n-grams stored as two sparse mappings: texts to distinct words, words to n-grams.

    Each text's tokens are stored contiguously, as are each word's features.
    """

    tokens_per_text: np.ndarray
    token_word: np.ndarray
    features_per_word: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NgramBags:
        """Lowercase each word, add boundary markers < and >, and hash its n-grams into buckets."""
        # Trim first, because Arrow may miss whitespace at the very end of an array.
        tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
        encoded = pc.dictionary_encode(pc.utf8_trim(tokens.flatten(), _PUNCTUATION))
        words = pc.binary_join_element_wise(
            "<", encoded.dictionary.cast(pa.string()), ">", ""
        )
        lengths = pc.utf8_length(words).to_numpy()
        concatenated = "".join([*words.to_numpy(False), " " * NGRAM_LENGTHS[-1]])
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
        chars_left = lengths.cumsum().repeat(lengths) - np.arange(lengths.sum())

        hashes = code_points[: len(chars_left)]
        hashes_by_length = []
        for offset in range(1, NGRAM_LENGTHS[-1]):
            hashes = (hashes * np.uint32(16777619)) ^ code_points[
                offset : offset + len(chars_left)
            ]
            if offset + 1 in NGRAM_LENGTHS:
                hashes_by_length.append(hashes)
        within_word_hashes = np.column_stack(hashes_by_length)[
            chars_left[:, None] >= NGRAM_LENGTHS
        ]
        buckets = within_word_hashes * np.uint32(2654435761) >> (32 - BUCKET_BITS)
        per_word = np.maximum(lengths[:, None] + 1 - NGRAM_LENGTHS, 0).sum(
            axis=1, dtype=np.int32
        )
        per_text = pc.list_value_length(tokens).to_numpy()
        return cls(
            per_text, encoded.indices.to_numpy(), per_word, buckets.view(np.int32)
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of n-grams in each text, clamped to a minimum of 1."""
        return np.maximum(
            _sums(self.features_per_word[self.token_word], self.tokens_per_text), 1
        )

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average per-feature values over each text. Texts without n-grams get 0."""
        per_word = _sums(values.take(self.features), self.features_per_word)
        return _sums(per_word.take(self.token_word), self.tokens_per_text) / self.sizes

    def share_out(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """Distribute per-text values over their features (the transpose of `average`)."""
        per_token = (values / self.sizes).repeat(self.tokens_per_text)
        per_word = np.bincount(self.token_word, per_token, len(self.features_per_word))
        is_nonzero = per_word != 0
        contributions = per_word[is_nonzero].repeat(self.features_per_word[is_nonzero])
        feature_ids = self.features[is_nonzero.repeat(self.features_per_word)]
        return np.bincount(feature_ids, contributions, n_features)


@dataclass(frozen=True)
class SubwordModel:
    """A two-class softmax classifier over averaged embeddings, one per hash bucket.

    Only `buckets` with a nonzero vector after training are stored. An unseen word, such as a
    misspelling, uses the vectors of the n-grams it shares with known words.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the class 1 probability of each full text. Empty texts use only the biases."""
        feature_logits = np.zeros(1 << BUCKET_BITS)
        feature_logits[self.buckets] = self.embeddings @ self.weights @ _CLASS_CONTRAST
        result = np.empty(len(texts))
        for batch in _iter_batch_slices(texts):
            result[batch] = _softmax(
                NgramBags.of(texts[batch]), feature_logits, self.biases
            )
        return result

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        dimensions: int = 8,
        epochs: int = 20,
        seed: int = 0,
    ) -> SubwordModel:
        """Jointly train the embeddings and softmax on minibatches, with balanced class weights.

        Gradients are scaled up relative to the penalty while training error stays high. This lets
        rare n-grams become active when the common ones aren't enough, without overfitting a few
        noisy labels. If the labels contain only one class, the model always predicts it; with no
        labels, it predicts class 0.
        """
        rng = np.random.default_rng(seed)
        weights = rng.normal(0, dimensions**-0.5, (dimensions, 2))
        biases = np.zeros(2)
        if len(set(labels)) < 2:
            biases[1] = 10 if labels.any() else -10
            return cls(np.zeros(0, int), np.zeros((0, dimensions)), weights, biases)

        n_batches = -(-len(texts) // _MINIBATCH_SIZE)
        by_class = np.lexsort((rng.random(len(texts)), labels))
        batches = [
            _build_minibatch(texts, by_class[start::n_batches])
            for start in range(n_batches)
        ]
        buckets = np.unique(
            np.concatenate([batch_buckets for _, _, batch_buckets in batches])
        )
        batches = [
            (indices, bags, buckets.searchsorted(batch_buckets))
            for indices, bags, batch_buckets in batches
        ]
        schedule = batches * max(epochs, _MIN_STEPS // n_batches)

        sample_weights = 0.5 * len(labels) / np.bincount(labels)[labels]
        table = _SparseEmbeddingTable(len(buckets), dimensions)
        grad_scale = 1.0
        optimizers = _MomentumOptimizer(weights, _WEIGHT_STEP), _MomentumOptimizer(
            biases, _BIAS_STEP
        )
        for step, (indices, bags, rows) in enumerate(schedule):
            direction, (active, vectors) = weights @ _CLASS_CONTRAST, table.vectors(
                rows
            )
            feature_logits = np.bincount(active, vectors @ direction, len(rows))
            errors = _softmax(bags, feature_logits, biases) - labels[indices]
            errors = (errors - errors.clip(-_TOLERANCE, _TOLERANCE)) * sample_weights[
                indices
            ]
            weight_grads = vectors.T @ bags.share_out(errors, len(rows))[active]
            for optimizer, gradient in zip(
                optimizers, (weight_grads, errors.sum()), strict=True
            ):
                optimizer.step(
                    np.multiply.outer(gradient, _CLASS_CONTRAST),
                    1 - step / len(schedule),
                )
            grad_scale *= np.exp(_EMPHASIS_GROWTH * abs(errors).mean() / len(schedule))
            # Give each n-gram its text's full error, or the shortest texts would dominate.
            errors *= bags.sizes * min(grad_scale, _MAX_EMPHASIS)
            grads, abs_grads = (
                bags.share_out(values, len(rows)) for values in (errors, abs(errors))
            )
            table.step(rows, grads, direction / np.linalg.norm(direction), abs_grads)
        active, vectors = table.vectors(np.arange(len(buckets)))
        return cls(buckets[active], np.float32(vectors), weights, biases)


class _SparseEmbeddingTable:
    """Embeddings learned by dual averaging under a group-lasso penalty (Xiao, 2010).

    Only a few words in hundreds determine a label, so plain gradient descent would overfit the
    rest. Here a vector becomes nonzero only once its gradients mostly agree in direction, and it
    can shrink back to zero.
    """

    def __init__(self, rows: int, dimensions: int) -> None:
        self._sums = np.zeros((rows, dimensions), np.float32)
        self._lengths = np.zeros(rows)
        self._traffic = np.zeros(rows)

    def step(
        self,
        rows: np.ndarray,
        grads: np.ndarray,
        direction: np.ndarray,
        abs_grads: np.ndarray,
    ) -> None:
        """Accumulate gradients along a unit vector, given their signed and absolute sums."""
        rows, grads, abs_grads = (
            values[abs_grads > 0] for values in (rows, grads, abs_grads)
        )
        sums = self._sums.take(rows, axis=0) + np.outer(
            np.float32(grads), np.float32(direction)
        )
        self._sums[rows], self._lengths[rows] = sums, np.sqrt(
            np.einsum("ij,ij->i", sums, sums)
        )
        self._traffic[rows] += abs_grads

    def vectors(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into `rows` that have nonzero vectors, and those vectors."""
        excess = self._lengths[rows] - _PENALTY - _PENALTY_SHARE * self._traffic[rows]
        active = np.flatnonzero(excess > 0)
        rows = rows[active]
        scale = (
            _EMBEDDING_STEP * excess[active] / np.sqrt(self._traffic[rows] + _PENALTY)
        )
        return active, self._sums[rows] * (-scale / self._lengths[rows])[:, None]


class _MomentumOptimizer:
    """In-place gradient descent with momentum, normalized by recent gradient magnitudes."""

    def __init__(self, params: np.ndarray, size: float) -> None:
        self._values, self._size = params, size
        self._direction = np.zeros_like(params)
        self._squared = 0.0

    def step(self, gradient: np.ndarray, lr_scale: float) -> None:
        self._direction += (1 - _MOMENTUM) * (gradient - self._direction)
        self._squared += (1 - _MOMENTUM) * (
            np.square(gradient).max(initial=0) - self._squared
        )
        self._values -= (
            lr_scale * self._size * self._direction / (np.sqrt(self._squared) + 1e-12)
        )


def _softmax(
    bags: NgramBags, feature_logits: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    """Compute class 1 probabilities from per-feature logit differences (class 1 minus class 0).

    Applying the weights before averaging gives the same logits at lower cost.
    """
    return np.exp(
        -np.logaddexp(0, -(bags.average(feature_logits) + biases @ _CLASS_CONTRAST))
    )


def _build_minibatch(
    texts: pa.Array, indices: np.ndarray
) -> tuple[np.ndarray, NgramBags, np.ndarray]:
    """Return the text indices, their bags with features reindexed from 0, and feature buckets."""
    bags = NgramBags.of(texts.take(indices))
    encoded = pc.dictionary_encode(pa.array(bags.features))
    bags = replace(bags, features=encoded.indices.to_numpy())
    return indices, bags, encoded.dictionary.to_numpy()


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of `values`, with segment lengths given by `counts`."""
    sums = np.zeros(len(counts))
    is_nonempty = counts > 0
    sums[is_nonempty] = np.add.reduceat(values, (counts.cumsum() - counts)[is_nonempty])
    return sums


def _iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of whole texts, each small enough to featurize in one batch."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique(
        (lengths.cumsum() - lengths) // _BATCH_BYTES, return_index=True
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])
