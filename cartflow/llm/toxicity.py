"""A toxicity classifier: logistic regression over hashed word features, fitted by FTRL-proximal.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Per-feature learning rates let rare words be learned from few examples, and L1 regularization
leaves only a few hundred nonzero weights. Shards of the training data are fitted in parallel and
their weights are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, make_valid_utf8, octet_length, pmod

from cartflow.llm.arrays import (
    BYTE_PREFIX_MASKS,
    ODD_MULTIPLIER,
    group_sums,
    logistic,
    group_indices,
    iter_chunk_slices,
    mix64,
    make_text_udf,
)
from cartflow.llm.examples import sample_labelled_examples
from cartflow.llm.words import TextSpans
from cartflow.scratch import ScratchSpace

# Features are hashed into 2 ** HASH_BITS buckets to bound the model size. One extra slot holds
# the intercept.
HASH_BITS = 22
_INTERCEPT_INDEX = 1 << HASH_BITS

# Word prefixes of these lengths are also features, so the model generalizes to inflected forms.
_STEM_BYTES = (4, 5)

# Bigrams and one-word skip-grams, each with half the feature value of a unigram.
_PAIR_DISTANCES = (1, 2)
_PAIR_VALUE = 0.5

# Beyond this word count, feature values are scaled down by the fourth root of the relative length.
_SHORT_TEXT_WORDS = 150


@dataclass(frozen=True)
class FtrlLearner:
    """FTRL hyperparameters. Training uses up to ``max_rows`` examples, ``shard_bytes`` per task."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    epochs: int = 6
    max_rows: int = 40_000
    shard_bytes: int = 24 << 20

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the per-feature FTRL accumulators.

        As in the paper, ``z`` sums the adjusted gradients and ``n`` the squared gradients.
        """
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the nonzero ``weights`` and their hash bucket indices (``cells``)."""

    cells: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a full text is toxic.

        Nulls and texts with no words are scored by the intercept alone.
        """
        return make_text_udf(self.chances, "double")(make_valid_utf8(text))

    def chances(self, texts: pa.Array) -> pa.Array:
        """Return toxicity probabilities for an Arrow array of texts. See :meth:`score`."""
        dense = np.zeros(_INTERCEPT_INDEX + 1, np.float32)
        dense[self.cells] = self.weights
        offsets, buckets, values = extract_hashed_features(texts)
        return pa.array(
            logistic(
                dense[_INTERCEPT_INDEX] + group_sums(dense[buckets] * values, offsets)
            )
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, learner: FtrlLearner = FtrlLearner()
) -> ToxicityModel:
    """Train on the ``text`` of documents that ``labels`` (``doc_id``, ``label``) marks 0 or 1.

    See :func:`sample_labelled_examples` for null and duplicate handling. With no examples, every
    score is 0.5. No other column is read, and texts are never truncated for training or scoring.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = scratch.take(sample_labelled_examples(docs, labels, learner.max_rows))
        sample = scratch.save(sample.withColumn("n_bytes", octet_length("text")))
        num_rows, num_bytes = sample.agg(count("*"), F.sum("n_bytes")).first()
        shards = sample.groupBy(
            pmod("draw", lit((num_bytes or 0) // learner.shard_bytes + 1))
        )
        shard_weights = shards.applyInArrow(
            lambda shard: _train_shard(learner, shard), "cell long, sum double"
        )
        averaged = (
            shard_weights.groupBy("cell").agg(F.sum("sum") / max(num_rows, 1)).toArrow()
        )
    return ToxicityModel(
        np.asarray(averaged[0]), np.asarray(averaged[1]).astype(np.float32)
    )


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in CSR layout: per-text offsets, distinct buckets and values.

    Values use log-scaled term frequency. Word pairs occupy the odd buckets.
    """
    words = TextSpans.of_letters(texts)
    keys = np.concatenate(
        [
            (text_idx << HASH_BITS) | bucket
            for text_idx, bucket in _iter_feature_occurrences(words)
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_idx = keys >> HASH_BITS
    buckets = (keys & (_INTERCEPT_INDEX - 1)).astype(np.int32)
    length_norm = (np.maximum(words.counts / _SHORT_TEXT_WORDS, 1) ** -0.25).astype(
        np.float32
    )
    type_scales = np.array([1, _PAIR_VALUE], np.float32)
    values = (
        (1 + np.log(counts, dtype=np.float32))
        * type_scales[buckets & 1]
        * length_norm[text_idx]
    )
    return np.searchsorted(text_idx, np.arange(len(texts) + 1)), buckets, values


def _iter_feature_occurrences(
    words: TextSpans,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hash buckets of all occurrences of each feature type."""

    def to_bucket(hashes: np.ndarray, salt: int) -> np.ndarray:
        return (mix64(hashes + np.uint64(salt << 56)) >> (64 - HASH_BITS)).view(
            np.int64
        )

    text_idx = group_indices(words.counts)
    hashes = words.hashes()
    yield text_idx, to_bucket(hashes, 0) & ~1
    for size in _STEM_BYTES:
        stems = (
            words.texts.octets[words.starts]
            & BYTE_PREFIX_MASKS[np.minimum(words.lengths, size)]
        )
        yield text_idx, to_bucket(stems, size) & ~1
    for distance in _PAIR_DISTANCES:
        pairs = hashes[:-distance] * ODD_MULTIPLIER + hashes[distance:]
        in_same_text = text_idx[:-distance] == text_idx[distance:]
        yield text_idx[distance:][in_same_text], to_bucket(
            pairs[in_same_text], distance
        ) | 1


def _train_shard(learner: FtrlLearner, shard: pa.Table) -> pa.Table:
    """Train on one shard and return its nonzero weights multiplied by its row count."""
    examples = []
    for chunk_slice in iter_chunk_slices(shard["text"]):
        offsets, buckets, values = extract_hashed_features(
            shard["text"][chunk_slice].combine_chunks()
        )
        examples += [
            (buckets[start:end], values[start:end]) for start, end in pairwise(offsets)
        ]
    labels = shard["label"].to_pylist()
    accumulators = np.zeros((_INTERCEPT_INDEX, 2), np.float32)
    intercept, intercept_n = 0.0, 1.0
    for example_idx in np.tile(np.argsort(shard["draw"]), learner.epochs):
        buckets, values = examples[example_idx]
        z, n = accumulators.take(buckets, axis=0).T
        weights = learner.weights(z, n)
        error = float(logistic(intercept + weights @ values)) - labels[example_idx]
        gradient = error * values
        new_n = n + gradient**2
        z = z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / learner.alpha * weights
        accumulators[buckets, 0], accumulators[buckets, 1] = z, new_n
        # The intercept also has its own decaying learning rate, but is not regularized.
        intercept_n += error**2
        intercept -= error / intercept_n**0.5
    buckets = np.flatnonzero(np.abs(accumulators[:, 0]) > learner.l1)
    weights = np.append(
        learner.weights(*accumulators[buckets].T).astype(np.float64), intercept
    )
    return pa.table(
        {"cell": np.append(buckets, _INTERCEPT_INDEX), "sum": weights * len(labels)}
    )
