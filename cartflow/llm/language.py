"""Language identification for potentially multilingual texts.

Following Lui et al., "Automatic Detection and Language Identification of Multilingual Documents",
a text is modelled as a mixture: each word comes from one language, with a likelihood computed from
its byte n-grams. Expectation-maximisation (EM) estimates the proportions. Adding languages always
improves the fit, so the language set is selected by likelihood with a per-language penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from cartflow.llm.arrays import (
    BYTE_PREFIX_MASKS,
    ODD_MULTIPLIER,
    to_list_array,
    counts_to_offsets,
    group_sums,
    positions_in_group,
    iter_chunk_slices,
    make_text_udf,
)
from cartflow.llm.expressions import valid_utf8_text
from cartflow.llm.words import TextSpans

UNDETERMINED = "und"

# N-grams of these lengths are hashed into 2 ** _HASH_BITS buckets, using 512 KiB per language.
_NGRAM_ORDERS = (2, 3, 4, 5)
_HASH_BITS = 17
_NUM_BUCKETS = 1 << _HASH_BITS

# Interpolation weight of the all-language mean in each language's n-gram probabilities.
_SMOOTHING = 0.02

# Floor on a word's likelihood relative to its best language, since it may be a name or loanword.
_MIN_RELATIVE_LIKELIHOOD = 1e-4

_EM_STEPS = 12

_PREDICTION_SCHEMA = "struct<lang string, score double, mixture array<struct<lang string, share double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """The supported ``languages`` and their n-gram log probabilities, by language and hash bucket.

    A text may contain any number of languages. Each incurs a log-likelihood cost of ``penalty``
    (roughly the evidence from two unambiguous words) plus half the log of the word count.
    """

    languages: tuple[str, ...]
    log_chances: np.ndarray
    penalty: float = 15.0

    def identify(self, text: Column) -> Column:
        """Predict the full text's primary ``lang``, its word share (``score``) and the ``mixture``.

        ``mixture`` lists each ``lang`` and ``share`` by descending share, with ties in model order.
        Returns ``und`` with score 0 if the text is null or has no letters, or the model is empty.
        """
        return make_text_udf(self.verdicts, _PREDICTION_SCHEMA)(make_valid_utf8(text))

    def verdicts(self, texts: pa.Array) -> pa.Array:
        """Compute the :meth:`identify` predictions for an Arrow array of texts."""
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        shares = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            shares[has_letter, 1:] = self._mixtures(texts.filter(has_letter)).T
        labels = pa.array([UNDETERMINED, *self.languages])
        sort_order = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, sort_order, axis=1)
        mixture_fields = [
            labels.take(sort_order[sorted_shares > 0]),
            sorted_shares[sorted_shares > 0],
        ]
        mixture = pa.StructArray.from_arrays(mixture_fields, ["lang", "share"])
        mixture = to_list_array(
            counts_to_offsets((sorted_shares > 0).sum(axis=1)), mixture
        )
        columns = [labels.take(sort_order[:, 0]), sorted_shares[:, 0], mixture]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "mixture"])

    def _mixtures(self, texts: pa.Array) -> np.ndarray:
        """Estimate mixture proportions, indexed by language and text.

        The mixture of all languages gives an upper bound on any subset's likelihood. The top two,
        three, etc. are refitted only where that bound, minus the penalty, beats the best score.
        """
        words = TextSpans.of_letters(texts)
        likelihoods = self._word_likelihoods(words)
        word_counts = words.counts
        monolingual_scores = group_sums(np.log(likelihoods), words.bounds)
        shares = np.eye(len(self.languages))[:, monolingual_scores.argmax(axis=0)]
        best_scores = monolingual_scores.max(axis=0)
        penalties = self.penalty + np.log(np.maximum(word_counts, 1)) / 2
        full_mixture, upper_bounds = fit_mixtures(
            likelihoods, word_counts, np.ones(shares.shape, bool)
        )
        rank = np.argsort(-full_mixture, axis=0, kind="stable").argsort(axis=0)
        for num_added in range(1, len(self.languages)):
            can_improve = upper_bounds - num_added * penalties > best_scores
            if not can_improve.any():
                break
            active_likelihoods = likelihoods[:, np.repeat(can_improve, word_counts)]
            fitted, scores = fit_mixtures(
                active_likelihoods,
                word_counts[can_improve],
                rank[:, can_improve] <= num_added,
            )
            scores -= num_added * penalties[can_improve]
            improved = scores > best_scores[can_improve]
            improved_indices = np.flatnonzero(can_improve)[improved]
            shares[:, improved_indices], best_scores[improved_indices] = (
                fitted[:, improved],
                scores[improved],
            )
        return shares

    def _word_likelihoods(self, words: TextSpans) -> np.ndarray:
        """Compute likelihoods by language and word, relative to each word's best language.

        Each byte is counted once per n-gram order.
        """
        word_ids, offsets, buckets_by_order = _extract_ngrams(words)
        position_log_probs = sum(
            self.log_chances.take(buckets, axis=1) for buckets in buckets_by_order
        )
        log_likelihoods = group_sums(position_log_probs, offsets, np.float32) / len(
            _NGRAM_ORDERS
        )
        relative = np.maximum(
            np.exp(log_likelihoods - log_likelihoods.max(axis=0)),
            _MIN_RELATIVE_LIKELIHOOD,
        )
        return relative.take(word_ids, axis=1)


def fit_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's mixture over ``language_mask`` by EM, returning shares and log likelihoods.

    ``likelihoods`` is indexed by language and word, and ``word_counts`` has one entry per text.
    """
    offsets = counts_to_offsets(word_counts)
    shares = language_mask / language_mask.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = np.repeat(shares.astype(np.float32), word_counts, axis=1) * likelihoods
        marginal = joint.sum(axis=0)
        expected_counts = (
            group_sums(joint / marginal, offsets, np.float32) + language_mask * 1e-9
        )
        shares = expected_counts / expected_counts.sum(axis=0)
    return shares, group_sums(np.log(marginal), offsets)


def fit_language_model(docs: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Fit a model from the n-gram counts of ``text``, grouped by ``lang``.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    Languages are sorted by name. To bound the model size, more than ``max_languages`` raises
    ``ValueError``. No other column is read, and texts are not truncated for training or prediction.
    """
    labelled = docs.where(col("lang").isNotNull()).select("lang", valid_utf8_text())
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, cell long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    counts[np.asarray(pc.index_in(totals["lang"], languages)), totals["cell"]] = totals[
        "count"
    ]
    probs = counts / counts.sum(axis=1, keepdims=True)
    pooled = (probs.sum(axis=0) + 1 / _NUM_BUCKETS) / (len(languages) + 1)
    smoothed = (1 - _SMOOTHING) * probs + _SMOOTHING * pooled
    return LanguageModel(tuple(languages.to_pylist()), np.log(smoothed))


def _extract_ngrams(
    words: TextSpans,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each word's vocabulary id, plus the vocabulary's n-gram offsets and buckets by order.

    Words are padded with a leading space and trailing zeros. An n-gram starts at the space and at
    each byte of the word.
    """
    vocab, word_ids = np.unique(words.hashes(), return_inverse=True)
    representatives = np.empty(len(vocab), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    sizes = words.lengths[representatives] + 1
    offsets = counts_to_offsets(sizes)
    byte_positions = np.maximum(positions_in_group(sizes) - 1, 0)
    windows = words.texts.octets[
        np.repeat(words.starts[representatives], sizes) + byte_positions
    ]
    windows &= BYTE_PREFIX_MASKS[
        np.minimum(np.repeat(sizes - 1, sizes) - byte_positions, 8)
    ]
    windows[offsets[:-1]] = (windows[offsets[:-1]] << 8) | ord(" ")
    ngrams = [
        ((windows & BYTE_PREFIX_MASKS[order]) << 3) | order for order in _NGRAM_ORDERS
    ]
    return (
        word_ids,
        offsets,
        [(g * ODD_MULTIPLIER >> (64 - _HASH_BITS)).view(np.int64) for g in ngrams],
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one partition's n-grams by language and hash bucket."""
    counts_by_lang: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = counts_by_lang.setdefault(lang, np.zeros(_NUM_BUCKETS))
            for chunk in iter_chunk_slices(texts):
                word_ids, offsets, buckets = _extract_ngrams(
                    TextSpans.of_letters(texts[chunk])
                )
                frequencies = np.repeat(np.bincount(word_ids), np.diff(offsets))
                counts += sum(
                    np.bincount(order_buckets, frequencies, _NUM_BUCKETS)
                    for order_buckets in buckets
                )
    for lang, counts in counts_by_lang.items():
        buckets = np.flatnonzero(counts)
        key_columns = {"lang": pa.repeat(lang, len(buckets)), "cell": buckets}
        yield pa.record_batch(key_columns | {"count": counts[buckets].astype(np.int64)})
