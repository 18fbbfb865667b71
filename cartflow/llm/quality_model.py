"""A quality classifier: an additive model over structural text features.

The features are language-agnostic, and each feature's lookup table shows its effect on the score.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cartflow.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from cartflow.llm.arrays import (
    TextBuffer,
    to_list_array,
    from_list_array,
    group_sums,
    logistic,
    group_indices,
    run_start_mask,
    make_text_udf,
)
from cartflow.llm.examples import sample_labelled_examples
from cartflow.llm.words import HashBags, TextSpans

# Each character class yields one feature: the fraction of a text's bytes in that class.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "bars": "|",
    "symbols": "#$%&*+<=>@\\^_{}~",
}

FEATURES = (
    *_CHARACTER_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "different_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
    "line_length",
    "repeated_lines",
    "finished_lines",
)

_BYTE_TO_CHARACTER_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES.values())
                if chr(byte) in chars
            ),
            -1,
        )
        for byte in range(256)
    ],
    np.int8,
)


@dataclass(frozen=True)
class QualityModel:
    """An additive model over :data:`FEATURES`."""

    additive: AdditiveModel

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality.

        All features are 0 for empty or null text.
        """
        return make_text_udf(self.chances, "double")(text)

    def chances(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`score` for an Arrow array of texts."""
        return pa.array(logistic(self.additive.log_odds(extract_text_features(texts))))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    boosting: BoostingConfig = BoostingConfig(),
    max_rows: int = 50_000,
) -> QualityModel:
    """Train on the ``text`` of documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Features for at most ``max_rows`` examples are extracted on the executors, and the model is
    fitted on the driver. See :func:`sample_labelled_examples` for null and duplicate handling. With
    no examples, every score is 0.5. Other columns are ignored, and texts are never truncated for
    training or scoring.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.arange(len(texts) + 1) * len(FEATURES),
            extract_text_features(texts).ravel(),
        )

    features = make_text_udf(featurize, "array<double>")("text").alias("features")
    sample = sample_labelled_examples(docs, labels, max_rows).select(
        features, "label", "draw"
    )
    examples = sample.toArrow().sort_by("draw")
    feature_matrix = from_list_array(examples["features"])[1].reshape(-1, len(FEATURES))
    return QualityModel(
        fit_additive_model(feature_matrix, np.asarray(examples["label"]), boosting)
    )


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Return a matrix with one row of :data:`FEATURES` per text."""
    texts = TextBuffer.of(column)
    features = (
        _character_class_ratios(texts) | _word_features(texts) | _line_features(texts)
    )
    return np.column_stack([features[name] for name in FEATURES])


def _group_means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return group_sums(values, bounds) / np.maximum(np.diff(bounds), 1)


def _character_class_ratios(texts: TextBuffer) -> dict[str, np.ndarray]:
    class_ids = _BYTE_TO_CHARACTER_CLASS.take(texts.data)
    matched_idx = np.flatnonzero(class_ids >= 0)
    class_ids, bounds = class_ids[matched_idx], np.searchsorted(
        matched_idx, texts.bounds
    )
    byte_counts = np.maximum(np.diff(texts.bounds), 1)
    return {
        name: group_sums(class_ids == class_id, bounds) / byte_counts
        for class_id, name in enumerate(_CHARACTER_CLASSES)
    }


def _word_features(texts: TextBuffer) -> dict[str, np.ndarray]:
    words = TextSpans.between_spaces(texts)
    hashes = words.hashes()
    word_counts = np.maximum(words.counts, 1)
    word_bags = HashBags.of(words.bounds, hashes)
    trigram_bags = HashBags.of(*words.shingles(3))
    top_word_counts = np.zeros(len(word_counts), np.int64)
    np.maximum.at(
        top_word_counts, group_indices(np.diff(word_bags.bounds)), word_bags.counts
    )
    return {
        "words": words.counts,
        "word_length": _group_means(words.lengths, words.bounds),
        "short_words": _group_means(words.lengths <= 3, words.bounds),
        "long_words": _group_means(words.lengths >= 20, words.bounds),
        "different_words": np.diff(word_bags.bounds) / word_counts,
        "commonest_word": top_word_counts / word_counts,
        "doubled_words": _group_means(
            ~run_start_mask(group_indices(words.counts), hashes), words.bounds
        ),
        "repeated_phrases": group_sums(trigram_bags.counts - 1, trigram_bags.bounds)
        / word_counts,
    }


def _line_features(texts: TextBuffer) -> dict[str, np.ndarray]:
    lines = TextSpans.where(
        texts, (texts.data != ord("\n")) & (texts.data != ord("\r"))
    )
    line_bags = HashBags.of(lines.bounds, lines.hashes())
    last_bytes = texts.data[lines.starts + lines.lengths - 1]
    return {
        "line_length": _group_means(lines.lengths, lines.bounds),
        "repeated_lines": (lines.counts - np.diff(line_bags.bounds))
        / np.maximum(lines.counts, 1),
        "finished_lines": _group_means(
            np.isin(last_bytes, list(b'.!?"')), lines.bounds
        ),
    }
