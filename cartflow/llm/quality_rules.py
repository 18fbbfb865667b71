"""Rule-based quality filtering: remove non-prose lines, then reject documents that lost too much text.

All processing is per row and uses built-in functions, so it takes one scan and no shuffle.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cartflow.llm.expressions import (
    WORD,
    indices,
    let,
    split_into_lines,
    unpack_with_text,
    text_or_empty,
    split_into_words,
)

# Phrases typical of cookie banners, footers and other page boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "terms of service",
    "terms of use",
    "uses cookies",
)

_SENTENCE_END = r"""[.!?…।؟]["'”’»)\]]*(\s|$)|[。！？]"""
_SYMBOL_RUN = r"[!?#*$%&<>=~^]{2,}"
_MENU_SEPARATOR = r"\s[|>»›•·](?=\s|$)"
_SYMBOL = r"[#*$%&|<>]"

_WINDOW_WORDS = 3
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    A pattern is too frequent in a line if it matches at least twice, and at least once per
    ``riddled_chars`` characters. Only lines of up to ``boilerplate_chars`` can be boilerplate.
    """

    riddled_chars: int = 30
    boilerplate_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_percent: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50


def first_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule that a line violates, or null. Blank lines always pass.

    ``navigation``: too many menu separators. ``boilerplate``: a short line containing a boilerplate
    phrase. ``punctuation``: no sentence terminator, or too many symbol runs such as ``!!``.
    """

    def has_too_many(pattern: str) -> Column:
        threshold = greatest(lit(2), length(line) / rules.riddled_chars)
        return regexp_count(line, lit(pattern)) >= threshold

    boilerplate_pattern = "|".join(map(re.escape, rules.boilerplate_phrases)) or "(?!)"
    is_boilerplate = (length(line) <= rules.boilerplate_chars) & line.rlike(
        f"(?iu){boilerplate_pattern}"
    )
    return (
        when(~line.rlike(WORD), None)
        .when(has_too_many(_MENU_SEPARATOR), "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | has_too_many(_SYMBOL_RUN), "punctuation")
    )


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, ``clean_text`` and ``kept`` flag.

    The metrics are computed before cleaning: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in any three-word window that occurs more than once). ``base_failed`` flags too few words or too
    many repeated words. A document is kept unless that flag is set or the ``n_lost_lines`` flagged
    by :func:`first_line_violation` contain too many of its characters (``lost_chars``).

    Null text is treated as empty and therefore rejected; long texts are not truncated. A ratio
    exactly at its threshold passes. Rows are evaluated independently, so duplicate rows and null
    ids each get a result. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", _evaluate_text(text_or_empty(), rules))


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass :func:`evaluate_document_quality`, with violating lines removed.

    All columns are preserved, whatever their names. ``n_chars``, if present, is recomputed.
    """
    evaluated = docs.select(
        struct("*").alias("row"), _evaluate_text(text_or_empty(), rules)
    )
    return unpack_with_text(evaluated.where("kept"), col("clean_text"))


def _evaluate_text(text: Column, rules: QualityRules) -> Column:
    """Build the result columns as a generator, which runs once even if its output is filtered on."""

    def build_result(combined: Column) -> Column:
        word_metrics = combined["base"]
        cleaned = combined["cleaning"]
        is_repetitive = (
            100 * word_metrics["n_repeat_words"]
            > rules.max_repeat_percent * word_metrics["n_words"]
        )
        base_failed = (word_metrics["n_words"] < rules.min_words) | is_repetitive
        exceeds_loss_limit = (
            100 * cleaned["lost_chars"] > rules.max_lost_percent * cleaned["n_chars"]
        )
        return struct(
            word_metrics["n_words"].alias("n_words"),
            word_metrics["word_chars"].alias("word_chars"),
            regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols"),
            cleaned["n_dup_lines"].alias("n_dup_lines"),
            word_metrics["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & ~exceeds_loss_limit).alias("kept"),
            *(
                cleaned[name].alias(name)
                for name in ("n_lost_lines", "lost_chars", "clean_text")
            ),
        )

    word_metrics = let(split_into_words(text), _word_metrics)
    cleaned = let(split_into_lines(text), lambda lines: _clean_lines(lines, rules))
    combined = struct(word_metrics.alias("base"), cleaned.alias("cleaning"))
    return inline(transform(array(combined), build_result))


def _total_chars(parts: Column) -> Column:
    return length(concat_ws("", parts)).cast("long")


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD))
    n_duplicates = let(
        non_blank_lines, lambda items: size(items) - size(array_distinct(items))
    )
    return let(
        F.filter(lines, lambda line: first_line_violation(line, rules).isNull()),
        lambda valid_lines: struct(
            n_duplicates.cast("long").alias("n_dup_lines"),
            (size(lines) - size(valid_lines)).cast("long").alias("n_lost_lines"),
            _total_chars(lines).alias("n_chars"),
            (_total_chars(lines) - _total_chars(valid_lines)).alias("lost_chars"),
            concat_ws("\n", valid_lines).alias("clean_text"),
        ),
    )


def _word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        _total_chars(words).alias("word_chars"),
        let(_repeated_window_starts(words), _count_covered_words).alias(
            "n_repeat_words"
        ),
    )


def _repeated_window_starts(words: Column) -> Column:
    """Return the sorted start indices of word windows that occur more than once.

    Candidates are found cheaply by sorting integers that pack each window's hash and start index.
    Only those are then compared as text, so the result is exact.
    """

    def get_window(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def pack_window(start: Column) -> Column:
        return shiftleft(xxhash64(*get_window(start)), _POSITION_BITS) + start

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_window(start)).alias("text"), start.alias("start")
        )

    packed_windows = transform(indices(size(words) - _WINDOW_WORDS + 1), pack_window)
    candidates = _keep_duplicates_by_key(
        packed_windows, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    repeated = _keep_duplicates_by_key(
        transform(candidates, unpack_window), lambda window: window["text"]
    )
    return sort_array(repeated["start"])


def _keep_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key is not unique. The key must be a prefix of their sort order."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return key(item).isin(prev_key, next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    non_overlapping_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW_WORDS))
    )
    return aggregate(
        non_overlapping_counts, lit(0).cast("long"), lambda acc, x: acc + x
    )
