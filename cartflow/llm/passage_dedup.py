"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A suffix array would make identical passages adjacent. For fixed-length windows, it is enough to
sort the suffixes by that many leading bytes with an MSD radix sort: the groups that are still tied
at the end are the repeated windows.

The first digit, which partitions the suffixes across tasks, is their segment key (see ``anchors``).
Identical windows share that key, and about a hundred suffixes are shuffled as one string. Segments
with a unique key are ruled out by that digit and never shuffled. A hot key, with too many segments
for one task, is repartitioned by a longer core. All other passes compare raw bytes within a task.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from cartflow.llm.anchors import Segments, get_anchor_range
from cartflow.llm.arrays import (
    TextBuffer,
    to_list_array,
    counts_to_offsets,
    from_list_array,
    group_indices,
    positions_in_group,
    iter_chunk_slices,
    run_start_mask,
    make_text_udf,
)
from cartflow.llm.expressions import digest, document_key, let, text_or_empty
from cartflow.llm.suffix_sort import DIGIT_BYTES, group_by_common_prefix
from cartflow.operators.joins import lookup_join, salted_join
from cartflow.scratch import ScratchSpace
from cartflow.session import shuffle_partitions

# Keys with more segments than this are repartitioned, splitting each into up to _FAN_OUT parts.
CROWDED_SEGMENTS = 512
_FAN_OUT = 16

# Approximate number of segments whose suffixes a task sorts at a time.
_SEGMENTS_PER_SORT = 2048

_SEGMENT_SCHEMA = pa.schema(
    {
        "starts": pa.list_(pa.int32()),
        "key": pa.int64(),
        "lead": pa.int32(),
        "bytes": pa.binary(),
    }
)
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def find_repeated_spans(docs: DataFrame, window: int = 400) -> DataFrame:
    """Return the ``spans`` :func:`drop_repeated_passages` removes, per affected ``document`` key."""
    if window < DIGIT_BYTES:
        raise ValueError(f"a window needs at least {DIGIT_BYTES} bytes")
    with ScratchSpace(docs.sparkSession) as scratch:
        texts = scratch.take(docs.select(document_key().alias("owner"), "text"))
        texts = texts.where(octet_length("text") >= window)
        shared_keys = scratch.save(_find_shared_keys(scratch, texts, window))
        candidates = texts.join(shared_keys.hint("merge"), "owner")
        schema = _extend_schema(
            texts.select("owner"), "starts array<int>, key long, lead int, bytes binary"
        )
        segments = candidates.mapInArrow(
            partial(_extract_shared_segments, window), schema
        )
        segments = segments.withColumn("copies", size("starts").cast("long"))
        repeated_ranges = _find_repeated_ranges(
            scratch, segments, window, get_anchor_range(window)
        )
        return scratch.keep(
            _aggregate_spans(repeated_ranges).withColumnRenamed("owner", "document")
        )


def drop_repeated_passages(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove from each text every substring of ``window`` bytes that also occurs elsewhere.

    All occurrences are removed, even if they overlap or are in the same document. Matches never
    cross document boundaries. The result has ``doc_id``, ``n_bytes``, the removed ``spans`` as
    maximal UTF-8 byte ranges ``[start, end)``, the remaining ``kept_bytes``, and those bytes
    decoded as ``kept_text``, where partially removed characters become U+FFFD.

    Null text is treated as empty, and long texts are not truncated. Every row is a separate
    document regardless of its id, so duplicate rows count as repeats of each other. Other columns
    are ignored, and empty input produces empty output.
    """
    encoded = text_or_empty().cast("binary")
    texts = docs.select(document_key().alias("document"), encoded.alias("bytes"))
    # Avoid a broadcast join: the spans grow with the corpus, even if their compressed files look small.
    with_spans = texts.join(
        find_repeated_spans(docs, window).hint("merge"), "document", "left"
    )
    with_spans = with_spans.withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_SCHEMA))
    )

    def slice_between_spans(content: Column) -> Column:
        return zip_with(
            array_prepend(col("spans.end"), 0),
            array_append(col("spans.start"), length(content)),
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )

    remaining_text = concat_ws("", let(col("bytes"), slice_between_spans))
    return with_spans.select(
        "document.doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        "spans",
        remaining_text.cast("binary").alias("kept_bytes"),
    ).withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))


def _extend_schema(df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_fields_ddl)])


def _find_shared_keys(
    scratch: ScratchSpace, texts: DataFrame, window: int
) -> DataFrame:
    """Return each ``owner``'s segment ``keys`` that are shared with at least one other segment."""
    segment_keys = make_text_udf(partial(_extract_segment_keys, window), "array<long>")(
        "text"
    )
    keys_by_owner = scratch.save(texts.select("owner", segment_keys.alias("keys")))
    keys = keys_by_owner.select("owner", explode("keys").alias("key"))
    shared_keys = keys.groupBy("key").count().where(col("count") > 1).select("key")
    matched = salted_join(keys, shared_keys, ["key"], "semi")
    return matched.groupBy("owner").agg(collect_set("key").alias("keys"))


def _extract_segment_keys(window: int, texts: pa.Array) -> pa.Array:
    """Return each text's segment keys, at most twice each, which is enough to detect a duplicate."""
    segments = Segments.of(TextBuffer.of(texts), window)
    order = np.lexsort((segments.key, segments.text))
    text_idx = segments.text[order]
    key = segments.key[order]
    is_first = run_start_mask(text_idx, key)
    keep_mask = is_first | np.roll(is_first, 1)
    return to_list_array(
        counts_to_offsets(np.bincount(text_idx[keep_mask], minlength=len(texts))),
        key[keep_mask],
    )


def _extract_shared_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct shared-key segments with their start offsets and anchor offset."""
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        texts = TextBuffer.of(docs["text"])
        all_segments = Segments.of(texts, window)
        content = texts.data.tobytes()
        fields = (
            all_segments.text,
            all_segments.key,
            all_segments.anchor - all_segments.start,
            all_segments.start,
            all_segments.end,
        )
        rows = np.column_stack(
            [*fields, all_segments.start - texts.bounds[all_segments.text]]
        )
        rows = rows[np.isin(all_segments.key, from_list_array(docs["keys"])[1])]
        starts: dict[tuple[int, int, int, bytes], list[int]] = {}
        for text_idx, key, anchor_offset, start, end, start_in_text in map(
            np.ndarray.tolist, rows
        ):
            starts.setdefault(
                (text_idx, key, anchor_offset, content[start:end]), []
            ).append(start_in_text)
        doc_indices, *columns = zip(*starts)
        segments = pa.record_batch(
            [list(starts.values()), *map(list, columns)], schema=_SEGMENT_SCHEMA
        )
        yield segments.add_column(0, "owner", docs["owner"].take(list(doc_indices)))


def _find_repeated_ranges(
    scratch: ScratchSpace, segments: DataFrame, window: int, anchor_range: int
) -> DataFrame:
    """Return each ``owner``'s byte ranges (``start``, ``end``) covered by repeated windows.

    Each input row is a segment with its occurrence count in the corpus (``copies``) and its offsets
    within its owner (``starts``).
    """

    def search_distinct_segments(hot_segments: DataFrame) -> DataFrame:
        """Deduplicate segments and search each only once, using its digest as the ``owner``."""
        with_digest = hot_segments.withColumn("kind", digest(col("bytes")))
        distinct_segments = with_digest.groupBy(
            col("kind").alias("owner"), "key", "lead", "bytes"
        ).agg(F.sum("copies").alias("copies"), array(lit(0)).alias("starts"))
        spans = _aggregate_spans(
            _find_repeats_with_skew_handling(
                scratch, distinct_segments, window, split_and_search
            )
        ).toDF("kind", "spans")
        matched = lookup_join(
            with_digest.select("owner", "starts", "kind"), spans, ["kind"], "inner"
        )
        return _to_document_ranges(matched.select("owner", "starts", inline("spans")))

    def split_and_search(distinct_segments: DataFrame) -> DataFrame:
        if anchor_range == 1:
            return _find_repeats_by_sorting(
                distinct_segments, window, distinct_segments.count()
            )
        reduced_range = max(1, anchor_range // _FAN_OUT)
        return _find_repeated_ranges(
            scratch,
            _split_segments(distinct_segments, window, reduced_range),
            window,
            reduced_range,
        )

    return _find_repeats_with_skew_handling(
        scratch, segments, window, search_distinct_segments
    )


def _find_repeats_with_skew_handling(
    scratch: ScratchSpace,
    segments: DataFrame,
    window: int,
    hot_key_handler: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find repeats by sorting, delegating segments with hot keys to ``hot_key_handler``."""
    segments = scratch.save(segments)
    hot_keys = segments.groupBy("key").count().where(col("count") > CROWDED_SEGMENTS)
    hot_keys, n_segments = scratch.save(hot_keys.select("key")), segments.count()
    if hot_keys.isEmpty():
        return _find_repeats_by_sorting(segments, window, n_segments)
    regular_segments, hot_segments = (
        lookup_join(segments, hot_keys, ["key"], how) for how in ("anti", "semi")
    )
    return _find_repeats_by_sorting(regular_segments, window, n_segments).union(
        hot_key_handler(hot_segments)
    )


def _aggregate_spans(stretches: DataFrame) -> DataFrame:
    """Merge each ``owner``'s overlapping or adjacent ranges into maximal ``spans``."""
    # Pack the length into the low 32 bits. With the end offset there, the two halves would cancel
    # in the JVM's hash code and cause hash set collisions.
    packed = shiftleft(col("start").cast("long"), 32) + (col("end") - col("start"))
    grouped = stretches.groupBy("owner").agg(
        sort_array(collect_set(packed)).alias("all")
    )
    return grouped.select(
        "owner", arrow_udf(_merge_ranges, _SPANS_SCHEMA)("all").alias("spans")
    )


def _split_segments(segments: DataFrame, window: int, anchor_range: int) -> DataFrame:
    """Split segments into parts of at most ``anchor_range`` windows, keyed by their longer cores.

    Windows are grouped by how far before the anchor they start, which is equal for identical windows.
    """
    max_distance = col("lead")
    min_distance = max_distance - (length("bytes") - window)
    base_distances = sequence(
        min_distance - min_distance % anchor_range, max_distance, lit(anchor_range)
    )
    base_distance = col("back")
    part_max = least(max_distance, base_distance + anchor_range - 1)
    part_min = greatest(min_distance, base_distance)
    core = col("bytes").substr(
        max_distance - base_distance + 1, lit(window - anchor_range + 1)
    )
    return segments.withColumn("back", explode(base_distances)).select(
        "owner",
        array(max_distance - part_max).alias("starts"),
        xxhash64("key", "back", core).alias("key"),
        (part_max - base_distance).alias("lead"),
        col("bytes")
        .substr(max_distance - part_max + 1, part_max - part_min + window)
        .alias("bytes"),
        "copies",
    )


def _find_repeats_by_sorting(
    segments: DataFrame, window: int, max_segments: int
) -> DataFrame:
    n_buckets = max(
        shuffle_partitions(segments.sparkSession), max_segments // _SEGMENTS_PER_SORT
    )
    schema = _extend_schema(segments.select("owner", "starts"), "start int, end int")
    bucketed = segments.groupBy(pmod("key", lit(n_buckets)))
    return _to_document_ranges(
        bucketed.applyInArrow(
            lambda table: _find_repeated_window_runs(window, table), schema
        )
    )


def _to_document_ranges(stretches: DataFrame) -> DataFrame:
    """Convert segment-relative ranges to ranges relative to their ``owner``."""
    exploded = stretches.withColumn("shift", explode("starts"))
    return exploded.selectExpr("owner", "shift + start AS start", "shift + end AS end")


def _find_repeated_window_runs(window: int, segments: pa.Table) -> pa.Table:
    """Find runs of repeated windows. ``segments`` must include every segment for each of its keys."""
    encoded = segments["bytes"].combine_chunks().dictionary_encode()
    texts = TextBuffer.of(encoded.dictionary)
    text_idx = np.asarray(encoded.indices)
    first_rows = np.unique(text_idx, return_index=True)[1]
    _, key_idx, key_counts = np.unique(
        np.asarray(segments["key"])[first_rows], return_inverse=True, return_counts=True
    )
    window_counts = np.diff(texts.bounds) - window + 1
    window_text_idx = group_indices(window_counts)
    window_offsets = positions_in_group(window_counts)

    # Identical windows have the same key and the same anchor offset.
    candidates = np.flatnonzero((key_counts > 1)[key_idx][window_text_idx])
    first_bucket = key_idx * window + np.asarray(segments["lead"])[first_rows]
    buckets = first_bucket[window_text_idx[candidates]] - window_offsets[candidates]
    suffixes = texts.bounds[window_text_idx[candidates]] + window_offsets[candidates]
    is_repeated = (np.bincount(text_idx, segments["copies"]) > 1)[window_text_idx]
    is_repeated[
        candidates[group_by_common_prefix(texts, suffixes, buckets, window)[0]]
    ] = True

    run_bounds = np.flatnonzero(
        np.append(run_start_mask(window_text_idx, is_repeated), True)
    )
    first_windows, last_windows = (
        endpoints[is_repeated[run_bounds[:-1]]]
        for endpoints in (run_bounds[:-1], run_bounds[1:] - 1)
    )
    run_counts = np.bincount(
        window_text_idx[first_windows], minlength=len(window_counts)
    )
    row_idx = group_indices(run_counts[text_idx])
    run_idx = counts_to_offsets(run_counts)[text_idx[row_idx]] + positions_in_group(
        run_counts[text_idx]
    )
    return (
        segments.select(["owner", "starts"])
        .take(row_idx)
        .append_column(
            "start", pa.array(window_offsets[first_windows[run_idx]], pa.int32())
        )
        .append_column(
            "end", pa.array(window_offsets[last_windows[run_idx]] + window, pa.int32())
        )
    )


def _merge_ranges(stretches: pa.Array) -> pa.Array:
    """Merge each owner's sorted ranges, given as a start and length packed into one integer."""
    bounds, packed = from_list_array(stretches)
    group_offsets = group_indices(np.diff(bounds)) << 32
    starts = group_offsets + (packed >> 32)
    max_ends = np.maximum.accumulate(starts + (packed & 0xFFFFFFFF))
    is_span_start = np.append(True, starts[1:] > max_ends[:-1])
    endpoints = [
        (starts - group_offsets)[is_span_start],
        (max_ends - group_offsets)[np.roll(is_span_start, -1)],
    ]
    spans = pa.StructArray.from_arrays(
        [endpoint.astype(np.int32) for endpoint in endpoints], ["start", "end"]
    )
    return to_list_array(counts_to_offsets(is_span_start)[bounds], spans)
