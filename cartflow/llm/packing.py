"""Pack documents into training sequences that all have the same source mix.

Each source is a queue of its documents in pseudorandom order. A cumulative sum gives each document
its token offset in the queue, which is all deficit round-robin needs to place its tokens. Texts are
tokenized once and their token ids are shuffled once.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    octet_length,
    rank,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cartflow.llm.arrays import (
    TextBuffer,
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    iter_chunk_slices,
    make_text_udf,
)
from cartflow.llm.expressions import hash_range_bucket, text_or_empty
from cartflow.llm.mixing import named_weights
from cartflow.llm.round_robin import RoundRobinScheduler
from cartflow.llm.tokens import Encoder
from cartflow.operators.ordered import with_preceding_aggregate
from cartflow.scratch import ScratchSpace
from cartflow.session import shuffle_partitions

# Queue limit, raised by one for each explicitly weighted source. Those sources and the largest ones
# get dedicated queues. Any others share the last queue, which has their combined weight.
MAX_QUEUES = 256

_PIECE_SCHEMA = (
    "copy long, start long, length long, doc_tokens long, sequence_id long, offset long"
)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    sequence_tokens: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    grain: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Split all documents into pieces that fill numbered sequences without gaps.

    Each piece has its document's ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` and
    ``length`` in the document, its ``sequence_id`` and ``offset`` in the sequence, and its token
    ``ids`` as little-endian 32-bit integers. Only the last sequence may be short.

    Every sequence mixes the sources in proportion to ``weights``, to within a few tokens, until
    they are exhausted; unlisted sources have weight 1. By default, sources are weighted by token
    count, so they all run out together. A larger ``grain`` gives longer pieces and a coarser mix.
    The output is deterministic for a given seed, regardless of partitioning.

    A null source is treated like any other, and null or empty text encodes to just the EOS token.
    Duplicate rows are packed consecutively and numbered from 0 in ``copy``. Null ids are passed
    through, and long texts span multiple sequences. Sources of equal size are scheduled in name
    order. Other columns are ignored, and empty input produces empty output.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError(
            "weights must be positive, or some documents would never be packed"
        )
    with ScratchSpace(docs.sparkSession) as scratch:
        sort_key = xxhash64(lit(seed), "doc_id", "source", text_or_empty()).alias(
            "turn"
        )
        ids = encoder.ids(text_or_empty()).alias("ids")
        encoded = scratch.take(docs.select("doc_id", "source", sort_key, ids))
        doc_tokens = (octet_length("ids") / encoder.id_type.itemsize).cast("long")
        encoded = scratch.keep(encoded.withColumn("doc_tokens", doc_tokens))

    queue, queue_sizes, queue_weights = _assign_queues(encoded, weights)
    block = hash_range_bucket(col("turn"), shuffle_partitions(docs.sparkSession))
    queued = encoded.withColumns({"queue": queue, "_block": block})
    with_offsets = with_preceding_aggregate(
        queued, "before", F.sum, "doc_tokens", "turn", col("_block"), ["queue"]
    )
    window_spec = Window.partitionBy("queue", "_block").orderBy("turn")
    with_offsets = with_offsets.withColumn(
        "copy", row_number().over(window_spec) - rank().over(window_spec)
    )
    split_into_pieces = partial(
        _cut,
        RoundRobinScheduler(queue_sizes, queue_weights, sequence_tokens, grain),
        encoder.id_type,
    )
    fields = [*encoded.schema[:2], *StructType.fromDDL(f"{_PIECE_SCHEMA}, ids binary")]
    return with_offsets.fillna(0, ["before"]).mapInArrow(
        split_into_pieces, StructType(fields)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``input_ids`` and ``piece_lengths`` (for attention masks) for each ``sequence_id``.

    A short sequence is padded to full length, unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    grouped = pieces.groupBy("sequence_id").agg(parts)
    packed_ids = aggregate(
        col("parts.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    ids = make_text_udf(_unpack_token_ids, "array<int>")(packed_ids).alias("ids")
    n_tokens = size("ids")
    pad_length = when(bit_count(n_tokens) == 1, 0).otherwise(sequence_tokens - n_tokens)
    return grouped.select(
        "sequence_id", ids, col("parts.length").alias("piece_lengths")
    ).select(
        "sequence_id",
        concat("ids", array_repeat(lit(pad_id), pad_length)).alias("input_ids"),
        "piece_lengths",
    )


def _assign_queues(
    encoded: DataFrame, weights: Mapping[str | None, float] | None
) -> tuple[Column, np.ndarray, np.ndarray]:
    """Return a column with each document's queue index, plus the queue sizes and weights."""
    totals = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    weight = col("tokens") if weights is None else named_weights(weights, others=1.0)
    totals = totals.withColumn("share", weight.cast("double"))
    size_order = [desc("tokens"), "source"]
    max_dedicated = MAX_QUEUES - 1 + len(weights or {})
    prioritized = totals.orderBy(named_weights(weights or {}) == 0, *size_order)
    dedicated_sources = prioritized.limit(max_dedicated).orderBy(*size_order).collect()
    queue_sizes = [row.tokens for row in dedicated_sources]
    queue_weights = [row.share for row in dedicated_sources]
    if len(dedicated_sources) == max_dedicated:
        total_tokens, total_weight = totals.agg(F.sum("tokens"), F.sum("share")).first()
        if total_tokens > sum(queue_sizes):
            queue_sizes.append(total_tokens - sum(queue_sizes))
            queue_weights.append(total_weight - sum(queue_weights))
    queue_cases = [
        when(col("source").eqNullSafe(row.source), i)
        for i, row in enumerate(dedicated_sources)
    ]
    return (
        coalesce(*queue_cases, lit(max_dedicated)),
        np.array(queue_sizes, np.int64),
        np.array(queue_weights, np.float64),
    )


def _cut(
    dealer: RoundRobinScheduler, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["ids"])
    ):
        pieces = dealer.deal(
            *map(np.asarray, (docs["queue"], docs["before"], docs["doc_tokens"]))
        )
        ids = TextBuffer.of(docs["ids"]).data.view(id_type).astype("<u4")
        doc_metadata = docs.drop_columns("ids").take(pieces.document)
        sequence_id, offset = np.divmod(pieces.position, dealer.window)
        yield pa.record_batch(
            {
                "doc_id": doc_metadata["doc_id"],
                "source": doc_metadata["source"],
                "copy": doc_metadata["copy"].cast(pa.int64()),
                "start": pieces.start,
                "length": pieces.length,
                "doc_tokens": doc_metadata["doc_tokens"],
                "sequence_id": sequence_id,
                "offset": offset,
                "ids": to_binary_array(counts_to_offsets(pieces.length), ids),
            }
        )


def _unpack_token_ids(content: pa.Array) -> pa.Array:
    ids = TextBuffer.of(content)
    return to_list_array(ids.bounds // 4, ids.data.view("<i4"))
