"""Near-duplicate detection by weighted MinHash over TF-IDF word shingles.

Exact duplicates are merged first. Distinct texts are converted to weighted shingle vectors, hashed
into signatures by consistent weighted sampling, and split into LSH bands. Texts that share a band
are linked if their exact weighted Jaccard similarity meets the threshold. Clusters are the
connected components of these links.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from cartflow.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    group_sums,
    iter_chunk_slices,
)
from cartflow.llm.expressions import (
    digest,
    document_key,
    valid_utf8_text,
    text_or_empty,
)
from cartflow.llm.linking import VECTOR_SCHEMA, families
from cartflow.llm.shingles import (
    ShingleFrequencies,
    find_shared_shingles,
    build_shingle_bags,
)
from cartflow.llm.weighted_minhash import compute_band_keys
from cartflow.operators.joins import lookup_join
from cartflow.scratch import ScratchSpace

_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    A shingle's weight is its term frequency times ``ln(1 + N / df ** damping)``, where ``df`` is
    its document frequency among the ``N`` distinct texts. Without damping, a large cluster would
    down-weight the shingles that define it. At 0.5, every IDF is at least half the rarest shingle's.

    With the default bands, the false negative rate is 1 in 17,000 at the threshold and 1 in 10^10
    at a similarity of 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    damping: float = 0.5
    bands: int = 32
    rows: int = 6


def cluster_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its cluster's lowest id as ``class_id``, and a ``kept`` flag.

    Case and whitespace are ignored, and a text shorter than a shingle forms a single shingle. Null
    text is treated as empty, and texts with no words only match exact duplicates. Null ids sort
    last, and ties on id are broken by text hash. Rows with the same id and text get the same result.
    Texts are never truncated. Other columns are ignored. Empty input produces empty output.
    """
    keyed_docs = docs.select(
        document_key().alias("document"), digest(text_or_empty()).alias("digest")
    )
    return lookup_join(
        keyed_docs, _select_representatives(docs, config).drop("document"), ["digest"]
    ).select(
        "document.doc_id",
        col("keeper.doc_id").alias("class_id"),
        (col("document") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`cluster_near_duplicates`."""
    representatives = _select_representatives(docs, config).where(
        col("document") == col("keeper")
    )
    packed = docs.select(struct("*").alias("row"), document_key().alias("document"))
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    deduplicated = packed.withColumn("copy", row_number).where(col("copy") == 1)
    return deduplicated.join(representatives, "document", "semi").select("row.*")


def _select_representatives(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return each distinct text's ``digest``, first ``document`` and representative (``keeper``)."""
    with ScratchSpace(docs.sparkSession) as scratch:
        grouped_by_text = scratch.take(
            docs.select("doc_id", text_or_empty().alias("text"))
        ).groupBy("text")
        distinct_texts = scratch.save(
            grouped_by_text.agg(F.min("doc_id").alias("doc_id")).select(
                monotonically_increasing_id().alias("node"),
                document_key().alias("document"),
                digest(col("text")).alias("digest"),
                octet_length("text").alias("n_bytes"),
                "text",
            )
        )
        components = families(
            scratch,
            _build_shingle_vectors(scratch, distinct_texts, config),
            config.threshold,
        )
        assignments = distinct_texts.join(components, "node", "left").select(
            "digest", "document", coalesce("root", "node").alias("root")
        )
        first_document = F.min(struct(col("document.doc_id").isNull(), "document"))[
            "document"
        ]
        clusters = assignments.groupBy("root").agg(
            first_document.alias("keeper"), count("*").alias("texts")
        )
        with_representatives = lookup_join(
            assignments, clusters.where(col("texts") > 1), ["root"]
        )
        representative = coalesce("keeper", "document").alias("keeper")
        return scratch.keep(
            with_representatives.select("digest", "document", representative)
        )


def _build_shingle_vectors(
    scratch: ScratchSpace, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Build weighted shingle vectors and LSH buckets for texts that may have a near duplicate."""
    num_texts, total_bytes = texts.agg(
        count("*"), coalesce(F.sum("n_bytes"), lit(0))
    ).first()
    texts_per_block = max(1, num_texts * _BLOCK_BYTES // max(total_bytes, _BLOCK_BYTES))
    blocks = texts.select(
        expr(f"node div {texts_per_block}").alias("block"), "node", valid_utf8_text()
    )
    shared_shingles = scratch.save(
        find_shared_shingles(blocks, config.shingle_words, total_bytes)
    )

    def vectorize_block(block: pa.Table, block_shingles: pa.Table) -> pa.Table:
        frequencies, (batch,) = (
            ShingleFrequencies.of(block_shingles),
            block.combine_chunks().to_batches(),
        )
        chunks = iter_chunk_slices(batch["text"])
        return pa.concat_tables(
            _compute_shingle_weights(batch[chunk], frequencies, num_texts, config)
            for chunk in chunks
        )

    cogrouped = blocks.groupBy("block").cogroup(shared_shingles.groupBy("block"))
    return scratch.save(cogrouped.applyInArrow(vectorize_block, VECTOR_SCHEMA))


def _compute_shingle_weights(
    batch: pa.RecordBatch,
    frequencies: ShingleFrequencies,
    num_texts: int,
    config: NearDedupConfig,
) -> pa.Table:
    """Compute TF-IDF shingle weights and LSH buckets, pruning texts that cannot match.

    The fraction of its weight that a text shares with any others is an upper bound on its
    similarity. Most texts fall below the threshold, so they are dropped with no loss of recall.
    """
    bags = build_shingle_bags(batch["text"], config.shingle_words)
    doc_freqs = frequencies.look_up(bags.hashes)
    weights = (bags.counts * np.log1p(num_texts / doc_freqs**config.damping)).astype(
        np.float32
    )
    totals = group_sums(weights, bags.bounds)
    shared_fraction = group_sums(weights * (doc_freqs > 1), bags.bounds) / np.where(
        totals > 0, totals, 1
    )
    is_candidate = shared_fraction >= config.threshold
    bag_sizes = np.diff(bags.bounds)
    shingle_mask = np.repeat(is_candidate, bag_sizes)
    buckets = compute_band_keys(
        counts_to_offsets(bag_sizes[is_candidate]),
        bags.hashes[shingle_mask],
        weights[shingle_mask],
        config.bands,
        config.rows,
    )
    is_shared = shingle_mask & (doc_freqs > 1)
    n_shared = group_sums(is_shared, bags.bounds, np.int64)[is_candidate]
    return pa.table(
        {
            "node": batch["node"].filter(is_candidate),
            "total": totals[is_candidate],
            "shared_part": shared_fraction[is_candidate],
            "n_shared": n_shared,
            "shingles": to_list_array(
                counts_to_offsets(n_shared), bags.hashes[is_shared].view(np.int64)
            ),
            "weights": to_list_array(counts_to_offsets(n_shared), weights[is_shared]),
            "buckets": to_list_array(
                np.arange(len(buckets) + 1) * config.bands, buckets.ravel()
            ),
        }
    )
