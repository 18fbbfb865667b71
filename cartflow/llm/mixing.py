"""Mix sources to target weights using systematic sampling.

Each document in a source is assigned a consecutive interval whose width is its expected copy count.
The intervals are shifted by a single random offset, and a document is sampled once per integer in
its interval, so its copy count is always the expected count rounded up or down. Documents are
ordered by size, which keeps the sampled word count within about one long document of the target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cartflow.llm.expressions import hash_range_bucket, text_or_empty, word_count
from cartflow.operators.joins import lookup_join
from cartflow.operators.ordered import with_preceding_aggregate
from cartflow.scratch import checkpointed, materialize_with_metric
from cartflow.session import shuffle_partitions

# Decimal addition is exact, so the result doesn't depend on how the sum is split across tasks.
_COPIES_TYPE = "decimal(15,9)"
_SIZE_CLASSES_PER_DOUBLING = 8


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Column:
    """Look up each source's weight by name, defaulting to ``others``."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(others))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, nulls last."""
    return get(lit(list(weights)), (col("place") % len(weights)).cast("int"))


def with_source_targets(
    source_sizes: DataFrame, weight: Column, budget: float, max_copies: float
) -> DataFrame:
    """Add a ``target`` column to a table with one ``source`` and ``source_size`` per row.

    ``budget`` times the total size is allocated across sources by weight. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed. ``weight`` may
    reference ``source`` and its index, ``place``; null or negative weights count as 0. No single
    task holds all sources, so this scales to any number of them, such as the hosts of a crawl.
    """
    weighted = _with_source_index(source_sizes).withColumn(
        "weight", greatest(weight, lit(0.0))
    )
    limit = when(col("weight") > 0, col("source_size") * float(max_copies)).otherwise(
        0.0
    )
    with_limits, total_words = materialize_with_metric(
        weighted.withColumn("limit", limit), F.sum("source_size")
    )
    target = least(
        "limit",
        col("weight")
        * _solve_share_per_weight(with_limits, budget * (total_words or 0)),
    )
    return with_limits.select(*source_sizes.columns, target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_copies: float = 2,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id", "source"),
) -> DataFrame:
    """Compute each row's ``size``, ``source_size``, ``target`` and number of ``copies``.

    The ``keep`` columns are returned in a ``row`` struct. Sizes are word counts. ``weight`` is an
    expression over ``source``, such as :func:`named_weights`; see :func:`with_source_targets` for
    how targets are allocated. The mix is deterministic for a given seed, regardless of partitioning.

    Null is treated as a regular source, and a null or empty text has size 0. A source with no words
    gets no copies. Duplicate rows and rows with null ids are sampled individually. Ties in size are
    broken by hash, and texts are never truncated. Columns not in ``keep`` are otherwise ignored.
    Empty input produces empty output.
    """
    with_sizes = docs.select(
        struct(*keep).alias("row"),
        "source",
        word_count(text_or_empty()).alias("size"),
        xxhash64(lit(seed), "doc_id", text_or_empty()).alias("turn"),
    )
    block_key = struct(
        "source",
        floor(log2(col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING).alias("size_class"),
        hash_range_bucket(col("turn"), shuffle_partitions(docs.sparkSession)).alias(
            "slice"
        ),
    )
    keyed_docs = with_sizes.select("row", "size", "turn", block_key.alias("block"))
    block_offsets = _compute_block_offsets(keyed_docs, weight, budget, max_copies, seed)
    cumulative_window = (
        Window.partitionBy("block")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    interval_end = col("start") + F.sum("expected").over(cumulative_window)
    copies = (floor("end") - floor(col("end") - col("expected"))).cast("long")
    intervals = keyed_docs.join(block_offsets, "block").withColumn("end", interval_end)
    return intervals.select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_copies: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all its columns, repeated by its copy count from :func:`plan_mix`."""
    plan = plan_mix(docs, weight, budget, max_copies, seed, keep=["*"])
    return plan.select(inline(array_repeat("row", col("copies").cast("int"))))


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add a 0-based source index, ``place``, in code point order with nulls last."""
    partitioned = sources.repartitionByRange(asc_nulls_last("source"))
    partitioned = checkpointed(
        partitioned.withColumns({"range": spark_partition_id(), "one": lit(1)})
    )
    sort_key = struct(col("source").isNull(), "source")
    return with_preceding_aggregate(
        partitioned, "place", F.sum, "one", sort_key, col("range")
    ).fillna(0, ["place"])


def _solve_share_per_weight(sources: DataFrame, word_budget: float) -> float:
    """Solve for the words allocated per unit of ``weight``, capping each source at its ``limit``.

    Each iteration redistributes the budget left by capped sources. This is Newton's method: every
    iteration halves either the remaining budget or the uncapped weight, so it converges quickly.
    """
    share = 0.0
    while True:
        is_capped = col("limit") <= col("weight") * share
        capped_words = F.sum(when(is_capped, col("limit")).otherwise(0.0))
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_share = sources.agg(
            (word_budget - capped_words) / uncapped_weight
        ).first()[0]
        if next_share is None or not next_share > share:
            return share
        share = next_share


def _compute_block_offsets(
    keyed_docs: DataFrame, weight: Column, budget: float, max_copies: float, seed: int
) -> DataFrame:
    """Compute each block's ``start`` offset in its source and the ``expected`` copies per document.

    Blocks prevent skew by splitting a large source, or many equal-sized texts, across tasks.
    """
    block_totals = keyed_docs.groupBy("block").agg(
        count("*").alias("rows"), F.sum("size").alias("size")
    )
    block_totals = checkpointed(block_totals.select("block", "block.*", "rows", "size"))
    source_sizes = block_totals.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    cumulative_totals = with_preceding_aggregate(
        block_totals, "earlier", F.sum, "rows", "slice", col("size_class"), ["source"]
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        _COPIES_TYPE
    )
    random_offset = (pmod(xxhash64(lit(seed), "source"), lit(10**9)) / 1e9).cast(
        _COPIES_TYPE
    )
    preceding_rows = coalesce("earlier", lit(0)).cast("decimal(15,0)")
    return lookup_join(
        cumulative_totals,
        with_source_targets(source_sizes, weight, budget, max_copies),
        ["source"],
    ).select(
        "block",
        "source_size",
        "target",
        sampling_rate.alias("expected"),
        (random_offset + preceding_rows * sampling_rate).alias("start"),
    )
