"""Cluster similar texts that share an LSH bucket, without enumerating all candidate pairs.

The first pass compares each bucket member only with the leader, the bucket's most representative
member, which resolves nearly all of a large cluster. In buckets that still contain several
clusters, the second pass compares each member outside the largest cluster with all others, unless
their weights alone rule out a match, as with pages generated from one template. The resulting
clusters are identical to those from an all-pairs comparison within every bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    nullifzero,
    pmod,
    struct,
    transform,
    when,
)

from cartflow.llm.arrays import from_list_array, group_sums
from cartflow.llm.expressions import indices
from cartflow.operators.components import connected_components
from cartflow.operators.joins import lookup_join
from cartflow.operators.ordered import log_scale_block
from cartflow.scratch import ScratchSpace

# A text's node id, its total weight, the fraction of that weight shared with any other text, the
# shared shingles and their weights, and its LSH buckets.
VECTOR_SCHEMA = (
    "node long, total double, shared_part double, n_shared long, "
    "shingles array<long>, weights array<float>, buckets array<long>"
)

# A bucket's comparisons are split into tiles. Each side of a tile holds about this many shingles,
# including a fixed overhead of 1,000 per text.
TILE_LOAD = 250_000
_LOAD_PER_TEXT = 1000

# Bounds are relaxed by this fraction of a text's weight so rounding never prunes a valid link.
_ROUNDING_TOLERANCE = 1e-5


def families(scratch: ScratchSpace, vectors: DataFrame, threshold: float) -> DataFrame:
    """Cluster texts and map each non-root ``node`` to its ``root``, the cluster's smallest node."""
    load = (col("n_shared") + _LOAD_PER_TEXT).alias("load")
    members = vectors.select(
        "node",
        "shared_part",
        load,
        *_unique_weight_and_slack_bins(threshold),
        explode("buckets").alias("bucket"),
    )
    buckets = members.groupBy("bucket").agg(
        max_by("node", "shared_part").alias("leader"), F.count("*").alias("members")
    )
    with_leaders = lookup_join(
        members, buckets.where(col("members") > 1), ["bucket"], "inner"
    )
    followers = scratch.save(with_leaders.where(col("node") != col("leader")))
    components = connected_components(
        _links(scratch, _build_leader_buckets(followers), vectors, threshold)
    )
    unresolved = scratch.save(_find_unresolved_buckets(followers, components))
    extra_links = _links(scratch, _minimize_probes(unresolved), vectors, threshold)
    return (
        components
        if extra_links.isEmpty()
        else connected_components(components.union(extra_links))
    )


def _unique_weight_and_slack_bins(threshold: float) -> list[Column]:
    """Return log-scale bins of a text's unique weight (``own``) and slack (``room``).

    The intersection of two texts is at most the first text's shared weight, while their union
    includes all of the first text plus the second's unique weight. They can therefore only match
    if the second's unique weight is within the first's slack.
    """
    total = col("total")
    shared_fraction = col("shared_part")
    unique_weight = total * (1 - shared_fraction)
    slack = total * (shared_fraction / threshold - 1 + _ROUNDING_TOLERANCE)
    return [
        log_scale_block(unique_weight).cast("int").alias("own"),
        log_scale_block(slack).cast("int").alias("room"),
    ]


def _build_leader_buckets(followers: DataFrame) -> DataFrame:
    """Build one bucket per leader, with the leader as its only probe (``asks``)."""
    exploded = followers.select(
        "leader", "load", explode(array("leader", "node")).alias("node")
    )
    members = exploded.groupBy(col("leader").alias("bucket"), "node").agg(
        F.min("load").alias("load")
    )
    return members.withColumns(
        {"family": col("node"), "asks": col("node") == col("bucket")}
    )


def _find_unresolved_buckets(followers: DataFrame, components: DataFrame) -> DataFrame:
    """Find buckets whose followers span several clusters; mark all but the largest as probes."""
    assignments = followers.where(col("members") > 2).join(components, "node", "left")
    cluster_id = coalesce("root", "node").alias("family")
    assignments = assignments.select(
        "bucket", "node", "load", "own", "room", cluster_id
    )
    cluster_sizes = assignments.groupBy("bucket", "family").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        max_by("family", "count").alias("largest"), F.count("*").alias("families")
    )
    members = lookup_join(
        assignments, bucket_stats.where(col("families") > 1), ["bucket"], "inner"
    )
    return members.select(
        *assignments.columns, (col("family") != col("largest")).alias("asks")
    )


def _minimize_probes(seats: DataFrame) -> DataFrame:
    """Reassign probes among the bucket members in ``seats`` to find the same links with fewer.

    A member whose slack is below a cutoff can only match members whose unique weight is also below
    it, so those can probe instead. Each bucket uses the cutoff that eliminates the most probes.
    """
    add_probe = struct((col("own") + 1).alias("cut"), lit(1).alias("change"))
    remove_probe = struct(
        (col("room") + 1).alias("cut"), (-col("asks").cast("int")).alias("change")
    )
    events = seats.select("bucket", inline(array(add_probe, remove_probe)))
    deltas = events.groupBy("bucket", "cut").agg(F.sum("change").alias("change"))
    cumulative_delta = F.sum("change").over(Window.partitionBy("bucket").orderBy("cut"))
    savings = deltas.withColumn("change", cumulative_delta).where(col("change") < 0)
    best_cutoffs = savings.groupBy("bucket").agg(min_by("cut", "change").alias("cut"))
    cutoff = col("cut")
    probe_override = when(col("own") < cutoff, True).when(col("room") < cutoff, False)
    return lookup_join(seats, best_cutoffs, ["bucket"]).select(
        "bucket",
        "node",
        "load",
        "family",
        coalesce(probe_override, "asks").alias("asks"),
    )


def _links(
    scratch: ScratchSpace, seats: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Find linked cluster pairs by comparing each probe (``asks``) with its entire bucket."""
    seats = scratch.save(seats)
    probe_load = when(col("asks"), col("load")).otherwise(0)
    grids = seats.groupBy("bucket").agg(
        ceil(F.sum(probe_load) / TILE_LOAD).cast("int").alias("rows"),
        ceil(F.sum("load") / TILE_LOAD).cast("int").alias("columns"),
    )
    num_rows = coalesce("rows", lit(1))
    num_columns = coalesce("columns", lit(1))
    row, column = (
        pmod(F.hash("node"), nullifzero(count)) for count in (num_rows, num_columns)
    )
    candidate_tiles = transform(indices(num_rows), lambda i: array(i, column))
    probe_tiles = transform(
        indices(when(col("asks"), num_columns)), lambda j: array(row, j)
    )
    tiled = lookup_join(
        seats, grids.where((num_rows != 1) | (num_columns != 1)), ["bucket"]
    ).withColumn("tile", explode(array_union(candidate_tiles, probe_tiles)))
    tile_members = tiled.select(
        "bucket",
        "tile",
        "node",
        "family",
        (col("asks") & (col("tile")[0] == row)).alias("asks"),
        (col("tile")[1] == column).alias("answers"),
    )
    with_vectors = tile_members.join(
        vectors.select("node", "total", "shingles", "weights"), "node"
    )
    links = with_vectors.groupBy("bucket", "tile").applyInArrow(
        lambda tile: _find_links_in_tile(threshold, tile), "one long, other long"
    )
    return scratch.save(links)


def _find_links_in_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return enough links to connect clusters whose members meet the weighted Jaccard threshold."""
    offsets, shingles = from_list_array(tile["shingles"])
    weights = from_list_array(tile["weights"])[1]
    vocab, shingle_ids = np.unique(shingles, return_inverse=True)
    total_weights = np.asarray(tile["total"])
    is_candidate = np.asarray(tile["answers"])
    cluster_ids = np.asarray(tile["family"]).copy()
    links = []
    for probe in np.flatnonzero(tile["asks"]):
        is_unlinked = is_candidate & (cluster_ids != cluster_ids[probe])
        if not is_unlinked.any():
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_vector = np.zeros(len(vocab), weights.dtype)
        probe_vector[shingle_ids[probe_slice]] = weights[probe_slice]
        intersection = group_sums(
            np.minimum(probe_vector[shingle_ids], weights), offsets
        )
        is_similar = (
            intersection / (total_weights + total_weights[probe] - intersection)
            >= threshold
        )
        matched_clusters = np.unique(cluster_ids[is_unlinked & is_similar])
        links += [(cluster_ids[probe], cluster_id) for cluster_id in matched_clusters]
        cluster_ids[np.isin(cluster_ids, matched_clusters)] = cluster_ids[probe]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["one", "other"])
