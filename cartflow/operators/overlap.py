"""Exact search for item pairs that share at least two groups, for groups of any size.

This is a set-overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). If two items
share two groups, at least one of those is neither item's largest. Each item's largest group is
therefore excluded from candidate generation and checked only when verifying candidates. As a
result, the largest group overall generates no candidates, regardless of its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartflow.operators.joins import lookup_join
from cartflow.scratch import checkpointed
from cartflow.session import shuffle_partitions

_ITEMS_PER_CHUNK = 256


def find_overlapping_item_pairs(members: DataFrame) -> DataFrame:
    """Return the pairs of items with two or more groups in common.

    ``members`` has one row per ``group`` and ``item``, with the group's ``size`` and boolean
    ``marked`` flag; it is scanned several times. The result has ``item_a`` < ``item_b``, the overlap
    counts ``shared`` and ``shared_marked``, and the per-item group counts ``groups_a`` and ``groups_b``.
    """
    items = members.groupBy("item").agg(
        count("*").alias("groups"), F.max(struct("size", "group")).alias("largest")
    )
    items = checkpointed(items.where(col("groups") > 1))
    multi_group_members = lookup_join(members, items, ["item"], "inner")
    prefixes = multi_group_members.where(col("group") != col("largest.group"))
    candidates = (
        _generate_candidate_pairs(prefixes)
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("met"), count_if("marked").alias("met_marked"))
    )
    for side in ("a", "b"):
        item_stats = items.select(
            col("item").alias(f"item_{side}"), struct("*").alias(side)
        )
        candidates = lookup_join(
            candidates, item_stats, [f"item_{side}"], "inner", costly=True
        )
    # Only the smaller of the two excluded groups can contain both items.
    a_is_smaller = col("a.largest") < col("b.largest")
    to_check = candidates.withColumns(
        {
            "group": least("a.largest", "b.largest")["group"],
            "item": when(a_is_smaller, col("b.item")).otherwise(col("a.item")),
        }
    )
    memberships = members.select("group", "item", "marked")
    checked = lookup_join(to_check, memberships, ["group", "item"], costly=True)
    shared_increment = col("marked").isNotNull().cast("int")
    marked_increment = coalesce(col("marked").cast("int"), lit(0))
    pairs = checked.select(
        "item_a",
        "item_b",
        (col("met") + shared_increment).alias("shared"),
        (col("met_marked") + marked_increment).alias("shared_marked"),
        col("a.groups").alias("groups_a"),
        col("b.groups").alias("groups_b"),
    )
    return pairs.where(col("shared") >= 2)


def _generate_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Generate the candidate pairs (``item_a``, ``item_b``) within each group.

    Items are hashed into chunks and each tile (a pair of chunks) is matched independently, so a
    task holds at most about two chunks of a group at a time. A typical group fits in one tile.
    """
    num_chunks = ceil(col("size") / _ITEMS_PER_CHUNK)
    tiled = prefixes.select(
        "group",
        "marked",
        "item",
        pmod(xxhash64("item"), num_chunks).alias("chunk"),
        explode(sequence(lit(0), num_chunks - 1)).alias("other"),
    ).withColumns(
        {"row": least("chunk", "other"), "column": greatest("chunk", "other")}
    )
    tile_key = ["group", "marked", "row", "column"]
    item_lists = [
        collect_list(when(col("chunk") == col(side), col("item"))).alias(
            f"{side}_items"
        )
        for side in ("row", "column")
    ]
    # Use a fixed partition count, because tiles are cheap to shuffle but expensive to match.
    repartitioned = tiled.repartition(
        shuffle_partitions(prefixes.sparkSession), *tile_key
    )
    tile_pairs = (
        repartitioned.groupBy(*tile_key)
        .agg(*item_lists)
        .withColumn("one", explode("row_items"))
        .withColumn("another", explode("column_items"))
        .where((col("row") < col("column")) | (col("one") < col("another")))
    )
    pairs = tile_pairs.select(
        least("one", "another"), greatest("one", "another"), "marked"
    )
    return pairs.toDF("item_a", "item_b", "marked")
