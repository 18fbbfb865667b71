"""Block elimination that shortcuts long chains in x = b + Ax without changing the solution.

Neighbouring nodes are partitioned into blocks, and each block is solved exactly in terms of its
external inputs. A walk along a chain then crosses a whole block in one step. Only a block's entry
nodes are referenced afterwards, so the next pass builds its blocks from just those nodes.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, monotonically_increasing_id

from cartflow.operators.joins import lookup_join

# Equations with more terms are neither rewritten nor produced, which bounds a block's input and output.
_MAX_TERMS = 128
_NODES_PER_BLOCK = 256
_ROUNDING_TOLERANCE = 1e-15


def with_shortcuts(terms: DataFrame, node_order: DataFrame) -> DataFrame:
    """Rewrite materialized ``terms`` by solving blocks of nodes that are adjacent in ``place`` order."""

    def solve_block(block: pd.DataFrame) -> pd.DataFrame:
        row_idx, nodes = pd.factorize(block["node"])
        col_idx = nodes.get_indexer(block["source"])
        is_internal = col_idx >= 0
        system = np.eye(len(nodes))
        np.subtract.at(
            system,
            (row_idx[is_internal], col_idx[is_internal]),
            block["weight"][is_internal],
        )
        visits = np.linalg.inv(system)
        is_reachable = visits > _ROUNDING_TOLERANCE

        external_terms = block.loc[~is_internal, ["source", "weight"]].assign(
            via=row_idx[~is_internal]
        )
        external_counts = np.bincount(
            external_terms.dropna()["via"], minlength=len(nodes)
        )
        within_limit = is_reachable @ external_counts <= _MAX_TERMS
        start, via = np.nonzero(is_reachable & within_limit[:, None])
        paths = pd.DataFrame(
            {"node": nodes[start], "via": via, "visits": visits[start, via]}
        )
        paths = paths.merge(external_terms, on="via")
        paths["weight"] *= paths["visits"]
        shortcuts = paths.groupby(["node", "source"], dropna=False, as_index=False)[
            "weight"
        ].sum()
        return pd.concat(
            [shortcuts, block.loc[~within_limit[row_idx], shortcuts.columns]]
        )

    with_blocks = lookup_join(terms, _assign_blocks(terms, node_order), ["node"])
    in_block = col("block").isNotNull()
    schema = "node string, source string, weight double"
    rewritten = (
        with_blocks.where(in_block).groupBy("block").applyInPandas(solve_block, schema)
    )
    return rewritten.unionByName(with_blocks.where(~in_block).drop("block"))


def _assign_blocks(terms: DataFrame, node_order: DataFrame) -> DataFrame:
    """Assign a ``block`` to each node that is within the term limit and referenced as a source."""
    term_counts = terms.groupBy("node").agg(count("source").alias("length"))
    referenced_nodes = terms.select(col("source").alias("node")).distinct()
    return (
        node_order.join(term_counts.where(col("length") <= _MAX_TERMS), "node", "semi")
        .join(referenced_nodes, "node", "semi")
        .orderBy("place", "node")
        .select(
            "node",
            floor(monotonically_increasing_id() / _NODES_PER_BLOCK).alias("block"),
        )
    )
