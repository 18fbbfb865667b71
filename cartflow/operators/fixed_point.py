"""Solver for the sparse linear system x = b + Ax, used for random walks over products.

Each multiplication by A is one join and one aggregation. A sweep runs several of them and then
takes the linear combination of iterates that minimizes the residual (reduced-rank extrapolation),
which needs about half the multiplications of plain iteration. Any such method converges poorly on
long chains, so whenever convergence is slow, the equations are rewritten to shortcut them.
"""

import math
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import pairwise
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit, posexplode

from cartflow.operators.joins import SaltingPlan
from cartflow.operators.shortcuts import with_shortcuts
from cartflow.scratch import (
    RollingCheckpoint,
    checkpointed,
    materialize_with_metric,
    stored,
)
from cartflow.session import clone_session, shuffle_partitions

_STEPS_PER_SWEEP = 16
_STEP_COLUMNS = [f"step_{step}" for step in range(_STEPS_PER_SWEEP + 1)]
_DELTA_EXPRESSIONS = [
    f"({after} - {before})" for before, after in pairwise(_STEP_COLUMNS)
]
_MAX_SWEEPS = 500

# Terms needed to justify another task: while cores are idle, and once every core has a task.
_TERMS_PER_TASK = 50_000
_TERMS_PER_EXTRA_TASK = 1_000_000

# Thresholds on the fraction of the residual remaining after a sweep, which is usually below 0.01.
_SLOW_CONVERGENCE_THRESHOLD = 0.2
_STALL_THRESHOLD = 0.9


def solve_fixed_point(
    terms: DataFrame, node_order: DataFrame | None = None, tolerance: float = 1e-9
) -> DataFrame:
    """Solve for the ``value`` of each ``node``. The tolerance is relative for values above 1.

    A row of ``terms`` adds ``weight`` times the value of ``source`` to the value of ``node``, or
    just ``weight`` if ``source`` is null. Nodes must be strings, weights must be non-negative, and
    fixed-point iteration must converge. Nodes unreachable from any constant term have the value 0
    and may be omitted.

    For graphs that may have long chains, ``node_order`` gives each ``node`` a sort key, ``place``,
    that keeps the nodes of a chain close together. It is only evaluated if needed.
    """
    spark = terms.sparkSession
    # Adaptive query execution would run each step as a separate job and lose the partitioning.
    solver_session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    terms, num_terms = materialize_with_metric(
        terms.select("node", "source", "weight"),
        count("*"),
        partial(stored, read_by=solver_session),
    )
    num_tasks = _choose_task_count(num_terms, spark.sparkContext.defaultParallelism)
    solver_session.conf.set(
        "spark.sql.shuffle.partitions", min(shuffle_partitions(spark), num_tasks)
    )
    return stored(
        _iterate_until_converged(terms, node_order, tolerance).select("node", "value"),
        read_by=spark,
    )


def _choose_task_count(num_terms: int, num_cores: int) -> int:
    """Choose the tasks per multiplication. Fewer is better, as each reports its sweep's metrics so far."""
    return max(
        min(num_cores, 2 + num_terms // _TERMS_PER_TASK),
        num_terms // _TERMS_PER_EXTRA_TASK,
    )


def _iterate_until_converged(
    terms: DataFrame, node_order: DataFrame | None, tolerance: float
) -> DataFrame:
    matrix = _PartitionedMatrix.of(terms)
    state = _initial_state(terms)
    terms_checkpoint = RollingCheckpoint()
    get_node_order = cache(lambda: stored(node_order))
    # How much a residual is amplified in the values. With long-cycling walks, even a tiny one matters.
    amplification = 1.0
    try:
        for _ in range(_MAX_SWEEPS):
            steps = matrix.sweep(state)
            extrapolation = _Extrapolation.best_of(steps)
            amplification = max(amplification, extrapolation.leverage)
            if extrapolation.residual * amplification <= tolerance:
                return _advance_state(steps, extrapolation.extras)
            # Extrapolation can stall indefinitely, whereas plain iteration always makes progress.
            is_stalled = extrapolation.share_left > _STALL_THRESHOLD
            state = _advance_state(
                steps,
                np.zeros(_STEPS_PER_SWEEP) if is_stalled else extrapolation.extras,
            )
            if (
                node_order is not None
                and extrapolation.share_left > _SLOW_CONVERGENCE_THRESHOLD
            ):
                residual_terms = _build_residual_equations(terms, state)
                terms = terms_checkpoint.save(
                    with_shortcuts(residual_terms, get_node_order())
                )
                matrix.release()
                matrix = _PartitionedMatrix.of(terms)
                state = _initial_state(terms, state.select("node", "value"))
    finally:
        matrix.release()
    raise ArithmeticError(f"the equations did not converge in {_MAX_SWEEPS} sweeps")


@dataclass(frozen=True, eq=False)
class _PartitionedMatrix:
    """The non-constant terms, partitioned once so that only vectors are shuffled."""

    entries: DataFrame
    salting: SaltingPlan

    @classmethod
    def of(cls, terms: DataFrame) -> Self:
        entries = terms.where(col("source").isNotNull())
        salting = SaltingPlan.for_keys(entries, ["source"])
        return cls(
            salting.spread(entries).repartition(*salting.join_key).persist(), salting
        )

    def release(self) -> None:
        self.entries.unpersist()

    def sweep(self, state: DataFrame) -> DataFrame:
        """Return each node's current value and its residual after 0, 1, 2... more multiplications."""
        vectors = [state.select("node", col("residual").alias("amount"))]
        for _ in range(_STEPS_PER_SWEEP):
            # This only truncates the query plan; the single checkpoint below covers all steps.
            vectors.append(self._times(vectors[-1]).checkpoint(eager=False))
        vectors.append(state.select("node", col("value").alias("amount")))
        tagged = [
            vector.selectExpr("*", f"{i} AS step") for i, vector in enumerate(vectors)
        ]
        agg_exprs = [
            expr(f"sum(if(step = {i}, amount, 0D)) AS {name}")
            for i, name in enumerate([*_STEP_COLUMNS, "value"])
        ]
        return checkpointed(
            reduce(DataFrame.union, tagged).groupBy("node").agg(*agg_exprs)
        )

    def _times(self, vector: DataFrame) -> DataFrame:
        sources = self.salting.copied(vector.toDF("source", "amount")).hint(
            "shuffle_hash"
        )
        joined = self.entries.join(sources, self.salting.join_key)
        return joined.groupBy("node").agg(expr("sum(weight * amount) AS amount"))


def _initial_state(terms: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Build a state with the constant terms as residuals. Rows for the same node are additive.

    The state is co-partitioned with every later vector, so a sweep can combine its vectors without
    a shuffle, in one task per partition instead of one per partition and step.
    """
    constants = terms.where(col("source").isNull())
    state = constants.select(
        "node", lit(0.0).alias("value"), col("weight").alias("residual")
    )
    if values is not None:
        state = state.union(values.withColumn("residual", lit(0.0)))
    return checkpointed(state.repartition("node"))


@dataclass(frozen=True, eq=False)
class _Extrapolation:
    """A sweep's extrapolation weights and the resulting convergence metrics.

    The sweep's residuals are added to the values with weights ``1 + extras``.
    """

    extras: np.ndarray
    residual: float
    share_left: float
    leverage: float

    @classmethod
    def best_of(cls, steps: DataFrame) -> Self:
        """Fit the weights by least squares. Adding a residual again also reapplies its step's delta."""
        gram = _inner_products(steps)
        norms = np.sqrt(gram.diagonal())
        if not norms[-1]:
            return cls(
                np.zeros(_STEPS_PER_SWEEP), residual=0.0, share_left=0.0, leverage=0.0
            )
        norms[norms == 0] = 1.0
        # Ridge regularization keeps nearly collinear deltas from getting huge weights of opposite sign.
        cosines = gram / norms / norms[:, None] + 1e-13 * np.eye(len(norms))
        scaled_weights = np.linalg.solve(cosines, np.eye(len(norms))[-1])
        extra_weights = (scaled_weights / scaled_weights[-1] * norms[-1] / norms)[:-1]
        residual_norm = norms[-1] / math.sqrt(abs(scaled_weights[-1]))

        def compute_norm(weights: np.ndarray) -> float:
            # Each residual equals the final residual minus all deltas from its own step onward.
            coefficients = np.append(-weights.cumsum(), weights.sum())
            return math.sqrt(abs(coefficients @ gram @ coefficients))

        initial_norm = compute_norm(np.eye(_STEPS_PER_SWEEP)[0])
        return cls(
            extra_weights,
            residual_norm,
            residual_norm / initial_norm,
            compute_norm(1 + extra_weights) / initial_norm,
        )


def _inner_products(steps: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of a sweep's deltas and its final residual.

    Deltas distinguish a slowly decaying residual from a constant one even when the residuals are
    nearly identical. Each node is normalized by its value if that is above 1.
    """
    scale = f"greatest(1D, value + {' + '.join(_STEP_COLUMNS)})"
    vectors = [
        f"{vector} / {scale} AS v{i}"
        for i, vector in enumerate([*_DELTA_EXPRESSIONS, _STEP_COLUMNS[-1]])
    ]
    sums = [expr(f"sum(factor * v{i})") for i in range(len(vectors))]
    factors = posexplode(array("*")).alias("row", "factor")
    gram_rows = (
        steps.selectExpr(*vectors).select(factors, "*").groupBy("row").agg(*sums)
    )
    gram = np.zeros((len(vectors), len(vectors)))
    for row_idx, *totals in gram_rows.collect():
        gram[row_idx] = totals
    return gram


def _advance_state(steps: DataFrame, extra_weights: np.ndarray) -> DataFrame:
    """Return the extrapolated state after a sweep. Zero extra weights give plain iteration."""

    def build_weighted_sum(vectors: list[str], weights: np.ndarray) -> str:
        return " + ".join(
            f"{vector} * {weight:.17e}D" for vector, weight in zip(vectors, weights)
        )

    return steps.selectExpr(
        "node",
        f"value + {build_weighted_sum(_STEP_COLUMNS[:-1], 1 + extra_weights)} AS value",
        f"{_STEP_COLUMNS[-1]} + {build_weighted_sum(_DELTA_EXPRESSIONS, extra_weights)} AS residual",
    )


def _build_residual_equations(terms: DataFrame, state: DataFrame) -> DataFrame:
    """Build the equations for the remaining error, using the state's residuals as constants."""
    constants = state.select("node", col("residual").alias("weight"))
    return terms.where(col("source").isNotNull()).unionByName(
        constants, allowMissingColumns=True
    )
