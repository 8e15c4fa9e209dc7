"""Random walks on a weighted graph: PageRank and absorption probabilities."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrefine.graph.resident import resident
from clickrefine.operators.joins import lookup
from clickrefine.scratch import Staged, stage

STEPS_PER_CHECK = 6
MAX_CHECKS = 500

# Initial number of basis vectors that GMRES keeps before restarting. Doubled whenever convergence is too slow.
KRYLOV_DIMENSION = 40
# Rounding error stalls a restart cycle at about this fraction of its initial residual.
_RESIDUAL_REDUCTION_PER_RESTART = 1e-7

# Joins each matrix entry to the `value` of its source node in a vector of (node, value) rows.
MatrixJoin = Callable[[DataFrame], DataFrame]


def compute_page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges (source, target, weight), within a relative `tolerance`.

    Dangling nodes always teleport, so the scores are proportional to the solution of
    x = teleport + damping * P x. If an iteration changes no value by more than tolerance * teleport, every value,
    however small, is within that relative tolerance of the solution.
    """
    out_weights = edges.select(F.col("source").alias("node"), "weight").unionByName(
        nodes, allowMissingColumns=True
    )
    initial_state = stage(
        out_weights.groupBy("node").agg(
            F.sum("weight").alias("total"), F.lit(1.0).alias("value")
        )
    )
    matrix = lookup(
        edges,
        initial_state.narrowed("node", "total").renamed("source", "total"),
        ["source"],
    ).select(
        "source", "target", (damping * F.col("weight") / F.col("total")).alias("weight")
    )
    values, teleport = initial_state.rows, 1 - damping
    with _affine_map(matrix, constants=initial_state) as run_iterations:
        for _ in range(MAX_CHECKS):
            mass_aggregates = {"mass": F.sum("value"), "before": F.sum("previous")}
            state = stage(
                run_iterations(values, teleport),
                change=_max_abs_change(),
                **mass_aggregates,
            )
            values, metrics = state.rows, state.measures
            if not state.row_count or metrics["change"] <= tolerance * teleport:
                return values.select(
                    "node", (F.col("value") / F.lit(metrics["mass"])).alias("score")
                )
            # Add the mass lost in the last iteration to the teleport term, or the total would converge slowly.
            teleport += (metrics["before"] - metrics["mass"]) / state.row_count
    raise RuntimeError("PageRank did not converge.")


def compute_absorption_probabilities(
    states: DataFrame, steps: DataFrame, tolerance: float = 1e-13
) -> DataFrame:
    """Compute the probability (`chance`) that a walk from each `node` eventually reaches the target state.

    `states` (node, value) holds each node's probability of reaching the target in one step, and `steps` (node,
    next_node, chance) holds the other transitions. With the remaining probability, a walk ends without reaching it.

    The probabilities solve x = value + P x. Fixed-point iteration would need as many iterations as the walks have
    steps, so the system is solved with restarted GMRES (Saad and Schultz, 1986), where a nearly closed cycle only
    adds a basis vector. The solver stops when the residual norm is at most `tolerance` times the solution norm.
    """
    initial_state = states.select(
        "node", F.col("value").alias("constant"), F.lit(0.0).alias("chance"), "value"
    )
    state = stage(
        initial_state, residual=_l2_norm("value"), solution=_l2_norm("chance")
    )
    matrix = steps.selectExpr(
        "next_node AS source", "node AS target", "chance AS weight"
    )
    krylov_dimension = KRYLOV_DIMENSION
    with _prepare_matrix_join(matrix, state) as join_matrix:
        while (
            state.row_count
            and (residual_norm := state.measures["residual"])
            > tolerance * state.measures["solution"]
        ):
            target_residual = max(
                residual_norm * _RESIDUAL_REDUCTION_PER_RESTART,
                tolerance * state.measures["solution"] / 2,
            )
            solution_df = _reduce_residual(
                state, join_matrix, krylov_dimension, target_residual
            ).withColumn("value", F.col("chance"))
            residual = F.col("constant") + F.col("value") - F.col("chance")
            residual_df = _multiply_by_matrix(solution_df, join_matrix).withColumn(
                "value", residual
            )
            state = stage(
                residual_df, residual=_l2_norm("value"), solution=_l2_norm("chance")
            )
            if state.measures["residual"] > residual_norm / 10:
                krylov_dimension *= 2
    probability = F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), F.col("chance") + F.col("value"))
    )
    return state.rows.select("node", probability.alias("chance"))


def _reduce_residual(
    state: Staged,
    join_matrix: MatrixJoin,
    krylov_dimension: int,
    target_residual: float,
) -> DataFrame:
    """Run one GMRES cycle to improve the solution (`chance`) within the Krylov subspace of its residual (`value`).

    Each row stores its own entries of the orthonormal `basis`. Only inner products are collected to the driver.
    """
    df = state.rows.withColumn("basis", F.array().cast("array<double>"))
    norm = state.measures["residual"]
    inner_products = []
    hessenberg = np.zeros((krylov_dimension + 1, krylov_dimension))
    for basis_size in range(1, krylov_dimension + 1):
        extended_df = df.withColumn(
            "value", (F.col("value") - _linear_combination(inner_products)) / norm
        )
        extended_df = _multiply_by_matrix(
            extended_df.withColumn("basis", F.array_append("basis", F.col("value"))),
            join_matrix,
        )
        inner_products_expr = F.expr(
            f"array({', '.join(f'sum(basis[{index}] * value)' for index in range(basis_size))})"
        )
        arnoldi_step = stage(
            extended_df, overlaps=inner_products_expr, length=_l2_norm("value")
        )
        df = arnoldi_step.rows
        inner_products = arnoldi_step.measures["overlaps"]
        norm = math.sqrt(
            max(
                arnoldi_step.measures["length"] ** 2 - np.square(inner_products).sum(),
                0,
            )
        )
        hessenberg[: basis_size + 1, basis_size - 1] = [*inner_products, norm]

        system_matrix = (
            np.eye(basis_size + 1, basis_size)
            - hessenberg[: basis_size + 1, :basis_size]
        )
        rhs = np.eye(basis_size + 1)[0] * state.measures["residual"]
        coefficients = np.linalg.lstsq(system_matrix, rhs, rcond=None)[0]
        if (
            np.linalg.norm(system_matrix @ coefficients - rhs) <= target_residual
            or norm
            <= 10 * _RESIDUAL_REDUCTION_PER_RESTART * arnoldi_step.measures["length"]
        ):
            break
    return df.select(
        "node",
        "constant",
        (F.col("chance") + _linear_combination(coefficients.tolist())).alias("chance"),
    )


def _multiply_by_matrix(df: DataFrame, join_matrix: MatrixJoin) -> DataFrame:
    """Replace the `value` column with the matrix-vector product."""
    products = (
        join_matrix(df)
        .groupBy(F.col("target").alias("node"))
        .agg(F.expr("sum(weight * value) AS value"))
    )
    return df.drop("value").join(products, "node", "left").fillna(0.0, ["value"])


def _linear_combination(coefficients: list[float]) -> Column:
    coefficients_sql = ", ".join(f"{coefficient!r}D" for coefficient in coefficients)
    terms = f"zip_with(basis, cast(array({coefficients_sql}) AS array<double>), (entry, factor) -> entry * factor)"
    return F.expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")


def _l2_norm(column: str) -> Column:
    return F.sqrt(F.sum(F.col(column) * F.col(column)))


@contextmanager
def _prepare_matrix_join(matrix: DataFrame, values: Staged) -> Iterator[MatrixJoin]:
    """Cache `matrix` for repeated multiplication with vectors the size of `values`."""
    with resident(matrix, "source", values) as join_edges:
        yield lambda df: join_edges(df.selectExpr("node AS source", "value"))


@contextmanager
def _affine_map(
    terms: DataFrame, constants: Staged
) -> Iterator[Callable[[DataFrame, float], DataFrame]]:
    """Yield a function that runs several iterations of x[target] = scale * constant + sum(weight * x[source]).

    Each node's constant is stored on a self-loop, which also provides its `previous` value without another join.
    """
    self_loops = constants.rows.selectExpr(
        "node AS source", "node AS target", "value AS constant"
    )
    with _prepare_matrix_join(
        terms.unionByName(self_loops, allowMissingColumns=True), constants
    ) as join_matrix:

        def run_iterations(values: DataFrame, scale: float) -> DataFrame:
            value = F.sum(
                F.coalesce(scale * F.col("constant"), F.col("weight") * F.col("value"))
            ).alias("value")
            previous = F.max(
                F.when(F.col("constant").isNotNull(), F.col("value"))
            ).alias("previous")
            for _ in range(STEPS_PER_CHECK):
                values = (
                    join_matrix(values)
                    .groupBy(F.col("target").alias("node"))
                    .agg(value, previous)
                )
            return values

        yield run_iterations


def _max_abs_change() -> Column:
    return F.max(F.abs(F.col("value") - F.col("previous")))
