"""Per-group minimum covariance determinant (MCD) estimation over all rows of a table.

The estimate is the mean and covariance of the most concentrated `coverage` fraction of a group. It is computed by
concentration steps (Rousseeuw and Van Driessen, 1999): select the rows nearest to the current estimate, refit on
them, and stop when no determinant decreases. Each step is one aggregation. Rows are aggregated by group and narrow
distance bucket (`shell`), so a group of any size reduces to a few dozen sums, and no rows are sorted or collected.

As in the regularised MCD (Boudt et al., 2020), a diagonal term is added to keep the covariance invertible.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrefine.llm.kernels.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    to_list_array,
)
from clickrefine.llm.tasks import Columns, unique_column_name, with_computed_columns
from clickrefine.operators.joins import lookup
from clickrefine.scratch import Staged, stage

SHELLS_PER_DOUBLING = 8
# Iteration stops when no group's log-determinant decreases by more than this.
CONVERGENCE_TOLERANCE = 0.02
_ESTIMATE_SCHEMA = (
    "centre array<double>, whitening array<double>, log_det double, gain double"
)
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class RobustCovarianceEstimator:
    """A regularised MCD estimator. `tolerances` are per-feature minimum standard deviations, enforced by the diagonal.

    A group with fewer than `least_rows` rows is too small to estimate reliably. It is shrunk towards a prior by
    adding pseudo-observations with the median and spread of its parent group (`family`).
    """

    tolerances: Sequence[float]
    coverage: float = 0.6
    least_rows: int = 30

    def fit(self, features_df: DataFrame) -> Staged:
        """Return (group, estimate) rows fitted on `features_df` (group, family, vector), which must have no nulls."""
        n_features = len(self.tolerances)
        moment_terms = [f"vector[{i}]" for i in range(n_features)] + [
            f"vector[{i}] * vector[{j}]" for i, j in _lower_triangle_indices(n_features)
        ]
        moments = F.expr(f"array({', '.join(f'sum({term})' for term in moment_terms)})")
        estimates = self._start(features_df)
        while (
            estimates.measures["gain"]
            and estimates.measures["gain"] > CONVERGENCE_TOLERANCE
        ):
            distances_df = self.with_distance(
                features_df, estimates, F.col("group"), F.col("vector"), "distance"
            )
            distance_bucket = F.floor(
                F.log2(1 + F.col("distance") ** 2) * SHELLS_PER_DOUBLING
            )
            buckets_df = (
                distances_df.groupBy("group", distance_bucket.alias("shell"))
                .agg(F.count("*").alias("rows"), moments.alias("moments"))
                .groupBy("group")
                .agg(
                    F.sort_array(
                        F.collect_list(F.struct("shell", "rows", "moments"))
                    ).alias("shells")
                )
                .join(estimates.join_side(), "group")
            )
            updated_df = with_computed_columns(
                buckets_df,
                partial(_run_concentration_step, self),
                _ESTIMATE_SCHEMA,
                "shells",
                "prior",
                "estimate",
            )
            estimate = F.struct("centre", "whitening", "log_det").alias("estimate")
            estimates = stage(
                updated_df.select("group", estimate, "prior", "gain"),
                gain=F.max("gain"),
            )
        return estimates

    def with_distance(
        self,
        df: DataFrame,
        estimates: Staged,
        group: Column,
        vector: Column,
        output_col: str,
    ) -> DataFrame:
        """Add the Mahalanobis distance of `vector` from the estimate for `group`, or null if there is no estimate."""
        key_col, vector_col, estimate_col = (
            unique_column_name(df, base_name)
            for base_name in ("group_key", "point", "fit")
        )
        keyed_df = df.withColumns({key_col: group, vector_col: vector})
        joined_df = lookup(
            keyed_df,
            estimates.narrowed("group", "estimate").renamed(key_col, estimate_col),
            [key_col],
            "left",
        )
        terms = [[] for _ in self.tolerances]
        for flat_index, (i, j) in enumerate(
            _lower_triangle_indices(len(self.tolerances))
        ):
            terms[i].append(
                f"{estimate_col}.whitening[{flat_index}] * ({vector_col}[{j}] - {estimate_col}.centre[{j}])"
            )
        sum_of_squares = " + ".join(f"pow({' + '.join(row)}, 2)" for row in terms)
        return joined_df.withColumn(output_col, F.expr(f"sqrt({sum_of_squares})")).drop(
            key_col, vector_col, estimate_col
        )

    def cutoff(self, confidence: float) -> float:
        """Return the `confidence` quantile of the Mahalanobis distance for normally distributed rows."""
        return math.sqrt(_chi_square_quantile(confidence, len(self.tolerances)))

    def _start(self, features_df: DataFrame) -> Staged:
        """Initialise each group's estimate from its family's medians and interquartile ranges.

        Rounding limits the number of distinct values that the percentile aggregation has to count.
        """
        quartiles = ", ".join(
            f"percentile(rint(vector[{i}] / {step}D) * {step}D, array(0.25, 0.5, 0.75))"
            for i, step in enumerate(tolerance / 10 for tolerance in self.tolerances)
        )
        quartiles_df = features_df.groupBy("family").agg(
            F.expr(f"array({quartiles})").alias("quartiles")
        )
        prior = F.struct(
            F.transform("quartiles", lambda q: q[1]).alias("centre"),
            F.transform(
                "quartiles", lambda q: ((q[2] - q[0]) / _NORMAL_IQR) ** 2
            ).alias("variance"),
        )
        whitening = [
            (
                (F.col("prior.variance")[i] + self.tolerances[i] ** 2) ** -0.5
                if i == j
                else F.lit(0.0)
            )
            for i, j in _lower_triangle_indices(len(self.tolerances))
        ]
        estimate = F.struct(
            "prior.centre",
            F.array(whitening).alias("whitening"),
            F.lit(math.inf).alias("log_det"),
        )
        groups_df = features_df.select("group", "family").distinct()
        priors_df = groups_df.join(
            quartiles_df.select("family", prior.alias("prior")), "family"
        )
        return stage(
            priors_df.select("group", estimate.alias("estimate"), "prior"),
            gain=F.max("estimate.log_det"),
        )


def _run_concentration_step(
    estimator: RobustCovarianceEstimator,
    shells: pa.ListArray,
    prior: pa.StructArray,
    old: pa.StructArray,
) -> Columns:
    """Run one concentration step on a batch of groups, updating an estimate only if its determinant decreases."""
    n_features = len(estimator.tolerances)
    offsets, buckets = from_list_array(shells)
    bucket_counts = buckets.field("rows").to_numpy()
    group_indices = parent_indices(offsets)
    row_offsets = lengths_to_offsets(bucket_counts)
    group_counts = np.diff(row_offsets[offsets])
    pseudo_counts = np.maximum(estimator.least_rows - group_counts, 0)
    support = np.maximum(
        estimator.coverage * (group_counts + pseudo_counts) - pseudo_counts, 1e-6
    )
    bucket_weights = (
        (
            row_offsets[offsets][group_indices]
            - row_offsets[:-1]
            + support[group_indices]
        )
        / bucket_counts
    ).clip(0, 1)
    weighted_counts = np.add.reduceat(bucket_counts * bucket_weights, offsets[:-1])
    moments = (
        np.add.reduceat(
            _lists_to_matrix(buckets.field("moments")) * bucket_weights[:, None],
            offsets[:-1],
        )
        / weighted_counts[:, None]
    )

    tril = np.tril_indices(n_features)
    mean = moments[:, :n_features]
    second_moments = np.zeros((len(shells), n_features, n_features))
    second_moments[:, tril[0], tril[1]] = second_moments[:, tril[1], tril[0]] = moments[
        :, n_features:
    ]
    # The central `coverage` fraction of a normal distribution underestimates its covariance by this factor.
    consistency_factor = estimator.coverage / _chi_square_cdf(
        _chi_square_quantile(estimator.coverage, n_features), n_features + 2
    )
    data_weight = (support / (support + pseudo_counts))[:, None]
    centre = data_weight * mean + (1 - data_weight) * _lists_to_matrix(
        prior.field("centre")
    )
    diagonal = (1 - data_weight) * _lists_to_matrix(
        prior.field("variance")
    ) + np.square(estimator.tolerances)
    scatter = (
        second_moments - mean[:, :, None] * mean[:, None, :]
    ) * consistency_factor
    cholesky_factor = np.linalg.cholesky(
        data_weight[:, None] * scatter + diagonal[:, None] * np.eye(n_features)
    )

    log_det = 2 * np.log(np.diagonal(cholesky_factor, axis1=1, axis2=2)).sum(axis=1)
    old_log_det = old.field("log_det").to_numpy()
    improved = (log_det < old_log_det)[:, None]
    centre = np.where(improved, centre, _lists_to_matrix(old.field("centre")))
    whitening = np.where(
        improved,
        np.linalg.inv(cholesky_factor)[:, tril[0], tril[1]],
        _lists_to_matrix(old.field("whitening")),
    )
    return (
        _matrix_to_lists(centre),
        _matrix_to_lists(whitening),
        np.minimum(log_det, old_log_det),
        np.maximum(old_log_det - log_det, 0),
    )


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def _chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF by recurrence, starting from zero or one degree of freedom."""
    cdf = math.erf(math.sqrt(x / 2)) if dof % 2 else 1.0
    for k in range(dof % 2, dof, 2):
        cdf -= (x / 2) ** (k / 2) * math.exp(-x / 2) / math.gamma(k / 2 + 1)
    return cdf


def _chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
