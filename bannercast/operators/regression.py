"""Poisson regression on a few features, using iteratively reweighted least squares (IRLS)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log means diverge when no finite fit exists. Clamp them to stay within the range of a double.
_LOG_MEAN_LIMIT = 100.0


def fit_poisson(
    df: DataFrame,
    count_col: str,
    features: Sequence[Column],
    tolerance: float = 1e-5,
    max_iterations: int = 200,
) -> Column:
    """Fit a log-linear model of ``count_col`` by maximum likelihood and return the predicted mean.

    Each iteration aggregates ``df`` once. Unlike MLlib's solver, this handles constant and
    collinear features as well as all-zero counts. Iteration stops when the weights converge or,
    if no finite fit exists, when the likelihood does.
    """
    terms = [F.lit(1.0), *features]
    observed = F.col(count_col)
    log_mean = F.col("_log_mean")
    mean = F.exp(log_mean)
    weighted_response = mean * log_mean + observed - mean
    normal_equations = [
        F.array(
            *(F.sum(mean * term * other) for other in terms),
            F.sum(term * weighted_response),
        )
        for term in terms
    ]
    log_prediction, weights = F.log(observed + 0.5), np.zeros(len(terms))
    for iteration in range(max_iterations):
        sums = np.array(
            df.withColumn("_log_mean", log_prediction).agg(*normal_equations).first(),
            dtype=float,
        )
        matrix = np.nan_to_num(sums[:, :-1])
        rhs = np.nan_to_num(sums[:, -1])
        # Solving for the update leaves the weights unchanged in underdetermined directions.
        step = np.linalg.lstsq(matrix, rhs - matrix @ weights, rcond=1e-12)[0]
        weights += step
        linear_predictor = sum(
            term * float(weight) for term, weight in zip(terms, weights)
        )
        log_prediction = F.greatest(
            F.least(linear_predictor, F.lit(_LOG_MEAN_LIMIT)), F.lit(-_LOG_MEAN_LIMIT)
        )
        if iteration and (
            np.abs(step).max() < tolerance or step @ matrix @ step < tolerance**2
        ):
            return F.exp(log_prediction)
    raise RuntimeError(f"no convergence within {max_iterations} steps")
