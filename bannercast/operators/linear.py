"""A solver for large symmetric positive definite systems with vectors stored as DataFrames."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannercast.storage.scratch import materialize


def conjugate_gradient(
    equations: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int = 1000,
) -> DataFrame:
    """Solve a system with one ``right_side, diagonal`` row per unknown, adding ``solution``.

    ``matvec`` receives these rows with a vector in ``value`` and must add the matrix-vector product
    as ``product``. Iteration stops when no residual exceeds ``tolerance``. Uses the variant of
    Chronopoulos and Gear (1989), which needs only one global reduction per iteration.
    """
    residual = F.col("residual")
    value = F.col("value")
    product = F.col("product")
    zeros = dict.fromkeys(["solution", "path", "image"], F.lit(0.0))
    state = equations.withColumns({"residual": F.col("right_side"), **zeros})
    previous_norm = alpha = None
    for _ in range(max_iterations):
        state = materialize(
            matvec(state.withColumn("value", residual / F.col("diagonal")))
        )
        max_residual, norm, curvature = state.agg(
            F.max(F.abs(residual)), F.sum(residual * value), F.sum(product * value)
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state.select(*equations.columns, "solution")
        beta = norm / previous_norm if alpha else 0.0
        alpha = norm / (curvature - beta * norm / alpha) if alpha else norm / curvature
        previous_norm = norm
        direction = value + F.col("path") * beta
        direction_product = product + F.col("image") * beta
        state = state.withColumns(
            {
                "path": direction,
                "image": direction_product,
                "solution": F.col("solution") + direction * alpha,
                "residual": residual - direction_product * alpha,
            }
        ).drop("product")
    raise RuntimeError(f"no convergence within {max_iterations} steps")
