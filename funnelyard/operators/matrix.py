"""Sparse linear algebra on DataFrames. Only a few sums per iteration are collected to the driver."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from funnelyard.errors import FunnelyardError
from funnelyard.functions.numbers import zero_fill
from funnelyard.operators.frames import add_up, union_all
from funnelyard.operators.joins import skew_join
from funnelyard.workspace import materialize

# Matrix-vector product: takes one row per `item` with the vector in `factor`, and adds the result as `product`.
MatVec = Callable[[DataFrame], DataFrame]

NEGLIGIBLE_PROBABILITY = 1e-15


def solve_conjugate_gradient(
    matvec: MatVec, system: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Solve diagonal * x - matvec(x) = target for rows of `item`, `diagonal` and `target`, adding x as `solution`.

    The system must be positive definite. Uses the Chronopoulos and Gear (1989) variant of the conjugate gradient
    method, which needs a single pass per iteration, with a Jacobi (diagonal) preconditioner.
    """
    residual = col("residual")
    scaled_residual = col("factor")
    system_product = residual - col("product")
    initial_cols = {
        "residual": col("target"),
        **dict.fromkeys(("solution", "direction", "effect"), lit(0.0)),
    }
    state = system.withColumns(initial_cols)
    previous_error = float("inf")
    curvature = 0.0
    initial_error = None
    for iteration in count():
        state = matvec(state.withColumn("factor", residual / col("diagonal")))
        state, sums = _materialize_with_sums(
            state,
            size=lit(1),
            error=residual * scaled_residual,
            bend=system_product * scaled_residual,
        )
        initial_error = initial_error or sums["error"]
        if sums["error"] <= tolerance**2 * initial_error:
            return state.select(*system.columns, "solution")
        if iteration > 10 * sums["size"] + 100:
            raise FunnelyardError("the linear system did not converge")
        beta = sums["error"] / previous_error
        previous_error = sums["error"]
        curvature = sums["bend"] - beta**2 * curvature
        alpha = sums["error"] / curvature
        direction = scaled_residual + beta * col("direction")
        direction_product = system_product + beta * col("effect")
        updates = {
            "solution": col("solution") + alpha * direction,
            "residual": residual - alpha * direction_product,
        }
        state = state.withColumns(
            {"direction": direction, "effect": direction_product, **updates}
        ).drop("product")


def compute_expected_visits(transitions: DataFrame) -> DataFrame:
    """Compute the expected `visits` to `target` from `origin` in an absorbing Markov chain, counting the initial state.

    `transitions` has `origin`, `target` and `chance`, and must include a self-loop for every state, even if its
    probability is 0. Each iteration doubles the path length covered, until longer paths have negligible probability.
    """
    paths = transitions.withColumn(
        "visits", (col("origin") == col("target")).cast("double")
    )
    while True:
        paths, sums = _materialize_with_sums(paths, unfinished=col("chance"))
        if sums["unfinished"] < NEGLIGIBLE_PROBABILITY:
            return paths.drop("chance")
        prefixes = paths.select(
            "origin", col("target").alias("via"), col("chance").alias("lead")
        )
        joined_paths = skew_join(
            prefixes, paths.withColumnRenamed("origin", "via"), ["via"], "inner"
        )
        extended_paths = joined_paths.withColumns(
            {name: col("lead") * col(name) for name in ("chance", "visits")}
        )
        previous_paths = paths.withColumn("chance", lit(0.0))
        paths = add_up(
            union_all([previous_paths, extended_paths.select(*paths.columns)]),
            ["origin", "target"],
        )


def _materialize_with_sums(
    df: DataFrame, **exprs: Column
) -> tuple[DataFrame, dict[str, float]]:
    """Materialize `df` and return it with the sum of each named expression.

    An `Observation` would save a job, but a session that has created one can no longer serialize ML models to tasks.
    """
    df = materialize(df, "step")
    return (
        df,
        df.agg(*(zero_fill(F.sum(expr)).alias(name) for name, expr in exprs.items()))
        .first()
        .asDict(),
    )
