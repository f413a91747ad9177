"""Reallocate the total budget across channels and segments to improve return on ad spend (ROAS)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    sequence,
    when,
)

from funnelyard.functions.numbers import clamp, safe_ratio, sum_money, zero_fill
from funnelyard.workspace import materialize

# Revenue is assumed to increase with spend, with diminishing returns.
ELASTICITY_RANGE = (0.05, 0.95)
DEFAULT_ELASTICITY = 0.5
# A budget line's own slope gets 50% weight when the sum of squared deviations of its log budgets equals this.
SHRINKAGE_STRENGTH = 20.0
# Budget lines with fewer past campaigns than this keep their current budget.
MIN_CAMPAIGNS = 3
# Grid search for the common marginal return: number of refinement passes and grid points per pass.
SEARCH_PASSES, SEARCH_POINTS = 5, 1024


def reallocate_budget(performance: DataFrame, max_shift: float = 0.5) -> DataFrame:
    """Return the current budget, proposed budget and expected revenue per channel and target segment.

    `performance` has one row per campaign with its attributes, `customers_sent` and `net_revenue`. Only sent
    campaigns with a budget are used. Each budget line's revenue is modelled as proportional to spend raised to
    its `elasticity`: the slope of log revenue on log budget across its campaigns, shrunk towards the pooled
    slope. Budget is reallocated to equalize marginal returns while preserving the total. Each line changes by
    at most the fraction `max_shift`, because the slopes come from observational data, not an experiment.
    """
    if not 0 <= max_shift <= 1:
        raise ValueError("max_shift must lie between 0 and 1")
    budget_lines = _build_budget_lines(performance)
    multiplier = _budget_multiplier(
        lit(_solve_marginal_return(budget_lines, max_shift)), max_shift
    )
    return (
        budget_lines.withColumn("proposed_budget", col("budget") * multiplier)
        .withColumn(
            "expected_revenue", col("net_revenue") * F.pow(multiplier, "elasticity")
        )
        .withColumn("expected_roas", safe_ratio("expected_revenue", "proposed_budget"))
    )


def _build_budget_lines(performance: DataFrame) -> DataFrame:
    log_revenue = log("net_revenue")
    log_budget = log("budget")
    budget_lines = (
        performance.filter((col("budget") >= 0.01) & (col("customers_sent") > 0))
        .groupBy("channel", "target_segment")
        .agg(
            count("*").alias("campaign_count"),
            sum_money("budget").alias("budget"),
            sum_money("net_revenue").alias("net_revenue"),
            zero_fill(regr_sxy(log_revenue, log_budget)).alias("together"),
            zero_fill(regr_sxx(log_revenue, log_budget)).alias("spread"),
        )
    )
    budget_lines = materialize(budget_lines, "lines")
    total_sxy, total_sxx = budget_lines.agg(
        zero_fill(F.sum("together")), zero_fill(F.sum("spread"))
    ).first()
    pooled_slope = (total_sxy + DEFAULT_ELASTICITY) / (total_sxx + 1)
    slope = (col("together") + SHRINKAGE_STRENGTH * pooled_slope) / (
        col("spread") + SHRINKAGE_STRENGTH
    )
    metrics = {
        "roas": safe_ratio("net_revenue", "budget"),
        "elasticity": clamp(slope, *ELASTICITY_RANGE),
    }
    return budget_lines.withColumns(metrics).drop("together", "spread")


def _budget_multiplier(target_log_return: Column, max_shift: float) -> Column:
    """Return the budget multiplier at which a line's log marginal return meets the target, clamped by `max_shift`."""
    current_log_return = log(
        col("elasticity") * greatest("net_revenue", lit(0.01)) / col("budget")
    )
    multiplier = exp(
        least(
            (current_log_return - target_log_return) / (1 - col("elasticity")), lit(1.0)
        )
    )
    return when(
        col("campaign_count") >= MIN_CAMPAIGNS,
        clamp(multiplier, 1 - max_shift, 1 + max_shift),
    ).otherwise(1.0)


def _solve_marginal_return(budget_lines: DataFrame, max_shift: float) -> float:
    """Find the lowest log marginal return at which the proposed budgets do not exceed the current total."""
    low, step = -100.0, 200.0
    grid = budget_lines.withColumn(
        "point", explode(sequence(lit(1), lit(SEARCH_POINTS)))
    )
    for _ in range(SEARCH_PASSES):
        step /= SEARCH_POINTS
        overspend = F.sum(
            col("budget")
            * (_budget_multiplier(low + step * col("point"), max_shift) - 1)
        ).alias("extra")
        low += (
            step * grid.groupBy("point").agg(overspend).filter(col("extra") > 0).count()
        )
    return low + step
