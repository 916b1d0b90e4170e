"""Decomposition of order counts into branch and day factors.

This is the quasi-independence model for a contingency table with structural zeros. Given the day
factors, each branch's factor follows from its own total, so there is one unknown per day regardless
of the number of branches. Newton's method converges in a few passes over the branches, even when
they overlap so little that plain iterative scaling would need thousands.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.errors import ConvergenceError
from tillhouse.functions.arrays import number_array
from tillhouse.functions.times import date_key
from tillhouse.periods import Period
from tillhouse.reports.trade import count_daily_orders
from tillhouse.sources.scratch import materialize

# The fit has converged when the relative change in every day factor is below this tolerance.
_TOLERANCE = 1e-7
_MAX_STEP = 2.0
_MAX_ITERATIONS = 1000


class _Objective(NamedTuple):
    """The negative log-likelihood, gradient and Hessian at given log day factors."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def estimate_expected_orders(orders: DataFrame, period: Period) -> DataFrame:
    """Return the ``expected`` order count and the actual-to-expected ``ratio`` per branch and day.

    Expected counts sum to the actual totals for every branch and every day. A branch is treated as
    closed on days without orders, which are excluded from both the fit and the output.
    """
    day_index = F.datediff("date", F.lit(period.first))
    daily_counts = materialize(
        count_daily_orders(orders, period).withColumn("day", day_index)
    )
    branches = materialize(
        daily_counts.groupBy("branch_id")
        .agg(F.collect_list(F.struct("day", "order_count")).alias("cells"))
        .select("cells.day", "cells.order_count")
    )
    day_factors = np.exp(_fit_log_factors(branches, period.day_count))

    branch_window = Window.partitionBy("branch_id")
    branch_factor = F.sum("order_count").over(branch_window) / F.sum("day_factor").over(
        branch_window
    )
    return (
        daily_counts.withColumn(
            "day_factor", F.get(number_array(day_factors, "double"), "day")
        )
        .select(
            "branch_id",
            date_key("date").alias("date_key"),
            "order_count",
            (branch_factor * F.col("day_factor")).alias("expected"),
        )
        .withColumn("ratio", F.expr("order_count / expected"))
    )


def _fit_log_factors(branches: DataFrame, day_count: int) -> np.ndarray:
    log_factors = np.zeros(day_count)
    objective = _evaluate_objective(branches, log_factors)
    step_limit = _MAX_STEP
    for _ in range(_MAX_ITERATIONS):
        step = _newton_step(objective)
        step_norm = np.abs(step).max()
        if step_norm < _TOLERANCE:
            return log_factors + step
        candidate = log_factors + step * min(1.0, step_limit / step_norm)
        candidate_objective = _evaluate_objective(branches, candidate)
        if candidate_objective.loss <= objective.loss * (1 + 1e-12):
            log_factors = candidate
            objective = candidate_objective
            step_limit = _MAX_STEP
        else:
            step_limit = min(step_limit, step_norm) / 2
    raise ConvergenceError(
        f"the day factors did not settle in {_MAX_ITERATIONS} passes"
    )


def _newton_step(objective: _Objective) -> np.ndarray:
    """Solve for the Newton step by least squares.

    The Hessian is singular because scaling a set of connected days together leaves the loss
    unchanged. Least squares ignores those directions.
    """
    scale = 1 / np.sqrt(np.maximum(np.diag(objective.hessian), 1e-3))
    scaled_hessian = objective.hessian * np.outer(scale, scale)
    return (
        -scale
        * np.linalg.lstsq(scaled_hessian, scale * objective.gradient, rcond=1e-12)[0]
    )


def _evaluate_objective(branches: DataFrame, log_factors: np.ndarray) -> _Objective:
    """Compute the objective in one pass, summing terms within and then across partitions."""
    day_count = len(log_factors)

    def aggregate_partition(batches):
        sums = np.zeros(1 + day_count + day_count * day_count)
        for batch in batches:
            day_lists = batch["day"]
            row_indices = np.repeat(
                np.arange(len(batch)), day_lists.value_lengths().to_numpy()
            )
            counts = np.zeros((len(batch), day_count))
            counts[row_indices, day_lists.flatten().to_numpy()] = (
                batch["order_count"].flatten().to_numpy()
            )

            masked_log_factors = np.where(counts > 0, log_factors, -np.inf)
            log_shares = masked_log_factors - np.logaddexp.reduce(
                masked_log_factors, axis=1, keepdims=True
            )
            shares = np.exp(log_shares)
            expected = shares * counts.sum(axis=1, keepdims=True)
            overlap = shares.T @ expected

            loss = -(counts[counts > 0] @ log_shares[counts > 0])
            hessian = np.diag(overlap.sum(axis=1)) - overlap
            sums += np.concatenate(
                [[loss], (expected - counts).sum(axis=0), hessian.ravel()]
            )
        term_indices = np.flatnonzero(sums)
        yield pa.record_batch({"term": term_indices, "value": sums[term_indices]})

    totals = np.zeros(1 + day_count + day_count * day_count)
    partial_sums = branches.mapInArrow(aggregate_partition, "term bigint, value double")
    for term, value in partial_sums.groupBy("term").sum("value").collect():
        totals[term] = value
    return _Objective(
        totals[0],
        totals[1 : 1 + day_count],
        totals[1 + day_count :].reshape(day_count, day_count),
    )
