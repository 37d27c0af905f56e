"""Ridge regression on two crossed factors of any cardinality, such as students and tests.

Spark ML stores a linear model's coefficients in a single local vector. This model has a coefficient
per level of each factor, so they stay in DataFrames and each iteration collects only three scalars.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.operators import skew
from coursemart.operators.joins import lookup_join_aggregated
from coursemart.session import shuffle_partitions
from coursemart.sources.scratch import materialize, materialize_and_measure

Step = Callable[[DataFrame], DataFrame]


@contextmanager
def _prepartitioned_join(pairs: DataFrame, key: str) -> Iterator[Step]:
    """Yield a function that joins `pairs` to a vector DataFrame on `key`.

    The vector's `count` column must hold the number of pairs per key. The pairs are partitioned
    once and cached, with hot keys salted, so each join shuffles only the vector.
    """
    num_salts = F.ceil(F.col("count") / skew.HOT_GROUP_ROWS)
    with_counts = lookup_join_aggregated(pairs, pairs.groupBy(key).count(), key)
    salt = F.pmod(F.xxhash64(*pairs.columns), num_salts).alias("strip")
    salted = with_counts.select(*pairs.columns, salt)
    num_partitions = shuffle_partitions(pairs.sparkSession)
    cached = salted.repartition(num_partitions, key, "strip").persist()

    def join(vector: DataFrame) -> DataFrame:
        replicated = vector.withColumn(
            "strip", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return cached.join(
            replicated.drop("count").hint("shuffle_hash"), [key, "strip"]
        )

    try:
        yield join
    finally:
        cached.unpersist()


def fit_item_effects(
    observations: DataFrame,
    subject_col: str,
    item_col: str,
    value_col: str,
    penalty: float,
    tolerance: float = 1e-5,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit value = a(subject) + b(item) and return each item's `effect` b, to within `tolerance`.

    The fit minimizes the sum of squared errors plus `penalty` times the squared L2 norm of a and b.
    `observations` is scanned several times, so it should be materialized.

    The optimal a has a closed form given b, which leaves one linear equation per item. These are
    solved with the conjugate gradient variant of Chronopoulos and Gear (1989), which needs a single
    reduction per iteration. The normal equations are diagonally dominant by `penalty`, so each
    effect's error is bounded by the maximum absolute residual divided by `penalty`.
    """
    pairs = observations.select(subject_col, item_col)
    with _prepartitioned_join(
        pairs, subject_col
    ) as join_on_subject, _prepartitioned_join(pairs, item_col) as join_on_item:

        def sum_subject_effects(df: DataFrame) -> DataFrame:
            """Fit the optimal subject effects to the values in `df` and sum them per item."""
            effect = (F.sum(value_col) / (F.count("*") + penalty)).alias(value_col)
            effects = df.groupBy(subject_col).agg(effect, F.count("*").alias("count"))
            return (
                join_on_subject(effects)
                .groupBy(item_col)
                .agg(F.sum(value_col).alias("absorbed"))
            )

        def compute_absorbed(vector: DataFrame) -> DataFrame:
            return sum_subject_effects(
                join_on_item(vector.toDF(item_col, "count", value_col))
            )

        totals = observations.groupBy(item_col).agg(F.sum(value_col), F.count("*"))
        item_stats = totals.toDF(item_col, "total", "count").join(
            sum_subject_effects(observations), item_col
        )
        return _solve_conjugate_gradient(
            item_stats, item_col, compute_absorbed, penalty, tolerance, max_iterations
        )


def _solve_conjugate_gradient(
    item_stats: DataFrame,
    item_col: str,
    compute_absorbed: Step,
    penalty: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve for the item effects with the preconditioned conjugate gradient method.

    `compute_absorbed` maps a vector of item effects to the part absorbed by the subject effects.
    """
    state = materialize(
        item_stats.select(
            item_col,
            "count",
            (F.col("total") - F.col("absorbed")).alias("residual"),
            *(
                F.lit(0.0).alias(name)
                for name in ("effect", "direction", "direction_image")
            ),
        )
    )
    residual = F.col("residual")
    preconditioned = residual / (F.col("count") + penalty)
    matvec = residual - F.col("absorbed")
    prev_rho = alpha = None
    for _ in range(max_iterations):
        state, metrics = materialize_and_measure(
            state.join(
                compute_absorbed(state.select(item_col, "count", preconditioned)),
                item_col,
            ),
            energy=F.sum(residual * preconditioned),
            curvature=F.sum(matvec * preconditioned),
            worst=F.max(F.abs(residual)),
        )
        if (metrics["worst"] or 0.0) <= tolerance * penalty:
            return state.select(item_col, "effect")
        rho = metrics["energy"]
        beta = rho / prev_rho if prev_rho else 0.0
        alpha = rho / (metrics["curvature"] - (beta * rho / alpha if beta else 0.0))
        prev_rho = rho
        direction = preconditioned + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        state = state.select(
            item_col,
            "count",
            (residual - alpha * direction_matvec).alias("residual"),
            (F.col("effect") + alpha * direction).alias("effect"),
            direction.alias("direction"),
            direction_matvec.alias("direction_image"),
        )
    raise RuntimeError(f"The effects did not converge in {max_iterations} iterations.")
