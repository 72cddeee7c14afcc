"""Systems of linear equations too large for one machine, solved by conjugate gradients.

The matrix is a table of its entries, or a function that multiplies vectors by
it. With a table, each step is one join of the entries with the current
direction and one sum per row, so Spark spreads both over the cluster; only a
few sums per system decide the length of a step. All systems of a table, told
apart by a column, are solved together and stop on their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.joins import broadcast_if_small
from courtline.operators.materialize import written


def solve_symmetric(matrix: DataFrame, right: DataFrame, by: str, tolerance: float = 1e-10, max_steps: int = 1000) -> DataFrame:
    """`by, i, x`: the solution of each system `by`.

    `matrix` has the entries (`by, i, j, value`) of symmetric matrices without
    negative eigenvalues, `right` the right sides (`by, i, value`). Where a
    system has many solutions, the shortest one is returned. A system is solved
    when the length of its residual is `tolerance` of that of its right side.
    """
    entries = written(matrix.select(by, "i", "j", F.col("value").alias("_m")), "matrix")

    def product(direction: DataFrame) -> DataFrame:
        return entries.join(direction.withColumnRenamed("i", "j"), [by, "j"]).groupBy(by, "i").agg(F.sum(F.col("_m") * F.col("_p")).alias("_q"))

    return solve_by_products(product, right, by, tolerance=tolerance, max_steps=max_steps)


def solve_by_products(product: Callable[[DataFrame], DataFrame], right: DataFrame, by: str, diagonal: Column | None = None,
                      tolerance: float = 1e-10, max_steps: int = 1000) -> DataFrame:
    """`solve_symmetric` for matrices that are never written out.

    `product` turns vectors (`by, i, _p`) into their products with the matrices
    (`by, i, _q`). `diagonal`, an expression of `i`, is added to the diagonals.
    """
    start = F.col("value").cast("double")
    state = written(right.select(by, "i", F.lit(0.0).alias("x"), start.alias("_r"), start.alias("_p")), "solution")
    limits = written(state.groupBy(by).agg((F.sum(F.col("_r") * F.col("_r")) * tolerance**2).alias("_limit")), "residual-limits")
    for _ in range(max_steps):
        moved = state.join(product(state.select(by, "i", "_p")), [by, "i"], "left").fillna(0.0, ["_q"])
        if diagonal is not None:
            moved = moved.withColumn("_q", F.col("_q") + diagonal * F.col("_p"))
        moved = written(moved, "images")
        inner = lambda a, b: F.sum(F.col(a) * F.col(b))
        steps = moved.groupBy(by).agg(inner("_r", "_r").alias("rr"), inner("_p", "_q").alias("pq"), inner("_r", "_q").alias("rq"), inner("_q", "_q").alias("qq")) \
            .join(limits, by).where("rr > _limit and pq > 0").select(by, (F.col("rr") / F.col("pq")).alias("_a"), "rr", "rq", "qq") \
            .select(by, "_a", F.greatest(F.lit(0.0), 1 + (F.col("_a") * F.col("qq") - 2 * F.col("rq")) * F.col("_a") / F.col("rr")).alias("_b"))
        steps = written(steps, "steps")
        if not steps.limit(1).count():
            return state.select(by, "i", "x")
        a, b = F.coalesce("_a", F.lit(0.0)), F.coalesce("_b", F.lit(0.0))
        residual = F.col("_r") - a * F.col("_q")
        state = written(moved.join(broadcast_if_small(steps), by, "left").select(
            by, "i", (F.col("x") + a * F.col("_p")).alias("x"), residual.alias("_r"), (residual + b * F.col("_p")).alias("_p")), "solution")
    raise RuntimeError(f"a system is not solved after {max_steps} steps")
