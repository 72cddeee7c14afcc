"""Running (prefix) sums per key in time order that stay parallel when one key is huge.

A plain `sum(x).over(Window.partitionBy(key).orderBy(t))` puts every row of
a key into one task; a league with one busy team, or one player holding a
large share of the lines, would then run in a single task. Here the order
is cut into buckets (for example calendar months, a function of the first
order column that never decreases with it):

1. the input is written once, as three branches read it;
2. a plain aggregation gives the total of each (key, bucket), and a window over
   that small table the sum of all earlier buckets of the key;
3. a window over (key, bucket) gives each row its running sums within the
   bucket, and the sums of the earlier buckets are joined on and added.

Rows with a NULL key or bucket have no place in any order. They are kept, with
NULL sums, and stay out of the windows, so they never meet in one task.
The result equals the single-window running sum for any bucketing, as long
as the bucket never decreases along the order.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.materialize import checkpointed


def running_sums(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    values: dict[str, Column],
    bucket: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add one running-sum column per entry of `values` ({output name: value expression}).

    `inclusive=True` sums up to and including the current row; False sums only the
    strictly earlier rows. NULL values count as 0. Rows with a NULL key or bucket get NULL.
    """
    names, groups = list(values), [*keys, "_bucket"]
    staged = checkpointed(df.select(
        *df.columns, bucket.alias("_bucket"), *[F.coalesce(expr, F.lit(0)).alias(f"_v_{name}") for name, expr in values.items()],
    ))
    placed = reduce(and_, [F.col(c).isNotNull() for c in groups])
    totals = staged.filter(placed).groupBy(*groups).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    earlier_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, *[F.coalesce(F.sum(f"_t_{n}").over(earlier_buckets), F.lit(0)).alias(f"_o_{n}") for n in names])
    running = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = staged.filter(placed).select(
        *df.columns, "_bucket", *[F.coalesce(F.sum(f"_v_{n}").over(running), F.lit(0)).alias(f"_l_{n}") for n in names],
    )
    summed = local.join(offsets, groups).select(*df.columns, *[(F.col(f"_o_{n}") + F.col(f"_l_{n}")).alias(n) for n in names])
    return summed.unionByName(staged.filter(~placed).select(*df.columns, *[F.lit(None).cast(summed.schema[n].dataType).alias(n) for n in names]))


def month_bucket(ts: Column | str) -> Column:
    """Months since 1970 of a timestamp: a bucket that never decreases with time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(ts) * 12 + F.month(ts)).cast("int")
