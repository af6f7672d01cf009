"""Running totals and dense positions without a single-task window.

A window partitioned only by item puts every row of an item into one task; with a handful of items
and one of them holding a third of all rows, that task is the whole job.  These helpers cut the
sort key into value ranges ("buckets") first:

1. total the value per ``(group, bucket)`` - a small table, at most groups x buckets rows;
2. accumulate those totals per group in bucket order - the bucket's offset;
3. run the window per ``(group, bucket)`` and add the offset.

Step 3 is the only pass over the full data and it is spread over groups x buckets tasks.  Bucket
boundaries come from approximate quantiles of the key, so buckets hold similar row counts.  The
bucket of a row is a pure function of its key, so recomputing a lost partition gives the same
answer.
"""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 500_000
MAX_BUCKETS = 2048


def choose_buckets(n_rows: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, max_buckets: int = MAX_BUCKETS) -> int:
    return int(max(1, min(max_buckets, math.ceil(max(n_rows, 1) / rows_per_bucket))))


def quantile_bounds(df: DataFrame, key: str, buckets: int, rel_err: float = 0.001) -> list[float]:
    """Split points of a numeric column into ``buckets`` ranges of similar size (driver gets only the points)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    return sorted(set(df.approxQuantile(key, probs, rel_err)))


def bucket_of(key, bounds: list[float]) -> Column:
    """Index of the range that holds ``key``: the number of split points at or below it (monotone in key)."""
    if not bounds:
        return F.lit(0)
    k = F.col(key) if isinstance(key, str) else key
    points = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(points, lambda p: p <= k.cast("double")))


def uniform_bucket(rank, total: int, buckets: int) -> Column:
    """Bucket of a dense 1-based rank in ``1..total`` split into ``buckets`` equal ranges."""
    r = F.col(rank) if isinstance(rank, str) else rank
    if buckets <= 1:
        return F.lit(0)
    return F.floor((r - 1) * F.lit(buckets) / F.lit(max(total, 1))).cast("int")


def prefix_sum(
    df: DataFrame,
    group: list[str],
    order: list,
    value,
    out: str,
    bucket: str,
    inclusive: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same group that come earlier in ``order``.

    ``bucket`` must name a column that never decreases along ``order`` within a group.  With
    ``inclusive`` the row's own value is included.  Null group keys form one group.  Ties in ``order`` must not occur (add an id).
    When the caller knows there is a single bucket (small input), the offsets stage is skipped.
    """
    v = F.col(value) if isinstance(value, str) else value
    end = Window.currentRow if inclusive else -1
    if buckets == 1:
        w = (Window.partitionBy(*group) if group else Window).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        return df.withColumn(out, F.coalesce(F.sum(v).over(w), F.lit(0)).cast("long"))
    keys = [*group, bucket]
    work = df.withColumn("_ps_v", v)
    totals = work.groupBy(*keys).agg(F.sum("_ps_v").alias("_ps_total"))
    w_off = (Window.partitionBy(*group) if group else Window).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_ps_k{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_ps_total").over(w_off), F.lit(0)).alias("_ps_off"),
    )
    same_range = [F.col(k).eqNullSafe(F.col(f"_ps_k{i}")) for i, k in enumerate(keys)]
    w_in = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    within = work.withColumn("_ps_in", F.coalesce(F.sum("_ps_v").over(w_in), F.lit(0)))
    return (
        within.join(offsets, functools.reduce(operator.and_, same_range), "inner")
        .withColumn(out, (F.col("_ps_off") + F.col("_ps_in")).cast("long"))
        .drop("_ps_v", "_ps_in", "_ps_off", *[f"_ps_k{i}" for i in range(len(keys))])
    )


def dense_positions(
    df: DataFrame,
    group: list[str],
    key: str,
    tie: list[str],
    out: str,
    n_rows: int | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out`` = 1-based position of each row within its group, ordered by ``key`` then ``tie``.

    ``key`` must be numeric.  The key's quantiles (one small driver round trip) decide the buckets.
    """
    if n_rows is None:
        n_rows = df.count()
    buckets = choose_buckets(n_rows, rows_per_bucket)
    bounds = quantile_bounds(df.select(key), key, buckets)
    with_bucket = df.withColumn("_pos_b", bucket_of(key, bounds))
    ranked = prefix_sum(with_bucket, group, [key, *tie], F.lit(1), out, "_pos_b", inclusive=True, buckets=buckets)
    return ranked.drop("_pos_b")
