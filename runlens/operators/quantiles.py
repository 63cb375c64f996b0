"""Exact nearest-rank order statistics per group, without gathering a group.

``percentile`` and ``percentile_disc`` buffer every value of a group in one
task, which fails for a test case that holds a large share of all rows.
Here a value of rank ``r`` is found in two aggregated passes instead:

1. count rows per (group, value), combined map-side before the shuffle;
2. sum those counts per (group, coarse bucket of ``BUCKET_WIDTH`` values)
   and find, with a running sum over the buckets, the bucket holding rank
   ``r``;
3. within that bucket only, a running sum over the distinct values finds
   the value itself.

Windows run over distinct buckets and distinct values of one bucket, so the
work per task is bounded by the value range, not by the number of rows.
Values must be integers (durations in milliseconds, gaps in seconds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 4096


def nearest_rank(df: DataFrame, group: list[str], value: str,
                 ranks: dict[str, Column]) -> DataFrame:
    """Per group: ``n`` and, for each name in ``ranks``, the value at that 1-based rank.

    ``ranks`` maps an output column name to an expression of ``n`` (the
    group's number of non-null values), e.g. ``F.ceil(F.col("n") * 0.95)``.
    Groups without values are left out.
    """
    keyed = df.select(*group, F.col(value).cast("bigint").alias("_v")).where(F.col("_v").isNotNull())
    counts = keyed.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    counts = counts.withColumn("_bucket", F.floor(F.col("_v") / BUCKET_WIDTH))
    buckets = counts.groupBy(*group, "_bucket").agg(F.sum("_cnt").alias("_bcnt"))
    by_bucket = Window.partitionBy(*group).orderBy("_bucket")
    buckets = buckets.select(
        *group, "_bucket", "_bcnt",
        F.sum("_bcnt").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_bcnt").over(Window.partitionBy(*group)).alias("n"))

    targets = F.array(*[F.struct(F.lit(name).alias("_name"), expr.cast("bigint").alias("_rank"))
                        for name, expr in ranks.items()])
    chosen = (buckets.select("*", F.explode(targets).alias("_t"))
              .select(*group, "_bucket", "n", F.col("_t._name").alias("_name"),
                      F.col("_t._rank").alias("_rank"), "_upto", "_bcnt")
              .where((F.col("_upto") - F.col("_bcnt") < F.col("_rank")) & (F.col("_rank") <= F.col("_upto")))
              .select(*group, "_bucket", "n", "_name",
                      (F.col("_rank") - (F.col("_upto") - F.col("_bcnt"))).alias("_rank_in")))

    fine = counts.join(chosen, [*group, "_bucket"])
    by_value = Window.partitionBy(*group, "_name").orderBy("_v")
    fine = fine.select(*group, "n", "_name", "_v", "_rank_in",
                       F.sum("_cnt").over(by_value.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                       (F.sum("_cnt").over(by_value.rowsBetween(Window.unboundedPreceding, 0))
                        - F.col("_cnt")).alias("_before"))
    picked = fine.where((F.col("_before") < F.col("_rank_in")) & (F.col("_rank_in") <= F.col("_cum")))
    return picked.groupBy(*group).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in ranks])


def lower_median_rank() -> Column:
    """Rank of the lower median: the ceil(n/2)-th smallest of n values."""
    return F.ceil(F.col("n") / 2)


def percentile_rank(fraction: float) -> Column:
    """Nearest-rank position ceil(fraction * n), at least 1."""
    # Integer arithmetic: ceil(p * n / 100) for p in whole or fractional percents
    # is exact when the fraction has at most four decimal places.
    scaled = int(round(fraction * 10000))
    return F.greatest(F.lit(1), F.expr(f"CAST((n * {scaled} + 9999) DIV 10000 AS BIGINT)"))
