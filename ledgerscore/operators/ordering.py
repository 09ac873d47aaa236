"""Global order without a single partition.

A window with an ``orderBy`` but no (or a very coarse) ``partitionBy`` pulls
every row into one task.  :func:`ordered_scan` gives the same answers -
positions in a total order and inclusive running sums, optionally restarted
per group - while every stage stays parallel:

1. a range-partitioned sort on (group, order) keys; the range partitioner
   samples the full composite key, so a hot group or a heavily tied score is
   split across partitions instead of landing in one;
2. each row is tagged with its partition and its sequence number inside the
   partition, and the tagged rows are checkpointed to the shared folder so
   every later step sees the same assignment, even after executor loss;
3. a small table of per-partition, per-group totals gives each partition its
   starting offset: it has at most partitions + groups rows and is written
   out, so that Spark knows its size when it chooses how to join it;
4. positions come from the sequence number and the offset; running sums add
   the offset to a window that never crosses a partition boundary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.session import reliable_checkpoint, stored

def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _offsets(stats: DataFrame, keys: list[str], group_cols: list[str], sum_cols: list[str],
             with_totals: bool) -> DataFrame:
    """Where each partition starts within its group: running sums over the per-partition totals."""
    whole = Window.partitionBy(*group_cols)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return stats.select(
        *keys, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *([F.sum("_n").over(whole).alias("group_rows")] if with_totals else []),
        *([F.sum(f"_s_{c}").over(whole).alias(f"total_{c}") for c in sum_cols] if with_totals else []))


def ordered_scan(df: DataFrame, order: list[Column], group_cols: list[str] | None = None,
                 sum_cols: list[str] | None = None, position_col: str = "position",
                 with_totals: bool = False) -> DataFrame:
    """Add a 1-based ``position`` within each group in ``order``, plus running sums.

    ``order`` is a list of sort expressions (``F.col("score").desc()``...); it
    should make rows unique up to exact copies, which may take either of
    their adjacent positions.  For each name in ``sum_cols`` a column
    ``cum_<name>`` holds the inclusive running sum.  ``with_totals`` adds
    ``group_rows`` and ``total_<name>`` per group.
    """
    group_cols = list(group_cols or [])
    sum_cols = list(sum_cols or [])
    ordering = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)

    tagged = (df.orderBy(*ordering)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()))
    tagged = reliable_checkpoint(tagged)

    keys = ["_part"] + group_cols
    stats = tagged.groupBy(*keys).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_s_{c}") for c in sum_cols])
    right = stored(_offsets(stats, keys, group_cols, sum_cols, with_totals), "offsets")

    if sum_cols:
        local = Window.partitionBy(*keys).orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
        tagged = tagged.select("*", *[F.sum(c).over(local).alias(f"_l_{c}") for c in sum_cols])
    joined = tagged.join(right, _null_safe_keys(tagged, right, keys), "inner")
    out_cols = [tagged[c] for c in df.columns]
    out_cols.append((F.col("_before") + F.col("_seq") - F.col("_first") + 1).alias(position_col))
    out_cols += [(F.col(f"_off_{c}") + F.col(f"_l_{c}")).alias(f"cum_{c}") for c in sum_cols]
    if with_totals:
        out_cols += [F.col("group_rows")] + [F.col(f"total_{c}") for c in sum_cols]
    return joined.select(*out_cols)
