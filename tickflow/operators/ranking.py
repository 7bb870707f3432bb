"""Consecutive row numbers without funnelling a group through one task.

``row_number()`` over a window with no partition, or over a group that holds a
large share of all rows, runs in a single task. :func:`number_rows` instead
range-partitions the rows on (group, order), numbers them inside each range
partition, and adds the counts of the earlier partitions of the same group,
taken from a table with one row per (partition, group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame,
    order: list[Column],
    by: list[str] | None = None,
    name: str = "rn",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: 1, 2, ... in ``order`` within each group of ``by``.

    ``order`` must be a total order within a group. The range-partitioned rows
    are checkpointed so that the partition of every row is fixed before the
    per-partition counts are taken.
    """
    by = list(by or [])
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_order = [F.asc_nulls_last(c) for c in by]
    ranged = (
        df.repartitionByRange(n, *group_order, *order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = F.row_number().over(Window.partitionBy("_pid", *by).orderBy(*order))
    counted = ranged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select("_pid", *by, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    numbered = ranged.withColumn("_local", local)
    offs = offsets.select(F.col("_pid").alias("_opid"), *[F.col(c).alias(f"_o_{c}") for c in by], "_off")
    cond = numbered["_pid"] == offs["_opid"]
    for c in by:
        cond = cond & numbered[c].eqNullSafe(offs[f"_o_{c}"])
    joined = numbered.join(offs, cond, "inner")
    out_cols = [c for c in df.columns]
    return joined.select(*out_cols, (F.col("_off") + F.col("_local")).cast("long").alias(name))
