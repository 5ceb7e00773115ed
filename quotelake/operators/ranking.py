"""Exact row numbers over a global order without funnelling rows into one task.

``Window.orderBy`` without ``partitionBy`` (or with a coarse partition such as a
year) sorts every row in a single task. Here rows are range-partitioned on the
ordering, sorted within each partition, and numbered locally; per-partition
counts (one row per partition and group) give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import ensure_checkpoint_dir


def ranked(df: DataFrame, group_by: list[str], order_by: list[Column], name: str,
           num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based row number within ``group_by`` following ``order_by``.

    ``group_by + order_by`` must identify rows uniquely; the numbering is then
    deterministic. Within a partition ``monotonically_increasing_id`` counts
    up by one per row, so a row's place among its group's rows in that
    partition is its id minus the group's first id there. The
    range-partitioned, locally numbered rows are checkpointed once so that
    counting and numbering read the same rows even after a lost executor.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_last() for c in group_by] + list(order_by)
    local = (df.repartitionByRange(n, *keys)
             .sortWithinPartitions(*keys)
             .withColumn("_part", F.spark_partition_id())
             .withColumn("_pos", F.monotonically_increasing_id())
             .checkpoint(eager=True))
    earlier = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (local.groupBy("_part", *group_by)
               .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .select(F.col("_part").alias("_o_part"), *[F.col(c).alias(f"_o_{c}") for c in group_by],
                       "_first", "_before"))
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in group_by]
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias(name))
