"""Exact sequential numbering that spreads the work over many tasks.

A window ``row_number()`` puts every row of a window partition in one task, so
numbering a whole table, or a table with few groups, does not scale. Here the
rows are range-partitioned on the full sort key (plus a row tag that splits
runs of identical rows), numbered inside each range, and shifted by the sizes
of the earlier ranges of the same group. The ranges are materialised once with
``checkpoint()`` so both passes see the same rows in the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.session import checkpoint_dir


def sequential_number(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "n",
    start: int = 1,
    num_ranges: int | None = None,
    running: dict[str, str] | None = None,
) -> DataFrame:
    """Add ``name`` = start, start + 1, ... in ``order_by`` order, restarting per group.

    Equivalent to ``row_number().over(partitionBy(partition_by).orderBy(order_by))``
    (rows tied on the whole key get consecutive numbers in some order).
    ``running`` maps new columns to the columns whose running totals they hold.
    """
    spark = df.sparkSession
    running = running or {}
    checkpoint_dir(spark)
    if num_ranges is None:
        num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    tagged = (
        df.withColumn("_row_tag", F.monotonically_increasing_id())
        .repartitionByRange(num_ranges, *keys, F.col("_row_tag"))
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_range", *partition_by).orderBy(*order_by, F.col("_row_tag"))
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = tagged.withColumns(
        {"_local": F.row_number().over(within)} | {f"_local_{new}": F.sum(old).over(so_far) for new, old in running.items()}
    )
    sizes = tagged.groupBy("_range", *partition_by).agg(
        F.count(F.lit(1)).alias("_size"), *[F.sum(old).alias(f"_size_{new}") for new, old in running.items()]
    )
    earlier = (
        Window.partitionBy(*partition_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        F.col("_range").alias("_o_range"),
        *[F.col(c).alias(f"_o_{c}") for c in partition_by],
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_size_{new}").over(earlier), F.lit(0)).alias(f"_offset_{new}") for new in running],
    )
    cond = reduce(
        lambda a, b: a & b,
        [numbered["_range"] == offsets["_o_range"]]
        + [numbered[c].eqNullSafe(offsets[f"_o_{c}"]) for c in partition_by],
    )
    joined = numbered.join(offsets, cond, "inner")
    return joined.select(
        *[numbered[c] for c in df.columns],
        (F.lit(start - 1) + F.col("_offset") + F.col("_local")).alias(name),
        *[(F.col(f"_offset_{new}") + F.coalesce(f"_local_{new}", F.lit(0))).alias(new) for new in running],
    )
