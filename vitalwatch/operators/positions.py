"""Gap-free row numbering that never funnels one group, or the whole table, into one task.

``row_number`` over a whole group sorts every row of it in a single task. Here each group is cut into
buckets that follow its order, such as the hours of a patient's readings. Rows are numbered within
their bucket, and the sizes of the earlier buckets are added. The rows are shuffled once, by bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame, group_cols: Sequence[str], bucket: Column, order: Sequence[Column], name: str = "position", start: int = 1
) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... within each group of ``group_cols`` by ``order``.

    ``bucket`` must rise with ``order``: all rows of a smaller bucket come before those of a larger
    one. ``order`` must be a total order within a bucket (end it with a unique column), otherwise the
    numbering of ties depends on the run. Null group keys form their own group. With no group columns
    the numbering runs over the whole DataFrame.
    """
    # A struct is equal to another with nulls in the same places, so rows without a key join too.
    keyed = df.withColumn("_piece", F.struct(*group_cols, bucket.alias("_bucket")))
    sizes = keyed.groupBy("_piece").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(*[f"_piece.{c}" for c in group_cols]).orderBy("_piece._bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = sizes.select("_piece", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_piece").orderBy(*order))
    position = F.col("_before") + F.col("_inside") + F.lit(start - 1)
    return keyed.withColumn("_inside", inside).join(before, "_piece").select(*df.columns, position.cast("bigint").alias(name))
