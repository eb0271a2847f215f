"""Running totals inside groups of any size.

A window over a group is one task, however large the group is.  Here rows are dealt to
partitions by ranges of (group, order), so a large group spans several.  Each partition adds
up its own rows, and the totals of the partitions before it are carried in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import cut_lineage


def running_totals(rows: DataFrame, group: list[str], order: list[str | Column], totals: dict[str, str]) -> DataFrame:
    """`rows` plus, per entry (new, column) of `totals`, the sum of `column` up to and with each row.

    Rows of a group are taken in `order`; of rows that tie, any may come first.  A null group
    is a group of its own, and null values count as zero.  Only rows with equal group and
    order keys must fit one task: aggregate them first where there may be many.  Without group
    columns, all rows are one group.
    """
    dealt = cut_lineage(rows.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy(*group, "_part").agg(*(F.sum(c).alias(new) for new, c in totals.items()))
    carried = parts.select(F.col("_part").alias("_p"), *(F.col(g).alias(f"_g{i}") for i, g in enumerate(group)),
                           F.count("*").over(before).alias("_earlier"),
                           *(F.sum(new).over(before).alias(f"_{new}") for new in totals)).where("_earlier > 0")
    # At most one group continues into a partition, so there are no more carried rows than partitions.
    same = reduce(Column.__and__, (F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)), F.lit(True))
    inside = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.withColumns({new: F.coalesce(F.sum(c).over(inside), F.lit(0)) for new, c in totals.items()})
    out = summed.join(F.broadcast(carried), (F.col("_part") == F.col("_p")) & same, "left")
    return out.select(*rows.columns, *((F.col(new) + F.coalesce(F.col(f"_{new}"), F.lit(0))).alias(new) for new in totals))
