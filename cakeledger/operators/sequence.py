"""Exact row positions within groups, without sorting a whole group in one task.

A window ``row_number()`` over the group alone puts every row of a hot group in one task.
Instead rows are numbered within (group, bucket), where the bucket is a coarse value of the
order itself, and offset by the row counts of the group's earlier buckets. Both steps
depend on the data only, never on how Spark happens to partition it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions_within(df: DataFrame, group: list[str], order: list[str], bucket: Column,
                     name: str = "position", size: str | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within ``group`` under ``order``.

    ``order`` must be a total order within a group (ties get arbitrary positions), and
    ``bucket`` must never fall as ``order`` rises. NULLs in the group's columns are a group.
    With ``size``, a column of that name holds the number of rows in the group.

    Group and bucket form one struct column. Structs are equal if their NULLs are in the same
    places, so a plain join on it keeps NULL groups, and the rows are already dealt by it for
    numbering: they aren't shuffled again for the join.
    """
    rows = df.withColumn("_at", F.struct(*group, bucket.alias("_bucket")))
    counts = rows.groupBy("_at").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*[F.col("_at")[column] for column in group])
    before = whole.orderBy(F.col("_at")["_bucket"]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_at", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            *([F.sum("_n").over(whole).alias(size)] if size else []))
    place = F.row_number().over(Window.partitionBy("_at").orderBy(*order))
    return (rows.withColumn("_place", place).join(offsets, "_at")
            .withColumn(name, (F.col("_place") - 1 + F.col("_offset")).cast("bigint"))
            .select(*df.columns, name, *([size] if size else [])))
