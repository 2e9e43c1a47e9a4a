"""Counting, for every row, the rows that come earlier in one order but later in another.

For files ordered by receipt time, "how many files received earlier carry a
later snapshot" is a two-dimensional dominance count.  A self-join would emit
every pair; instead the times are compared bit by bit.  Two different times
agree down to some bit, where the earlier one has 0 and the later one 1.  So for
each bit, rows are grouped by the bits above it, and every row with a 1 is given
the number of rows with a 0 and a later day.

Each row is counted once a bit.  The counts are first summed by day, so a running
sum reads no more rows than there are days, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def later_but_earlier_counts(rows: DataFrame, id_col: str, time_col: str, day_col: str) -> DataFrame:
    """``(id, count)``: rows with an earlier ``time_col`` and a later ``day_col``, for every row.

    A row without a time or day has a count of 0 and counts for no other row.
    """
    base = rows.select(F.col(id_col).alias("_id"), F.unix_micros(time_col).alias("_t"), F.unix_date(day_col).alias("_d"))
    first, last = base.agg(F.min("_t"), F.max("_t")).first()
    bits = max(1, ((last or 0) - (first or 0)).bit_length())
    since = F.col("_t") - F.lit(first or 0)
    compared = base.select("_id", "_d", since.alias("_t"), F.explode(F.sequence(F.lit(0), F.lit(bits - 1))).alias("_bit")).select(
        "_id", "_d", "_bit", F.expr("shiftright(_t, _bit + 1)").alias("_above"), F.expr("shiftright(_t, _bit) & 1").alias("_late"))
    by_day = compared.where("_d is not null and _above is not null").groupBy("_bit", "_above", "_d").agg(
        F.count_if(F.col("_late") == 0).alias("_early"))
    later_days = Window.partitionBy("_bit", "_above").orderBy(F.desc("_d")).rowsBetween(Window.unboundedPreceding, -1)
    overtaking = by_day.select("_bit", "_above", "_d", F.sum("_early").over(later_days).alias("_n")).where("_n > 0").withColumn(
        "_late", F.lit(1).cast("bigint"))
    return compared.join(overtaking, ["_bit", "_above", "_d", "_late"], "left").groupBy(F.col("_id").alias(id_col)).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("count"))
