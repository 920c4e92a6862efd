"""Exact medians of whole numbers per group, however many rows a group has.

The values are not sorted.  Rows are counted in wide ranges of values, which shows the range
that holds the middle row; only its rows are then counted in narrower ranges, down to single
values.  A group needs as many counts at once as there are narrow ranges in a wide one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.operators.sizing import small_side
from lakeworks.session import shared_root


def exact_medians(rows: DataFrame, group: Sequence[str], value: str, widths: Sequence[int]) -> DataFrame:
    """(group, median): the middle value of each group, or the mean of the two middle ones.

    ``widths`` are the widths of the ranges, widest first; single values follow by themselves.
    Rows with a NULL value or group do not count.
    """
    shared_root(rows.sparkSession)
    rows = rows.select(*group, F.col(value).cast("bigint").alias("value")).dropna().checkpoint()
    sizes = rows.groupBy(*group).agg(F.count("*").alias("n"))
    # Two rows are sought in each group, the lower and the upper middle one, which may be the same.
    middle = F.posexplode(F.array(F.expr("(n + 1) div 2"), F.expr("n div 2 + 1"))).alias("half", "nth")
    sought, known = small_side(sizes.select(*group, middle)), list(group)
    for width in [*widths, 1]:
        ranges = F.floor(F.col("value") / width)
        counts = rows.join(sought, known).groupBy(*group, "half", "nth", ranges.alias("range")).count()
        upto = F.sum("count").over(Window.partitionBy(*group, "half").orderBy("range"))
        found = (counts.withColumn("before", upto - F.col("count"))
                 .filter((F.col("before") < F.col("nth")) & (F.col("nth") <= F.col("before") + F.col("count"))))
        sought = small_side(found.select(*group, "half", (F.col("nth") - F.col("before")).alias("nth"), "range"))
        rows, known = rows.withColumn("range", ranges), [*group, "range"]
    return sought.groupBy(*group).agg(F.avg("range").alias("median"))
