"""The exact median of a column of any size, in bounded memory.

A quantile sketch gives two values that surely lie on either side of the median. Only
the values between them are kept, and again, until few enough are left to be counted
in order. Nothing is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch's rank error is at most the number of values over this.
ACCURACY = 10_000
# Values that may be counted in order by one task.
FEW = 200_000


def exact_median(numbers: DataFrame, column: str, few: int = FEW) -> tuple[float | None, int]:
    """The median of a numeric column and its number of values; nulls don't count.

    With an even number of values it is the mean of the middle two, and None without any.
    ``numbers`` is read several times, so it should be stored or cheap.
    """
    left = numbers.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL")
    size = total = left.count()
    if not total:
        return None, 0
    # Places of the middle values among those left, counted from 0.
    low, high = (total - 1) // 2, total // 2
    while size > few:
        margin = 2 / ACCURACY
        around = [max(low / size - margin, 0.0), min(high / size + margin, 1.0)]
        first, last = left.agg(F.percentile_approx("v", around, ACCURACY)).first()[0]
        if first == last:
            return first, total
        between = F.col("v").between(first, last)
        below, inside = left.agg(F.count_if(F.col("v") < first), F.count_if(between)).first()
        left, low, high = left.where(between), low - below, high - below
        if inside > size / 2:
            # Few different values, each found often: they are counted, not listed.
            break
        size = inside
    through = F.sum("count").over(Window.orderBy("v"))
    counted = left.groupBy("v").count().withColumn("through", through)
    middle = counted.agg(F.min(F.when(F.col("through") > low, F.col("v"))),
                         F.min(F.when(F.col("through") > high, F.col("v")))).first()
    return sum(middle) / 2, total
