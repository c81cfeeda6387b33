"""Order-independent totals of decimal measurements.

Rainfall and other measures arrive with a few decimals. Summing them as
doubles gives results that depend on the order of addition, so two places
with the same rainfall may get totals that differ in the last bit and rank
differently from run to run. Summing as a decimal is exact and associative,
so the total (and every tie between totals) is the same for any partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fifteen decimals hold what a double can tell apart in a reading; 23 integer digits never overflow.
EXACT = "decimal(38,15)"


def exact_sum(c: str | Column) -> Column:
    """Sum of the non-NULL values as an exact decimal, returned as double; NULL when none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(EXACT)).cast("double")
