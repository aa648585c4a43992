"""Finding the rows that hold one of a set of values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import checkpoint_root

# Values that every task can hold a copy of.
FEW_VALUES = 200_000


def rows_with(rows: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is among the ``values``, a table of that column alone; null counts as a value.

    The values are found first.  Where they are few, as faults usually are, each task
    gets them all and the rows are filtered as they are read; the planner, which does
    not know their number beforehand, would move all rows.
    """
    checkpoint_root(rows.sparkSession)
    found = values.select(F.col(column).alias("_value")).checkpoint()
    few = found.limit(FEW_VALUES + 1).count() <= FEW_VALUES
    return rows.join(F.broadcast(found) if few else found, F.col(column).eqNullSafe(F.col("_value")), "left_semi")
