"""Calendar attributes used by the time dimension and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season labels in calendar order, and the months each one covers.
SEASONS = ("Winter", "Spring", "Summer", "Fall")
SEASON_MONTHS = {"Winter": (12, 1, 2), "Spring": (3, 4, 5), "Summer": (6, 7, 8)}

# English month names, January first; report labels pad them to 9 characters.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
MONTH_LABEL_WIDTH = 9


def season_of(month: Column) -> Column:
    """Winter, Spring, Summer; every other month, a null one included, is Fall."""
    expr = F.when(month.isin(*SEASON_MONTHS["Winter"]), "Winter")
    expr = expr.when(month.isin(*SEASON_MONTHS["Spring"]), "Spring")
    expr = expr.when(month.isin(*SEASON_MONTHS["Summer"]), "Summer")
    return expr.otherwise("Fall")


def month_label(month: Column) -> Column:
    """English month name right-padded with spaces to nine characters."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.rpad(F.element_at(names, month), MONTH_LABEL_WIDTH, " ")


def day_of_week(d: Column) -> Column:
    """Sunday 0 through Saturday 6."""
    return F.dayofweek(d) - 1


def time_key(d: Column) -> Column:
    """Integer YYYYMMDD of a date or timestamp."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def season_sort_key(label: Column) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in SEASONS]), label).cast("int")


def month_sort_key(label: Column) -> Column:
    padded = [F.lit(n.ljust(MONTH_LABEL_WIDTH)) for n in MONTH_NAMES]
    return F.array_position(F.array(*padded), label).cast("int")
