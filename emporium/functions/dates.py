"""Date and time text rules of the feeds.

Order dates are month first, ``M/D/YYYY H:MM`` with one- or two-digit fields;
feedback and pickup-limit dates are ISO, ``YYYY-MM-DD HH:MM:SS``.  A text
*counts* when its whole text has the shape and names a real time.  Each parser
matches one regular expression and leaves the calendar to a cast that gives null
for impossible days.  No time zone is involved, so no daylight-saving gap can
shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-first order date, minutes precision, one- or two-digit fields.
US_SHAPE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
# ISO date and time to the second.
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _real(text: Column) -> Column:
    # the calendar starts with year 1
    return F.when(~text.startswith("0000"), text.try_cast("timestamp_ntz"))


def parse_us_datetime(c: Column) -> Column:
    """Timestamp of a month-first text that counts, else null."""
    # a text of another shape keeps its slashes, and no cast takes those
    return F.when(c.contains("/"), _real(F.regexp_replace(c, US_SHAPE, "$3-$1-$2 $4:$5:00")))


def us_datetime_counts(c: Column) -> Column:
    """Not null, month-first shape in full, and a real time."""
    return parse_us_datetime(c).isNotNull()


def parse_iso_datetime(c: Column) -> Column:
    """Timestamp of an ISO text that counts, else null."""
    return F.when(c.rlike(ISO_SHAPE), _real(c))


def date_outcome(c: Column, shape: str) -> Column:
    """null, blank, valid, impossible or other, for a date profile."""
    regex, parse = (US_SHAPE, parse_us_datetime) if shape == "us" else (ISO_SHAPE, parse_iso_datetime)
    return (
        F.when(c.isNull(), "null")
        .when(F.trim(c) == "", "blank")
        .when(parse(c).isNotNull(), "valid")
        .when(c.rlike(regex), "impossible")
        .otherwise("other")
    )
