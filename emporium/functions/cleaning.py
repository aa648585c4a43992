"""Column expressions that clean feed text: null tokens, numbers, widths, digests.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as "no value" in a numeric column: blank, or NULL in any case.
BLANK_OR_NULL = r"(?i)^\s*(null)?\s*\z"
# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), an optional exponent, surrounding white space allowed.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# The characters regular expressions call white space (\s): space, tab, line
# feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"

INT_MIN = -2147483648
INT_MAX = 2147483647


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_blank_or_null(c: Column) -> Column:
    return c.isNull() | c.rlike(BLANK_OR_NULL)


def is_number_text(c: Column) -> Column:
    return F.coalesce(c.rlike(NUMBER), F.lit(False))


def _whole_part(c: Column) -> Column:
    """The number truncated toward zero as a bigint, or null when it is too large.

    The text goes through an exact decimal (so '0.29' never becomes 0.2899..)
    and the decimal-to-integer cast truncates toward zero.
    """
    exact = strip_ws(c).try_cast("decimal(38,18)")
    return exact.try_cast("bigint")


def int_out_of_range(c: Column) -> Column:
    """The text is a number, but its whole part does not fit a 32-bit integer."""
    whole = _whole_part(c)
    return is_number_text(c) & F.coalesce(~whole.between(INT_MIN, INT_MAX), F.lit(True))


def too_long(c: Column, width: int) -> Column:
    """Text longer than ``width`` characters (code points); null is never too long."""
    return F.coalesce(F.length(c) > width, F.lit(False))


def cut(c: Column, width: int) -> Column:
    return F.when(too_long(c, width), F.substring(c, 1, width)).otherwise(c)


def encode_value(c: Column, kind: str) -> Column:
    """Unambiguous text form of one value for hashing.

    Null is ``N``; text is ``S<length>:<text>`` so ('ab','c') and ('a','bc')
    differ; numbers carry their own tag, so the integer 1 and the text '1'
    differ too.
    """
    if kind == "text":
        body = F.concat(F.lit("S"), F.length(c).cast("string"), F.lit(":"), c)
    elif kind == "int":
        body = F.concat(F.lit("I"), c.cast("string"), F.lit(";"))
    elif kind == "money":
        body = F.concat(F.lit("M"), c.cast("string"), F.lit(";"))
    else:
        body = F.concat(F.lit("D"), c.cast("string"), F.lit(";"))
    return F.when(c.isNull(), F.lit("N")).otherwise(body)


def row_digest(values: list[tuple[Column, str]]) -> Column:
    """MD5 (32 lower-case hex characters) over values in declared order.

    Two rows get equal digests exactly when every value is equal, with null
    distinct from '' and types distinct from each other.
    """
    return F.md5(F.concat(*[encode_value(c, kind) for c, kind in values]))


def uuid_from(*parts: Column) -> Column:
    """A UUID-shaped text (8-4-4-4-12 lower-case hex) derived from the parts.

    Deterministic: the same parts always give the same identifier.
    """
    h = F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
