"""Column expressions: rounding, shares, calendar buckets, stable hashing.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(x: ColumnOrName) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_half(x: ColumnOrName, digits: int = 1) -> Column:
    """Round half away from zero on the decimal value (Spark's HALF_UP rounding)."""
    return F.round(_c(x).cast("double"), digits)


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def pct(num: ColumnOrName, den: ColumnOrName, digits: int = 1) -> Column:
    """100 * num / den rounded half away from zero, null when den is 0.

    The product 100 * num is exact for counts, and one correctly rounded division
    keeps the shortest decimal form of the true ratio, so ties round correctly.
    """
    return round_half(F.try_divide(_c(num).cast("double") * F.lit(100.0), _c(den).cast("double")), digits)


def count_true(cond: ColumnOrName) -> Column:
    """Number of rows where ``cond`` is true (0 on empty input)."""
    return F.coalesce(F.sum(F.when(_c(cond), F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def week_start_sunday(d: ColumnOrName) -> Column:
    """The Sunday on or before date ``d``."""
    d = _c(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(d: ColumnOrName) -> Column:
    """The first day of the month of ``d``."""
    return F.trunc(_c(d), "month")


def hash_unit(salt: str, key: ColumnOrName) -> Column:
    """A stable number in [0, 1) from the md5 of ``salt + ':' + key``.

    The first eight hex digits of the digest are read as an unsigned 32-bit
    integer and divided by 2**32; the result does not depend on partitioning.
    """
    return hash_int(salt, key).cast("double") / F.lit(4294967296.0)


def hash_int(salt: str, key: ColumnOrName) -> Column:
    """The first eight hex digits of md5(salt + ':' + key) as an integer."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), _c(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole minutes elapsed from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def stripped(x: ColumnOrName) -> Column:
    """Text without any white space at its ends: spaces, tabs, line breaks and others."""
    return F.regexp_replace(_c(x), r"(?U)^\s+|\s+$", "")


def is_blank(x: ColumnOrName) -> Column:
    """True when ``x`` is null or only white space."""
    x = _c(x)
    return x.isNull() | (stripped(x) == "")


def has_feature(x: ColumnOrName) -> Column:
    """A features_used value that is neither null nor empty text."""
    x = _c(x)
    return x.isNotNull() & (x != "")
