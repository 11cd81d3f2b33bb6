"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Exact type for amounts and factors given as text: enough digits on both
# sides of the point that a parsed argument is never rounded.
EXACT_DECIMAL = "decimal(38,12)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_role(user_type: str | Column, role: str) -> Column:
    """True when the role label contains ``role`` ('Doctor' or 'Admin'); NULL reads as no role."""
    return F.coalesce(col_(user_type).contains(role), F.lit(False))


def is_doctor(user_type: str | Column = "user_type") -> Column:
    return has_role(user_type, "Doctor")


def is_admin(user_type: str | Column = "user_type") -> Column:
    return has_role(user_type, "Admin")


def _trimmed(c: str | Column) -> Column:
    return F.trim(col_(c))


def integer_ok(c: str | Column) -> Column:
    """The text is an integer (optional sign, digits) after trimming spaces; NULL is not."""
    t = _trimmed(c)
    return F.coalesce(t.rlike(INTEGER_TEXT) & t.try_cast("bigint").isNotNull(), F.lit(False))


def integer_value(c: str | Column, type_: str = "bigint") -> Column:
    t = _trimmed(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_))


def whole_number(c: str | Column) -> Column:
    """An integer of any length; beyond 20 digits it stands at 10^20, which no quantity reaches either."""
    t = _trimmed(c)
    bound = F.when(t.startswith("-"), -1).otherwise(1).cast("decimal(25,0)") * F.lit(10 ** 10).cast("decimal(12,0)") * F.lit(10 ** 10).cast("decimal(12,0)")
    bound = bound.cast("decimal(25,0)")
    exact = t.try_cast("decimal(25,0)")
    inside = exact.between(-F.abs(bound), F.abs(bound))
    return F.when(t.rlike(INTEGER_TEXT), F.when(F.coalesce(inside, F.lit(False)), exact).otherwise(bound))


def decimal_ok(c: str | Column) -> Column:
    t = _trimmed(c)
    return F.coalesce(t.rlike(DECIMAL_TEXT) & t.try_cast(EXACT_DECIMAL).isNotNull(), F.lit(False))


def decimal_value(c: str | Column, type_: str = EXACT_DECIMAL) -> Column:
    t = _trimmed(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(EXACT_DECIMAL).cast(type_))


def money4(c: Column) -> Column:
    """Round half up to 4 places, the stored money type; NULL when the amount does not fit."""
    return F.round(c, 4).try_cast("decimal(18,4)")


def date_ok(c: str | Column) -> Column:
    t = _trimmed(c)
    return F.coalesce(t.rlike(DATE_TEXT) & F.try_to_date(t, "yyyy-MM-dd").isNotNull(), F.lit(False))


def date_value(c: str | Column) -> Column:
    t = _trimmed(c)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def timestamp_ok(c: str | Column) -> Column:
    t = _trimmed(c)
    return F.coalesce(
        t.rlike(TIMESTAMP_TEXT) & F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
        F.lit(False))


def timestamp_value(c: str | Column) -> Column:
    """Wall-clock timestamp without zone, or NULL when the text is not a valid one."""
    t = _trimmed(c)
    return F.when(timestamp_ok(c), F.to_timestamp_ntz(t, F.lit("yyyy-MM-dd HH:mm:ss")))


def sha1_hex(c: str | Column) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 text; NULL stays NULL."""
    return F.sha1(col_(c).cast("binary"))


def round2(c: Column) -> Column:
    """Round half up to 2 places (Spark rounds decimals half up)."""
    return F.round(c, 2).cast("decimal(38,2)")


def div_round2(numerator: Column, denominator: Column, numerator_type: str = "decimal(28,2)") -> Column:
    """numerator / denominator rounded half up to 2 places, computed in decimals.

    The operands are cast so that Spark keeps at least 12 decimals of the
    quotient before the final rounding; that rules out double rounding for
    any denominator below 10^10.  A zero denominator gives NULL.
    """
    num = numerator.cast(numerator_type)
    den = denominator.cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), 2).cast("decimal(38,2)")


def like_pattern(value: str | Column) -> Column:
    """Normalise a search value for Spark's ``LIKE ... ESCAPE '\\\\'``.

    In a search value a backslash makes the next character literal.  Spark
    accepts a backslash only before ``%``, ``_`` or another backslash, so an
    escaped ordinary character becomes the character itself and a trailing
    lone backslash becomes a literal backslash.  Escapes are read left to
    right, a backslash pair first.
    """
    v = col_(value)
    v = F.regexp_replace(v, r"\\\\", "\u0003")
    v = F.regexp_replace(v, r"\\%", "\u0001")
    v = F.regexp_replace(v, r"\\_", "\u0002")
    v = F.regexp_replace(v, r"(?s)\\(.)", "$1")
    v = F.regexp_replace(v, r"\\\z", "\u0003")
    v = F.regexp_replace(v, "\u0001", r"\\%")
    v = F.regexp_replace(v, "\u0002", r"\\_")
    v = F.regexp_replace(v, "\u0003", r"\\\\")
    return v


def contains_pattern(text: str | Column, value: str | Column) -> Column:
    """Case-insensitive (accent-sensitive) match of ``text`` against '%' + value + '%'.

    NULL text or value gives NULL, which a filter treats as no match.
    """
    pattern = F.concat(F.lit("%"), F.lower(like_pattern(value)), F.lit("%"))
    return F.like(F.lower(col_(text)), pattern)
