"""Column functions for splitting and validating text fields.

All of them are built from Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: in Java's expressions "$" also matches before a final
# line terminator, which would accept fields such as "5\r".

# Characters removed by the classic "trim" of JVM strings: every code point up
# to and including U+0020 (space, tab, CR, LF and the other C0 controls).
_EDGE_CONTROLS = "".join(map(chr, range(0x21)))

# An optional sign followed by decimal digits.
_SIGNED_DIGITS = r"^([+-]?)0*([0-9]+)\z"

# A decimal floating point literal: sign, digits, optional fraction, optional
# exponent ("35", "-2.5", "1e5", "35.", ".5").
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Spellings of the non-finite doubles that are accepted as temperatures.
NON_FINITE_SPELLINGS = ["NaN", "Infinity", "-Infinity"]

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def strip_controls(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020.

    Unlike ``trim`` this also removes tabs and carriage returns, and unlike a
    Unicode-aware strip it keeps U+00A0 and U+3000.
    """
    return F.btrim(col, F.lit(_EDGE_CONTROLS))


def split_dropping_trailing_empty(col: Column, sep: str) -> Column:
    """Split at every ``sep`` and drop empty fields at the end only.

    ``"a,,b,,"`` gives ``[a, "", b]``, ``",a"`` gives ``["", a]``, a line of
    only separators gives ``[]`` and the empty line gives ``[""]``.  ``sep``
    is a single literal character.
    """
    esc = "\\" + sep if sep in r".^$|?*+()[]{}\\" else sep
    stripped = F.regexp_replace(col, rf"(?:{esc})+\z", "")
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def split_all(col: Column, sep: str) -> Column:
    """Split at every ``sep`` keeping every field, trailing empties included."""
    esc = "\\" + sep if sep in r".^$|?*+()[]{}\\" else sep
    return F.split(col, esc, -1)


def is_int32_text(col: Column) -> Column:
    """True when ``col`` is an optional sign and digits that fit a signed 32-bit int."""
    digits = F.regexp_extract(col, _SIGNED_DIGITS, 2)
    magnitude = F.when(F.length(digits) <= 10, digits.try_cast("bigint"))
    negative = F.regexp_extract(col, _SIGNED_DIGITS, 1) == F.lit("-")
    value = F.when(negative, -magnitude).otherwise(magnitude)
    return F.coalesce(
        col.rlike(_SIGNED_DIGITS) & value.between(INT32_MIN, INT32_MAX), F.lit(False)
    )


def int32_value(col: Column) -> Column:
    """The value of text accepted by :func:`is_int32_text`, else null."""
    digits = F.regexp_extract(col, _SIGNED_DIGITS, 2)
    negative = F.regexp_extract(col, _SIGNED_DIGITS, 1) == F.lit("-")
    magnitude = digits.try_cast("bigint")
    return F.when(is_int32_text(col), F.when(negative, -magnitude).otherwise(magnitude).try_cast("int"))


# Epoch seconds in [0, 10^10): an optional sign, leading zeros, at most ten
# significant digits; a minus sign only on zero.
_EPOCH_SECONDS = r"^(?:\+?0*([0-9]{1,10})|-0+)\z"


def epoch_seconds_value(col: Column) -> Column:
    """Epoch seconds written as an optional sign and digits, valid in [0, 10^10).

    Returns the value as ``bigint``, or null when the text is not of that form.
    One regular expression decides validity; the digits are cast only then.
    """
    digits = F.regexp_extract(col, _EPOCH_SECONDS, 1)
    return F.when(col.rlike(_EPOCH_SECONDS), F.when(digits == F.lit(""), F.lit(0)).otherwise(digits.try_cast("bigint")).cast("bigint"))


def is_decimal_text(col: Column) -> Column:
    """True for a decimal literal or one of NaN, Infinity, -Infinity."""
    return F.coalesce(col.rlike(_DECIMAL) | col.isin(*NON_FINITE_SPELLINGS), F.lit(False))


def decimal_value(col: Column) -> Column:
    """The double value of text accepted by :func:`is_decimal_text`, else null."""
    return F.when(is_decimal_text(col), col.try_cast("double"))
