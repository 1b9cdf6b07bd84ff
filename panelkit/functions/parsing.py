"""Lenient text-to-number coercion for delivered panel files.

Every field of a delivered panel arrives as text.  These expressions turn that
text into typed values the way a forgiving spreadsheet import would: anything
that is not plainly a number becomes null instead of failing the job.  They are
plain Column expressions, so they stay inside whole-stage codegen and never
raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a value (tabs, padding, NBSP).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A whole field holding one plain number, white space around it allowed:
# optional sign, digits with an optional fraction (or a bare fraction), an
# optional exponent, or a spelled-out infinity in any case.  Thousands
# separators, Java's d/f suffixes, hex and NaN are deliberately not matched.
_NUMBER_FIELD = (
    r"(?U)^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf(?:inity)?)))\s*$"
)

# Doubles below this magnitude hold every whole number exactly.
_DOUBLE_EXACT = float(1 << 53)

# Whole values up to this magnitude print through a 64-bit integer.
_LONG_SAFE = 1e18


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip white space of any kind (tabs and Unicode spaces included) at both ends."""
    return F.regexp_replace(as_column(c), _EDGE_SPACE, "")


def number_text(c: Column | str) -> Column:
    """The plain number that a field holds, as text; empty for anything else."""
    return F.regexp_extract(as_column(c).cast("string"), _NUMBER_FIELD, 1)


def to_number(c: Column | str) -> Column:
    """Read text as a double; NaN, empty, NA, '1,234' and other text give null.

    Signs, exponents and spelled-out infinities are accepted.  One anchored
    regular expression extracts the number (an empty match for anything else),
    so the expression stays small enough for whole-stage codegen.  Non-string
    input is cast to text first.
    """
    return number_text(c).try_cast("double")


def whole_number(value: Column) -> Column:
    """True for finite doubles without a fractional part (infinity % 1 is NaN)."""
    return value.isNotNull() & (value % F.lit(1.0) == F.lit(0.0))


def whole_value(value: Column) -> Column:
    """A parsed double as bigint when it is a whole number within 64-bit range."""
    fits = whole_number(value) & (F.abs(value) < F.lit(_LONG_SAFE))
    return F.when(fits, value.cast("bigint"))


def to_whole(c: Column | str) -> Column:
    """Read text as a whole number (bigint); fractions, infinities and text give null."""
    return whole_value(to_number(c))


def key_text(number: Column, width: int = 5) -> Column:
    """A code given as number text, zero-padded; fractions and infinities give null.

    Padding follows the sign, as Python's zfill does; codes longer than the
    width stay whole, digit by digit.
    """
    value = number.try_cast("double")
    small = F.format_string(f"%0{width}d", value.cast("bigint"))
    large = number.try_cast("decimal(38,0)").cast("string")
    return (
        F.when(whole_number(value) & (F.abs(value) < F.lit(_DOUBLE_EXACT)), small)
        .when(whole_number(value), large)
        .otherwise(F.lit(None).cast("string"))
    )


def normalize_key(c: Column | str, width: int = 5) -> Column:
    """Area code as zero-padded text: '420', '420.0' and ' 00420 ' all give '00420'.

    Longer codes stay whole and junk gives null.
    """
    return key_text(number_text(c), width)


def nan_to_null(c: Column | str) -> Column:
    """NaN is a missing value here, never a number that compares above zero."""
    col = as_column(c)
    return F.when(~F.isnan(col), col)


def finite(c: Column | str) -> Column:
    """True when the value is present and neither NaN nor infinite."""
    col = as_column(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))
