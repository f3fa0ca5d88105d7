"""Numeric text cleaning as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits with an optional point and digits (or a point and
# digits), then an optional exponent.  Spark's own cast is looser (it takes
# ``1d``, ``NaN``, ``Infinity`` and hexadecimal), so text is checked first.
NUMBER_FORMAT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Leading and trailing white space, Unicode-aware.
EDGE_SPACE = r"(?U)^\s+|\s+$"

# Text that marks a value as missing rather than malformed.
MISSING_MARKERS = ("", "n.d.")


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, EDGE_SPACE, "")


def clean_number(text: Column) -> Column:
    """A finite double from received value text, or NULL.

    White space is stripped and every comma becomes a point, so ``3,4512`` is
    3.4512 and ``1,234`` is 1.234 while ``1,234.5`` is NULL.  Missing markers,
    junk, NaN, infinities and overflow are all NULL.
    """
    # Most texts are numbers as they are; only the others are searched for white space.
    plain, stripped = (F.replace(t, F.lit(","), F.lit(".")) for t in (text, strip_space(text)))
    number = F.when(plain.rlike(NUMBER_FORMAT), plain.try_cast("double")).when(
        stripped.rlike(NUMBER_FORMAT), stripped.try_cast("double")
    )
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def is_missing_marker(text: Column) -> Column:
    """True when value text is NULL, blank or ``n.d.`` after stripping."""
    return text.isNull() | strip_space(text).isin(*MISSING_MARKERS)
