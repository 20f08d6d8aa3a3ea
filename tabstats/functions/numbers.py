"""Reading numbers out of free text.

A number is text that, once characters up to U+0020 are trimmed from both
ends (Java's ``String.trim``), is an optionally signed decimal with an optional
exponent and an optional ``f``, ``F``, ``d`` or ``D`` suffix. ``NaN``,
``Infinity``, hexadecimal floats, grouping commas and units are not numbers,
nor is text too large for a double, such as ``1e999``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabstats.functions._util import as_col

# Group 1 is the signed decimal without padding or type suffix.
NUMBER_PATTERN = (
    r"^[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*\z"
)

# Only numbers that hold this can be too large for a double.
_PERHAPS_TOO_LARGE = r"[eE]\+?[0-9]{3}|[0-9]{200}"

# Group 1 is a run of digits with only padding around it.
WHOLE_NUMBER_PATTERN = r"^[\x00-\x20]*([0-9]+)[\x00-\x20]*\z"


def parse_number(text: Column | str) -> Column:
    """Text to ``double``; null when the text is not a number.

    The pattern decides what is a number; the text that matches is then cast
    as it is, since Spark's cast trims the same padding and reads the same
    suffixes. Matching and casting is over twice as fast as extracting the
    digits first.
    """
    text = as_col(text)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & is_finite(value), value)


def is_number(text: Column | str) -> Column:
    """True when ``parse_number`` would give a number (null for null text).

    A pattern match, several times cheaper than converting, for rules and
    counts that need only the yes or no. Only a number that may be too large
    is converted.
    """
    text = as_col(text)
    fits = ~text.rlike(_PERHAPS_TOO_LARGE) | is_finite(text.try_cast("double"))
    return text.rlike(NUMBER_PATTERN) & fits


def parse_whole_number(text: Column | str) -> Column:
    """Text made only of digits (padding allowed) to ``int``; null otherwise or on overflow."""
    return F.regexp_extract(as_col(text), WHOLE_NUMBER_PATTERN, 1).try_cast("int")


def is_finite(value: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite.

    Spark orders NaN above every number, so one comparison excludes NaN,
    both infinities and null (null compares to null, which filters as false).
    """
    return F.coalesce(F.abs(as_col(value)) < float("inf"), F.lit(False))
