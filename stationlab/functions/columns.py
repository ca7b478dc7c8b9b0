"""Parsing and derivation expressions.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off: malformed
text becomes NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII digits.
ASCII_DIGITS = "0123456789"
# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \t\n\u000b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Strip leading and trailing spaces; empty text becomes NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != "", trimmed)


def only_chars(c: Column | str, allowed: str) -> Column:
    """True when every character of the text is one of ``allowed``."""
    return F.translate(_col(c), allowed, "") == ""


def parse_decimal(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else NULL.

    A plain decimal is an optional sign, ASCII digits and an optional
    fraction (``12``, ``-0.5``, ``12.``, ``.5``). Restricting the text to
    digits, signs and points keeps out NaN, Infinity, exponents, type
    suffixes and non-ASCII digits; among such texts the cast accepts exactly
    the plain decimals and yields NULL for the rest (``1-2``, ``.``, ``+``). Numbers too large for a
    double are NULL too.
    """
    return _finite_number(c, "^[0-9+.-]*\\z")


def _finite_number(c: Column | str, pattern: str) -> Column:
    """Text to double when it matches ``pattern``, which admits no exponent, and is finite."""
    text = _col(c)
    number = text.try_cast("double")
    # Up to 308 characters it always is, so that most texts are cast once.
    return F.when(text.rlike(pattern) & ((F.length(text) <= 308) | (F.abs(number) < float("inf"))), number)


def parse_integer(c: Column | str) -> Column:
    """Text to int when it is a plain integer (optional sign, ASCII digits), else NULL."""
    text = _col(c)
    return F.when(only_chars(text, ASCII_DIGITS + "+-"), text.try_cast("int"))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))


def parse_value(c: Column | str) -> Column:
    """Observation value text to double like ``parse_decimal``, with white space allowed around it."""
    return _finite_number(c, r"^\s*[0-9+.-]*\s*\z")


def observation_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; NULL unless it is a real calendar day.

    Eight ASCII digits are rearranged into ISO form and cast, which uses
    Spark's built-in date parser; the cast yields NULL for days that do not
    exist, such as 20200230, and for anything but digits in the first seven
    places. In the last place it would let white space or a ``T`` pass. The
    expression refers only to the text column, so when Catalyst copies it into
    a pushed-down filter nothing is recomputed many times over.
    """
    text = _col(c)
    iso = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when((F.length(text) == 8) & F.substring(text, 8, 1).between("0", "9"), iso.try_cast("date"))


def observation_year(c: Column | str) -> Column:
    """First four characters of the date text as an int; NULL unless four digits.

    Of texts that short, the date parser takes only four digits, as a year.
    """
    return F.year(F.substring(_col(c), 1, 4).try_cast("date"))


def country_code(c: Column | str) -> Column:
    """First two characters of a station ID."""
    return F.substring(_col(c), 1, 2)


def is_leap_year(year: Column | str) -> Column:
    """True in leap years of the Gregorian calendar."""
    y = _col(year)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def days_in_year(year: Column | str) -> Column:
    """366 in leap years of the Gregorian calendar, else 365."""
    return F.when(is_leap_year(year), F.lit(366)).otherwise(F.lit(365))
