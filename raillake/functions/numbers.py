"""Strict number parsing and the rounding rules of the warehouse."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from raillake.functions.text import is_full_match

DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
UNSIGNED_NUMBER = r"[0-9]++(?:\.[0-9]++)?"


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. NaN, which Spark orders above infinity, gives false; null gives null."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(is_finite(number), number)


def parse_number(text: Column, pattern: str = DECIMAL_NUMBER) -> Column:
    """Parse a finite number that matches ``pattern``, or return null.

    A plain cast would also accept ``12d``, ``NaN`` and hexadecimal floats.
    """
    return F.when(is_full_match(text, pattern), finite_or_null(text.try_cast("double")))


def round_half_even(number: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round half to even, then scale back."""
    scale = 10.0**decimals
    return F.rint(number * scale) / scale


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers by a positive integer, rounding towards negative infinity."""
    divisor = F.lit(denominator)
    return F.call_function("div", numerator - F.pmod(numerator, divisor), divisor)


def ceil_div(numerator: Column, denominator: int) -> Column:
    """Divide integers by a positive integer, rounding up."""
    return floor_div(numerator + (denominator - 1), denominator)


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide two counts exactly and round half-even to an integer. Return null on division by zero."""
    divisor = F.nullif(denominator, F.lit(0))
    quotient = floor_div(numerator, divisor)
    rounds_up = 2 * F.pmod(numerator, divisor) + F.pmod(quotient, F.lit(2)) > divisor
    return quotient + rounds_up.cast("int")
