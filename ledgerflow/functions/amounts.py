"""Column expressions for ledger amounts written in Brazilian number format.

Export cells hold dollars as text such as ``" 1.234,56 "``: ``.`` groups
thousands and ``,`` marks decimals. Parsing is a pure column expression, so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Parsed dollar amounts. Scale 6 keeps every fraction digit the exports carry;
# 25 digits leave room for the exact product with a rate (25 + 12 + 1 = 38).
USD_TYPE = DecimalType(25, 6)
# Text with more than 15 integer digits is no amount: any shorter one still fits
# MONEY_TYPE after conversion at a rate below ten, so parsing alone decides validity.
PARSED_TYPE = DecimalType(21, 6)
# One converted ledger line, in reais.
MONEY_TYPE = DecimalType(18, 2)
# A sum of converted lines.
TOTAL_TYPE = DecimalType(28, 2)
# An exchange rate.
RATE_TYPE = DecimalType(12, 6)

# The characters with the Unicode White_Space property: tab to carriage
# return, space, next line, no-break space, ogham space mark, the spaces
# U+2000 to U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A normalised amount: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

NULL = "null"
VALID = "valid"
INVALID = "invalid"


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space.

    A character-set trim rather than a regular expression: it is the same
    result as stripping ``(?U)\\s`` and several times cheaper per row.
    """
    return F.btrim(text, F.lit(UNICODE_WHITE_SPACE))


def normalise_amount_text(text: Column) -> Column:
    """Strip, delete every ``.`` and turn ``,`` into ``.``: ``1.234,56`` -> ``1234.56``.

    Dots are deleted without checking the grouping, so ``12.5`` becomes ``125``.
    """
    return F.translate(strip_white_space(text), ",.", ".")


def status_of_normalised(norm: Column, text: Column) -> Column:
    """Parse status from the raw text and its normalised form (see :func:`normalise_amount_text`)."""
    return (
        F.when(text.isNull() | (norm == ""), F.lit(NULL))
        .when(norm.rlike(PLAIN_DECIMAL) & norm.try_cast(PARSED_TYPE).isNotNull(), F.lit(VALID))
        .otherwise(F.lit(INVALID))
    )


def parse_normalised(norm: Column) -> Column:
    """Dollar amount from normalised text; null unless it is a plain decimal that fits."""
    return F.when(norm.rlike(PLAIN_DECIMAL), norm.try_cast(PARSED_TYPE).cast(USD_TYPE))


def amount_status(text: Column) -> Column:
    """``null`` for a missing or blank amount, ``valid`` or ``invalid`` otherwise."""
    return status_of_normalised(normalise_amount_text(text), text)


def parse_amount(text: Column) -> Column:
    """Dollar amount as ``decimal(25,6)``; null when missing, blank or invalid."""
    return parse_normalised(normalise_amount_text(text))


def rate_literal(rate: Decimal | str) -> Column:
    return F.lit(str(rate)).cast(RATE_TYPE)


def convert(amount: Column, rate: Decimal | str | Column) -> Column:
    """``amount * rate`` rounded half away from zero to cents, as ``decimal(18,2)``.

    The product of ``decimal(25,6)`` and ``decimal(12,6)`` is exact, so the
    only rounding is the final one. Null when the result does not fit.
    """
    rate_col = rate if isinstance(rate, Column) else rate_literal(rate)
    return F.round(amount * rate_col, 2).try_cast(MONEY_TYPE)


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of ``count`` cent amounts summing to ``total``, rounded half away from zero.

    Works in integer cents: ``sign(s) * floor((2|s| + n) / 2n)``. The floor is
    taken by subtracting the remainder, so the division is of an exact multiple.
    Spark's own decimal division rounds to a limited scale first and could
    round twice.
    """
    whole = DecimalType(38, 0)
    cents = (total * 100).cast(whole)
    two_n = (count * 2).cast(whole)
    magnitude = (F.abs(cents) * 2 + count).cast(whole)
    quotient = ((magnitude - magnitude % two_n) / two_n).cast(whole)
    signed = F.when(cents < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, (signed / 100).cast(TOTAL_TYPE))
