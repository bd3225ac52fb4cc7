"""Lenient number parsing of typed form values, done with regular expressions and decimal casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sokoflow.functions.once import using
from sokoflow.functions.phones import WHITESPACE_CLASS

# A decimal literal: optional sign, digits with optional fraction or a fraction alone, optional exponent.
DECIMAL_LITERAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
INTEGER_LITERAL = r"[+-]?[0-9]+"
MONEY_LIMIT = 10**8  # DECIMAL(10,2) holds absolute values below this
# Wide enough that parsing never rounds before the final half-up rounding to cents.
_WIDE = "decimal(38,18)"


def trim_space(text: Column) -> Column:
    """Trim leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def to_money(dec: Column) -> Column:
    """Round half up to cents; null when the result does not fit DECIMAL(10,2)."""
    rounded = F.round(dec, 2)
    return F.when(F.abs(rounded) < MONEY_LIMIT, rounded.cast("decimal(10,2)"))


def leading_price(text: Column) -> Column:
    """The longest leading decimal literal, rounded half up to 2 places; null if none or out of range."""
    literal = F.regexp_extract(trim_space(text), "^" + DECIMAL_LITERAL, 0)
    return F.when(literal != "", to_money(literal.try_cast(_WIDE)))


def whole_price(text: Column) -> Column:
    """A price that is wholly one decimal literal (outer spaces allowed), rounded; else null."""
    return using(trim_space(text), lambda t: F.when(t.rlike("^" + DECIMAL_LITERAL + "$"), to_money(t.try_cast(_WIDE))))


def leading_quantity(text: Column) -> Column:
    """The longest leading signed run of digits as a 32-bit integer; hexadecimal and out-of-range give null."""
    t = trim_space(text)
    digits = F.regexp_extract(t, "^" + INTEGER_LITERAL, 0)
    hexadecimal = t.rlike("^[+-]?0[xX]")
    return F.when(~hexadecimal & (digits != ""), digits.try_cast("int"))


def whole_quantity(text: Column) -> Column:
    """A quantity that is wholly a signed 32-bit integer (outer spaces allowed); else null."""
    t = trim_space(text)
    return F.when(t.rlike("^" + INTEGER_LITERAL + "$"), t.try_cast("int"))
