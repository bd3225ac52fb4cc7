"""Canonical phone numbers, as the checkout check computes them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sokoflow.functions.once import using

# White space a JavaScript ``\s`` removes: ASCII controls, Unicode separators and the byte-order mark.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\p{Z}\x{FEFF}]"
COUNTRY_CODE = "254"


def strip_phone(phone: Column) -> Column:
    """Remove all white space, then only the first plus sign."""
    no_space = F.regexp_replace(phone, WHITESPACE_CLASS + "+", "")
    return F.regexp_replace(no_space, r"^([^+]*)\+", "$1")


def canonical_phone(phone: Column, country_code: str = COUNTRY_CODE) -> Column:
    """254-prefixed canonical form of a typed phone, or null when the check refuses it.

    Ten characters starting with 0 keep the last nine; twelve starting with the country code stay;
    exactly nine get the code in front. Digits are never checked.
    """
    code = F.lit(country_code)

    def form(s: Column) -> Column:
        n = F.length(s)
        return (
            F.when((n == 10) & s.startswith("0"), F.concat(code, F.substring(s, 2, 9)))
            .when((n == 12) & s.startswith(country_code), s)
            .when(n == 9, F.concat(code, s))
        )

    return using(strip_phone(phone), form)
