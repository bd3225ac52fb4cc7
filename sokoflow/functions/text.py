"""Text normalisation for titles and addresses.

Spark has no Unicode NFKC function, so that one step is an Arrow-batched pandas UDF; trimming,
space folding and lower-casing stay as JVM expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sokoflow.functions.phones import WHITESPACE_CLASS


@F.pandas_udf(StringType())
def nfkc(text: pd.Series) -> pd.Series:
    """Unicode compatibility composition (NFKC) of each value; nulls stay null."""
    return text.map(lambda s: unicodedata.normalize("NFKC", s) if isinstance(s, str) else None)


def nfkc_text(text: Column) -> Column:
    """NFKC of a column; only values with non-ASCII characters are sent to Python (ASCII is unchanged by NFKC)."""
    return F.coalesce(nfkc(F.when(text.rlike(r"[^\x00-\x7F]"), text)), text)


def fold_spaces(text: Column) -> Column:
    """Trim, and turn every run of white space into one space."""
    t = F.regexp_replace(text, f"{WHITESPACE_CLASS}+|\\s+", " ")
    return F.regexp_replace(t, "^ | $", "")


def normalise_title(text: Column) -> Column:
    """NFKC, trimmed, runs of white space as one space, lower case."""
    return F.lower(fold_spaces(nfkc_text(text)))


DIRECTIONS_MARK = ". directions:"


def clean_address(text: Column) -> tuple[Column, Column]:
    """(clean_address, directions) of a typed delivery address.

    The address is NFKC-normalised, space-folded and lower-cased; the part from the first
    '. Directions:' (any case) onward is split off and returned, trimmed, as the directions.
    """
    norm = F.lower(fold_spaces(nfkc_text(text)))
    at = F.instr(norm, DIRECTIONS_MARK)
    head = F.when(at > 0, F.substring(norm, F.lit(1), at - 1)).otherwise(norm)
    tail = F.when(at > 0, fold_spaces(F.substring(norm, at, F.lit(1 << 30))))
    return fold_spaces(head), tail
