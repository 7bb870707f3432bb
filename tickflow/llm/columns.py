"""Column expressions shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z alone; NULL counts as empty.

    ``lower`` also changes other letters, so it serves only texts without any
    (as many bytes as characters); the slower ``translate`` takes the rest.
    """
    text = F.coalesce(text, F.lit(""))
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(translated)


def words(text: Column) -> Column:
    """The text's lower-cased words between ASCII white space, without empty ones."""
    return F.filter(F.split(lower_ascii(text), BLANKS), lambda w: w != "")


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a document row.

    It tells apart rows that share an id, and rows without one; only rows equal
    in both columns share a key, and those get the same result from any operator.
    """
    return F.xxhash64(F.col(id_col), F.col(text_col))
