"""Symbol spellings: exchange pair, asset and per-asset table name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.config import QUOTE, TABLE_PREFIX


def pair_to_asset(pair: Column | str, quote: str = QUOTE) -> Column:
    """Removes every occurrence of the quote currency (case-sensitive) and upper-cases."""
    c = F.col(pair) if isinstance(pair, str) else pair
    return F.upper(F.replace(c, F.lit(quote), F.lit("")))


def pair_to_table(pair: Column | str, quote: str = QUOTE) -> Column:
    """The per-asset table name of the older layout: prefix plus lower-case asset."""
    c = F.col(pair) if isinstance(pair, str) else pair
    return F.concat(F.lit(TABLE_PREFIX), F.lower(F.replace(c, F.lit(quote), F.lit(""))))


def table_to_asset(table: Column | str) -> Column:
    """The upper-case asset of a per-asset table name, its leading prefix removed."""
    c = F.col(table) if isinstance(table, str) else table
    stripped = F.when(c.startswith(TABLE_PREFIX), F.substring(c, len(TABLE_PREFIX) + 1, 1 << 30)).otherwise(c)
    return F.upper(stripped)
