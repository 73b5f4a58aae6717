"""Keys for lookups that concern only some of the rows.

Spark decides by size in bytes whether a side table is broadcast.  When it is
not, both sides are shuffled by key, and rows that need no lookup must not all
meet under one null key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup_key(key: Column) -> Column:
    """The side table's key as `spread_key` spells it.

    Being an expression of its own, it is shuffled anew after an aggregation of
    the side table, which lets adaptive execution split a hot key.
    """
    return F.concat(F.lit("="), key)


def spread_key(key: Column, needed: Column) -> Column:
    """`lookup_key` where `needed`; elsewhere a key that matches nothing and differs between input partitions."""
    return F.when(needed, lookup_key(key)).otherwise(F.concat(F.lit("#"), F.spark_partition_id().cast("string")))
