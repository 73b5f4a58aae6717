"""Device-ID expressions: prefixed IDs in priority order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adsight.functions.text import not_blank
from adsight.schema import ID_COLUMNS


def _prefixed(name: str, prefix: str) -> Column:
    c = F.col(name)
    return F.when(not_blank(c), F.concat(F.lit(prefix + ": "), c))


def has_device_id() -> Column:
    """True when any of the 15 device-ID columns is non-blank."""
    cond = F.lit(False)
    for name, _ in ID_COLUMNS:
        cond = cond | not_blank(F.col(name))
    return cond


def primary_user_id() -> Column:
    """The first non-blank ID in priority order, as 'PREFIX: value'; null if none."""
    return F.coalesce(*[_prefixed(n, p) for n, p in ID_COLUMNS])


def all_user_ids() -> Column:
    """Every non-blank ID, prefixed, in priority order (an empty array if none)."""
    return F.array_compact(F.array(*[_prefixed(n, p) for n, p in ID_COLUMNS]))
