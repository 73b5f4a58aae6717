"""The nine per-event funnel and money measures and their aggregates.

Null flags count as false, and null prices add nothing.  Money is summed in
thousandths and divided once, so sums of whole prices stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_MEASURES = ["raw_requests", "valid_requests", "ad_requests", "impressions",
                  "clicks", "bids", "wins"]
MONEY_MEASURES = ["ad_spend", "ad_cost"]
MEASURES = COUNT_MEASURES + MONEY_MEASURES


def _is(name: str, value: int) -> Column:
    return F.coalesce(F.col(name) == value, F.lit(False))


def _ge(name: str, value: int) -> Column:
    return F.coalesce(F.col(name) >= value, F.lit(False))


def measure_conditions() -> dict[str, Column]:
    """The condition under which each measure counts (or adds money) for an event."""
    request = _is("requestmode", 1)
    billed_win = _is("iseffective", 1) & _is("isbilling", 1) & _is("iswin", 1)
    return {
        "raw_requests": request & _ge("processnode", 1),
        "valid_requests": request & _ge("processnode", 2),
        "ad_requests": request & _is("processnode", 3),
        "impressions": _is("requestmode", 2) & _is("iseffective", 1),
        "clicks": _is("requestmode", 3) & _is("iseffective", 1),
        "bids": _is("iseffective", 1) & _is("isbilling", 1) & _is("isbid", 1),
        "wins": billed_win & F.coalesce(F.col("adorderid") != 0, F.lit(False)),
        "ad_spend": billed_win,
        "ad_cost": billed_win,
    }


_MONEY_SOURCE = {"ad_spend": "winprice", "ad_cost": "adpayment"}


def measure_columns() -> list[Column]:
    """Per-event measure values: 0/1 longs for counts, price/1000 for money."""
    cond = measure_conditions()
    cols = [F.when(cond[m], F.lit(1)).otherwise(F.lit(0)).cast("long").alias(m) for m in COUNT_MEASURES]
    for m in MONEY_MEASURES:
        price = F.coalesce(F.col(_MONEY_SOURCE[m]), F.lit(0.0))
        cols.append((F.when(cond[m], price).otherwise(F.lit(0.0)) / 1000.0).alias(m))
    return cols


def measure_aggregates(divide: bool = True) -> list[Column]:
    """Aggregates of the nine measures; partial sums combine map-side.

    With `divide=False` the money columns stay in thousandths, for partial
    results that are summed again before `money_to_units`.
    """
    cond = measure_conditions()
    aggs = [F.count_if(cond[m]).cast("long").alias(m) for m in COUNT_MEASURES]
    for m in MONEY_MEASURES:
        price = F.coalesce(F.col(_MONEY_SOURCE[m]), F.lit(0.0))
        total = F.coalesce(F.sum(F.when(cond[m], price)), F.lit(0.0))
        aggs.append((total / 1000.0 if divide else total).alias(m))
    return aggs


def resum(divide: bool = True) -> list[Column]:
    """Sum partial measure rows again; money optionally converted from thousandths."""
    cols = [F.sum(m).cast("long").alias(m) for m in COUNT_MEASURES]
    cols += [(F.sum(m) / 1000.0 if divide else F.sum(m)).alias(m) for m in MONEY_MEASURES]
    return cols
