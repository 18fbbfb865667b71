"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, when

from cartflow.functions.fields import ColumnOrName, column
from cartflow.functions.scoring import is_hot, is_vip
from cartflow.rules import SEGMENTS, VIP, Segments, VipRule

# Much finer than a cent, but coarse enough to remove floating-point error from summation order.
_SUM_PLACES = 6


def round_amount(total: Column) -> Column:
    """Cast a monetary total to double, round off floating-point error and replace null with 0."""
    return coalesce(F.round(total.cast("double"), _SUM_PLACES), lit(0.0))


def money_sum(
    amount: ColumnOrName = "total_cart_value", where: Column | None = None
) -> Column:
    """Sum the non-null amounts in matching rows, returning 0 if there are none."""
    return round_amount(F.sum(amount if where is None else when(where, column(amount))))


def count_sum(count: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the partial counts in matching rows, returning 0 if there are none."""
    return coalesce(
        F.sum(count if where is None else when(where, column(count))), lit(0)
    )


def revenue_measures(segments: Segments = SEGMENTS) -> list[Column]:
    """Return the ``revenue_at_risk`` and ``recoverable_revenue`` aggregates for scored carts."""
    return [
        money_sum().alias("revenue_at_risk"),
        money_sum(where=is_hot(segments=segments)).alias("recoverable_revenue"),
    ]


def vip_measures(rule: VipRule = VIP) -> list[Column]:
    """Return the ``vip_carts`` and ``vip_value`` aggregates for scored carts."""
    condition = is_vip(rule)
    return [
        count_if(condition).alias("vip_carts"),
        money_sum(where=condition).alias("vip_value"),
    ]
