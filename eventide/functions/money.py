"""Amount arithmetic and the bucketing rules of the purchase views."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket limits in rials; each limit is exclusive (a value equal to it falls below).
PREMIUM_HIGH = 10_000_000
PREMIUM_MEDIUM = 5_000_000
AMOUNT_HIGH = Decimal("5000000")
AMOUNT_MEDIUM = Decimal("1000000")
HIGH_VALUE_LIMIT = Decimal("1000000")


def revenue_per_unit(net: str = "net_amount", price: str = "product_price") -> Column:
    """``net / price`` truncated toward zero to cents, 0.00 unless ``price > 0``.

    ``div`` of the amount scaled to cents is an exact integral quotient, unlike
    a decimal division whose intermediate scale is rounded (2.00 / 3.00 gives
    0.66 and -2.00 / 3.00 gives -0.66). A ratio too large for ``DECIMAL(18,2)``
    (only possible with a near-zero price) is null rather than a failed job.
    """
    return F.expr(
        f"CAST(CASE WHEN `{price}` > 0 AND abs(`{net}`) < `{price}` * 10000000000000000 "
        f"THEN CAST((`{net}` * 100) div `{price}` AS DECIMAL(20, 0)) / 100 "
        f"WHEN `{price}` > 0 THEN NULL "
        f"ELSE 0 END AS DECIMAL(18, 2))"
    )


def high_value_flag(net: Column) -> Column:
    """1 when the net amount is above one million rials, else 0."""
    return F.when(net > F.lit(HIGH_VALUE_LIMIT), 1).otherwise(0).cast("int")


def premium_category(premium: Column) -> Column:
    """HIGH above ten million, MEDIUM above five million, else LOW."""
    return (
        F.when(premium > PREMIUM_HIGH, "HIGH")
        .when(premium > PREMIUM_MEDIUM, "MEDIUM")
        .otherwise("LOW")
    )


def amount_category(net: Column) -> Column:
    """HIGH_VALUE above five million, MEDIUM_VALUE above one million, else LOW_VALUE."""
    return (
        F.when(net > F.lit(AMOUNT_HIGH), "HIGH_VALUE")
        .when(net > F.lit(AMOUNT_MEDIUM), "MEDIUM_VALUE")
        .otherwise("LOW_VALUE")
    )
