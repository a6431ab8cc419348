"""Purchase revenue in rials, whatever currency a payment was made in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import utc_month
from eventide.operators.dedup import latest_by_key
from eventide.operators.latest import with_latest
from eventide.schemas import PURCHASE_KEY

RIAL = "IRR"
#: An exact product of an amount and a rate.
EXACT = "decimal(37,4)"


def currency_code(currency: str) -> Column:
    return F.upper(F.trim(currency))


def in_rials(purchases: DataFrame, rates: DataFrame) -> DataFrame:
    """Purchases with ``amount_irr``: the net amount at the rate of the purchase time, null without a rate.

    Failed quotes (no positive rate) are ignored and the last correction of a
    quote holds. Rial payments need no rate and skip the lookup.
    """
    quotes = rates.where(F.col("rate_to_irr") > 0).select(
        currency_code("currency").alias("code"), "valid_from", "rate_to_irr", "rate_seq"
    )
    quotes = latest_by_key(quotes, ["code", "valid_from"], ["rate_seq"]).drop("rate_seq")
    coded = purchases.withColumn("code", currency_code("currency"))
    is_rial = F.col("code").eqNullSafe(RIAL)
    rial = coded.where(is_rial).withColumn("amount_irr", F.col("net_amount").cast(EXACT))
    foreign = with_latest(coded.where(~is_rial), "event_time", quotes, "valid_from", ["code"], "quote")
    foreign = foreign.withColumn("amount_irr", (F.col("net_amount") * F.col("quote.rate_to_irr")).cast(EXACT)).drop("quote")
    return rial.unionByName(foreign).drop("code")


def revenue_in_rials(purchases: DataFrame, rates: DataFrame) -> DataFrame:
    """Per channel, product and event month: purchases, those without a rate, and revenue in rials.

    Of the rows of one purchase key the one with the greatest rial amount
    counts; one without a rate counts only if there is no other.
    """
    counted = latest_by_key(in_rials(purchases, rates), list(PURCHASE_KEY), ["amount_irr"])
    return counted.groupBy("channel", "product_type", utc_month("event_time").alias("month")).agg(
        F.count("*").alias("purchase_count"),
        F.count_if(F.col("amount_irr").isNull()).alias("unconverted_count"),
        F.coalesce(F.sum("amount_irr"), F.lit(0)).cast("decimal(38,4)").alias("total_revenue_irr"),
    )
