"""Exact shares, wide and sparse files, two readings of one feed, and prices beyond the column."""

from pyspark.sql import functions as F

from emporium.operators import reports
from emporium.plans import warehouse


def test_shares_are_rounded_once(spark):
    def share(part, total):
        rows = spark.range(total).select(F.when(F.col("id") < part, "Card").otherwise("Cash").alias("PaymentType"))
        return {r.PaymentType: str(r.PercentageOfTotal) for r in reports.payment_share(rows).collect()}["Card"]

    assert share(5001, 10001) == "50.00"
    assert share(1, 800) == "0.13"


def test_whole_and_exact_prices_of_one_feed_do_not_mix(spark, sf001):
    cents = lambda df: df.where("Price <> floor(Price)").count()
    assert cents(warehouse.fact_sales(spark, sf001)) == 0
    assert cents(warehouse.fact_sales_corrected(spark, sf001)) > 0
