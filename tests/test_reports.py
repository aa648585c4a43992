"""Reports against plain SQL statements of the same questions over the same warehouse tables."""

import pytest

from emporium.operators import reports as R
from emporium.plans import warehouse as PW


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def views(spark, sf001):
    PW.dim_order(spark, sf001).createOrReplaceTempView("Dim_Order")
    PW.fact_payment(spark, sf001).createOrReplaceTempView("Fact_Payment")
    PW.fact_sales(spark, sf001).createOrReplaceTempView("Fact_SalesLineItem")
    return spark


def test_peak_season(views, sf001):
    got = R.peak_season(views.table("Dim_Order"))
    want = views.sql(R.PEAK_SEASON_SQL)
    assert _rows(got, ["Season", "TotalOrders"]) == _rows(want, ["Season", "TotalOrders"])
    counts = [r["TotalOrders"] for r in got.collect()]
    assert counts == sorted(counts, reverse=True)
    assert sum(counts) == views.table("Dim_Order").count()


def test_peak_month(views):
    got = R.peak_month(views.table("Dim_Order"))
    want = views.sql(R.PEAK_MONTH_SQL)
    assert _rows(got, ["MonthNumber", "TotalOrders"]) == _rows(want, ["MonthNumber", "TotalOrders"])
    names = {r["MonthNumber"]: r["MonthName"].strip() for r in got.collect()}
    assert names.get(1, "January") == "January" and names.get(12, "December") == "December"


def test_payment_share(views):
    got = R.payment_share(views.table("Fact_Payment"))
    want = views.sql(R.PAYMENT_SHARE_SQL)
    cols = ["PaymentType", "NumberOfPayments", "PercentageOfTotal"]
    assert _rows(got, cols) == _rows(want, cols)
    assert abs(float(sum(r["PercentageOfTotal"] for r in got.collect())) - 100) < 0.05
    assert got.schema["PercentageOfTotal"].dataType.simpleString() == "decimal(5,2)"


def test_seller_ranking(views):
    got = R.seller_ranking(views.table("Fact_SalesLineItem"))
    want = views.sql(R.SELLER_RANKING_SQL)
    cols = ["SellerID", "items", "orders", "revenue", "rank"]
    assert _rows(got, cols) == _rows(want, cols)
