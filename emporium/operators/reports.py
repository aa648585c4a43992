"""Report queries over the warehouse tables.

Each report is a small aggregate: a pruned scan, a partial aggregate, one
shuffle of partial rows and a final aggregate.  Shares over a whole table use
a window over the already-aggregated rows (a handful of groups), not a second
scan of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import calendar as cal
from emporium.functions import dates
from emporium.operators.surrogate import dense_sequence

MONEY_SUM = "decimal(20,2)"


def _money_total(c: str) -> F.Column:
    """Sum of a money column, nulls ignored, 0.00 when all are null."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def _share_of_all(count_col: str) -> F.Column:
    # Window over the grouped rows only: one row per group reaches this step.
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy())


def peak_season(dim_order: DataFrame) -> DataFrame:
    """Orders per season, all years and statuses pooled, busiest first."""
    return (
        dim_order.groupBy(cal.season_of(F.month("OrderDate")).alias("Season"))
        .agg(F.count(F.lit(1)).alias("TotalOrders"))
        .orderBy(F.desc("TotalOrders"), "Season")
    )


def peak_month(dim_order: DataFrame) -> DataFrame:
    """Orders per calendar month, years pooled, busiest first."""
    month = F.month("OrderDate").cast("int")
    return (
        dim_order.groupBy(month.alias("MonthNumber"))
        .agg(F.count(F.lit(1)).alias("TotalOrders"))
        .select("MonthNumber", cal.month_label(F.col("MonthNumber")).alias("MonthName"), "TotalOrders")
        .orderBy(F.desc("TotalOrders"), "MonthNumber")
    )


def payment_share(fact_payment: DataFrame) -> DataFrame:
    """Payment rows per type and their percentage of all rows, most used first.

    The percentage is computed in whole hundredths, so it is rounded only once,
    halves upwards.
    """
    grouped = fact_payment.groupBy("PaymentType").agg(F.count(F.lit(1)).alias("NumberOfPayments"))
    grouped = grouped.withColumn("_total", F.sum("NumberOfPayments").over(Window.partitionBy()))
    hundredths = F.expr("(NumberOfPayments * 20000 + _total) div (2 * _total)")
    return grouped.select(
        "PaymentType",
        "NumberOfPayments",
        (hundredths.cast("decimal(5,0)") / 100).cast("decimal(5,2)").alias("PercentageOfTotal"),
    ).orderBy(F.desc("NumberOfPayments"), "PaymentType")


def sales_with_category(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    products = dim_product.select(F.col("ProductID").alias("_pid"), F.col("ProductCategory").alias("category"))
    return fact_sales.join(products, fact_sales["ProductID"] == products["_pid"], "inner").drop("_pid")


def top_categories(fact_sales: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the most sales lines, with items and revenue."""
    grouped = sales_with_category(fact_sales, dim_product).groupBy("category").agg(
        F.count(F.lit(1)).alias("items"), _money_total("Price").alias("revenue")
    )
    # a top-k sort keeps k rows per partition (TakeOrderedAndProject); the
    # rank window then sees only those k rows
    top = grouped.orderBy(F.desc("items"), F.asc_nulls_first("category")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("items"), F.asc_nulls_first("category"))).cast("int")
    )
    return ranked.orderBy("rank")


def category_seasonality(fact_sales: DataFrame, dim_product: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Each category's sales lines by season and their share of the category."""
    days = dim_time.select(F.col("TimeKey").alias("_tk"), F.col("Month").alias("_month"))
    sales = sales_with_category(fact_sales, dim_product)
    joined = sales.join(days, sales["TimeKey"] == days["_tk"], "left")
    grouped = joined.groupBy("category", cal.season_of(F.col("_month")).alias("season")).agg(
        F.count(F.lit(1)).alias("items")
    )
    return grouped.withColumn(
        "share", F.col("items") / F.sum("items").over(Window.partitionBy("category"))
    )


def orders_by_hour(dim_order: DataFrame) -> DataFrame:
    hour = F.hour("OrderDate").cast("int")
    return (
        dim_order.groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("in_peak", F.col("hour").between(10, 21))
        .orderBy("hour")
    )


def sales_slice(fact_sales: DataFrame, dim_time: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Sales measures by year and the buyer's state."""
    days = dim_time.select(F.col("TimeKey").alias("_tk"), F.col("Year"))
    users = dim_user.select(F.col("UserID").alias("_uid"), F.col("UserState"))
    joined = fact_sales.join(days, fact_sales["TimeKey"] == days["_tk"], "left").join(
        users, F.col("UserID") == users["_uid"], "left"
    )
    return joined.groupBy("Year", "UserState").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("OrderID").alias("orders"),
        _money_total("Price").alias("revenue"),
        _money_total("ShippingCost").alias("shipping"),
    )


def label_sort_order(dim_order: DataFrame) -> DataFrame:
    """Calendar sort keys for the season and month labels that occur."""
    month = F.month("OrderDate")
    labels = dim_order.select(
        F.explode(
            F.array(
                F.struct(F.lit("season").alias("label_type"), cal.season_of(month).alias("label")),
                F.struct(F.lit("month").alias("label_type"), cal.month_label(month).alias("label")),
            )
        ).alias("l")
    ).select("l.*")
    labels = labels.where(F.col("label").isNotNull()).distinct()
    return labels.withColumn(
        "sort_key",
        F.when(F.col("label_type") == "season", cal.season_sort_key(F.col("label"))).otherwise(
            cal.month_sort_key(F.col("label"))
        ),
    ).orderBy("label_type", "sort_key")


def monthly_sales(fact_sales: DataFrame, dim_time: DataFrame) -> DataFrame:
    days = dim_time.select(F.col("TimeKey").alias("_tk"), "Year", "Month")
    joined = fact_sales.join(days, fact_sales["TimeKey"] == days["_tk"], "inner")
    return joined.groupBy("Year", "Month").agg(
        F.countDistinct("OrderID").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        _money_total("Price").alias("revenue"),
        _money_total("ShippingCost").alias("shipping"),
    )


def orders_per_day(dim_time: DataFrame, dim_order: DataFrame) -> DataFrame:
    per_day = dim_order.groupBy(F.col("OrderDate").cast("date").alias("_day")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    return dim_time.join(per_day, dim_time["FullDate"] == per_day["_day"], "left").select(
        "FullDate", "DayOfWeek", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")
    )


def delivery_lateness(dim_order: DataFrame) -> DataFrame:
    delivered = dim_order.where(F.col("DeliveredDate").isNotNull() & F.col("EstimatedTimeDelivery").isNotNull())
    minutes = F.timestamp_diff("MINUTE", F.col("OrderDate"), F.col("DeliveredDate"))
    return delivered.groupBy(
        F.year("OrderDate").cast("int").alias("year"), F.month("OrderDate").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count(F.when(F.col("DeliveredDate") > F.col("EstimatedTimeDelivery"), 1)).alias("late"),
        F.avg(minutes / 1440.0).alias("mean_days"),
    )


def seller_ranking(fact_sales: DataFrame) -> DataFrame:
    """Every seller ranked by revenue; ties share a rank.

    The rank is a global order over one row per seller (not per sale).
    """
    per_seller = fact_sales.where(F.col("SellerID").isNotNull()).groupBy("SellerID").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("OrderID").alias("orders"),
        _money_total("Price").alias("revenue"),
    )
    return ranked_by(per_seller, "revenue", "SellerID")


def ranked_by(rows: DataFrame, measure: str, tie_break: str) -> DataFrame:
    """Add ``rank``: 1 + the number of rows with a strictly greater ``measure``.

    A global rank without a single-partition window: rows are numbered in
    descending order by a range-partitioned sort (see ``dense_sequence``),
    and each measure value takes the lowest position among its rows, found by
    a partially aggregated ``min`` and joined back.
    """
    keyed = rows.withColumn("_desc", -F.col(measure))
    numbered = dense_sequence(keyed, ["_desc", tie_break], "_position")
    firsts = numbered.groupBy("_desc").agg(F.min("_position").alias("rank"))
    return numbered.join(firsts, "_desc", "inner").select(*rows.columns, F.col("rank").cast("int").alias("rank"))


def state_flows(fact_sales: DataFrame, dim_user: DataFrame, dim_seller: DataFrame) -> DataFrame:
    users = dim_user.select(F.col("UserID").alias("_uid"), F.col("UserState").alias("buyer_state"))
    sellers = dim_seller.select(F.col("SellerID").alias("_sid"), F.col("SellerState").alias("seller_state"))
    joined = fact_sales.join(users, fact_sales["UserID"] == users["_uid"], "left").join(
        sellers, F.col("SellerID") == sellers["_sid"], "left"
    )
    return joined.groupBy("seller_state", "buyer_state").agg(
        F.count(F.lit(1)).alias("items"), _money_total("Price").alias("revenue")
    )


def feedback_by_category(fact_feedback: DataFrame, fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Mean score of feedback whose order holds each category (each feedback once per category)."""
    order_cats = (
        sales_with_category(fact_sales, dim_product).select(F.col("OrderID").alias("_oid"), "category").distinct()
    )
    fb = fact_feedback.select("FeedbackID", "OrderID", "FeedbackScore")
    joined = fb.join(order_cats, fb["OrderID"] == order_cats["_oid"], "inner")
    # A feedback id may serve two orders: keep one row per (category, feedback, score).
    pairs = joined.select("category", "FeedbackID", "FeedbackScore").distinct()
    per_fb = pairs.groupBy("category", "FeedbackID").agg(F.avg("FeedbackScore").alias("_score"))
    return per_fb.groupBy("category").agg(
        F.count(F.lit(1)).alias("feedbacks"), F.avg("_score").alias("mean_score")
    )


def installments_profile(fact_payment: DataFrame) -> DataFrame:
    return fact_payment.groupBy("PaymentType", "PaymentInstallments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("PaymentValue"), F.lit(0)).cast("bigint").alias("total_value"),
        F.avg("PaymentValue").alias("mean_value"),
    )


def order_status_summary(dim_order: DataFrame) -> DataFrame:
    grouped = dim_order.groupBy("OrderStatus").agg(F.count(F.lit(1)).alias("orders"))
    return grouped.withColumn("share", _share_of_all("orders"))


def payment_mix_by_month(fact_payment: DataFrame, dim_order: DataFrame) -> DataFrame:
    orders = dim_order.select(
        F.col("OrderID").alias("_oid"),
        F.year("OrderDate").cast("int").alias("year"),
        F.month("OrderDate").cast("int").alias("month"),
    )
    joined = fact_payment.join(orders, fact_payment["OrderID"] == orders["_oid"], "inner")
    grouped = joined.groupBy("year", "month", "PaymentType").agg(F.count(F.lit(1)).alias("payments"))
    return grouped.withColumn(
        "share", F.col("payments") / F.sum("payments").over(Window.partitionBy("year", "month"))
    )


def feedback_response_time(fact_feedback: DataFrame) -> DataFrame:
    seconds = F.timestamp_diff("SECOND", F.col("FeedbackFormSentDate"), F.col("FeedbackAnswerDate"))
    return fact_feedback.groupBy("FeedbackScore").agg(
        F.count(F.lit(1)).alias("answers"), F.avg(seconds / 3600.0).alias("mean_hours")
    )


def seller_delivery_performance(fact_sales: DataFrame, dim_order: DataFrame) -> DataFrame:
    pairs = fact_sales.where(F.col("SellerID").isNotNull()).select("SellerID", F.col("OrderID").alias("_oid")).distinct()
    delivered = dim_order.where(
        F.col("DeliveredDate").isNotNull() & F.col("EstimatedTimeDelivery").isNotNull()
    ).select(
        F.col("OrderID"),
        (F.col("DeliveredDate") > F.col("EstimatedTimeDelivery")).alias("_late"),
    )
    joined = pairs.join(delivered, pairs["_oid"] == delivered["OrderID"], "inner")
    # An order id could appear twice in the dimension: count distinct orders.
    per = joined.groupBy("SellerID").agg(
        F.countDistinct("_oid").alias("delivered_orders"),
        F.countDistinct(F.when(F.col("_late"), F.col("_oid"))).alias("late_orders"),
    )
    return per.withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))


def session_conversion(stage_sessions: DataFrame) -> DataFrame:
    grouped = stage_sessions.groupBy("Month", "VisitorType").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("Revenue") == "TRUE", 1)).alias("purchases"),
    )
    return grouped.withColumn("rate", F.col("purchases") / F.col("sessions"))


def repeat_buyers(stage_order: DataFrame) -> DataFrame:
    counted = stage_order.where(
        dates.us_datetime_counts(F.col("order_date")) & F.col("user_name").isNotNull()
    ).select("user_name", dates.parse_us_datetime(F.col("order_date")).alias("_ts"))
    per = counted.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("_ts").alias("first_order"),
        F.max("_ts").alias("last_order"),
    )
    return per.where(F.col("orders") >= 2)


def order_reconciliation(stage_item: DataFrame, stage_payment: DataFrame) -> DataFrame:
    """Item plus shipping total against payment total per order.

    Both sides are aggregated per order before the full outer join, so the
    join sees one row per order on each side.
    """
    items = stage_item.groupBy(F.col("order_id").alias("_i")).agg(
        F.sum(F.coalesce("price", F.lit(0)).cast("bigint") + F.coalesce("shipping_cost", F.lit(0)).cast("bigint"))
        .alias("items_total")
    )
    paid = stage_payment.groupBy(F.col("order_id").alias("_p")).agg(
        F.sum(F.coalesce("payment_value", F.lit(0)).cast("bigint")).alias("paid_total")
    )
    joined = items.join(paid, items["_i"] == paid["_p"], "full_outer")
    return joined.select(
        F.coalesce("_i", "_p").alias("order_id"),
        F.col("items_total").cast("bigint").alias("items_total"),
        F.col("paid_total").cast("bigint").alias("paid_total"),
        F.coalesce(F.col("items_total") == F.col("paid_total"), F.lit(False)).alias("balanced"),
    )


# Plain SQL of the first reports over the warehouse tables, as an
# analyst would write it; the tests run it over the same tables and compare.
PEAK_SEASON_SQL = """
SELECT CASE WHEN month(OrderDate) IN (12, 1, 2) THEN 'Winter'
            WHEN month(OrderDate) IN (3, 4, 5) THEN 'Spring'
            WHEN month(OrderDate) IN (6, 7, 8) THEN 'Summer'
            ELSE 'Fall' END AS Season,
       count(*) AS TotalOrders
FROM Dim_Order
GROUP BY 1
ORDER BY TotalOrders DESC
"""

PEAK_MONTH_SQL = """
SELECT month(OrderDate) AS MonthNumber, count(*) AS TotalOrders
FROM Dim_Order
GROUP BY 1
ORDER BY TotalOrders DESC
"""

PAYMENT_SHARE_SQL = """
SELECT PaymentType,
       count(*) AS NumberOfPayments,
       CAST(round(CAST(count(*) AS DECIMAL(38, 10)) * 100
                  / CAST((SELECT count(*) FROM Fact_Payment) AS DECIMAL(38, 10)), 2) AS DECIMAL(5, 2))
         AS PercentageOfTotal
FROM Fact_Payment
GROUP BY PaymentType
ORDER BY NumberOfPayments DESC
"""

SELLER_RANKING_SQL = """
SELECT SellerID, count(*) AS items, count(DISTINCT OrderID) AS orders,
       CAST(coalesce(sum(Price), 0) AS DECIMAL(20, 2)) AS revenue,
       rank() OVER (ORDER BY coalesce(sum(Price), 0) DESC) AS rank
FROM Fact_SalesLineItem
WHERE SellerID IS NOT NULL
GROUP BY SellerID
"""
