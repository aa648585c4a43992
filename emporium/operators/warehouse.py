"""Star-schema builds from stage-table rows: five dimensions, three facts, sessions.

Each builder takes the stage rows of the feeds it needs (the ``new`` lines of a
staging run, or a committed stage table) and returns the warehouse table.
Facts read stage tables only, never dimensions, so all builds are independent
plans; only the key checks join them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import calendar as cal
from emporium.functions import dates
from emporium.operators.lookup import rows_with
from emporium.operators.surrogate import dense_sequence

ORDER_DATES = ("order_date", "order_approved_date", "pickup_date", "delivered_date", "estimated_time_delivery")
# Dates whose days enter the calendar dimension; the estimated date does not.
CALENDAR_DATES = ("order_date", "order_approved_date", "pickup_date", "delivered_date")


def dim_user(stage_user: DataFrame) -> DataFrame:
    """Shoppers with city and state upper-cased.

    The stage holds one line per user_name, so rows are already distinct and
    no extra shuffle is spent on a DISTINCT.
    """
    return stage_user.select(
        F.col("user_name").alias("UserID"),
        F.upper("customer_city").alias("UserCity"),
        F.upper("customer_state").alias("UserState"),
        F.col("customer_zip_code").alias("UserZIPCode"),
    )


def dim_seller(stage_seller: DataFrame) -> DataFrame:
    """Merchants with city and state upper-cased (stage keys are unique)."""
    return stage_seller.select(
        F.col("seller_id").alias("SellerID"),
        F.upper("seller_city").alias("SellerCity"),
        F.upper("seller_state").alias("SellerState"),
        F.col("seller_zip_code").alias("SellerZIPCode"),
    )


def dim_product(stage_product: DataFrame, corrected: bool = False) -> DataFrame:
    """Catalogue; a null category becomes 'N/A' (also a blank one when ``corrected``)."""
    cat = F.col("product_category")
    missing = cat.isNull()
    if corrected:
        missing = missing | (F.trim(cat) == "")
    return stage_product.select(
        F.col("product_id").alias("ProductID"),
        F.when(missing, F.lit("N/A")).otherwise(cat).alias("ProductCategory"),
        F.col("product_name_length").alias("ProductNameLength"),
        F.col("product_description_length").alias("ProductDescriptionLength"),
        F.col("product_photos_qty").alias("ProductPhotosQty"),
        F.col("product_weight_g").alias("ProductWeight_g"),
        F.col("product_length_cm").alias("ProductLength_cm"),
        F.col("product_height_cm").alias("ProductHeight_cm"),
        F.col("product_width_cm").alias("ProductWidth_cm"),
    )


def dim_order(stage_order: DataFrame, corrected: bool = False) -> DataFrame:
    """Orders whose order date counts, with all five dates as timestamps.

    UserID stays null unless ``corrected``, which fills it from user_name.
    """
    user = F.col("user_name") if corrected else F.lit(None).cast("string")
    return stage_order.select(
        F.col("order_id").alias("OrderID"),
        user.alias("UserID"),
        F.col("order_status").alias("OrderStatus"),
        dates.parse_us_datetime(F.col("order_date")).alias("OrderDate"),
        dates.parse_us_datetime(F.col("order_approved_date")).alias("OrderApprovedDate"),
        dates.parse_us_datetime(F.col("pickup_date")).alias("PickupDate"),
        dates.parse_us_datetime(F.col("delivered_date")).alias("DeliveredDate"),
        dates.parse_us_datetime(F.col("estimated_time_delivery")).alias("EstimatedTimeDelivery"),
    ).where(F.col("OrderDate").isNotNull())


def calendar_rows(days: DataFrame, day: str = "FullDate") -> DataFrame:
    d = F.col(day)
    return days.select(
        cal.time_key(d).alias("TimeKey"),
        d.alias("FullDate"),
        F.year(d).cast("int").alias("Year"),
        F.quarter(d).cast("int").alias("Quarter"),
        F.month(d).cast("int").alias("Month"),
        F.dayofmonth(d).cast("int").alias("Day"),
        cal.day_of_week(d).cast("int").alias("DayOfWeek"),
    )


def dim_time(stage_order: DataFrame) -> DataFrame:
    """One row per calendar day seen in an order, approval, pickup or delivery date.

    One scan: the four dates become an array, exploded, and the distinct days
    are partially aggregated before the (tiny) shuffle.
    """
    days = F.array(*[dates.parse_us_datetime(F.col(c)).cast("date") for c in CALENDAR_DATES])
    seen = (
        stage_order.select(F.explode(days).alias("FullDate"))
        .where(F.col("FullDate").isNotNull())
        .distinct()
    )
    return calendar_rows(seen)


def _counting_orders(stage_order: DataFrame) -> DataFrame:
    return stage_order.select(
        F.col("order_id").alias("_oid"),
        F.col("user_name").alias("UserID"),
        cal.time_key(dates.parse_us_datetime(F.col("order_date"))).alias("TimeKey"),
    ).where(F.col("TimeKey").isNotNull())


def fact_sales(stage_item: DataFrame, stage_order: DataFrame) -> DataFrame:
    """One row per staged item whose staged order has a counting order date.

    The order date is parsed once, on the order side, before the join.  Both
    sides grow with the data, so the join is left to the planner (sort-merge,
    or a broadcast when adaptive execution measures a small side).  Prices are
    the staged integers (``corrected`` stage rows carry exact decimals).
    """
    orders = _counting_orders(stage_order)
    return stage_item.join(orders, stage_item["order_id"] == orders["_oid"], "inner").select(
        F.col("order_id").alias("OrderID"),
        F.col("product_id").alias("ProductID"),
        F.col("order_item_id").alias("LineItemNumber"),
        F.col("UserID"),
        F.col("seller_id").alias("SellerID"),
        F.col("TimeKey"),
        F.col("price").try_cast("decimal(10,2)").alias("Price"),
        F.col("shipping_cost").try_cast("decimal(10,2)").alias("ShippingCost"),
    )


def items_without_order(stage_item: DataFrame, stage_order: DataFrame) -> DataFrame:
    """Staged items whose order is not staged yet.

    Only order ids are moved to find the missing orders; whole items are not.
    """
    missing = stage_item.select("order_id").distinct().join(stage_order.select("order_id"), "order_id", "left_anti")
    return rows_with(stage_item, missing, "order_id").select(stage_item.columns)


def fact_payment(stage_payment: DataFrame) -> DataFrame:
    """Every staged payment with PaymentID 1..N in (order_id, payment_sequential) order."""
    return numbered_payments(payment_rows(stage_payment))


def numbered_payments(payments: DataFrame) -> DataFrame:
    """The rows of the payment fact with their gap-free PaymentID."""
    numbered = dense_sequence(payments, ["OrderID", "PaymentSequential"], "PaymentID")
    return numbered.select(F.col("PaymentID").cast("int").alias("PaymentID"), *payments.columns)


def payment_rows(stage_payment: DataFrame) -> DataFrame:
    """The payment fact without its PaymentID."""
    return stage_payment.select(
        F.col("order_id").alias("OrderID"),
        F.col("payment_sequential").alias("PaymentSequential"),
        F.translate(F.col("payment_type"), "_", " ").alias("PaymentType"),
        F.col("payment_installments").alias("PaymentInstallments"),
        F.col("payment_value").alias("PaymentValue"),
    )


def fact_feedback(stage_feedback: DataFrame) -> DataFrame:
    """Feedback whose sent and answer dates are both real ISO times."""
    return stage_feedback.select(
        F.col("feedback_id").alias("FeedbackID"),
        F.col("order_id").alias("OrderID"),
        F.col("feedback_score").alias("FeedbackScore"),
        dates.parse_iso_datetime(F.col("feedback_form_sent_date")).alias("FeedbackFormSentDate"),
        dates.parse_iso_datetime(F.col("feedback_answer_date")).alias("FeedbackAnswerDate"),
    ).where(F.col("FeedbackFormSentDate").isNotNull() & F.col("FeedbackAnswerDate").isNotNull())


SESSION_COLUMNS = (
    "Administrative", "Administrative_Duration", "Informational", "Informational_Duration",
    "ProductRelated", "ProductRelated_Duration", "BounceRates", "ExitRates", "PageValues",
    "SpecialDay", "Month", "OperatingSystems", "Browser", "Region", "TrafficType",
    "VisitorType", "Weekend", "Revenue",
)


def dim_sessions(stage_sessions: DataFrame) -> DataFrame:
    """Plain copy of the staged sessions with their audit columns."""
    return stage_sessions.select("event_id", *SESSION_COLUMNS, "md5_hash", "dv_load_timestamp")
