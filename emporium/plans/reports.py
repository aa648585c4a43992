"""Report jobs: stage the feeds they need, build the warehouse tables, aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import reports as R
from emporium.plans import warehouse as PW
from emporium.plans.staging import staged
from emporium.specs import ORDER_ITEMS, ORDERS, PAYMENTS, SESSIONS


def peak_season(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders per season over all years and statuses, busiest first."""
    return R.peak_season(PW.dim_order(spark, feed_dir))


def peak_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders per calendar month with years pooled, busiest first."""
    return R.peak_month(PW.dim_order(spark, feed_dir))


def payment_share(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Payment rows per type with their percentage of all payment rows."""
    return R.payment_share(PW.fact_payment(spark, feed_dir))


def top_categories(spark: SparkSession, feed_dir: str, k: int = 10) -> DataFrame:
    """The k product categories with the most sales lines."""
    return R.top_categories(PW.fact_sales(spark, feed_dir), PW.dim_product(spark, feed_dir), k)


def category_seasonality(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each category's sales lines by season and their share of the category."""
    return R.category_seasonality(
        PW.fact_sales(spark, feed_dir), PW.dim_product(spark, feed_dir), PW.dim_time(spark, feed_dir)
    )


def orders_by_hour(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders per hour of day, with 10:00-21:59 flagged as peak."""
    return R.orders_by_hour(PW.dim_order(spark, feed_dir))


def sales_slice(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales measures by year and the buyer's state."""
    return R.sales_slice(PW.fact_sales(spark, feed_dir), PW.dim_time(spark, feed_dir), PW.dim_user(spark, feed_dir))


def label_sort_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calendar sort keys for the season and month labels of orders."""
    return R.label_sort_order(PW.dim_order(spark, feed_dir))


def monthly_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders, lines, revenue and shipping per year and month."""
    return R.monthly_sales(PW.fact_sales(spark, feed_dir), PW.dim_time(spark, feed_dir))


def orders_per_day(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders placed on each day of the calendar dimension, zero included."""
    return R.orders_per_day(PW.dim_time(spark, feed_dir), PW.dim_order(spark, feed_dir))


def delivery_lateness(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Delivered and late orders and mean days to deliver, per order month."""
    return R.delivery_lateness(PW.dim_order(spark, feed_dir))


def seller_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every seller ranked by revenue, with item and order counts."""
    return R.seller_ranking(PW.fact_sales(spark, feed_dir))


def state_flows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales lines and revenue from seller state to buyer state."""
    return R.state_flows(PW.fact_sales(spark, feed_dir), PW.dim_user(spark, feed_dir), PW.dim_seller(spark, feed_dir))


def feedback_by_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean feedback score of orders that contain each category."""
    return R.feedback_by_category(
        PW.fact_feedback(spark, feed_dir), PW.fact_sales(spark, feed_dir), PW.dim_product(spark, feed_dir)
    )


def installments_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Payments per type and installment count, with total and mean value."""
    return R.installments_profile(PW.fact_payment(spark, feed_dir))


def order_status_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders per status with each status's share."""
    return R.order_status_summary(PW.dim_order(spark, feed_dir))


def payment_mix_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of each payment type per month of the order date."""
    return R.payment_mix_by_month(PW.fact_payment(spark, feed_dir), PW.dim_order(spark, feed_dir))


def feedback_response_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean hours from form sent to answer, per score."""
    return R.feedback_response_time(PW.fact_feedback(spark, feed_dir))


def seller_delivery_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per seller, delivered orders and the share that arrived late."""
    return R.seller_delivery_performance(PW.fact_sales(spark, feed_dir), PW.dim_order(spark, feed_dir))


def session_conversion(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of staged sessions ending in a purchase, per month label and visitor type."""
    return R.session_conversion(staged(spark, feed_dir, SESSIONS))


def repeat_buyers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Shoppers with at least two orders, with first and last order times."""
    return R.repeat_buyers(staged(spark, feed_dir, ORDERS))


def order_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each order's item and shipping total against its payments total."""
    return R.order_reconciliation(staged(spark, feed_dir, ORDER_ITEMS), staged(spark, feed_dir, PAYMENTS))
