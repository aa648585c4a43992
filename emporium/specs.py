"""Declared shapes of the eight marketplace feeds and their stage tables.

A feed spec is the single source of truth for a feed: its column names in
declared order, the type each text value is coerced to, the declared text
widths, the natural key, and whether over-wide text is cut (orders, order
items) or rejects the line (every other feed).  Staging, hashing, the
quarantine, the width checks and ``create_tables`` all read these specs, so a
feed is described once.
"""

from __future__ import annotations

from dataclasses import dataclass

TEXT = "text"
INT = "int"
DOUBLE = "double"
MONEY = "money"  # exact decimal(10,2), halves rounded away from zero

# Landing columns every feed table carries next to its data values.
LANDING_COLUMNS = ("batch_id", "line_no", "landed_at")


@dataclass(frozen=True)
class FeedColumn:
    name: str
    kind: str = TEXT
    width: int | None = None

    @property
    def spark_type(self) -> str:
        return {TEXT: "string", INT: "int", DOUBLE: "double", MONEY: "decimal(10,2)"}[self.kind]


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is staged.

    ``truncate`` cuts over-wide text to its width; otherwise over-wide text
    rejects the line.  ``hash_raw`` makes the change digest cover the raw
    texts instead of the cleaned values (sessions, which have no key and are
    compared as delivered).  ``generated_id`` names a column that is generated
    per staged line for feeds without a natural key.
    """

    feed: str
    stage_table: str
    columns: tuple[FeedColumn, ...]
    key: tuple[str, ...]
    truncate: bool = False
    hash_raw: bool = False
    generated_id: str | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> FeedColumn:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def archive_table(self) -> str:
        return f"{self.stage_table}_duplicate_archive"

    @property
    def key_has_number(self) -> bool:
        """Keys with a coerced part can collide only after cleaning ('1' and '1.0')."""
        return any(self.column(k).kind != TEXT for k in self.key)

    @property
    def stage_columns(self) -> list[tuple[str, str]]:
        cols = [(c.name, c.spark_type) for c in self.columns]
        if self.generated_id:
            cols = [(self.generated_id, "string")] + cols
        return cols + [("md5_hash", "string"), ("dv_load_timestamp", "timestamp_ntz")]


def _t(name: str, width: int) -> FeedColumn:
    return FeedColumn(name, TEXT, width)


def _i(name: str) -> FeedColumn:
    return FeedColumn(name, INT)


def _d(name: str) -> FeedColumn:
    return FeedColumn(name, DOUBLE)


USERS = FeedSpec(
    "user_feed",
    "user",
    (
        _t("user_name", 32),
        _t("customer_zip_code", 16),
        _t("customer_city", 64),
        _t("customer_state", 64),
    ),
    key=("user_name",),
)

SELLERS = FeedSpec(
    "seller_feed",
    "seller",
    (
        _t("seller_id", 32),
        _t("seller_zip_code", 16),
        _t("seller_city", 64),
        _t("seller_state", 64),
    ),
    key=("seller_id",),
)

PRODUCTS = FeedSpec(
    "product_feed",
    "product",
    (
        _t("product_id", 32),
        _t("product_category", 64),
        _i("product_name_length"),
        _i("product_description_length"),
        _i("product_photos_qty"),
        _i("product_weight_g"),
        _i("product_length_cm"),
        _i("product_height_cm"),
        _i("product_width_cm"),
    ),
    key=("product_id",),
)

ORDERS = FeedSpec(
    "order_feed",
    "order",
    (
        _t("order_id", 32),
        _t("user_name", 32),
        _t("order_status", 11),
        _t("order_date", 16),
        _t("order_approved_date", 16),
        _t("pickup_date", 16),
        _t("delivered_date", 16),
        _t("estimated_time_delivery", 16),
    ),
    key=("order_id",),
    truncate=True,
)

ORDER_ITEMS = FeedSpec(
    "order_item_feed",
    "order_item",
    (
        _t("order_id", 32),
        _i("order_item_id"),
        _t("product_id", 32),
        _t("seller_id", 32),
        _t("pickup_limit_date", 26),
        _i("price"),
        _i("shipping_cost"),
    ),
    key=("order_id", "order_item_id"),
    truncate=True,
)

# Order items with prices and shipping kept to the cent instead of truncated.
ORDER_ITEMS_EXACT = FeedSpec(
    "order_item_feed",
    "order_item",
    (
        _t("order_id", 32),
        _i("order_item_id"),
        _t("product_id", 32),
        _t("seller_id", 32),
        _t("pickup_limit_date", 26),
        FeedColumn("price", MONEY),
        FeedColumn("shipping_cost", MONEY),
    ),
    key=("order_id", "order_item_id"),
    truncate=True,
)

PAYMENTS = FeedSpec(
    "payment_feed",
    "payment",
    (
        _t("order_id", 32),
        _i("payment_sequential"),
        _t("payment_type", 32),
        _i("payment_installments"),
        _i("payment_value"),
    ),
    key=("order_id", "payment_sequential"),
)

FEEDBACK = FeedSpec(
    "feedback_feed",
    "feedback",
    (
        _t("feedback_id", 32),
        _t("order_id", 32),
        _i("feedback_score"),
        _t("feedback_form_sent_date", 26),
        _t("feedback_answer_date", 26),
    ),
    key=("feedback_id",),
)

SESSIONS = FeedSpec(
    "session_feed",
    "online_shoppers_intention",
    (
        _i("Administrative"),
        _d("Administrative_Duration"),
        _i("Informational"),
        _d("Informational_Duration"),
        _i("ProductRelated"),
        _d("ProductRelated_Duration"),
        _d("BounceRates"),
        _d("ExitRates"),
        _d("PageValues"),
        _d("SpecialDay"),
        _t("Month", 3),
        _i("OperatingSystems"),
        _i("Browser"),
        _i("Region"),
        _i("TrafficType"),
        _t("VisitorType", 32),
        _t("Weekend", 5),
        _t("Revenue", 5),
    ),
    key=(),
    hash_raw=True,
    generated_id="event_id",
)

FEEDS: dict[str, FeedSpec] = {
    s.feed: s for s in (USERS, SELLERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, FEEDBACK, SESSIONS)
}

KEYED_FEEDS = tuple(s for s in FEEDS.values() if s.key)
