"""Warehouse tables, checks and reports over a few made-up stage rows with known results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from emporium.functions import dates
from emporium.operators import checks as K
from emporium.operators import lookup
from emporium.operators import reports as R
from emporium.operators import warehouse as W
from emporium.plans.refresh import create_tables, stage_ddl
from emporium.session import work_folder
from emporium.specs import FEEDBACK, FEEDS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS, SESSIONS, USERS

GOOD, LATER = "3/7/2018 9:05", "12/31/2018 23:59"


def stage(spark, spec, columns, rows):
    """Stage rows with the given columns; all others are null."""
    given = spark.createDataFrame(rows, ", ".join(f"`{n}` {t}" for n, t in spec.stage_columns if n in columns))
    return given.selectExpr(*[n if n in columns else f"cast(null as {t}) as `{n}`" for n, t in spec.stage_columns])


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def orders(spark):
    columns = ["order_id", "user_name", "order_status", "order_date", "order_approved_date", "pickup_date", "delivered_date", "estimated_time_delivery"]
    return stage(spark, ORDERS, columns, [
        ("o1", "ann", "delivered", GOOD, "03/07/2018 09:05", "", "2/30/2018 3:04", LATER),
        ("o2", "bob", "shipped", "2018-03-07 09:05", None, "1/1/2019 0:00", None, None),
        ("o3", None, "created", LATER, "03/07/2018 09:05:41", "junk/3", None, None),
        ("o4", "ann", "created", None, None, None, None, None),
    ])


@pytest.fixture(scope="module")
def items(spark):
    return stage(spark, ORDER_ITEMS, ["order_id", "order_item_id", "product_id", "seller_id", "price", "shipping_cost"], [
        ("o1", 1, "p1", "s1", 58, 7), ("o1", 2, "p2", None, None, None), ("o2", 1, "p1", "s1", 5, 1), ("o3", 1, "p9", "", 10, None), ("lost", 1, "p1", "s1", 1, 1), ("O1", 1, "p1", "s1", 1, 1),
    ])


def test_orders_keep_the_dates_that_count(orders):
    good, later = datetime(2018, 3, 7, 9, 5), datetime(2018, 12, 31, 23, 59)
    assert found(W.dim_order(orders)) == [("o1", None, "delivered", good, good, None, None, later), ("o3", None, "created", later, None, None, None, None)]
    assert [r.UserID for r in W.dim_order(orders, corrected=True).orderBy("OrderID").collect()] == ["ann", None]


def test_calendar_has_every_day_seen(orders):
    assert found(W.dim_time(orders)) == [
        (20180307, date(2018, 3, 7), 2018, 1, 3, 7, 3), (20181231, date(2018, 12, 31), 2018, 4, 12, 31, 1), (20190101, date(2019, 1, 1), 2019, 1, 1, 1, 2),
    ]


def test_sales_need_an_order_with_a_date(items, orders):
    money = Decimal
    assert found(W.fact_sales(items, orders)) == [
        ("o1", "p1", 1, "ann", "s1", 20180307, money(58), money(7)), ("o1", "p2", 2, "ann", None, 20180307, None, None), ("o3", "p9", 1, None, "", 20181231, money(10), None),
    ]
    assert found(W.items_without_order(items, orders).select("order_id")) == [("O1",), ("lost",)]
    assert found(K.orphan_items(items, orders)) == [("O1", 1, "no_order"), ("lost", 1, "no_order"), ("o2", 1, "bad_order_date")]


def test_people_products_payments_and_feedback(spark):
    users = stage(spark, USERS, ["user_name", "customer_zip_code", "customer_city", "customer_state"], [("u", "0123", " são paulo", "sp"), ("v", None, None, "")])
    assert found(W.dim_user(users)) == [("u", " SÃO PAULO", "SP", "0123"), ("v", None, "", None)]
    sellers = stage(spark, SELLERS, ["seller_id", "seller_city", "seller_state"], [("s", "rio", "rj")])
    assert found(W.dim_seller(sellers)) == [("s", "RIO", "RJ", None)]
    products = stage(spark, PRODUCTS, ["product_id", "product_category", "product_weight_g"], [("p1", None, 5), ("p2", "", None), ("p3", " ", None), ("p4", "toys", 1)])
    category = lambda corrected: [r.ProductCategory for r in W.dim_product(products, corrected).orderBy("ProductID").collect()]
    assert category(False) == ["N/A", "", " ", "toys"] and category(True) == ["N/A", "N/A", "N/A", "toys"]
    payments = stage(spark, PAYMENTS, ["order_id", "payment_sequential", "payment_type", "payment_value"], [("b", 1, "not_de_fined", 3), ("a", 10, None, None), ("a", 2, "boleto", 4), ("B", 1, "x_", 1)])
    assert found(W.fact_payment(payments)) == [(1, "B", 1, "x ", None, 1), (2, "a", 2, "boleto", None, 4), (3, "a", 10, None, None, None), (4, "b", 1, "not de fined", None, 3)]
    sent, answer = "2018-03-07 09:05:41", "2018-03-08 00:00:00"
    rows = [("f1", "o", 5, sent, answer), ("f2", "o", 5, sent, ""), ("f3", "o", 1, "2018-02-30 09:05:41", answer), ("f4", "o", 1, sent + ".5", answer), ("f5", "o", 1, sent, "2018-3-8 0:00:00")]
    feedback = stage(spark, FEEDBACK, ["feedback_id", "order_id", "feedback_score", "feedback_form_sent_date", "feedback_answer_date"], rows)
    assert found(W.fact_feedback(feedback)) == [("f1", "o", 5, datetime(2018, 3, 7, 9, 5, 41), datetime(2018, 3, 8))]
    sessions = stage(spark, SESSIONS, ["event_id", "Month", "Revenue"], [("e", "May", "TRUE")])
    assert sorted(W.dim_sessions(sessions).columns) == sorted(sessions.columns) and found(W.dim_sessions(sessions).select("event_id", "Month", "Revenue")) == [("e", "May", "TRUE")]


def test_dates_of_other_shapes_do_not_count(spark):
    texts = ["3/7/2018 9:05", "03/07/2018 9:05", "3/7/2018 9:05 ", "3/7/2018 9:5", "3/7/18 9:05", "13/7/2018 9:05", "2/29/2018 9:05", "2/29/2016 24:00", "2/29/2016 23:59", "1/1/0000 0:00", "1/1/0001 0:00", "/", "", "3/7/2018 9:05\n", "2018-03-07 9:05/"]
    column = lambda df: dates.parse_us_datetime(df["value"])
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    assert [r[0] for r in df.where(column(df).isNotNull()).collect()] == ["3/7/2018 9:05", "03/07/2018 9:05", "2/29/2016 23:59", "1/1/0001 0:00"]
    outcomes = [r[0] for r in df.select(dates.date_outcome(df["value"], "us")).collect()]
    assert outcomes == ["valid", "valid", "other", "other", "other", "impossible", "impossible", "impossible", "valid", "impossible", "valid", "other", "blank", "other", "other"]


@pytest.fixture(scope="module")
def star(spark, items, orders):
    dims = {
        "order": W.dim_order(orders), "time": W.dim_time(orders),
        "product": W.dim_product(stage(spark, PRODUCTS, ["product_id", "product_category"], [("p1", "toys"), ("p2", None)])),
        "user": W.dim_user(stage(spark, USERS, ["user_name", "customer_state"], [("ann", "sp"), ("ann", "sp")])),
        "seller": W.dim_seller(stage(spark, SELLERS, ["seller_id"], [("s1",)])),
    }
    return W.fact_sales(items, orders), dims


def test_missing_references(star):
    sales, dims = star
    assert found(K.foreign_key_violations(sales, dims)) == [("o3", 1, "product", "p9"), ("o3", 1, "seller", "")]
    assert found(K.foreign_key_violations(sales.where("OrderID = 'o1'"), {**dims, "time": dims["time"].limit(0)})) == [("o1", 1, "time", "20180307"), ("o1", 2, "time", "20180307")]
    assert K.key_violation_count(dims["user"], ["UserID"]).first()[0] == 2


@pytest.fixture
def no_small_tables(spark):
    """Every table counts as too large for the planner to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_faults_are_found_without_moving_whole_rows(spark, items, orders, monkeypatch, no_small_tables):
    keys = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 1), ("b", None), ("", 1)], "k string, n int")
    late = orders.where("order_id <> 'o1'")
    for few in (lookup.FEW_VALUES, 0):  # faults that each task gets, and faults that are too many for that
        monkeypatch.setattr(lookup, "FEW_VALUES", few)
        waiting = W.items_without_order(items, late)
        assert found(waiting) == found(items.join(late, "order_id", "left_anti").select(items.columns))
        assert waiting.count() > 0
        assert K.key_violation_count(keys, ["k", "n"]).first()[0] == 5
        assert K.key_violation_count(keys.limit(0), ["k", "n"]).first()[0] == 0
        assert ("hashpartitioning" in waiting._jdf.queryExecution().executedPlan().toString()) == (few == 0)


def test_values_beyond_their_limits(spark):
    rows = [(1, 1, datetime(2018, 1, 1), "x" * 33, "3000000000", None), (1, 2, datetime(2018, 1, 1), "x" * 32, "n/a", "12")]
    lines = spark.createDataFrame(rows, "batch_id long, line_no long, landed_at timestamp_ntz, order_id string, payment_value string, payment_installments string")
    assert [(r.line_no, r.column_name, r.problem, r.length) for r in K.column_limit_violations(lines, PAYMENTS).orderBy("column_name").collect()] == [(1, "order_id", "too_long", 33), (1, "payment_value", "out_of_range", 10)]


def test_sales_reports(star):
    sales, dims = star
    assert found(R.top_categories(sales, dims["product"])) == [("N/A", 1, Decimal("0.00"), 1), ("toys", 1, Decimal("58.00"), 2)]
    assert found(R.category_seasonality(sales, dims["product"], dims["time"])) == [("N/A", "Spring", 1, 1.0), ("toys", "Spring", 1, 1.0)]
    assert found(R.orders_by_hour(dims["order"])) == [(23, 1, False), (9, 1, False)]
    assert found(R.sales_slice(sales, dims["time"], dims["user"].distinct())) == [(2018, "SP", 2, 1, Decimal("58.00"), Decimal("7.00")), (2018, None, 1, 1, Decimal("10.00"), Decimal("0.00"))]
    assert found(R.label_sort_order(dims["order"])) == [("month", "December ", 12), ("month", "March    ", 3), ("season", "Spring", 2), ("season", "Winter", 1)]
    assert [tuple(r) for r in R.peak_month(dims["order"]).collect()] == [(3, "March    ", 1), (12, "December ", 1)]


def test_create_tables_keeps_what_is_there(spark, odd):
    root = work_folder(spark, "tables")
    first = found(create_tables(spark, odd, root))
    assert len({r[0] for r in first}) == 2 * len(FEEDS) + 9
    assert ("Fact_SalesLineItem", "Price", 7, "decimal(10,2)", False) in first and ("order_item_duplicate_archive", "dv_load_timestamp", 9, "timestamp_ntz", True) in first
    stage(spark, USERS, ["user_name"], [("kept",)]).write.mode("append").parquet(f"{root}/user")
    assert found(create_tables(spark, odd, root)) == first
    assert [r.user_name for r in spark.read.parquet(f"{root}/user").collect()] == ["kept"]
