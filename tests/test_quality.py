from datetime import datetime
from decimal import Decimal

from tests.comparison import assert_same_rows
from tests.shop import day
from tillbook import quality


def test_historic_price_check_uses_price_as_of_order_date(spark, shop):
    shop.product(1, price=12)
    shop.price_change(1, 10, day(0))
    shop.price_change(1, 12, day(5))
    pre_increase_id = shop.sale(10, day(4))
    mispriced_id = shop.sale(10, day(5), quantity=3)
    data_dir = shop.save()
    current_price_mismatches = quality.net_price_check(spark, data_dir).collect()
    assert {row.order_item_id for row in current_price_mismatches} == {
        pre_increase_id,
        mispriced_id,
    }
    assert_same_rows(
        quality.historic_price_check(spark, data_dir).collect(),
        [(mispriced_id, 1, 10, 12, -2, -6)],
    )


def test_every_line_is_stored_once_as_clean_or_quarantined(spark, shop, output):
    clean_id = shop.sale(1)
    duplicated_id = shop.line(order=1, copies=3)
    invalid_id = shop.line(
        order=None, product=99, price=-1, quantity=None, discount="0.351", copies=2
    )
    for _ in range(2):
        quarantined_df = quality.order_items_quarantine(spark, shop.save(), output)
    assert_same_rows(
        quarantined_df.collect(),
        [(invalid_id, None, 99, "order,product,quantity,price,discount", 2)],
    )
    stored_df = spark.read.parquet(f"{output}/judged_lines").select(
        "order_item_id", "verdict"
    )
    assert_same_rows(
        stored_df.collect(),
        [(clean_id, "clean"), (duplicated_id, "clean"), (invalid_id, "quarantine")],
    )


def test_misdated_orders_allows_delay_of_up_to_ninety_days(spark, shop):
    for order_date in (day(-91), day(-90), day(0), day(1)):
        shop.sale(5, order_date, at=datetime(2024, 1, 1, 23, 59))
    shop.order(None)
    misdated_df = quality.misdated_orders(spark, shop.save()).select(
        "order_id", "fault", "likely_date", "revenue"
    )
    assert_same_rows(
        misdated_df.collect(),
        [
            (1, "too_old", day(0), 5),
            (4, "future", day(0), 5),
            (5, "undated", day(0), 0),
        ],
    )


def test_duplicate_orders_ignores_line_ordering(spark, shop):
    original_id = shop.basket([1, 2, 2])
    reordered_id = shop.basket([2, 1, 2])
    shop.basket([1, 1, 2])
    shop.basket([1, 2, 2], customer=2)
    shop.basket([1, 2, 2], on=day(1))
    resent_line_order_id = shop.basket([1])
    shop.line(resent_line_order_id, product=2, copies=2)
    duplicates_df = quality.duplicate_orders(spark, shop.save()).select(
        "order_id", "duplicate_of", "n_lines", "total"
    )
    assert_same_rows(duplicates_df.collect(), [(reordered_id, original_id, 3, 30)])


def test_return_is_matched_to_latest_prior_purchase(spark, shop):
    for day_offset, price, quantity in [
        (0, 9, -1),
        (1, 9, 1),
        (2, 7, 1),
        (3, 9, -2),
        (4, 8, 1),
        (4, 8, -1),
    ]:
        shop.sale(price, day(day_offset), quantity=quantity)
    returns_df = quality.return_checks(spark, shop.save()).drop(
        "customer_id", "product_id"
    )
    expected = [
        (day(0), 1, Decimal(9), None, None, "no_purchase"),
        (day(3), 2, Decimal(18), day(2), Decimal(7), "over_refund"),
        (day(4), 1, Decimal(8), day(4), Decimal(8), "ok"),
    ]
    assert_same_rows(returns_df.collect(), expected)
