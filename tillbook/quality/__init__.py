"""Data quality checks that find errors in the raw tables and measure their impact on the reports."""

from tillbook.quality.accounts import duplicate_customer_accounts
from tillbook.quality.lines import (
    historic_price_check,
    net_price_check,
    order_items_quarantine,
    revenue_arrival_curve,
    revenue_reconciliation,
)
from tillbook.quality.orders import duplicate_orders, misdated_orders, return_checks
from tillbook.quality.rules import feed_key_checks, feed_value_checks

__all__ = [
    "duplicate_customer_accounts",
    "duplicate_orders",
    "feed_key_checks",
    "feed_value_checks",
    "historic_price_check",
    "misdated_orders",
    "net_price_check",
    "order_items_quarantine",
    "return_checks",
    "revenue_arrival_curve",
    "revenue_reconciliation",
]
