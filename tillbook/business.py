"""Business constants for the retail chain, used as defaults by several jobs."""

from datetime import date, datetime
from decimal import Decimal

TRADING_START = date(2024, 1, 1)
REPORT_DAY = date(2025, 3, 31)
LATEST_MONTH_START = datetime(2025, 3, 1)

# Payment methods accepted at the point of sale.
PAYMENT_METHODS = ("card", "cash", "transfer", "bizum")

# Canonical spellings of the product categories.
CATEGORIES = (
    "Despensa",
    "Droguería",
    "Papelería",
    "Jardín",
    "Ferretería",
    "Óptica",
    "Calzado",
    "Música",
)

# Validation limits for orders.
MAX_DISCOUNT = Decimal("0.35")
MIN_LIST_PRICE = Decimal("1.00")
MAX_LINES_PER_ORDER = 6
