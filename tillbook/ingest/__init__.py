"""Loading and profiling the CSV files that the stores upload."""

from tillbook.ingest.absorbing import absorb_uploaded_sales
from tillbook.ingest.loading import (
    load_customers_csv,
    load_order_items_csv,
    load_orders_csv,
    load_products_csv,
    load_stores_csv,
)
from tillbook.ingest.profiling import csv_schema_inference, feed_file_manifest

__all__ = [
    "absorb_uploaded_sales",
    "csv_schema_inference",
    "feed_file_manifest",
    "load_customers_csv",
    "load_order_items_csv",
    "load_orders_csv",
    "load_products_csv",
    "load_stores_csv",
]
