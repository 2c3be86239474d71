"""Multi-step batch jobs that write, publish or maintain tables."""

from tillbook.plans.audit import result_tables_audit, result_tables_reconciliation
from tillbook.plans.corrections import merge_item_corrections
from tillbook.plans.exports import raw_feed_export, sales_enriched
from tillbook.plans.incremental import monthly_kpis_incremental
from tillbook.plans.price_history import product_price_history
from tillbook.plans.releases import publish_results_after_stop, release_changes
from tillbook.plans.restatements import (
    monthly_kpis_restatement,
    outliers_restatement,
    top_products_restatement,
)

__all__ = [
    "merge_item_corrections",
    "monthly_kpis_incremental",
    "monthly_kpis_restatement",
    "outliers_restatement",
    "product_price_history",
    "publish_results_after_stop",
    "raw_feed_export",
    "release_changes",
    "result_tables_audit",
    "result_tables_reconciliation",
    "sales_enriched",
    "top_products_restatement",
]
