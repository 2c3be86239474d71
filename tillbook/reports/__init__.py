"""Read-only reports. Each takes a SparkSession and a data directory and returns a DataFrame."""

from tillbook.reports.baskets import (
    basket_pair_rules,
    frequent_itemsets,
    product_affinity_groups,
    product_copurchase_rank,
)
from tillbook.reports.customers import (
    active_customers_30d,
    customer_city_flows,
    customer_rfm_scores,
    monthly_customer_movement,
    repurchase_intervals,
    signup_cohort_retention,
)
from tillbook.reports.estimates import (
    approx_heavy_products,
    approx_line_amount_quantiles,
    approx_store_overlap,
    approx_unique_customers,
)
from tillbook.reports.kpis import (
    category_growth,
    monthly_kpis_by_category,
    monthly_kpis_by_official_category,
    monthly_kpis_by_product,
    revenue_bridge,
    sales_cube,
)
from tillbook.reports.orders import order_audit_sample, order_totals, ticket_percentiles
from tillbook.reports.outliers import (
    daily_store_sales,
    outlier_day_drivers,
    outliers_calendar_30d,
    outliers_daily_store,
    outliers_robust_weekday,
    outliers_simulated_store,
    product_demand_spikes,
    store_baseline_clipped,
)
from tillbook.reports.pricing import (
    discount_band_sales,
    markdown_at_historic_prices,
    price_change_impact,
)
from tillbook.reports.products import (
    daily_product_rank,
    daily_product_totals,
    dormant_products,
    product_abc_classes,
    suspected_stockouts,
    top_product_streaks,
    top_products_by_store_category,
    top_products_daily,
    top_products_daily_exact10,
)
from tillbook.reports.stores import (
    like_for_like_sales,
    payment_mix_by_store,
    store_assortment_gaps,
    store_monthly_scorecard,
    store_sales_gaps,
    store_sales_seasonality,
)

__all__ = [
    "active_customers_30d",
    "approx_heavy_products",
    "approx_line_amount_quantiles",
    "approx_store_overlap",
    "approx_unique_customers",
    "basket_pair_rules",
    "category_growth",
    "customer_city_flows",
    "customer_rfm_scores",
    "daily_product_rank",
    "daily_product_totals",
    "daily_store_sales",
    "discount_band_sales",
    "dormant_products",
    "frequent_itemsets",
    "like_for_like_sales",
    "markdown_at_historic_prices",
    "monthly_customer_movement",
    "monthly_kpis_by_category",
    "monthly_kpis_by_official_category",
    "monthly_kpis_by_product",
    "order_audit_sample",
    "order_totals",
    "outlier_day_drivers",
    "outliers_calendar_30d",
    "outliers_daily_store",
    "outliers_robust_weekday",
    "outliers_simulated_store",
    "payment_mix_by_store",
    "price_change_impact",
    "product_abc_classes",
    "product_affinity_groups",
    "product_copurchase_rank",
    "product_demand_spikes",
    "repurchase_intervals",
    "revenue_bridge",
    "sales_cube",
    "signup_cohort_retention",
    "store_assortment_gaps",
    "store_baseline_clipped",
    "store_monthly_scorecard",
    "store_sales_gaps",
    "store_sales_seasonality",
    "suspected_stockouts",
    "ticket_percentiles",
    "top_product_streaks",
    "top_products_by_store_category",
    "top_products_daily",
    "top_products_daily_exact10",
]
