"""Forecasting, segmentation, recommendation and scoring models trained on sales data."""

from tillbook.models.anomalies import order_anomaly_scores
from tillbook.models.churn import customer_churn_scores
from tillbook.models.discounts import discount_response_model
from tillbook.models.forecast import store_sales_forecast
from tillbook.models.recommendations import product_recommendations
from tillbook.models.segments import customer_segments

__all__ = [
    "customer_churn_scores",
    "customer_segments",
    "discount_response_model",
    "order_anomaly_scores",
    "product_recommendations",
    "store_sales_forecast",
]
