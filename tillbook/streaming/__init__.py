"""Structured Streaming jobs that incrementally update tables as data arrives."""

from tillbook.streaming.arrivals import stream_arrival_monitor
from tillbook.streaming.corrections import stream_item_corrections
from tillbook.streaming.dedup import stream_item_dedup
from tillbook.streaming.landing import stream_csv_landing
from tillbook.streaming.live_reports import (
    stream_monthly_kpis,
    stream_outlier_alerts,
    stream_top_products,
)
from tillbook.streaming.matching import stream_order_item_match

__all__ = [
    "stream_arrival_monitor",
    "stream_csv_landing",
    "stream_item_corrections",
    "stream_item_dedup",
    "stream_monthly_kpis",
    "stream_order_item_match",
    "stream_outlier_alerts",
    "stream_top_products",
]
