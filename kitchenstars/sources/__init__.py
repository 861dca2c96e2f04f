"""Readers for order lines, reviews and their loosely typed exports."""

from kitchenstars.sources.exports import cast_export_lines
from kitchenstars.sources.folders import (
    scan_orders_history,
    scan_orders_incremental,
    scan_reviews_history,
    scan_reviews_incremental,
)

__all__ = [
    "cast_export_lines",
    "scan_orders_history",
    "scan_orders_incremental",
    "scan_reviews_history",
    "scan_reviews_incremental",
]
