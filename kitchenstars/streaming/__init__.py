"""Structured Streaming jobs that incrementally update tables as files arrive."""

from kitchenstars.streaming.facts import (
    stream_option_fact,
    stream_product_gate,
    stream_slot_fact,
)
from kitchenstars.streaming.ingest import stream_review_ingest
from kitchenstars.streaming.monitors import (
    stream_branch_order_windows,
    stream_low_rating_alerts,
    stream_order_review_match,
)

__all__ = [
    "stream_branch_order_windows",
    "stream_low_rating_alerts",
    "stream_option_fact",
    "stream_order_review_match",
    "stream_product_gate",
    "stream_review_ingest",
    "stream_slot_fact",
]
