"""Audit jobs that reconcile the fact tables and check the quality of their source data."""

from kitchenstars.audits.gate import (
    coeff_percentiles,
    gate_threshold_sweep,
    product_gate_drift,
    product_gate_stats,
)
from kitchenstars.audits.lines import (
    conflicting_order_headers,
    order_count_reconciliation,
    order_lines_quality,
)
from kitchenstars.audits.reviews import (
    orphan_reviews,
    review_flag_audit,
    support_rating_overlap,
    unmapped_option_tags,
)
from kitchenstars.audits.window import (
    late_review_loss,
    refresh_cutoff_audit,
    refresh_window_sweep,
)

__all__ = [
    "coeff_percentiles",
    "conflicting_order_headers",
    "gate_threshold_sweep",
    "late_review_loss",
    "order_count_reconciliation",
    "order_lines_quality",
    "orphan_reviews",
    "product_gate_drift",
    "product_gate_stats",
    "refresh_cutoff_audit",
    "refresh_window_sweep",
    "review_flag_audit",
    "support_rating_overlap",
    "unmapped_option_tags",
]
