"""Dashboard reports on orders and their ratings."""

from kitchenstars.reports.estimates import (
    distinct_orders_rollup,
    review_audit_sample,
    review_delay_quantiles,
)
from kitchenstars.reports.kitchens import kitchen_load_ratings, low_rating_streaks
from kitchenstars.reports.products import (
    frequent_products,
    product_launch_cohorts,
    product_pair_ratings,
    topping_ratings,
    worst_products_per_brand,
)
from kitchenstars.reports.slots import (
    dense_slot_calendar,
    rating_rollup_levels,
    week_weekend_rating_gap,
    weekday_slot_heatmap,
)
from kitchenstars.reports.tags import product_tag_lift, tag_pairs, top_complaint_tags
from kitchenstars.reports.trends import (
    branch_monthly_ranking,
    branch_rating_change_point,
    branch_rolling_rating,
    brand_rating_change_split,
    rating_anomaly_weeks,
)

__all__ = [
    "branch_monthly_ranking",
    "branch_rating_change_point",
    "branch_rolling_rating",
    "brand_rating_change_split",
    "dense_slot_calendar",
    "distinct_orders_rollup",
    "frequent_products",
    "kitchen_load_ratings",
    "low_rating_streaks",
    "product_launch_cohorts",
    "product_pair_ratings",
    "product_tag_lift",
    "rating_anomaly_weeks",
    "rating_rollup_levels",
    "review_audit_sample",
    "review_delay_quantiles",
    "tag_pairs",
    "top_complaint_tags",
    "topping_ratings",
    "week_weekend_rating_gap",
    "weekday_slot_heatmap",
    "worst_products_per_brand",
]
