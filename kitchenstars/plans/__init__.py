"""The refresh job that builds and writes the three rating fact tables, and its individual steps."""

from kitchenstars.plans.catch_up import refresh_scheduled_runs
from kitchenstars.plans.drill import refresh_facts_restart
from kitchenstars.plans.exports import refresh_from_exports
from kitchenstars.plans.facts import (
    enrich_slot_features,
    fact_option_scores,
    fact_product_scores,
    fact_slot_scores,
)
from kitchenstars.plans.requests import refresh_request_plan
from kitchenstars.plans.steps import (
    agg_option_scores,
    agg_product_scores,
    agg_product_totals,
    agg_slot_orders,
    agg_slot_scores,
    cast_fact_types,
    distinct_order_options,
    distinct_order_products,
    distinct_order_scores,
    drop_null_keys,
    drop_topping_columns,
    filter_eligible_products,
    filter_product_lines,
    join_counts_scores,
    join_orders_reviews,
    normalize_options,
    order_date,
    order_hour,
    project_reviews,
    refresh_cutoff,
    review_coefficient,
    row_sum_scores,
    semi_join_products,
    slot_time,
    slot_weektime,
    tag_app,
    weekday_name,
    weekend_flags,
    window_product_span,
)

__all__ = [
    "agg_option_scores",
    "agg_product_scores",
    "agg_product_totals",
    "agg_slot_orders",
    "agg_slot_scores",
    "cast_fact_types",
    "distinct_order_options",
    "distinct_order_products",
    "distinct_order_scores",
    "drop_null_keys",
    "drop_topping_columns",
    "enrich_slot_features",
    "fact_option_scores",
    "fact_product_scores",
    "fact_slot_scores",
    "filter_eligible_products",
    "filter_product_lines",
    "join_counts_scores",
    "join_orders_reviews",
    "normalize_options",
    "order_date",
    "order_hour",
    "project_reviews",
    "refresh_cutoff",
    "refresh_facts_restart",
    "refresh_from_exports",
    "refresh_request_plan",
    "refresh_scheduled_runs",
    "review_coefficient",
    "row_sum_scores",
    "semi_join_products",
    "slot_time",
    "slot_weektime",
    "tag_app",
    "weekday_name",
    "weekend_flags",
    "window_product_span",
]
