"""DuckDB reference queries for the expected output of each stream once all input is processed."""

from kitchenstars.operators.sql import (
    join_lines_and_reviews,
    folded,
    orders,
    all_not_null,
    compute_product_totals,
)
from kitchenstars.plans.sql import FACT_OPTION_SCORES, FACT_SLOT_SCORES

_USABLE = f"{all_not_null('order_id, reviewed_at')} AND score BETWEEN 1 AND 5"

STREAM_SLOT_FACT = FACT_SLOT_SCORES
STREAM_OPTION_FACT = FACT_OPTION_SCORES
STREAM_PRODUCT_GATE = f"SELECT * EXCLUDE (kept) FROM {compute_product_totals(join_lines_and_reviews())} WHERE kept"

STREAM_REVIEW_INGEST = f"""
SELECT DISTINCT order_id, reviewed_at, rating_type, score, score_option, country, app,
    strftime(reviewed_at, '%Y-%m') AS year_month
FROM {folded()} WHERE {_USABLE}"""

STREAM_ORDER_REVIEW_MATCH = f"""
SELECT o.*, reviewed_at, score,
    (epoch_us(reviewed_at) - epoch_us(created_datetime)) // 1000000 AS delay_seconds
FROM {orders("branch_id, created_datetime")} o
LEFT JOIN (SELECT DISTINCT order_id, reviewed_at, score FROM reviews WHERE {_USABLE}) r
    ON r.order_id = o.order_id
    AND reviewed_at BETWEEN created_datetime AND created_datetime + INTERVAL 7 DAYS"""

STREAM_BRANCH_ORDER_WINDOWS = f"""
SELECT branch_id, window_start, count(DISTINCT order_id) AS n_orders,
    count(DISTINCT brand_id) AS n_brands
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTES, created_datetime) - to_minutes(unnest([0, 30]))
        AS window_start
    FROM order_lines WHERE type = 'product' AND {all_not_null("order_id, branch_id")})
GROUP BY ALL"""

STREAM_LOW_RATING_ALERTS = f"""
SELECT branch_id, reviewed_at::DATE AS review_date, count(DISTINCT order_id) AS n_rated,
    count(DISTINCT order_id) FILTER (score <= 2) AS n_low,
    min(reviewed_at) FILTER (score <= 2) AS first_low_at
FROM {orders("branch_id")} JOIN reviews USING (order_id) WHERE {_USABLE}
GROUP BY ALL HAVING n_low >= 2 AND 2 * n_low >= n_rated"""
