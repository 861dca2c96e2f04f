"""DuckDB reference queries for the output of the maintenance jobs."""

from __future__ import annotations

from kitchenstars.operators.sql import (
    DATE,
    DEFAULT_LINE_FILTER,
    DEFAULT_REVIEW_FILTER,
    PARTITION_DATE,
    MONTH,
    SELLER_COLUMNS,
    join_lines_and_reviews,
    aggregate_eligible_products,
    all_not_null,
    aggregate_by_slot,
)
from kitchenstars.plans.sql import REFRESH_FACTS_INCREMENTAL, union_facts_all_scopes


def _daily_counts(line_filter: str, load_no: int) -> str:
    return f"""(
    SELECT country, app, branch_id, {DATE} AS date, count(DISTINCT order_id) AS n_orders,
        {load_no} AS load_no
    FROM order_lines WHERE type = 'product' AND {all_not_null("order_id, branch_id")} AND {line_filter}
    GROUP BY ALL)"""


def _reloaded(batch_filter: str, keep_condition: str) -> str:
    return f"""
    WITH stored AS {_daily_counts(f"{PARTITION_DATE} < '2023-12-20'", 1)},
        batch AS {_daily_counts(f"{DEFAULT_LINE_FILTER} AND {batch_filter}", 2)}
    SELECT 'whole' AS mode, * FROM stored WHERE {keep_condition}
    UNION ALL SELECT 'whole', * FROM batch
    UNION ALL SELECT 'scoped', * FROM stored WHERE {keep_condition} OR NOT ({DEFAULT_LINE_FILTER})
    UNION ALL SELECT 'scoped', * FROM batch"""


SINK_REPLACE = _reloaded(f"{PARTITION_DATE} >= '2023-09-01'", "false")

SINK_REPLACE_FROM_DATE = _reloaded(
    "year = 2023 AND month = 10", "coalesce(date < (SELECT min(date) FROM batch), true)"
)

REPAIR_LATE_DATES = f"""
WITH touched AS (
    SELECT DISTINCT branch_id, {DATE} AS date, true AS is_touched FROM order_lines
    WHERE {DEFAULT_LINE_FILTER} AND type = 'product' AND ({PARTITION_DATE} >= '2024-01-01' OR order_id IN (
        SELECT order_id FROM reviews WHERE {DEFAULT_REVIEW_FILTER} AND year_month >= '2024-01'))
)
SELECT fact.*, 'RP' AS app, coalesce(is_touched, false) AS rebuilt
FROM {aggregate_by_slot(join_lines_and_reviews())} fact LEFT JOIN touched USING (branch_id, date)"""

_BEFORE_2024 = join_lines_and_reviews(
    f"{DEFAULT_LINE_FILTER} AND {PARTITION_DATE} < '2024-01-01'",
    f"{DEFAULT_REVIEW_FILTER} AND year_month < '2024-01'",
)
_PRODUCT_KEY = f"{SELLER_COLUMNS}, date, country, slot_time, product_name"
FACT_CHANGE_FEED = f"""
SELECT CASE WHEN o.n_reviews IS NULL THEN 'insert' WHEN n.n_reviews IS NULL THEN 'delete'
    ELSE 'update' END AS change, {_PRODUCT_KEY}, o.n_reviews AS old_n_reviews, n.n_reviews,
    n.score_1, n.score_2, n.score_3, n.score_4, n.score_5
FROM {aggregate_eligible_products(_BEFORE_2024)} o FULL JOIN {aggregate_eligible_products(join_lines_and_reviews())} n USING ({_PRODUCT_KEY})
WHERE {" OR ".join(f"o.score_{i} IS DISTINCT FROM n.score_{i}" for i in range(1, 6))}"""

FACT_RUN_HISTORY = f"""
WITH runs AS (
    SELECT unnest(['2023-11-01', '2023-12-01', '2024-01-01', '2024-02-01'])::DATE AS run
), seen_orders AS (
    SELECT DISTINCT run, order_id, branch_id, {MONTH} AS month
    FROM order_lines JOIN runs ON {PARTITION_DATE} < run
    WHERE type = 'product' AND {all_not_null("order_id, branch_id")}
), seen_ratings AS (
    SELECT DISTINCT run, order_id, score
    FROM reviews JOIN runs ON year_month < strftime(run, '%Y-%m') WHERE score BETWEEN 1 AND 5
), figures AS (
    SELECT branch_id, month, run, count(DISTINCT order_id) AS n_orders, count(score) AS n_ratings,
        coalesce(sum(score), 0)::BIGINT AS star_sum
    FROM seen_orders LEFT JOIN seen_ratings USING (run, order_id) GROUP BY ALL
), versions AS (
    FROM figures QUALIFY [n_orders, n_ratings, star_sum] IS DISTINCT FROM
        lag([n_orders, n_ratings, star_sum]) OVER (PARTITION BY branch_id, month ORDER BY run)
)
SELECT branch_id, month, run AS valid_from,
    lead(run) OVER (PARTITION BY branch_id, month ORDER BY run) AS valid_to,
    n_orders, n_ratings, star_sum
FROM versions"""

UPSERT_LATEST_RATING = f"""
SELECT order_id, first(r.score ORDER BY r.reviewed_at DESC, r.score) AS score,
    max(r.reviewed_at) AS reviewed_at, min(r.reviewed_at) AS first_reviewed_at,
    count(DISTINCT r.score) > 1 AS changed
FROM reviews r WHERE {all_not_null("order_id, r.reviewed_at")} AND r.score BETWEEN 1 AND 5
GROUP BY order_id"""

COMPACT_ORDER_LINES = f"""
SELECT country, app, year(created_datetime)::INT AS year, month(created_datetime)::INT AS month,
    day(created_datetime)::INT AS day, count(*) AS n_rows, sum(copies - 1)::BIGINT AS n_removed,
    count(*) FILTER (NOT in_place) AS n_moved
FROM (
    SELECT * EXCLUDE (year, month, day), count(*) AS copies, bool_or({PARTITION_DATE} = {DATE}) AS in_place
    FROM order_lines GROUP BY ALL)
GROUP BY ALL"""

DIM_BRANCH_NAME_HISTORY = f"""
WITH used AS (
    SELECT branch_id, {DATE} AS date, branch_name, count(DISTINCT order_id) AS n
    FROM order_lines WHERE {all_not_null("order_id, branch_id, branch_name")} GROUP BY ALL
), daily AS (
    FROM used
    QUALIFY row_number() OVER (PARTITION BY branch_id, date ORDER BY n DESC, branch_name) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY date)
        - row_number() OVER (PARTITION BY branch_id, branch_name ORDER BY date) AS island
    FROM daily
), versions AS (
    SELECT branch_id, branch_name, island, min(date) AS valid_from, count(*) AS n_days
    FROM islands GROUP BY ALL
)
SELECT branch_id, (row_number() OVER branch)::INT AS version, branch_name, valid_from,
    lead(valid_from) OVER branch AS valid_to, n_days
FROM versions WINDOW branch AS (PARTITION BY branch_id ORDER BY valid_from)"""

DIM_PRODUCT = f"""
WITH sales AS (
    FROM order_lines WHERE type = 'product' AND {all_not_null("order_id, product_name")}
), main AS (
    SELECT country, product_name, first(brand_id ORDER BY n DESC, brand_id) AS main_brand_id FROM (
        SELECT country, product_name, brand_id, count(DISTINCT order_id) AS n
        FROM sales WHERE brand_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT country, product_name, min({DATE}) AS first_date, max({DATE}) AS last_date,
    count(DISTINCT order_id) AS n_orders, count(DISTINCT branch_id) AS n_branches,
    count(DISTINCT brand_id) AS n_brands, main_brand_id
FROM sales LEFT JOIN main USING (country, product_name) GROUP BY ALL"""

EXPORT_FACT_TABLES = f"""
FROM ({union_facts_all_scopes(f"{PARTITION_DATE} < '2023-12-20'", "reviewed_at < '2023-12-20'")})
WHERE country <> 'AR' OR app <> 'RP'
UNION ALL
{REFRESH_FACTS_INCREMENTAL}"""
