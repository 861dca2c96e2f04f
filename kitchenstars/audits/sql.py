"""DuckDB SQL reference queries for the audit jobs."""

from kitchenstars.operators.sql import (
    DATE,
    DEFAULT_LINE_FILTER,
    DEFAULT_REVIEW_FILTER,
    PARTITION_DATE,
    SELLER_COLUMNS,
    STAR_COLUMNS,
    join_lines_and_reviews,
    orders,
    all_not_null,
    compute_product_totals,
    aggregate_by_slot,
)
from kitchenstars.plans.sql import REFRESH_FACTS_HISTORY, REFRESH_FACTS_INCREMENTAL

ORDER_LINES_QUALITY = f"""
SELECT country, app, year, month, day, count(*) AS n_rows,
    count(*) - count(DISTINCT line) AS n_repeats,
    count(*) FILTER (order_id IS NULL) AS n_no_order_id,
    count(*) FILTER (NOT ({all_not_null(SELLER_COLUMNS)})) AS n_null_key,
    count(*) FILTER (type = 'product' AND product_name IS NULL) AS n_no_product_name,
    count(*) FILTER (type IS NULL OR type NOT IN ('product', 'topping')) AS n_unknown_type,
    count(*) FILTER ({DATE} < {PARTITION_DATE}) AS n_late,
    greatest(max({PARTITION_DATE} - {DATE}), 0)::INT AS max_days_late
FROM order_lines line GROUP BY country, app, year, month, day"""

CONFLICTING_ORDER_HEADERS = f"""
SELECT order_id, count(DISTINCT created_datetime) AS n_times,
    count(DISTINCT branch_id) AS n_branches, count(DISTINCT branch_name) AS n_branch_names,
    count(DISTINCT brand_id) AS n_brands, count(DISTINCT brand_name) AS n_brand_names,
    count(DISTINCT (country, app)) AS n_scopes, min({PARTITION_DATE}) AS first_filed,
    max({PARTITION_DATE}) AS last_filed
FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
HAVING greatest(n_times, n_branches, n_branch_names, n_brands, n_brand_names, n_scopes) > 1"""

ORDER_COUNT_RECONCILIATION = f"""
WITH source AS (
    SELECT {DATE} AS date, count(DISTINCT order_id) AS n_source,
        count(DISTINCT order_id) FILTER (type = 'product') AS n_product,
        count(DISTINCT order_id) FILTER (type = 'product' AND {all_not_null(SELLER_COLUMNS)}) AS n_counted
    FROM order_lines WHERE {DEFAULT_LINE_FILTER} AND order_id IS NOT NULL GROUP BY ALL
), fact AS (
    SELECT date, sum(n_orders) AS total FROM {aggregate_by_slot(join_lines_and_reviews())} GROUP BY ALL
)
SELECT date, n_source, n_source - n_product AS n_no_product, n_product - n_counted AS n_null_key,
    n_counted, coalesce(total, 0)::BIGINT AS fact_orders, fact_orders - n_counted AS n_extra
FROM source LEFT JOIN fact USING (date)"""

REFRESH_CUTOFF_AUDIT = f"""
WITH lines AS (
    SELECT country, app, order_id, {DATE} AS date, {PARTITION_DATE} AS filed
    FROM order_lines WHERE type = 'product' AND {all_not_null(SELLER_COLUMNS)}
), windows AS (
    SELECT country, app, window_start, min(date) AS cutoff
    FROM (SELECT DISTINCT country, app, date_trunc('month', filed)::DATE AS window_start FROM lines)
    JOIN lines USING (country, app) WHERE filed >= window_start GROUP BY ALL
), order_days AS (
    SELECT country, app, order_id, date, max(filed) AS last_filed FROM lines GROUP BY ALL
)
SELECT country, app, window_start, cutoff, cutoff >= window_start AS safe,
    count(order_id) FILTER (date >= cutoff AND last_filed < window_start) AS n_orders_erased
FROM windows JOIN order_days USING (country, app) GROUP BY ALL"""

REVIEW_FLAG_AUDIT = f"""
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY country, app, year_month) AS share FROM (
    SELECT country, app, year_month, CASE
        WHEN order_id IS NULL THEN 'no_order_id'
        WHEN score IS NULL THEN 'no_score'
        WHEN score NOT BETWEEN 1 AND 5 THEN 'bad_score'
        WHEN NOT ({all_not_null(STAR_COLUMNS)}) THEN 'missing_flag'
        WHEN {" OR ".join(f"score_{i} <> (score = {i})::INT" for i in range(1, 6))}
            THEN 'flag_mismatch'
        WHEN reviewed_at IS NULL THEN 'no_time'
        WHEN strftime(reviewed_at, '%Y-%m') <> year_month THEN 'wrong_month'
        ELSE 'ok' END AS verdict, count(*) AS n_rows
    FROM reviews GROUP BY ALL)"""

ORPHAN_REVIEWS = f"""
WITH reviewed AS (
    SELECT country, order_id, count(*) AS n_review_rows,
        min(score) FILTER (score BETWEEN 1 AND 5) AS lowest_score
    FROM reviews WHERE app = 'RP' AND order_id IS NOT NULL GROUP BY ALL
), matched AS (
    SELECT r.*, l.order_id IS NOT NULL AS known,
        known AND l.country = r.country AND l.app = 'rappi' AS in_scope,
        in_scope AND type IS NOT DISTINCT FROM 'product' AS is_product,
        is_product AND {all_not_null(SELLER_COLUMNS)} AS is_complete
    FROM reviewed r LEFT JOIN order_lines l ON l.order_id = r.order_id
)
SELECT country, order_id, CASE
    WHEN NOT bool_or(known) THEN 'unknown_order'
    WHEN NOT bool_or(in_scope) THEN 'other_scope'
    WHEN NOT bool_or(is_product) THEN 'no_product_line'
    ELSE 'null_key' END AS reason, n_review_rows, lowest_score
FROM matched GROUP BY ALL HAVING NOT bool_or(is_complete)"""

SUPPORT_RATING_OVERLAP = """
WITH scores AS (
    SELECT country, app, order_id,
        list(score) FILTER (rating_type = 'RATE_AND_REVIEW_STARS') AS stars,
        list(score) FILTER (rating_type = 'SUPPORT_RATING_CLIENT_FEEDBACK') AS support
    FROM reviews WHERE order_id IS NOT NULL AND score BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT country, app, count(*) AS n_orders, count(support) AS n_support,
    count(support) FILTER (stars IS NULL) AS n_support_only,
    count(support) FILTER (list_has_all(stars, support)) AS n_agree,
    n_support - n_support_only - n_agree AS n_disagree, n_support / n_orders AS support_share
FROM scores WHERE stars IS NOT NULL OR support IS NOT NULL GROUP BY country, app"""

_NORMALIZE_TEXT_SQL = "regexp_replace(trim(lower({}), ' '), ' +', ' ', 'g')"
UNMAPPED_OPTION_TAGS = f"""
SELECT r.option, count(DISTINCT order_id) AS n_orders, min(year_month) AS first_month,
    max(year_month) AS last_month, min(score_option) AS suggestion
FROM reviews r LEFT JOIN option_synonyms s
    ON {_NORMALIZE_TEXT_SQL.format("s.option")} = {_NORMALIZE_TEXT_SQL.format("r.option")}
WHERE r.option IS NOT NULL AND r.option NOT IN (SELECT option FROM option_synonyms)
GROUP BY r.option"""

LATE_REVIEW_LOSS = f"""
WITH ratings AS (
    SELECT o.*, score, bool_or(
        date_diff('month', make_date(year, month, 1), (year_month || '-01')::DATE) IN (0, 1)
    ) AS caught
    FROM {orders("country, app, year, month")} o JOIN reviews r ON r.order_id = o.order_id
    WHERE score BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT country, app, year, month, count(*) AS n_ratings, count(*) FILTER (NOT caught) AS n_missed,
    avg(score) AS avg_all, avg(score) FILTER (caught) AS avg_caught
FROM ratings GROUP BY ALL"""

REFRESH_WINDOW_SWEEP = f"""
WITH ratings AS (
    SELECT o.*, score, bool_or(
        date_diff('month', make_date(year, month, 1), (year_month || '-01')::DATE)
            BETWEEN 0 AND window_months - 1
    ) AS caught
    FROM (
        SELECT *, unnest(range(1, 7))::INT AS window_months
        FROM {orders("country, app, year, month")}) o
    JOIN reviews r ON r.order_id = o.order_id
    WHERE score BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT country, app, window_months, count(*) AS n_ratings, count(*) FILTER (NOT caught) AS n_missed,
    avg(score) AS avg_all, avg(score) FILTER (caught) AS avg_caught
FROM ratings GROUP BY ALL"""

PRODUCT_GATE_STATS = f"FROM {compute_product_totals(join_lines_and_reviews())}"

_WINDOW_DETAIL = join_lines_and_reviews(
    f"{DEFAULT_LINE_FILTER} AND {PARTITION_DATE} >= '2023-12-01'",
    f"{DEFAULT_REVIEW_FILTER} AND year_month IN ('2023-12', '2024-01')",
)
PRODUCT_GATE_DRIFT = f"""
SELECT product_name, if(h.kept, 'history', 'window') AS kept_in, h.days_product AS history_days,
    h.n_reviews AS history_reviews, w.days_product AS window_days, w.n_reviews AS window_reviews
FROM {compute_product_totals(join_lines_and_reviews())} h FULL JOIN {compute_product_totals(_WINDOW_DETAIL)} w USING (product_name)
WHERE coalesce(h.kept, false) <> coalesce(w.kept, false)"""

GATE_THRESHOLD_SWEEP = f"""
WITH products AS {compute_product_totals(join_lines_and_reviews())}, thresholds AS (
    SELECT min_coeff, unnest([0, 2, 4, 9, 19]) AS min_reviews
    FROM (SELECT unnest([0, 1, 2, 4, 8, 16]) AS min_coeff)
)
SELECT *, n_reviews / nullif((SELECT sum(n_reviews) FROM products), 0) AS review_share FROM (
    SELECT min_coeff, min_reviews, count(product_name) AS n_products,
        coalesce(sum(p.n_reviews), 0)::BIGINT AS n_reviews
    FROM thresholds
    LEFT JOIN products p ON p.n_reviews > min_reviews AND days_product >= min_coeff * p.n_reviews
    GROUP BY ALL)"""

DATABASE_FACT_AUDIT = f"""
SELECT fact, date, count(s.app) AS n_stored, count(r.app) AS n_rebuilt,
    count(*) FILTER (s.app IS NULL) AS n_missing, count(*) FILTER (r.app IS NULL) AS n_surplus,
    count(*) FILTER (s.whole <> r.whole) AS n_changed
FROM (SELECT *, t::TEXT AS whole FROM ({REFRESH_FACTS_INCREMENTAL}) t) s
FULL JOIN (SELECT *, t::TEXT AS whole FROM ({REFRESH_FACTS_HISTORY}) t) r
    USING (fact, {SELLER_COLUMNS}, date, country, slot_time, detail)
GROUP BY ALL"""
