"""Reference implementations of the reports in DuckDB SQL."""

from kitchenstars.operators.sql import (
    DATE,
    MONTH,
    RATINGS,
    folded,
    is_weekend,
    orders,
    all_not_null,
    orders_with_ratings,
    slot_time,
)

_SLOTS = {
    "early": "01 - Early",
    "breakfast": "02 - Breakfast",
    "lunch": "03 - Lunch",
    "afternoon": "04 - Afternoon",
    "dinner": "05 - Dinner",
}
_TIMESTAMPED_RATINGS = orders_with_ratings("branch_id, created_datetime")

RATING_ROLLUP_LEVELS = f"""
SELECT level, member, {MONTH} AS month, {slot_time()} AS slot_time,
    count(DISTINCT order_no) AS n_orders,
    count(DISTINCT order_no) FILTER (score IS NOT NULL) AS n_rated,
    {", ".join(f"count(*) FILTER (score = {i}) AS score_{i}" for i in range(1, 6))},
    avg(score) AS avg_score
FROM (
    SELECT *, unnest(['all', 'country', 'branch', 'brand']) AS level,
        unnest(['', country, branch_id::VARCHAR, brand_id::VARCHAR]) AS member
    FROM {orders_with_ratings("country, branch_id, brand_id, created_datetime")})
GROUP BY ALL"""

_SLOT_ORDERS = "count(DISTINCT order_no) FILTER (slot_time = '{1}') AS orders_{0}"
_SLOT_MEAN = "avg(score) FILTER (slot_time = '{1}') AS avg_{0}"
WEEKDAY_SLOT_HEATMAP = f"""
SELECT branch_id, (isodow(created_datetime) - 1)::INT AS weekday,
    {", ".join(_SLOT_ORDERS.format(*slot) for slot in _SLOTS.items())},
    {", ".join(_SLOT_MEAN.format(*slot) for slot in _SLOTS.items())}
FROM (SELECT *, {slot_time()} AS slot_time FROM {_TIMESTAMPED_RATINGS}) GROUP BY ALL"""

WEEK_WEEKEND_RATING_GAP = f"""
SELECT branch_id, brand_id, count(*) FILTER (NOT weekend) AS n_week,
    count(*) FILTER (weekend) AS n_weekend, avg(score) FILTER (NOT weekend) AS avg_week,
    avg(score) FILTER (weekend) AS avg_weekend,
    (avg_weekend - avg_week) / nullif(sqrt(
        var_samp(score) FILTER (weekend) / n_weekend + var_samp(score) FILTER (NOT weekend) / n_week
    ), 0) AS t_value
FROM (SELECT *, {is_weekend()} AS weekend FROM {orders_with_ratings("branch_id, brand_id, created_datetime")})
WHERE score IS NOT NULL GROUP BY branch_id, brand_id"""

DENSE_SLOT_CALENDAR = f"""
WITH busy AS (
    SELECT branch_id, {DATE} AS date, {slot_time()} AS slot_time,
        count(DISTINCT order_no) AS taken, count(score) AS given, avg(score) AS avg_score
    FROM {_TIMESTAMPED_RATINGS} GROUP BY ALL
), calendar AS (
    SELECT *, unnest({list(_SLOTS.values())}) AS slot_time FROM (
        SELECT branch_id,
            unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM busy GROUP BY branch_id)
)
SELECT branch_id, date, slot_time, coalesce(taken, 0) AS n_orders, coalesce(given, 0) AS n_ratings,
    last_value(avg_score IGNORE NULLS) OVER (PARTITION BY branch_id ORDER BY date, slot_time)
        AS last_avg
FROM calendar LEFT JOIN busy USING (branch_id, date, slot_time)"""

BRANCH_ROLLING_RATING = f"""
WITH daily AS (
    SELECT branch_id, date, count(DISTINCT order_id) AS n_orders,
        count(DISTINCT order_id) FILTER (score IS NOT NULL) AS n_rated, count(score) AS n,
        sum(score) AS stars
    FROM {orders_with_ratings(f"branch_id, {DATE} AS date")} GROUP BY ALL
)
SELECT d.branch_id, d.date, d.n_orders,
    (sum(e.n) FILTER (e.date > d.date - 7))::BIGINT AS n_ratings_7d,
    sum(e.stars) FILTER (e.date > d.date - 7) / n_ratings_7d AS avg_7d,
    sum(e.n)::BIGINT AS n_ratings_28d, sum(e.stars) / n_ratings_28d AS avg_28d,
    sum(e.n_rated) / sum(e.n_orders) AS rated_share_28d
FROM daily d JOIN daily e ON e.branch_id = d.branch_id AND e.date BETWEEN d.date - 27 AND d.date
GROUP BY d.branch_id, d.date, d.n_orders"""

BRANCH_MONTHLY_RANKING = f"""
WITH ranked AS (
    SELECT country, month, branch_id, count(score) AS n_ratings,
        sum(score) / count(score) AS avg_score,
        (rank() OVER (PARTITION BY country, month ORDER BY avg_score DESC))::INT AS place
    FROM {orders_with_ratings(f"country, branch_id, {MONTH} AS month")}
    GROUP BY country, month, branch_id HAVING n_ratings > 4
)
SELECT r.*, p.place AS previous_place
FROM ranked r LEFT JOIN ranked p ON p.country = r.country AND p.branch_id = r.branch_id
    AND p.month = r.month - INTERVAL 1 MONTH"""

BRAND_RATING_CHANGE_SPLIT = f"""
WITH ratings AS (
    FROM {orders_with_ratings(f"brand_id, branch_id, {MONTH} AS month")} WHERE score IS NOT NULL
), brands AS (
    SELECT brand_id, month, count(*) AS n_ratings, avg(score) AS avg_score FROM ratings GROUP BY ALL
), kitchens AS (
    SELECT brand_id, branch_id, month, count(*) AS n, avg(score) AS mean FROM ratings GROUP BY ALL
)
SELECT b.*, sum(p.n * p.mean) / sum(p.n) AS previous_avg,
    sum(p.n * coalesce(k.mean, p.mean)) / sum(p.n) AS same_mix_avg
FROM brands b
JOIN kitchens p ON p.brand_id = b.brand_id AND p.month = b.month - INTERVAL 1 MONTH
LEFT JOIN kitchens k ON k.brand_id = b.brand_id AND k.month = b.month AND k.branch_id = p.branch_id
GROUP BY ALL"""

RATING_ANOMALY_WEEKS = f"""
WITH weekly AS (
    SELECT branch_id, week_start, count(*) AS n_ratings, count(*) FILTER (score <= 2) AS n_low
    FROM {orders_with_ratings("branch_id, date_trunc('week', created_datetime)::DATE AS week_start")}
    WHERE score IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT w.*, coalesce(sum(b.n_ratings), 0)::BIGINT AS base_ratings,
        coalesce(sum(b.n_low), 0)::BIGINT AS base_low, sum(b.n_low) / sum(b.n_ratings) AS p
    FROM weekly w LEFT JOIN weekly b
        ON b.branch_id = w.branch_id AND b.week_start BETWEEN w.week_start - 56 AND w.week_start - 7
    GROUP BY ALL
)
SELECT * EXCLUDE (p), CASE WHEN base_ratings >= 10 AND p > 0 AND p < 1
    THEN (n_low / n_ratings - p) / sqrt(p * (1 - p) / n_ratings) END AS z_value
FROM compared"""

BRANCH_RATING_CHANGE_POINT = f"""
WITH ratings AS (
    FROM {orders_with_ratings(f"branch_id, {DATE} AS date")} WHERE score IS NOT NULL
), splits AS (
    SELECT branch_id, change_date, count(*) FILTER (date < change_date) AS n_before,
        count(*) FILTER (date >= change_date) AS n_after,
        avg(score) FILTER (date < change_date) AS avg_before,
        avg(score) FILTER (date >= change_date) AS avg_after,
        n_before * n_after / (n_before + n_after) * pow(avg_after - avg_before, 2) AS gain
    FROM (SELECT DISTINCT branch_id, date AS change_date FROM ratings)
    JOIN ratings USING (branch_id)
    GROUP BY branch_id, change_date HAVING n_before >= 10 AND n_after >= 10
)
FROM (FROM splits QUALIFY gain >= 0.999999999 * max(gain) OVER (PARTITION BY branch_id))
QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY change_date) = 1"""

KITCHEN_LOAD_RATINGS = f"""
WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY branch_id ORDER BY created_datetime
        RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS prior_orders
    FROM {orders("branch_id, created_datetime")}
)
SELECT branch_id, prior_orders, count(DISTINCT (order_id, created_datetime)) AS n_orders,
    count(score) AS n_ratings, count(*) FILTER (score <= 2) AS n_low, avg(score) AS avg_score
FROM loads LEFT JOIN {RATINGS} USING (order_id) GROUP BY ALL"""

LOW_RATING_STREAKS = f"""
WITH judged AS (
    SELECT branch_id, created_datetime, order_id, min(score) <= 2 AS low
    FROM {_TIMESTAMPED_RATINGS} WHERE score IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY created_datetime, order_id)
        - row_number() OVER (PARTITION BY branch_id, low ORDER BY created_datetime, order_id)
        AS island
    FROM judged
)
SELECT branch_id, min(created_datetime) AS started_at,
    first(order_id ORDER BY created_datetime, order_id) AS first_order_id,
    max(created_datetime) AS ended_at, count(*) AS n_orders
FROM islands WHERE low GROUP BY branch_id, island HAVING n_orders >= 3"""

TOP_COMPLAINT_TAGS = f"""
WITH complaints AS (
    SELECT DISTINCT branch_id, month, order_id, score_option
    FROM {orders(f"branch_id, {MONTH} AS month")} JOIN {folded()} USING (order_id)
    WHERE score IN (1, 2) AND option IS NOT NULL
)
SELECT branch_id, month,
    (row_number() OVER (PARTITION BY branch_id, month ORDER BY n_orders DESC, score_option))::INT
        AS place,
    score_option, n_orders, n_orders / total AS share
FROM (SELECT branch_id, month, score_option, count(*) AS n_orders FROM complaints GROUP BY ALL)
JOIN (SELECT branch_id, month, count(DISTINCT order_id) AS total FROM complaints GROUP BY ALL)
    USING (branch_id, month)
QUALIFY place <= 3"""

TAG_PAIRS = f"""
WITH triples AS (
    SELECT DISTINCT order_id, option, score FROM reviews
    WHERE {all_not_null("order_id, option")} AND score BETWEEN 1 AND 5
), tags AS (
    SELECT option, count(DISTINCT order_id) AS n,
        {", ".join(f"avg((score = {i})::INT) AS share_{i}" for i in range(1, 6))}
    FROM triples GROUP BY option
), pairs AS (
    SELECT a.option AS tag_a, b.option AS tag_b, count(DISTINCT a.order_id) AS n_orders
    FROM triples a JOIN triples b ON a.order_id = b.order_id AND a.option < b.option
    GROUP BY ALL HAVING n_orders >= 3
)
SELECT pairs.*, n_orders / (a.n + b.n - n_orders) AS jaccard,
    {" + ".join(f"least(a.share_{i}, b.share_{i})" for i in range(1, 6))} AS star_overlap
FROM pairs JOIN tags a ON a.option = tag_a JOIN tags b ON b.option = tag_b"""

PRODUCT_TAG_LIFT = f"""
WITH drawn AS (
    SELECT DISTINCT order_id, product_name, score_option
    FROM {orders("product_name")} JOIN {folded()} USING (order_id) WHERE option IS NOT NULL
)
SELECT *,
    n_orders * (SELECT count(DISTINCT order_id) FROM drawn) / (product_orders * tag_orders) AS lift
FROM (SELECT product_name, score_option, count(*) AS n_orders FROM drawn GROUP BY ALL)
JOIN (SELECT product_name, count(DISTINCT order_id) AS product_orders FROM drawn GROUP BY ALL)
    USING (product_name)
JOIN (SELECT score_option, count(DISTINCT order_id) AS tag_orders FROM drawn GROUP BY ALL)
    USING (score_option)
WHERE n_orders >= 3"""

WORST_PRODUCTS_PER_BRAND = f"""
WITH bounds AS (
    SELECT brand_id, product_name, count(score) AS n, count(*) FILTER (score <= 2) AS k,
        1.96::DOUBLE AS z,
        (k + z * z / 2 - z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z) AS low_bound
    FROM {orders_with_ratings("brand_id, product_name")} GROUP BY brand_id, product_name HAVING n > 4 AND k > 0
)
SELECT brand_id,
    (row_number() OVER (PARTITION BY brand_id ORDER BY low_bound DESC, product_name))::INT AS place,
    product_name, n AS n_ratings, k AS n_low, low_bound
FROM bounds QUALIFY place <= 10"""

PRODUCT_PAIR_RATINGS = f"""
WITH sales AS {orders("product_name")}, alone AS (
    SELECT product_name, avg(score) AS mean FROM {orders_with_ratings("product_name")} GROUP BY ALL
), pairs AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b,
        count(DISTINCT a.order_id) AS n_orders, count(score) AS n_ratings,
        avg(score) AS avg_together
    FROM sales a JOIN sales b ON a.order_id = b.order_id AND a.product_name < b.product_name
    LEFT JOIN {RATINGS} r ON r.order_id = a.order_id
    GROUP BY ALL HAVING n_orders >= 5
)
SELECT pairs.*, a.mean AS avg_a, b.mean AS avg_b
FROM pairs JOIN alone a ON a.product_name = product_a JOIN alone b ON b.product_name = product_b"""

PRODUCT_LAUNCH_COHORTS = f"""
WITH sales AS (
    SELECT *, min(date) OVER (PARTITION BY country, product_name) AS launch,
        date_trunc('month', launch)::DATE AS launch_month
    FROM {orders_with_ratings(f"country, product_name, {DATE} AS date")}
), cohorts AS (
    SELECT country, launch_month, count(DISTINCT product_name) AS cohort_size
    FROM sales GROUP BY ALL
)
SELECT country, launch_month, ((date - launch) // 7)::INT AS age_weeks, cohort_size,
    count(DISTINCT product_name) AS n_products, count(DISTINCT order_no) AS n_sales,
    count(score) AS n_ratings, avg(score) AS avg_score
FROM sales JOIN cohorts USING (country, launch_month) GROUP BY ALL"""

FREQUENT_PRODUCTS = """
SELECT country, product_name, count(*) AS approx_lines,
    (sum(count(*)) OVER (PARTITION BY country))::BIGINT AS country_lines
FROM order_lines WHERE type = 'product' AND product_name IS NOT NULL
GROUP BY country, product_name QUALIFY approx_lines * 200 >= country_lines"""

TOPPING_RATINGS = f"""
WITH toppings AS (
    SELECT country, {MONTH} AS month, topping_id, order_id, topping_units,
        topping_units * topping_price AS takings
    FROM order_lines WHERE type = 'topping' AND {all_not_null("order_id, topping_id")}
), sold AS (
    SELECT country, month, topping_id, count(DISTINCT order_id) AS n_orders,
        coalesce(sum(topping_units), 0)::BIGINT AS units,
        coalesce(sum(takings) FILTER (isfinite(takings)), 0) AS amount
    FROM toppings GROUP BY ALL
), judged AS (
    SELECT country, month, topping_id, count(score) AS n_ratings, avg(score) AS avg_score
    FROM (SELECT DISTINCT country, month, topping_id, order_id FROM toppings)
    LEFT JOIN {RATINGS} USING (order_id) GROUP BY ALL
)
FROM sold JOIN judged USING (country, month, topping_id)"""
