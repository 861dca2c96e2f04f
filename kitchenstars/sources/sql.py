"""DuckDB SQL reference queries for the source scans."""

from kitchenstars.operators.sql import (
    DEFAULT_LINE_FILTER,
    DEFAULT_REVIEW_FILTER,
    PARTITION_DATE,
    STAR_COLUMNS,
    folded,
)

SCAN_ORDERS_HISTORY = f"""
SELECT * EXCLUDE (topping_id, topping_name, topping_units, topping_price)
FROM order_lines WHERE {DEFAULT_LINE_FILTER} AND type = 'product'"""

SCAN_ORDERS_INCREMENTAL = f"{SCAN_ORDERS_HISTORY} AND {PARTITION_DATE} >= '2023-12-01'"

SCAN_REVIEWS_HISTORY = f"""
SELECT order_id, reviewed_at, rating_type, score, score_option, {STAR_COLUMNS}
FROM {folded()} WHERE {DEFAULT_REVIEW_FILTER}"""

SCAN_REVIEWS_INCREMENTAL = (
    f"{SCAN_REVIEWS_HISTORY} AND year_month IN ('2023-12', '2024-01')"
)

_TIME = r"\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):\d{2}:\d{2}(\.\d{1,6})?"

TYPED_EXPORT_LINES = rf"""(
SELECT * REPLACE (placed AS created_datetime, branch AS branch_id, brand AS brand_id) FROM (
    SELECT *,
        CASE WHEN regexp_full_match(trim(created_datetime, ' '), '{_TIME}')
            THEN try_cast(trim(created_datetime, ' ') AS TIMESTAMP) END AS placed,
        try_cast(regexp_extract(branch_id, '^ *(\d+)(\.0)? *$', 1) AS BIGINT) AS branch,
        try_cast(regexp_extract(brand_id, '^ *(\d+)(\.0)? *$', 1) AS BIGINT) AS brand,
        CASE WHEN placed IS NULL THEN 'created_datetime'
            WHEN branch IS NULL AND branch_id IS NOT NULL THEN 'branch_id'
            WHEN brand IS NULL AND brand_id IS NOT NULL THEN 'brand_id' END AS problem
    FROM export_lines))"""

CAST_EXPORT_LINES = f"""
SELECT order_id, created_datetime, branch_id, brand_id, product_name, type, country, app, problem
FROM {TYPED_EXPORT_LINES}"""
