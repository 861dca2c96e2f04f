"""DuckDB reference queries for the facts, their intermediate steps and the refresh runs."""

from __future__ import annotations

from functools import reduce

from kitchenstars.operators.sql import (
    DATE,
    DEFAULT_LINE_FILTER,
    DEFAULT_REVIEW_FILTER,
    DIMENSIONS,
    PARTITION_DATE,
    SELLER_COLUMNS,
    STAR_SUMS,
    STAR_COLUMNS,
    counted,
    join_lines_and_reviews,
    folded,
    aggregate_eligible_products,
    with_calendar_labels,
    aggregate_by_option,
    all_not_null,
    aggregate_by_product,
    compute_product_totals,
    aggregate_by_slot,
)
from kitchenstars.sources.sql import TYPED_EXPORT_LINES


def union_facts(joined_rows: str, app: str = "RP", **eligibility_kwargs: object) -> str:
    """Build the three facts from joined lines and reviews and union them into one table."""
    return f"""(
    SELECT *, '{app}' AS app FROM (
        SELECT 'slot' AS fact, {DIMENSIONS}, '' AS detail, n_orders, score_n_orders AS n_reviews,
            {STAR_COLUMNS}
        FROM {aggregate_by_slot(joined_rows)}
        UNION ALL
        SELECT 'option', {DIMENSIONS}, score_option, NULL, n_reviews, {STAR_COLUMNS}
        FROM {aggregate_by_option(joined_rows)}
        UNION ALL
        SELECT 'product', {DIMENSIONS}, product_name, NULL, n_reviews, {STAR_COLUMNS}
        FROM {aggregate_eligible_products(joined_rows, **eligibility_kwargs)}))"""


def _joined_rows_before(cutoff: str) -> str:
    line_filter = f"{PARTITION_DATE} < '{cutoff}'"
    review_filter = f"reviewed_at < '{cutoff}'"
    return join_lines_and_reviews(
        f"{DEFAULT_LINE_FILTER} AND {line_filter}",
        f"{DEFAULT_REVIEW_FILTER} AND {review_filter}",
    )


def _joined_rows_in_window(start: str, through: str | None = None) -> str:
    months = f"'{start[:7]}', strftime(DATE '{start}' + INTERVAL 1 MONTH, '%Y-%m')"
    line_filter = f"{PARTITION_DATE} >= '{start}'"
    review_filter = f"year_month IN ({months})"
    if through:
        line_filter += f" AND {PARTITION_DATE} <= '{through}'"
        review_filter += f" AND reviewed_at::DATE <= '{through}'"
    return join_lines_and_reviews(
        f"{DEFAULT_LINE_FILTER} AND {line_filter}",
        f"{DEFAULT_REVIEW_FILTER} AND {review_filter}",
    )


def _joined_rows_all_countries(
    channel: str, line_filter: str = "true", review_filter: str = "true"
) -> str:
    return f"""(
    SELECT l.*, score_option, {STAR_COLUMNS}
    FROM (FROM {with_calendar_labels("order_lines")} WHERE type = 'product' AND app = '{channel}' AND {line_filter}) l
    LEFT JOIN (FROM {folded()} WHERE app = 'RP' AND {review_filter}) r USING (country, order_id))"""


def union_facts_all_scopes(
    line_filter: str = "true", review_filter: str = "true"
) -> str:
    """Union the facts for every country and channel, built from the filtered lines and reviews."""
    return " UNION ALL ".join(
        "FROM "
        + union_facts(
            _joined_rows_all_countries(channel, line_filter, review_filter),
            app,
            per="country, product_name",
        )
        for app, channel in (("RP", "rappi"), ("PY", "peya"))
    )


def _overwrite_from_cutoff(
    stored: str, batch: str, min_cutoff: str = "0001-01-01", group_cols: str = "app"
) -> str:
    return f"""(
    WITH batch AS {batch}, cutoffs AS (
        SELECT {group_cols}, min(date) AS cutoff FROM batch GROUP BY ALL HAVING cutoff >= '{min_cutoff}')
    SELECT s.* FROM {stored} s LEFT JOIN cutoffs USING ({group_cols}) WHERE cutoff IS NULL OR date < cutoff
    UNION ALL
    SELECT * FROM batch SEMI JOIN cutoffs USING ({group_cols}))"""


def _apply_incremental_run(stored: str, run: tuple[str, str]) -> str:
    start, as_of = run
    product_fact = aggregate_eligible_products(
        _joined_rows_in_window(start, through=as_of)
    )
    return _overwrite_from_cutoff(
        stored,
        f"(SELECT *, 'RP' AS app, DATE '{as_of}' AS as_of FROM {product_fact})",
        start,
    )


def _slot_fact(joined_rows: str) -> str:
    return f"(SELECT *, 'RP' AS app FROM {aggregate_by_slot(joined_rows)})"


FACT_SLOT_SCORES = f"FROM {_slot_fact(join_lines_and_reviews())}"
FACT_OPTION_SCORES = (
    f"SELECT *, 'RP' AS app FROM {aggregate_by_option(join_lines_and_reviews())}"
)
FACT_PRODUCT_SCORES = f"SELECT *, 'RP' AS app FROM {aggregate_eligible_products(join_lines_and_reviews())}"

ENRICH_SLOT_FEATURES = f"""
SELECT order_id, created_datetime, {DIMENSIONS}, hour, product_name, score, score_option, {STAR_COLUMNS}
FROM {join_lines_and_reviews()}"""

REFRESH_FACTS_HISTORY = f"FROM {union_facts(join_lines_and_reviews())}"

REFRESH_FACTS = f"""
SELECT fact, 'AR' AS country, 'RP' AS app, 'replaced' AS status, count(date) AS n_rows,
    min(date) AS cutoff
FROM (VALUES ('slot'), ('option'), ('product')) facts (fact)
LEFT JOIN {union_facts(join_lines_and_reviews())} USING (fact) GROUP BY fact"""

REFRESH_FACTS_INCREMENTAL = "FROM " + _overwrite_from_cutoff(
    union_facts(_joined_rows_before("2023-12-20")),
    union_facts(_joined_rows_in_window("2023-12-01")),
    "2023-12-01",
    "fact",
)

_RESTARTED = _overwrite_from_cutoff(
    union_facts(_joined_rows_before("2024-01-20")),
    union_facts(_joined_rows_in_window("2024-01-01")),
    "2024-01-01",
    "fact",
)
REFRESH_FACTS_RESTART = f"""
SELECT fact, date, count(*) AS n_rows, sum(n_orders)::BIGINT AS n_orders,
    sum(n_reviews)::BIGINT AS n_reviews, {STAR_SUMS}
FROM {_RESTARTED} GROUP BY ALL"""

REFRESH_ALL_SCOPES = union_facts_all_scopes()

_SECOND_CHANNEL = join_lines_and_reviews(
    "country = 'AR' AND app = 'peya'",
    "country = 'AR' AND app = 'PY'",
    starts=(6, 12, 15, 20),
)
REFRESH_CUSTOM_SETTINGS = "FROM " + union_facts(
    _SECOND_CHANNEL, "PY", min_coeff=1.5, min_reviews=2
)

REFRESH_SCHEDULED_RUNS = "FROM " + reduce(
    _apply_incremental_run,
    [
        ("2023-11-01", "2023-12-27"),
        ("2023-12-01", "2024-01-10"),
        ("2023-12-01", "2024-01-24"),
        ("2024-01-01", "2024-02-07"),
    ],
    f"(SELECT *, NULL::DATE AS as_of FROM ({FACT_PRODUCT_SCORES}) WHERE false)",
)

_STORED = aggregate_by_slot(
    _joined_rows_all_countries("rappi", f"{PARTITION_DATE} < '2023-12-20'")
)
_BATCH = aggregate_by_slot(
    _joined_rows_all_countries(
        "rappi",
        f"{PARTITION_DATE} >= '2023-12-01'",
        "year_month IN ('2023-12', '2024-01')",
    )
)
REFRESH_BACKDATED_GUARD = f"""
SELECT country,
    CASE WHEN cutoff IS NULL THEN 'empty' WHEN cutoff < '2023-12-01' THEN 'refused'
        ELSE 'replaced' END AS status,
    cutoff, coalesce(n_batch, 0) AS batch_rows, coalesce(n_stored, 0) AS stored_rows,
    coalesce(n_orders, 0)::BIGINT AS stored_orders
FROM (SELECT DISTINCT country FROM order_lines WHERE app = 'rappi')
LEFT JOIN (SELECT country, min(date) AS cutoff, count(*) AS n_batch FROM {_BATCH} GROUP BY ALL)
    USING (country)
LEFT JOIN (
    SELECT country, count(*) AS n_stored, sum(n_orders) AS n_orders
    FROM {_overwrite_from_cutoff(_STORED, _BATCH, "2023-12-01", "country")} GROUP BY ALL) USING (country)"""

SINK_DATABASE_REFRESH = "FROM " + _overwrite_from_cutoff(
    _slot_fact(_joined_rows_before("2023-12-20")),
    _slot_fact(_joined_rows_in_window("2023-12-01")),
)

_INTEGER_STAR_FLAGS = ", ".join(
    f"if(isfinite(score_{i}), trunc(score_{i}), NULL)::BIGINT AS score_{i}"
    for i in range(1, 6)
)
_VALID_EXPORT_LINES = f"(FROM {TYPED_EXPORT_LINES} WHERE problem IS NULL)"
REFRESH_FROM_EXPORTS = "FROM " + _slot_fact(
    join_lines_and_reviews(
        tables=(
            _VALID_EXPORT_LINES,
            f"(SELECT * REPLACE ({_INTEGER_STAR_FLAGS}) FROM export_reviews)",
        )
    )
)

REFRESH_REQUEST_PLAN = f"""
WITH parsed AS (
    SELECT request_id, requested_at, if(json_valid(payload), payload, NULL) AS body,
        CASE WHEN json_type(body, '$.country') IS NULL THEN 'AR'
            WHEN json_type(body, '$.country') = 'VARCHAR' THEN upper(body ->> 'country')
        END AS country,
        CASE WHEN json_type(body, '$.app') IS NULL OR upper(body ->> 'app') IN ('RP', 'RAPPI')
            THEN 'RP' WHEN upper(body ->> 'app') IN ('PY', 'PEYA') THEN 'PY' END AS app,
        if(app = 'RP', 'rappi', 'peya') AS channel,
        coalesce(json_type(body, '$.fg_history') IN ('BOOLEAN', 'BIGINT', 'UBIGINT')
            AND (body ->> 'fg_history') NOT IN ('false', '0'), false) AS history,
        if(history, NULL, date_trunc('month', requested_at) - INTERVAL 1 MONTH)::DATE AS orders_from
    FROM refresh_requests
), sized AS (
    SELECT request_id, country, app, channel, history, orders_from,
        (SELECT count(*) FROM order_lines l
            WHERE l.country = p.country AND l.app = p.channel AND type = 'product'
                AND (history OR {PARTITION_DATE} >= orders_from)) AS n_lines,
        (SELECT count(*) FROM reviews r
            WHERE r.country = p.country AND r.app = 'RP' AND (history OR year_month
                IN (strftime(orders_from, '%Y-%m'), strftime(requested_at, '%Y-%m')))) AS n_reviews
    FROM parsed p WHERE json_type(body) = 'OBJECT' AND {all_not_null("country, app")}
)
SELECT request_id, country IS NOT NULL AS accepted, sized.* EXCLUDE (request_id)
FROM refresh_requests LEFT JOIN sized USING (request_id)"""

_DEFAULT_JOINED_ROWS = join_lines_and_reviews()
_TOPPINGS = "topping_id, topping_name, topping_units, topping_price"
_LINE_FEATURES = f"SELECT order_id, created_datetime, {{}} FROM {with_calendar_labels('order_lines')}"

PROJECT_REVIEWS = f"""
SELECT order_id, reviewed_at, rating_type, score, option AS score_option, {STAR_COLUMNS} FROM reviews"""
NORMALIZE_OPTIONS = (
    f"SELECT order_id, option AS raw_option, score_option FROM {folded()}"
)
FILTER_PRODUCT_LINES = "FROM order_lines WHERE type = 'product'"
DROP_TOPPING_COLUMNS = f"SELECT * EXCLUDE ({_TOPPINGS}) FROM order_lines"
DROP_NULL_KEYS = f"FROM order_lines WHERE {all_not_null(SELLER_COLUMNS)}"

ORDER_HOUR = _LINE_FEATURES.format("hour")
ORDER_DATE = _LINE_FEATURES.format("date")
SLOT_TIME = _LINE_FEATURES.format("hour, slot_time")
WEEKDAY_NAME = _LINE_FEATURES.format("weekday, day_name")
WEEKEND_FLAGS = _LINE_FEATURES.format("is_weekend, is_week")
SLOT_WEEKTIME = _LINE_FEATURES.format("slot_weektime")

JOIN_ORDERS_REVIEWS = f"""
SELECT * EXCLUDE ({_TOPPINGS})
FROM ({FILTER_PRODUCT_LINES} AND {DEFAULT_LINE_FILTER})
LEFT JOIN ({PROJECT_REVIEWS} WHERE {DEFAULT_REVIEW_FILTER}) USING (order_id)"""

DISTINCT_ORDER_SCORES = f"FROM {counted(_DEFAULT_JOINED_ROWS)}"
DISTINCT_ORDER_OPTIONS = f"""
SELECT {DIMENSIONS}, order_id, score_option, {STAR_COLUMNS}
FROM {counted(_DEFAULT_JOINED_ROWS, DIMENSIONS + ", score_option")}"""
DISTINCT_ORDER_PRODUCTS = f"""
SELECT {DIMENSIONS}, order_id, product_name, {STAR_COLUMNS}
FROM {counted(_DEFAULT_JOINED_ROWS, DIMENSIONS + ", product_name")}"""

JOIN_COUNTS_SCORES = f"SELECT {DIMENSIONS}, n_orders, {STAR_COLUMNS} FROM {aggregate_by_slot(_DEFAULT_JOINED_ROWS)}"
AGG_SLOT_ORDERS = (
    f"SELECT {DIMENSIONS}, n_orders FROM {aggregate_by_slot(_DEFAULT_JOINED_ROWS)}"
)
AGG_SLOT_SCORES = f"SELECT {DIMENSIONS}, {STAR_COLUMNS} FROM {aggregate_by_slot(_DEFAULT_JOINED_ROWS)}"
ROW_SUM_SCORES = f"SELECT {DIMENSIONS}, {STAR_COLUMNS}, score_n_orders FROM {aggregate_by_slot(_DEFAULT_JOINED_ROWS)}"
AGG_OPTION_SCORES = f"FROM {aggregate_by_option(_DEFAULT_JOINED_ROWS)}"
AGG_PRODUCT_SCORES = f"FROM {aggregate_by_product(_DEFAULT_JOINED_ROWS)}"

WINDOW_PRODUCT_SPAN = f"""
SELECT *, (max(date) OVER product - min(date) OVER product)::INT AS days_product
FROM {aggregate_by_product(_DEFAULT_JOINED_ROWS)} WINDOW product AS (PARTITION BY product_name)"""

AGG_PRODUCT_TOTALS = f"SELECT * EXCLUDE (coeff, kept) FROM {compute_product_totals(_DEFAULT_JOINED_ROWS)}"
REVIEW_COEFFICIENT = (
    f"SELECT * EXCLUDE (kept) FROM {compute_product_totals(_DEFAULT_JOINED_ROWS)}"
)
FILTER_ELIGIBLE_PRODUCTS = f"{REVIEW_COEFFICIENT} WHERE coeff >= 4 AND n_reviews > 4"
SEMI_JOIN_PRODUCTS = f"FROM {aggregate_eligible_products(_DEFAULT_JOINED_ROWS)}"

TAG_APP = " UNION ALL ".join(
    f"SELECT *, '{code}' AS app FROM "
    + aggregate_by_slot(_joined_rows_all_countries(channel))
    for code, channel in (("RP", "rappi"), ("PY", "peya"))
)

CAST_FACT_TYPES = (
    f"SELECT order_id, branch_id, brand_id, {DATE} AS date FROM {_VALID_EXPORT_LINES}"
)

REFRESH_CUTOFF = f"""
SELECT country, app, min({DATE}) AS cutoff
FROM order_lines WHERE type = 'product' AND {all_not_null(SELLER_COLUMNS)} GROUP BY ALL"""
