"""DuckDB SQL fragments that compute the facts and ratings: join, deduplicate, then aggregate.

Each package's ``sql`` module combines these fragments into simple, unoptimized reference queries.
The tests compare every job's output with its reference query. Nothing here runs on Spark.
"""

from __future__ import annotations

STAR_COLUMNS = "score_1, score_2, score_3, score_4, score_5"
STAR_SUMS = ", ".join(
    f"coalesce(sum(score_{i}), 0)::BIGINT AS score_{i}" for i in range(1, 6)
)
STAR_TOTAL = "score_1 + score_2 + score_3 + score_4 + score_5"
SELLER_COLUMNS = "branch_id, branch_name, brand_id, brand_name"
DIMENSIONS = f"{SELLER_COLUMNS}, date, country, weekday, day_name, is_weekend, is_week, slot_time, slot_weektime"
DATE = "created_datetime::DATE"
MONTH = "date_trunc('month', created_datetime)::DATE"
PARTITION_DATE = "make_date(year, month, day)"
RATINGS = "(SELECT DISTINCT order_id, score FROM reviews WHERE score BETWEEN 1 AND 5)"
DEFAULT_LINE_FILTER = "country = 'AR' AND app = 'rappi'"
DEFAULT_REVIEW_FILTER = "country = 'AR' AND app = 'RP'"
SLOT_STARTS = (8, 11, 16, 19)


def all_not_null(columns: str) -> str:
    """Return a predicate requiring all the comma-separated ``columns`` to be non-null."""
    return " AND ".join(f"{name.strip()} IS NOT NULL" for name in columns.split(","))


def slot_time(starts: tuple[int, ...] = SLOT_STARTS) -> str:
    """Return an expression that maps ``created_datetime`` to its time slot label."""
    breakfast, lunch, afternoon, dinner = starts
    return f"""CASE
        WHEN hour(created_datetime) < {breakfast} THEN '01 - Early'
        WHEN hour(created_datetime) < {lunch} THEN '02 - Breakfast'
        WHEN hour(created_datetime) < {afternoon} THEN '03 - Lunch'
        WHEN hour(created_datetime) < {dinner} THEN '04 - Afternoon'
        ELSE '05 - Dinner' END"""


def is_weekend(dinner_start: int = SLOT_STARTS[-1]) -> str:
    """Return a predicate matching a ``created_datetime`` from Friday dinner through Sunday."""
    return f"""(isodow(created_datetime) > 5
        OR isodow(created_datetime) = 5 AND hour(created_datetime) >= {dinner_start})"""


def with_calendar_labels(lines: str, starts: tuple[int, ...] = SLOT_STARTS) -> str:
    """Add the date, hour and calendar labels to order lines."""
    return f"""(
    SELECT *, {DATE} AS date, hour(created_datetime)::INT AS hour,
        (isodow(created_datetime) - 1)::INT AS weekday, dayname(created_datetime) AS day_name,
        {is_weekend(starts[-1])} AS is_weekend, NOT is_weekend AS is_week,
        {slot_time(starts)} AS slot_time,
        if(is_weekend, 'weekend_', 'week_') || slot_time AS slot_weektime
    FROM {lines})"""


def folded(reviews: str = "reviews") -> str:
    """Add ``score_option``, each review's option normalized through the synonym table."""
    return f"""(
    SELECT r.*, coalesce(s.score_option, r.option) AS score_option
    FROM {reviews} r LEFT JOIN option_synonyms s ON s.option = r.option)"""


def join_lines_and_reviews(
    line_filter: str = DEFAULT_LINE_FILTER,
    review_filter: str = DEFAULT_REVIEW_FILTER,
    starts: tuple[int, ...] = SLOT_STARTS,
    tables: tuple[str, str] = ("order_lines", "reviews"),
) -> str:
    """Add calendar labels to product lines and left join their reviews on ``order_id``."""
    return f"""(
    SELECT l.*, reviewed_at, rating_type, score, option, score_option, {STAR_COLUMNS}
    FROM (FROM {with_calendar_labels(tables[0], starts)} WHERE type = 'product' AND {line_filter}) l
    LEFT JOIN (FROM {folded(tables[1])} WHERE {review_filter}) r ON r.order_id = l.order_id)"""


def counted(joined_rows: str, group_cols: str = DIMENSIONS) -> str:
    """Deduplicate on group, order and star columns, dropping rows with a null grouping key."""
    return f"(SELECT DISTINCT {group_cols}, order_id, {STAR_COLUMNS} FROM {joined_rows} WHERE {all_not_null(group_cols)})"


def aggregate_by_slot(joined_rows: str) -> str:
    """Aggregate joined lines and reviews into the slot fact, without the ``app`` column."""
    return f"""(
    SELECT *, {STAR_TOTAL} AS score_n_orders FROM (
        SELECT {DIMENSIONS}, count(order_id) AS n_orders, {STAR_SUMS}
        FROM {counted(joined_rows)} GROUP BY ALL))"""


def aggregate_by_option(joined_rows: str) -> str:
    """Aggregate joined lines and reviews into the option fact, without the ``app`` column."""
    group_cols = f"{DIMENSIONS}, score_option"
    return f"""(
    SELECT {group_cols}, count(*) AS n_reviews, {STAR_SUMS} FROM {counted(joined_rows, group_cols)} GROUP BY ALL)"""


def aggregate_by_product(joined_rows: str) -> str:
    """Sum star counts per slot and product, before the eligibility filter."""
    group_cols = f"{DIMENSIONS}, product_name"
    return f"""(
    SELECT *, {STAR_TOTAL} AS n_reviews
    FROM (SELECT {group_cols}, {STAR_SUMS} FROM {counted(joined_rows, group_cols)} GROUP BY ALL))"""


def aggregate_eligible_products(
    joined_rows: str,
    min_coeff: float = 4,
    min_reviews: int = 4,
    per: str = "product_name",
) -> str:
    """Aggregate eligible products into the product fact, without the ``app`` column."""
    return f"""(
    SELECT * FROM {aggregate_by_product(joined_rows)}
    WINDOW product AS (PARTITION BY {per})
    QUALIFY sum(n_reviews) OVER product > {min_reviews}
        AND max(date) OVER product - min(date) OVER product
            >= {min_coeff} * sum(n_reviews) OVER product)"""


def compute_product_totals(joined_rows: str) -> str:
    """Compute each product's sales span, review count, days per review and eligibility flag."""
    return f"""(
    SELECT *, days_product / nullif(n_reviews, 0) AS coeff,
        n_reviews > 4 AND days_product >= 4 * n_reviews AS kept
    FROM (
        SELECT product_name, (max(date) - min(date))::INT AS days_product,
            sum(n_reviews)::BIGINT AS n_reviews
        FROM {aggregate_by_product(joined_rows)} GROUP BY ALL))"""


def orders(dimensions: str) -> str:
    """Select distinct orders and ``dimensions`` from product lines, dropping rows with nulls."""
    return f"""(
    FROM (SELECT DISTINCT order_id, {dimensions} FROM order_lines WHERE type = 'product')
    WHERE COLUMNS(*) IS NOT NULL)"""


def orders_with_ratings(dimensions: str) -> str:
    """Left join ``orders`` to their ratings, adding ``order_no`` as a surrogate order key."""
    return f"""(
    SELECT * FROM (SELECT *, row_number() OVER () AS order_no FROM {orders(dimensions)})
    LEFT JOIN {RATINGS} USING (order_id))"""
