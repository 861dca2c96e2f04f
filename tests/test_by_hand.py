"""Test audits, reports and dimension tables against hand-calculated results for six orders.

Branch 1 has orders 1 to 3 around noon on Monday, order 4 the following Saturday, and order 5 in
February, after a rename. Their ratings are 1, 2, both 2 and 4, 5, and 4. Order 6 (branch 2) is unrated.
"""

from datetime import date

import pytest

from kitchenstars.cli import JOBS
from kitchenstars.settings import ProductEligibility
from tests.rows import (
    write_data_folder,
    make_order_line,
    make_review,
    parse_timestamp,
    values,
)

MONDAY = date(2024, 1, 8)
SATURDAY = date(2024, 1, 13)
RENAMED = date(2024, 2, 5)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
LINES = [
    make_order_line(1, "2024-01-08 12:00"),
    make_order_line(1, "2024-01-08 12:00"),
    make_order_line(1, "2024-01-08 12:00", "Fries"),
    make_order_line(
        1,
        "2024-01-08 12:00",
        type="topping",
        topping_id=7,
        topping_units=2,
        topping_price=1.5,
    ),
    make_order_line(2, "2024-01-08 12:30"),
    make_order_line(2, "2024-01-08 12:30", "Fries"),
    make_order_line(3, "2024-01-08 13:15"),
    make_order_line(4, "2024-01-13 20:00", "Fries", filed="2024-02-01"),
    make_order_line(5, "2024-02-05 12:00", branch_name="Norte"),
    make_order_line(6, "2024-01-08 09:00", "Soup", branch_id=2),
    make_order_line(
        6, "2024-01-08 09:00", "Soup", branch_id=2, brand_id=11, type="promo"
    ),
]
REVIEWS = [
    make_review(1, 1, "Late"),
    make_review(1, 1, "Food quality"),
    make_review(2, 2, "Late"),
    make_review(2, 2, "Food quality"),
    make_review(3, 2, "Late"),
    make_review(3, 4, rating_type="SUPPORT_RATING_CLIENT_FEEDBACK"),
    make_review(4, 5, "great  EXPERIENCE", at="2024-04-02"),
    make_review(5, 4, at="2024-02-06"),
    make_review(99, 3, score_1=1),
]

# Each case is (job name, keyword arguments, row filter, selected columns, expected rows).
CASES = [
    (
        "product_gate_stats",
        {},
        "true",
        "product_name days_product n_reviews coeff",
        [("Burger", 28, 5, 5.6), ("Fries", 5, 3, 5 / 3), ("Soup", 0, 0, None)],
    ),
    (
        "product_gate_drift",
        {"as_of": date(2024, 3, 1), "gate": ProductEligibility(1, 0)},
        "true",
        "product_name kept_in window_reviews",
        [("Burger", "history", 1), ("Fries", "history", 0)],
    ),
    (
        "gate_threshold_sweep",
        {"coeffs": [1, 2], "review_counts": [2]},
        "true",
        "min_coeff n_products review_share",
        [(1, 2, 1), (2, 1, 5 / 8)],
    ),
    (
        "order_lines_quality",
        {},
        "true",
        "day n_rows n_repeats n_unknown_type max_days_late",
        [(1, 1, 0, 0, 19), (5, 1, 0, 0, 0), (8, 9, 1, 1, 0)],
    ),
    ("conflicting_order_headers", {}, "true", "order_id n_brands n_times", [(6, 2, 1)]),
    (
        "order_count_reconciliation",
        {},
        "n_extra > 0",
        "date n_source fact_orders",
        [(MONDAY, 4, 5)],
    ),
    (
        "review_flag_audit",
        {},
        "verdict != 'ok'",
        "verdict share",
        [("flag_mismatch", 1 / 7)],
    ),
    ("orphan_reviews", {}, "true", "order_id reason", [(99, "unknown_order")]),
    (
        "support_rating_overlap",
        {},
        "true",
        "n_orders n_support n_agree n_disagree",
        [(6, 1, 0, 1)],
    ),
    (
        "unmapped_option_tags",
        {},
        "true",
        "n_orders suggestion",
        [(1, "Exactly as I ordered (great experience)"), (3, None)],
    ),
    (
        "refresh_cutoff_audit",
        {},
        "true",
        "window_start cutoff safe n_orders_erased",
        [(JANUARY, MONDAY, True, 0), (FEBRUARY, SATURDAY, False, 0)],
    ),
    (
        "late_review_loss",
        {},
        "true",
        "month n_ratings n_missed avg_all avg_caught",
        [(1, 4, 0, 2.25, 2.25), (2, 2, 1, 4.5, 4)],
    ),
    (
        "refresh_window_sweep",
        {},
        "true",
        "window_months n_missed",
        [(1, 1), (2, 1), (3, 0), (4, 0), (5, 0), (6, 0)],
    ),
    (
        "kitchen_load_ratings",
        {},
        "branch_id = 1",
        "prior_orders n_orders avg_score",
        [(0, 3, 10 / 3), (1, 2, 8 / 3)],
    ),
    (
        "low_rating_streaks",
        {},
        "true",
        "first_order_id ended_at n_orders",
        [(1, parse_timestamp("2024-01-08 13:15"), 3)],
    ),
    (
        "worst_products_per_brand",
        {},
        "true",
        "product_name n_low low_bound",
        [("Burger", 3, 0.23072)],
    ),
    (
        "product_pair_ratings",
        {"min_orders": 2},
        "true",
        "product_b avg_together avg_a avg_b",
        [("Fries", 1.5, 13 / 5, 8 / 3)],
    ),
    (
        "product_launch_cohorts",
        {},
        "true",
        "age_weeks cohort_size n_products n_sales avg_score",
        [(0, 3, 3, 7, 17 / 7), (4, 3, 1, 1, 4)],
    ),
    (
        "frequent_products",
        {"min_share": 0.3},
        "true",
        "product_name approx_lines country_lines",
        [("Burger", 5, 9), ("Fries", 3, 9)],
    ),
    (
        "topping_ratings",
        {},
        "true",
        "topping_id units amount avg_score",
        [(7, 2, 3, 1)],
    ),
    (
        "rating_rollup_levels",
        {},
        "level = 'all' AND n_rated > 0",
        "slot_time n_orders avg_score",
        [("03 - Lunch", 1, 4), ("03 - Lunch", 3, 2.25), ("05 - Dinner", 1, 5)],
    ),
    (
        "weekday_slot_heatmap",
        {},
        "branch_id = 1",
        "weekday orders_lunch avg_lunch avg_dinner",
        [(0, 4, 13 / 5, None), (5, 0, None, 5)],
    ),
    (
        "week_weekend_rating_gap",
        {},
        "true",
        "n_week n_weekend avg_week avg_weekend t_value",
        [(5, 1, 13 / 5, 5, None)],
    ),
    (
        "dense_slot_calendar",
        {},
        "date = '2024-01-13'",
        "n_orders last_avg",
        [(0, 2.25)] * 4 + [(1, 5)],
    ),
    (
        "top_complaint_tags",
        {},
        "true",
        "place score_option share",
        [(1, "Late", 1), (2, "Food & Ingredients quality", 2 / 3)],
    ),
    (
        "tag_pairs",
        {"min_orders": 2},
        "true",
        "tag_a tag_b jaccard star_overlap",
        [("Food quality", "Late", 2 / 3, 1 / 3 + 1 / 2)],
    ),
    (
        "product_tag_lift",
        {},
        "true",
        "product_name score_option lift",
        [("Burger", "Late", 4 / 3)],
    ),
    (
        "branch_rolling_rating",
        {},
        "branch_id = 1",
        "date avg_7d avg_28d",
        [(MONDAY, 2.25, 2.25), (SATURDAY, 2.8, 2.8), (RENAMED, 4, 4.5)],
    ),
    (
        "branch_monthly_ranking",
        {"min_ratings": 1},
        "true",
        "month avg_score place previous_place",
        [(JANUARY, 2.8, 1, None), (FEBRUARY, 4, 1, 1)],
    ),
    (
        "brand_rating_change_split",
        {},
        "true",
        "month avg_score previous_avg same_mix_avg",
        [(FEBRUARY, 4, 2.8, 4)],
    ),
    (
        "rating_anomaly_weeks",
        {"min_base_ratings": 5},
        "true",
        "week_start base_low z_value",
        [(MONDAY, 0, None), (RENAMED, 3, -0.6 / 0.24**0.5)],
    ),
    (
        "branch_rating_change_point",
        {"min_ratings": 1},
        "true",
        "change_date gain",
        [(SATURDAY, 4 * 2 / 6 * 2.25**2)],
    ),
    (
        "dim_branch_name_history",
        {},
        "branch_id = 1",
        "branch_name valid_from valid_to n_days",
        [("Centro", MONDAY, RENAMED, 2), ("Norte", RENAMED, None, 1)],
    ),
    (
        "dim_product",
        {},
        "true",
        "product_name last_date n_orders main_brand_id",
        [
            ("Burger", RENAMED, 4, 10),
            ("Fries", SATURDAY, 3, 10),
            ("Soup", MONDAY, 1, 10),
        ],
    ),
]


@pytest.fixture(scope="module")
def six_orders(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("six"), order_lines=LINES, reviews=REVIEWS
    )


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0])
def test_job_matches_hand_calculated_results(spark, six_orders, case):
    job_name, kwargs, condition, columns, expected = case
    actual = values(
        JOBS[job_name](spark, six_orders, **kwargs).filter(condition), *columns.split()
    )
    assert actual == [
        tuple(
            pytest.approx(value, 1e-4) if isinstance(value, float) else value
            for value in row
        )
        for row in expected
    ]


def test_flag_audit_quarantines_invalid_reviews(spark, six_orders, tmp_path):
    JOBS["review_flag_audit"](spark, six_orders, output=f"{tmp_path}/quarantine")
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert values(quarantine_df, "order_id", "score_1", "verdict") == [
        (99, 1, "flag_mismatch")
    ]
