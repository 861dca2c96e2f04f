"""Tests for the fact tables using small, hand-verifiable inputs."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from kitchenstars.operators import facts
from kitchenstars.operators.cleaning import apply_synonyms, keep_product_lines
from kitchenstars.schemas import STAR_COLUMNS
from kitchenstars.settings import SLOT_LABELS, SlotBounds
from kitchenstars.sources.tables import read_synonyms
from tests.rows import make_dataframe, make_order_line, make_review, values

FRIDAY = date(2024, 1, 5)
MONDAY = date(2024, 1, 8)
LINES = [
    make_order_line(1, "2024-01-05 18:59:59", "Burger"),
    make_order_line(1, "2024-01-05 18:59:59", "Burger"),
    make_order_line(1, "2024-01-05 18:59:59", "Fries"),
    make_order_line(2, "2024-01-05 19:00:00", "Burger"),
    make_order_line(3, "2024-01-05 20:30:00", "Burger"),
    make_order_line(4, "2024-01-08 07:59:59", "Fries"),
    make_order_line(5, "2024-01-08 08:00:00", "Fries"),
    make_order_line(6, "2024-01-06 12:00:00", "Burger", branch_name=None),
    make_order_line(7, "2024-01-07 11:00:00", "Burger", type="topping"),
]
REVIEWS = [
    make_review(1, 2, "Food quality"),
    make_review(1, 2, "Put all ingredients"),
    make_review(1, 2, "Late"),
    make_review(2, 5, "Great experience"),
    make_review(4, 4),
    make_review(4, 1, "Missing item(s)"),
    make_review(6, 3, "Late"),
    make_review(7, 5, "Late"),
    make_review(99, 1, "Late"),
]
SLOT_COLUMNS = ("date", "slot_weektime", "n_orders", *STAR_COLUMNS, "score_n_orders")
EXPECTED_SLOT_ROWS = [
    (FRIDAY, "week_04 - Afternoon", 1, 0, 1, 0, 0, 0, 1),
    (FRIDAY, "weekend_05 - Dinner", 2, 0, 0, 0, 0, 1, 1),
    (MONDAY, "week_01 - Early", 2, 1, 0, 0, 1, 0, 2),
    (MONDAY, "week_02 - Breakfast", 1, 0, 0, 0, 0, 0, 0),
]


def build_fact_inputs(spark, lines=LINES, reviews=REVIEWS):
    normalized_reviews = apply_synonyms(
        make_dataframe(spark, "reviews", reviews), read_synonyms(spark)
    )
    return (
        keep_product_lines(make_dataframe(spark, "order_lines", lines)),
        normalized_reviews,
    )


def test_review_join_fans_out_lines_and_reviews(spark):
    assert facts.join_reviews(*build_fact_inputs(spark)).count() == 15


def test_slot_fact(spark):
    assert (
        values(facts.slot_fact(*build_fact_inputs(spark)), *SLOT_COLUMNS)
        == EXPECTED_SLOT_ROWS
    )


def test_option_fact_deduplicates_synonyms_per_rating(spark):
    fact = facts.option_fact(*build_fact_inputs(spark))
    assert values(fact, "slot_time", "score_option", "n_reviews", *STAR_COLUMNS) == [
        ("01 - Early", "It wasn't what I ordered (missing items[s])", 1, 1, 0, 0, 0, 0),
        ("04 - Afternoon", "Food & Ingredients quality", 1, 0, 1, 0, 0, 0),
        ("04 - Afternoon", "Late", 1, 0, 1, 0, 0, 0),
        ("05 - Dinner", "Exactly as I ordered (great experience)", 1, 0, 0, 0, 0, 1),
    ]


@pytest.mark.parametrize("others", [0, 200])
def test_apply_synonyms_maps_tags_once_regardless_of_lookup_size(spark, others):
    lookup = [
        {"option": raw, "score_option": canonical}
        for raw, canonical in ("ab", "bc", ("", "d"))
    ]
    lookup += [{"option": str(n), "score_option": "other"} for n in range(others)]
    tags = ["a", "b", "", "A", "a ", None]
    reviews = make_dataframe(
        spark, "reviews", [make_review(n, 5, tag) for n, tag in enumerate(tags)]
    )
    normalized_reviews = apply_synonyms(
        reviews, make_dataframe(spark, "option_synonyms", lookup)
    )
    assert values(normalized_reviews, "order_id", "option") == list(
        enumerate(["b", "c", "d", "A", "a ", None])
    )


@pytest.mark.parametrize("entry", [("a", "c"), (None, "c"), ("c", None)])
def test_apply_synonyms_rejects_duplicate_or_null_lookup_entries(spark, entry):
    lookup = [
        {"option": raw, "score_option": canonical} for raw, canonical in ("ab", entry)
    ]
    with pytest.raises(ValueError, match="null or repeated"):
        apply_synonyms(
            make_dataframe(spark, "reviews", []),
            make_dataframe(spark, "option_synonyms", lookup),
        )


def test_each_order_has_one_order_level_row_even_with_null_product_names(spark):
    order_products = [
        (1, "Fries"),
        (1, "Fries"),
        (1, "Burger"),
        (2, None),
        (2, "Fries"),
        (3, None),
    ]
    lines = make_dataframe(
        spark,
        "order_lines",
        [{**make_order_line(n), "product_name": name} for n, name in order_products],
    )
    result = facts.get_product_and_order_slots(lines)
    assert values(
        result.filter("product_name IS NULL"), "order_id", "product_name"
    ) == [(order_id, None) for order_id in (1, 2, 3)]
    assert values(
        result.filter("product_name IS NOT NULL"), "order_id", "product_name"
    ) == [
        (1, "Burger"),
        (1, "Fries"),
        (2, "Fries"),
    ]


def test_products_inherit_order_ratings(spark):
    histogram = facts.build_product_histogram(
        facts.build_sales_with_stars(*build_fact_inputs(spark))
    )
    assert values(histogram, "slot", "product_name", *STAR_COLUMNS, "n_reviews") == [
        (0, "Fries", 1, 0, 0, 1, 0, 2),
        (1, "Fries", 0, 0, 0, 0, 0, 0),
        (3, "Burger", 0, 1, 0, 0, 0, 1),
        (3, "Fries", 0, 1, 0, 0, 0, 1),
        (4, "Burger", 0, 0, 0, 0, 1, 1),
    ]


def test_product_filter_keeps_rarely_reviewed_products_and_their_unreviewed_sales(
    spark,
):
    cases = {"just enough": (20, 5), "too short": (19, 5), "too few": (100, 4)}
    cases |= {"best seller": (60, 100), "unreviewed": (30, 0), "sold once": (0, 0)}
    lines = []
    reviews = []
    first_sold_at = datetime(2023, 9, 1)
    for product, (days, n_reviews) in cases.items():
        for _ in range(n_reviews):
            reviews.append(make_review(len(lines), 4))
            lines.append(make_order_line(len(lines), first_sold_at, product))
        lines.append(make_order_line(len(lines), first_sold_at, product))
        lines.append(
            make_order_line(len(lines), first_sold_at + timedelta(days), product)
        )
    fact = facts.build_product_fact(*build_fact_inputs(spark, lines, reviews))
    assert values(fact, "product_name", "n_reviews") == [
        ("just enough", 0),
        ("just enough", 5),
    ]


def test_null_order_ids_are_not_joined_or_counted(spark):
    fact = facts.slot_fact(
        *build_fact_inputs(spark, [make_order_line(None)], [make_review(None, 5)])
    )
    assert values(fact, "n_orders", "score_n_orders") == [(0, 0)]


def test_null_score_flag_is_distinct_from_zero(spark):
    fact = facts.slot_fact(
        *build_fact_inputs(
            spark,
            [make_order_line(1)],
            [make_review(1, 5), make_review(1, 5, score_1=None)],
        )
    )
    assert values(fact, "n_orders", "score_1", "score_5") == [(2, 0, 2)]


@given(
    st.lists(st.sampled_from(LINES)), st.lists(st.sampled_from(REVIEWS)), st.randoms()
)
def test_slot_fact_is_invariant_to_duplicates_and_row_order(
    spark, duplicate_lines, duplicate_reviews, rng
):
    lines = LINES + duplicate_lines
    reviews = REVIEWS + duplicate_reviews
    rng.shuffle(lines)
    rng.shuffle(reviews)
    assert (
        values(
            facts.slot_fact(*build_fact_inputs(spark, lines, reviews)), *SLOT_COLUMNS
        )
        == EXPECTED_SLOT_ROWS
    )


@pytest.mark.parametrize(
    ("bounds", "hours_per_slot", "weekend_hours"),
    [
        (SlotBounds(), [8, 3, 5, 3, 5], 53),
        (SlotBounds(6, 12, 15, 20), [6, 6, 3, 5, 4], 52),
    ],
)
def test_slot_features_label_every_hour_of_week(
    spark, bounds, hours_per_slot, weekend_hours
):
    hourly_lines = [
        make_order_line(hour, datetime(2024, 1, 1) + timedelta(hours=hour))
        for hour in range(168)
    ]
    rows = facts.with_slot_features(
        make_dataframe(spark, "order_lines", hourly_lines), bounds
    ).collect()
    slot_counts = Counter(row.slot_time for row in rows)
    assert [slot_counts[label] / 7 for label in SLOT_LABELS] == hours_per_slot
    assert {row.order_id for row in rows if row.is_weekend} == set(
        range(168 - weekend_hours, 168)
    )
    assert len({row.slot_weektime for row in rows}) == 10
    assert all(row.weekday == row.date.weekday() for row in rows)
    assert all(row.day_name == f"{row.date:%A}" for row in rows)


def test_slot_features_reject_null_timestamp(spark):
    lines = make_dataframe(
        spark, "order_lines", [make_order_line(1, created_datetime=None)]
    )
    with pytest.raises(SparkRuntimeException, match="no created_datetime"):
        facts.with_slot_features(lines).collect()


def test_slot_bounds_must_be_increasing():
    with pytest.raises(ValueError, match="rising hours"):
        SlotBounds(breakfast=12)


def test_multi_tag_rating_counts_once_per_order_and_once_per_tag(spark):
    sales = facts.get_product_and_order_slots(
        make_dataframe(spark, "order_lines", [make_order_line(1), make_order_line(2)])
    )
    score_tag_pairs = [(2, "Cold"), (2, "Cold"), (2, "Late"), (1, "Late"), (2, None)]
    reviews = make_dataframe(
        spark,
        "reviews",
        [make_review(n, *pair) for pair in score_tag_pairs for n in (1, None)],
    )
    result = facts.with_stars(sales, reviews, by_tag=True)
    assert values(
        result, "order_id", "product_name", "option", "n_vectors", "score_2"
    ) == [
        (1, None, None, 2, 1),
        (1, None, "Cold", 1, 1),
        (1, None, "Late", 2, 1),
        (1, "Burger", None, 2, 1),
        (2, None, None, None, None),
        (2, "Burger", None, None, None),
    ]
