"""Tests for exact models against brute-force references and predictive models on holdout data."""

import json
import random
import unicodedata
from collections import Counter
from datetime import datetime
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from kitchenstars import models
from kitchenstars.models.clusters import SHARE_COLUMNS
from kitchenstars.operators.sql import (
    DATE,
    folded,
    orders,
    orders_with_ratings,
    slot_time,
)
from kitchenstars.settings import SLOT_LABELS
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, run_sql
from tests.rows import write_data_folder, make_order_line, make_review, values

HOLDOUT_ORDERS_SQL = """(
    SELECT order_id FROM order_lines WHERE type = 'product' AND order_id IS NOT NULL
    GROUP BY ALL HAVING min(created_datetime) >= '2023-12-01')"""


def quality(output_dir):
    return json.loads((output_dir / "quality.json").read_text())


def write_holdout_review_variants(tmp_path, **overrides):
    """Write two datasets that differ only in the reviews of holdout orders."""
    tables = generate_edge_case_tables(seed=3)
    original_dir = write_data_folder(tmp_path / "original", **tables)
    holdout_ids = set(run_sql(original_dir, HOLDOUT_ORDERS_SQL)["order_id"].to_pylist())
    reviews = [
        row | overrides if row.get("order_id") in holdout_ids else row
        for row in tables["reviews"]
    ]
    return original_dir, write_data_folder(
        tmp_path / "changed", **tables | {"reviews": reviews}
    )


def test_effects_match_backfitting_on_individual_ratings(spark, awkward):
    ratings = f"""
        SELECT branch_id::VARCHAR AS branch, brand_id::VARCHAR AS brand,
            {slot_time()} AS slot, score
        FROM {orders_with_ratings("branch_id, brand_id, created_datetime")} WHERE score IS NOT NULL"""
    ratings = run_sql(awkward, ratings).to_pandas()
    mean, expected = ratings.score.mean(), {}
    effects = pd.DataFrame(0.0, ratings.index, ["branch", "brand", "slot"])
    for factor in list(effects) * 10:
        residuals = ratings.score - mean - effects.drop(columns=factor).sum(axis=1)
        for level, level_residuals in residuals.groupby(ratings[factor]):
            effects.loc[level_residuals.index, factor] = effect = (
                level_residuals.sum() / (len(level_residuals) + 5)
            )
            expected[factor, level, len(level_residuals)] = mean + effect
    result = models.branch_brand_slot_effects(spark, awkward).collect()
    assert {row[:3]: row.adjusted_score for row in result} == pytest.approx(
        expected, abs=1e-10
    )


@pytest.mark.parametrize("data_dir", ["awkward", "small"], indirect=True)
def test_product_effects_match_ridge_regression(spark, data_dir):
    sales = run_sql(
        data_dir, f"FROM {orders_with_ratings('product_name')} WHERE score IS NOT NULL"
    ).to_pandas()
    design = pd.crosstab(
        [sales.order_id, sales.score], sales.product_name, normalize="index"
    )
    x = design.to_numpy()
    y = design.index.get_level_values("score").to_numpy()
    effects = np.linalg.solve(x.T @ x + 3 * np.eye(x.shape[1]), x.T @ (y - y.mean()))
    result = models.product_rating_attribution(spark, data_dir).toPandas()
    result = result.sort_values("product_name")
    scores_by_product = sales.groupby("product_name").score
    assert list(result.product_name) == list(design.columns)
    assert list(result.n_ratings) == list(scores_by_product.count())
    np.testing.assert_allclose(result.plain_avg, scores_by_product.mean())
    np.testing.assert_allclose(result.own_score, y.mean() + effects, rtol=0, atol=1e-6)


def test_product_effects_are_zero_when_all_ratings_are_equal(spark, tmp_path):
    lines = [
        make_order_line(1, product="a"),
        make_order_line(1, product="b"),
        make_order_line(2, product="b"),
    ]
    data_dir = write_data_folder(
        tmp_path, order_lines=lines, reviews=[make_review(1, 4), make_review(2, 4)]
    )
    assert values(models.product_rating_attribution(spark, data_dir), "own_score") == [
        (4,),
        (4,),
    ]


@cache
def normalize_name(name):
    base_chars = (
        c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)
    )
    return " ".join(filter(None, "".join(base_chars).lower().split(" ")))


def within_one_edit(a, b):
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def test_name_families_match_pairwise_comparison(spark, tmp_path):
    # Synthetic product names with deliberate typos.
    rng = random.Random(0)
    long_name = "".join(rng.choices("abc ", k=1500)) + "z"
    names = [
        "",
        " ",
        "x",
        "Café",
        "CAFÉ  ",
        "caef",
        "\U0001f354\U0001f35f",
        "\U0001f354a",
    ]
    names += [long_name, long_name + "q", long_name[:700] + "QQ" + long_name[700:]]
    names += ["unlike any other name " * 20_000]
    names += ["chain" + "o" * n for n in range(40)]
    names += ["".join(rng.choices("aábB \t", k=rng.randint(6, 9))) for _ in range(150)]
    sales_counts = Counter((rng.choice([1, 1, 2]), name) for name in names * 3)
    families = {key: {key} for key in sales_counts}
    for a, b in combinations(sales_counts, 2):
        if a[0] == b[0] and within_one_edit(normalize_name(a[1]), normalize_name(b[1])):
            merged = families[a] | families[b]
            families |= dict.fromkeys(merged, merged)
    expected = [
        (
            *key,
            sales_counts[key],
            min((-sales_counts[member], member[1]) for member in family)[1],
            len(family),
        )
        for key, family in families.items()
    ]
    lines = [
        make_order_line(None, product=name, brand_id=brand_id)
        for brand_id, name in sales_counts.elements()
    ]
    lines += [
        make_order_line(1, product=None),
        make_order_line(1, brand_id=None),
        make_order_line(1, type="topping"),
    ]
    result = models.product_name_families(
        spark, write_data_folder(tmp_path, order_lines=lines)
    )
    assert values(result) == sorted(expected)


def test_detects_misspelled_best_seller_passing_product_filter(spark, tmp_path):
    # Reviewed order counts per synthetic product name; the typos are deliberate.
    sales_counts = {
        "Burger": 40,
        "Burgr": 5,
        "BURGER": 4,
        "Soup": 6,
        "soup ": 5,
        "Salad": 5,
        None: 9,
    }
    dates = ("2023-11-01", "2024-01-01")
    lines = [
        make_order_line(n, dates[n % 2], name)
        for n, name in enumerate(Counter(sales_counts).elements())
    ]
    reviews = [make_review(n, 4) for n in range(len(lines))]
    data_dir = write_data_folder(tmp_path, order_lines=lines * 2, reviews=reviews * 2)
    assert values(models.gate_spelling_leaks(spark, data_dir)) == [
        (10, "Burgr", 5, "Burger", False),
        (10, "soup ", 5, "Soup", True),
    ]


def test_risk_model_auc_and_calibration_on_holdout_orders(spark, medium, tmp_path):
    result = (
        models.low_rating_risk_model(spark, medium, output=str(tmp_path))
        .toPandas()
        .dropna()
    )
    is_low = result.is_low.astype(bool)
    auc = (result.p_low.rank()[is_low].mean() - (is_low.sum() + 1) / 2) / (
        ~is_low
    ).sum()
    assert auc > 0.65
    assert result.p_low.mean() == pytest.approx(is_low.mean(), abs=0.03)
    assert quality(tmp_path)["auc"] == pytest.approx(auc, abs=0.005)


def test_risk_model_scores_all_holdout_orders_without_label_leakage(spark, tmp_path):
    original_dir, modified_dir = write_holdout_review_variants(tmp_path, score=5)
    result = models.low_rating_risk_model(spark, original_dir)
    labels_sql = f"""
        SELECT order_id, min(score) FILTER (score BETWEEN 1 AND 5) <= 2 AS is_low
        FROM {HOLDOUT_ORDERS_SQL} LEFT JOIN reviews USING (order_id) GROUP BY ALL"""
    assert_matches_sql(result.drop("p_low"), original_dir, labels_sql)
    probabilities = dict(values(result, "order_id", "p_low"))
    assert all(0 < probability < 1 for probability in probabilities.values())
    modified_result = models.low_rating_risk_model(spark, modified_dir)
    assert dict(values(modified_result, "order_id", "p_low")) == pytest.approx(
        probabilities, abs=1e-9
    )


def test_risk_model_falls_back_to_base_rate_without_positive_labels(spark, tmp_path):
    lines = [
        make_order_line(1, "2023-11-01"),
        make_order_line(2, "2023-12-01", branch_id=None),
    ]
    data_dir = write_data_folder(
        tmp_path, order_lines=lines, reviews=[make_review(1, 5)]
    )
    assert values(models.low_rating_risk_model(spark, data_dir)) == [(2, None, 1 / 3)]


def test_tag_prediction_beats_most_frequent_tag_baseline(spark, large, tmp_path):
    hits = (
        models.review_tag_prediction(spark, large, output=str(tmp_path))
        .toPandas()
        .hit.dropna()
    )
    metrics = quality(tmp_path)
    assert (metrics["n_tagged"], metrics["hit_rate"]) == (
        len(hits),
        pytest.approx(hits.mean()),
    )
    assert metrics["hit_rate"] > metrics["commonest_hit_rate"] + 0.05


def test_tag_prediction_covers_low_rated_holdout_orders_without_label_leakage(
    spark, tmp_path
):
    original_dir, modified_dir = write_holdout_review_variants(
        tmp_path, option="Unheard of"
    )
    labels_sql = f"""
        SELECT order_id, list_distinct(list(score_option)) AS tags
        FROM {HOLDOUT_ORDERS_SQL} JOIN {folded()} USING (order_id) WHERE score IN (1, 2) GROUP BY ALL"""
    tags_by_order = {
        row["order_id"]: row["tags"]
        for row in run_sql(original_dir, labels_sql).to_pylist()
    }
    result = models.review_tag_prediction(spark, original_dir)
    predictions = dict(values(result, "order_id", "predicted_tag"))
    assert None not in predictions.values()
    assert values(result) == [
        (
            order_id,
            len(tags),
            predictions[order_id],
            predictions[order_id] in tags if tags else None,
        )
        for order_id, tags in sorted(tags_by_order.items())
    ]
    modified_result = models.review_tag_prediction(spark, modified_dir)
    assert dict(values(modified_result, "order_id", "predicted_tag")) == predictions


@pytest.mark.parametrize("data_dir", ["medium", "large"], indirect=True)
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, tmp_path):
    result = models.slot_demand_forecast(
        spark, data_dir, output=str(tmp_path)
    ).toPandas()
    rmse = np.sqrt(
        (result[["forecast", "baseline"]].sub(result.actual, axis=0) ** 2).mean()
    )
    assert rmse.forecast < 0.85 * rmse.baseline
    assert quality(tmp_path)["forecast_rmse"] == pytest.approx(rmse.forecast)


def test_forecast_covers_active_branches_without_holdout_leakage(spark, tmp_path):
    lines = generate_edge_case_tables(seed=3)["order_lines"] + [
        make_order_line(-1, "2023-12-24 23:59", branch_id=71),
        make_order_line(-2, "2023-12-25 00:00", branch_id=72),
        make_order_line(-3, "2024-01-21 23:59", branch_id=73),
        make_order_line(-4, "2024-01-22 00:00", branch_id=74),
    ]
    data_dir = write_data_folder(tmp_path / "all", order_lines=lines)
    result = models.slot_demand_forecast(spark, data_dir)
    expected_sql = f"""
        WITH placed AS (
            SELECT branch_id, {DATE} AS day, {slot_time()} AS slot_time
            FROM {orders("branch_id, created_datetime")})
        SELECT branch_id, DATE '2024-01-22' + n::INT AS date, slot_time,
            count(*) FILTER (day = DATE '2024-01-15' + n::INT % 7) AS baseline,
            count(*) FILTER (day = DATE '2024-01-22' + n::INT) AS actual
        FROM (
            SELECT *, unnest({list(SLOT_LABELS)}) AS slot_time FROM (
                SELECT DISTINCT branch_id, unnest(range(14)) AS n
                FROM placed WHERE day BETWEEN '2023-12-25' AND '2024-01-21'))
        LEFT JOIN placed USING (branch_id, slot_time) GROUP BY ALL"""
    assert_matches_sql(result.drop("forecast"), data_dir, expected_sql)
    forecasts = {row[:3]: row.forecast for row in result.collect()}
    assert all(0 <= forecast < 10 for forecast in forecasts.values())
    train_lines = [
        row for row in lines if row["created_datetime"] < datetime(2024, 1, 22)
    ]
    train_only_result = models.slot_demand_forecast(
        spark, write_data_folder(tmp_path / "cut", order_lines=train_lines)
    )
    assert {
        row[:3]: row.forecast for row in train_only_result.collect()
    } == pytest.approx(forecasts)


@pytest.mark.parametrize("data_dir", ["small", "large"], indirect=True)
def test_clusters_are_converged_compact_and_deterministic(spark, data_dir):
    clusters = models.branch_demand_clusters(spark, data_dir)
    share_exprs = (
        f"avg((slot = '{slot}')::INT) AS {name}"
        for slot, name in zip(SLOT_LABELS, SHARE_COLUMNS)
    )
    expected_sql = f"""
        SELECT branch_id, count(*) AS n_orders, {", ".join(share_exprs)}
        FROM (SELECT branch_id, {slot_time()} AS slot FROM {orders("branch_id, created_datetime")})
        GROUP BY ALL HAVING n_orders >= 20"""
    assert_matches_sql(clusters.drop("cluster"), data_dir, expected_sql)
    result = clusters.toPandas()
    profiles = result[list(SHARE_COLUMNS)]
    centroids = profiles.groupby(result.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(distances.argmin(axis=1)) == list(result.cluster)
    assert (distances.min(axis=1) ** 2).mean() < profiles.var(ddof=0).sum() / 2
    assert values(models.branch_demand_clusters(spark, data_dir)) == values(clusters)


@pytest.mark.parametrize("hours", [[9], [9, 9, 20], [1, 9, 12, 20, 20, 20]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, tmp_path, hours):
    lines = [
        make_order_line(order_id, datetime(2024, 1, 8, hour), branch_id=branch_id)
        for branch_id, hour in enumerate(hours)
        for order_id in range(20)
    ]
    low_volume_lines = [
        make_order_line(order_id, branch_id=99) for order_id in range(19)
    ] * 2
    data_dir = write_data_folder(tmp_path, order_lines=lines + low_volume_lines)
    result = values(
        models.branch_demand_clusters(spark, data_dir), "branch_id", "cluster"
    )
    hour_cluster_pairs = {(hours[branch_id], cluster) for branch_id, cluster in result}
    assert len(result) == len(hours)
    assert (
        len(hour_cluster_pairs)
        == len({cluster for _, cluster in hour_cluster_pairs})
        == len(set(hours))
    )


def test_synonym_discovery_finds_injected_synonyms_without_false_positives(
    spark, tmp_path
):
    # Synthetic tags and free text with deliberate typos, as (order count, score, tags).
    review_specs = [
        (30, 2, ["Arrived cold"]),
        (2, 2, [" ARRIVED  cold"]),
        (1, 1, ["Arived cold"]),
        (1, 2, ["the soup arrived completely cold today"]),
        (3, 5, ["never arrived cold"]),
        (1, 2, ["food QUALITY"]),
        (20, 2, ["Food quality", "Missing item(s)"]),
        (20, 5, ["Kind courier", "Atención amable"]),
        (5, 5, ["Kind courier"]),
        (3, 3, ["no cutlery in the bag"]),
        (2, 3, ["no cutlery in the bag again"]),
        (1, 3, ["a remark of its own"]),
        (9, 3, ["", None, "..."]),
    ]
    ratings = [(score, tags) for n, score, tags in review_specs for _ in range(n)]
    reviews = [
        make_review(n, score, tag)
        for n, (score, tags) in enumerate(ratings)
        for tag in tags
    ]
    result = models.tag_synonym_discovery(
        spark, write_data_folder(tmp_path, reviews=reviews * 2)
    )
    assert values(result, "option", "score_option", "evidence") == [
        (" ARRIVED  cold", "Arrived cold", "spelling"),
        ("Arived cold", "Arrived cold", "typo"),
        ("Atención amable", "Kind courier", "usage"),
        ("food QUALITY", "Food & Ingredients quality", "spelling"),
        ("no cutlery in the bag again", "no cutlery in the bag", "wording"),
        ("the soup arrived completely cold today", "Arrived cold", "mention"),
    ]


def test_synonym_discovery_handles_many_unrelated_reviews_and_unrated_tags(
    spark, tmp_path
):
    # Synthetic tags with deliberate typos.
    reviews = [make_review(n, 2, "Arrived cold") for n in range(30)]
    reviews += [
        make_review(30, 2, "Arived cold"),
        make_review(31, 2, "the soup arrived very cold today"),
    ]
    reviews += [
        make_review(None, 2, "ARRIVED COLD"),
        make_review(32, None, "Arrived colt"),
    ]
    reviews += [make_review(n, 5, "Kind courier") for n in range(100, 10_000)]
    result = models.tag_synonym_discovery(
        spark, write_data_folder(tmp_path, reviews=reviews)
    )
    assert values(
        result.where("score_option = 'Arrived cold'"), "option", "evidence"
    ) == [
        ("ARRIVED COLD", "spelling"),
        ("Arived cold", "typo"),
        ("Arrived colt", "typo"),
        ("the soup arrived very cold today", "mention"),
    ]


def test_synonym_discovery_recovers_synonyms_withheld_from_lookup(
    spark, medium, tmp_path
):
    reviews = run_sql(medium, "FROM reviews").to_pylist()
    data_dir = write_data_folder(tmp_path, reviews=reviews, option_synonyms=[])
    synonyms = dict(
        values(models.tag_synonym_discovery(spark, data_dir), "option", "score_option")
    )
    assert synonyms["Exactly as I ordered"] == "Great experience"
    assert synonyms["Put all ingredients"] == "Ingredient's quality"
    assert "Well packed" not in synonyms
