"""Test that sketches and samples match exact results within their stated error bounds."""

import numpy as np
import pytest

from kitchenstars import audits, reports
from kitchenstars.audits.sql import PRODUCT_GATE_STATS
from kitchenstars.operators.sql import all_not_null, orders_with_ratings
from tests.awkward import generate_edge_case_tables
from tests.compare import run_sql
from tests.rows import write_data_folder, values

with_edge_case_and_large_data = pytest.mark.parametrize(
    "data_dir", ["awkward", "large"], indirect=True
)


def query_by_composite_key(data_dir, sql):
    rows = (list(row.values()) for row in run_sql(data_dir, sql).to_pylist())
    return {(first_key, second_key): rest for first_key, second_key, *rest in rows}


def assert_percentile_rank(population, value, percentile):
    population = np.array(population)
    assert value in population
    assert 100 * np.mean(population < value) <= percentile + 0.1
    assert 100 * np.mean(population <= value) >= percentile - 0.1


@with_edge_case_and_large_data
def test_days_per_review_deciles_are_within_tolerance(spark, data_dir):
    coeffs = run_sql(data_dir, PRODUCT_GATE_STATS)["coeff"].drop_null().to_pylist()
    deciles = values(audits.coeff_percentiles(spark, data_dir))
    assert [row[:2] for row in deciles] == [
        (p, len(coeffs)) for p in range(10, 100, 10)
    ]
    for percentile, _, coeff in deciles:
        assert_percentile_rank(coeffs, coeff, percentile)


@with_edge_case_and_large_data
def test_review_delay_quantiles_are_within_tolerance(spark, data_dir):
    delays_sql = """
        SELECT country, score, list((epoch_us(given) - epoch_us(placed)) // 1000000)
        FROM (SELECT country, order_id, min(created_datetime) AS placed
              FROM order_lines WHERE type = 'product' GROUP BY ALL)
        JOIN (SELECT order_id, score, min(reviewed_at) AS given FROM reviews GROUP BY ALL)
            USING (order_id)
        WHERE score BETWEEN 1 AND 5 AND given >= placed GROUP BY ALL"""
    exact_delays = query_by_composite_key(data_dir, delays_sql)
    for country, score, n, *quantiles in reports.review_delay_quantiles(
        spark, data_dir
    ).collect():
        (population,) = exact_delays.pop((country, score))
        assert n == len(population)
        for percentile, value in zip((50, 90, 99), quantiles, strict=True):
            assert_percentile_rank(population, value, percentile)
    assert not exact_delays


@with_edge_case_and_large_data
def test_distinct_counts_from_daily_sketches_are_within_tolerance(spark, data_dir):
    counts_sql = f"""
        SELECT brand_id, period, count(*), count(DISTINCT order_id), count(DISTINCT product_name)
        FROM (SELECT *, unnest(['all', strftime(created_datetime, '%Y-%m')]) AS period
              FROM order_lines)
        WHERE type = 'product' AND {all_not_null("order_id, brand_id, product_name")} GROUP BY ALL"""
    exact_counts = query_by_composite_key(data_dir, counts_sql)
    for brand, period, n, *estimates in reports.distinct_orders_rollup(
        spark, data_dir
    ).collect():
        n_lines, *distinct_counts = exact_counts.pop((brand, period))
        assert n == n_lines
        assert estimates == pytest.approx(distinct_counts, rel=0.05, abs=2)
    assert not exact_counts


@with_edge_case_and_large_data
def test_audit_sample_is_uniform_within_each_stratum(spark, data_dir):
    strata_sql = f"""
        SELECT branch_id, score, list(order_id ORDER BY order_id)
        FROM {orders_with_ratings("branch_id")} WHERE score IS NOT NULL GROUP BY ALL"""
    populations = query_by_composite_key(data_dir, strata_sql)
    is_below_median = []
    sample = reports.review_audit_sample(spark, data_dir).toPandas()
    for stratum, stratum_sample in sample.groupby(["branch_id", "score"]):
        (population,) = populations.pop(stratum)
        sample_size = min(5, len(population))
        assert sorted(stratum_sample.pick) == list(range(1, sample_size + 1))
        assert len(set(stratum_sample.order_id) & set(population)) == sample_size
        assert set(stratum_sample.n_population) == {len(population)}
        assert stratum_sample.weight.sum() == pytest.approx(len(population))
        is_below_median += list(stratum_sample.order_id < np.median(population))
    assert not populations
    assert 0.35 < np.mean(is_below_median) < 0.65


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, tmp_path):
    tables = generate_edge_case_tables(seed=5)
    original_dir = write_data_folder(tmp_path / "a", **tables)
    duplicated_dir = write_data_folder(
        tmp_path / "b", **{name: rows[::-1] * 2 for name, rows in tables.items()}
    )
    sample = values(reports.review_audit_sample(spark, original_dir))
    assert values(reports.review_audit_sample(spark, duplicated_dir)) == sample
    assert values(reports.review_audit_sample(spark, original_dir, seed=1)) != sample
