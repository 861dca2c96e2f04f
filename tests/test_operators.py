"""Tests for the generic operators against brute-force references."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import levenshtein

from kitchenstars.operators.components import with_component
from kitchenstars.operators.joins import salted_join
from kitchenstars.operators.pairs import find_frequent_pairs, pairs_in_blocks
from kitchenstars.operators.ranking import rank_descending
from kitchenstars.operators.similar_text import (
    find_one_edit_edges,
    jaccard_similarity_join,
)
from kitchenstars.schemas import DOUBLE, LONG, STRING, build_schema, create_small_df
from tests.rows import values


def make_numeric_dataframe(spark, rows, *columns, last=LONG):
    schema = build_schema(**dict.fromkeys(columns, LONG) | {columns[-1]: last})
    return create_small_df(spark, [dict(zip(columns, row)) for row in rows], schema)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    left_df = make_numeric_dataframe(
        spark, [(1, 1), (1, 1), (2, 2), (None, 3), (None, None)], "key", "a"
    )
    right_df = make_numeric_dataframe(
        spark, [(1, 5), (1, 6), (3, 7), (None, 8)], "key", "b"
    )
    expected = values(left_df.join(right_df, "key", how))
    assert values(salted_join(left_df, right_df, "key", how=how)) == expected


@pytest.mark.parametrize(
    ("min_orders", "wide"), [(1, 2), (3, 0), (3, 5), (5, 3), (3, 100)]
)
def test_frequent_pairs_are_exact_for_any_wide_order_threshold(spark, min_orders, wide):
    rng = random.Random(wide)
    orders = [
        sorted(rng.sample(range(25), rng.choice([1, 2, 3, 4, 9, 20])))
        for _ in range(25)
    ]
    pair_counts, id_sums = Counter(), Counter()
    for order_id, items in enumerate(orders):
        pair_counts.update(combinations(items, 2))
        id_sums.update(dict.fromkeys(combinations(items, 2), order_id))
    rows = [
        (order_id, item, order_id)
        for order_id, items in enumerate(orders)
        for item in items
    ]
    items = make_numeric_dataframe(spark, rows, "order_id", "item", "id_sum")
    pairs = find_frequent_pairs(items, min_orders, wide=wide)
    expected = [
        (*pair, n, id_sums[pair]) for pair, n in pair_counts.items() if n >= min_orders
    ]
    assert values(pairs, "a", "b", "n_orders", "id_sum") == sorted(expected)


def test_huge_orders_are_counted_without_pair_explosion(spark):
    # Enumerating all pairs of either huge order would produce five billion rows.
    items = spark.range(100_000).selectExpr("id AS item")
    huge_orders = items.selectExpr("explode(array(-1L, -2L)) AS order_id", "item")
    two_item_orders = items.selectExpr("item DIV 2 AS order_id", "item")
    pairs = find_frequent_pairs(huge_orders.union(two_item_orders), min_orders=3)
    assert values(pairs) == [(a, a + 1, 3) for a in range(0, 100_000, 2)]


def test_block_pairing_is_limited_to_wide_orders(spark, monkeypatch):
    block_paired_orders = set()

    def spy_pairs_in_blocks(items, block_size):
        block_paired_orders.update(values(items, "order_id"))
        return pairs_in_blocks(items, block_size)

    monkeypatch.setattr(
        "kitchenstars.operators.pairs.pairs_in_blocks", spy_pairs_in_blocks
    )
    rows = [
        (order_id, item)
        for order_id, size in enumerate([3, 3, 2, 2])
        for item in range(size)
    ]
    pairs = find_frequent_pairs(
        make_numeric_dataframe(spark, rows, "order_id", "item"), min_orders=2, wide=2
    )
    assert values(pairs) == [(0, 1, 4), (0, 2, 2), (1, 2, 2)]
    assert block_paired_orders == {(1,)}


def test_connected_components_for_long_chain_star_and_isolated_nodes(spark):
    nodes = list(range(400))
    random.Random(0).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:390]
    isolated = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        (chain[5], chain[4]),
    ]
    edges = make_numeric_dataframe(spark, edges, "node", "other")
    result = with_component(make_numeric_dataframe(spark, zip(nodes), "node"), edges)
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys(star, min(star))
    assert dict(values(result)) == expected | {node: node for node in isolated}


def test_one_edit_edges_match_levenshtein_distance(spark):
    words = [
        "".join(letters)
        for length in range(6)
        for letters in product("añ", repeat=length)
    ]
    pairs = list(combinations(words, 2))
    rows = [
        {"pair": pair_id, "node": 2 * pair_id + side, "text": text}
        for pair_id, pair in enumerate(pairs)
        for side, text in enumerate(pair)
    ]
    texts = create_small_df(
        spark, rows, build_schema(pair=LONG, node=LONG, text=STRING)
    )
    distances = texts.groupBy("pair").agg(
        levenshtein(F.min("text"), F.max("text")).alias("edits")
    )
    expected = distances.filter("edits = 1").selectExpr("2 * pair + 1", "2 * pair")
    assert values(find_one_edit_edges(texts, "pair").distinct()) == values(expected)


def test_jaccard_similarity_join_finds_all_similar_pairs(spark):
    rng = random.Random(0)
    token_sets = [
        set(rng.choices("aaaabbbccdefghijk", k=rng.randint(0, 9))) for _ in range(80)
    ]
    texts = spark.createDataFrame(
        enumerate(map(list, token_sets)), "node long, phrases array<string>"
    )
    assert values(jaccard_similarity_join(texts, 0.5)) == [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in product(enumerate(token_sets), repeat=2)
        if i != j and a and 2 * len(a & b) >= len(a | b)
    ]


def test_ranking_across_bands_assigns_equal_ranks_to_ties(spark):
    rng = random.Random(0)
    rows = [(rng.randrange(3), rng.randrange(-20, 20) / 7) for _ in range(200)]
    df = make_numeric_dataframe(spark, rows, "group", "value", last=DOUBLE)
    ranked = rank_descending(df, ["group"], "value", band_width=1)
    expected = [(g, v, 1 + sum(h == g and w > v for h, w in rows)) for g, v in rows]
    assert values(ranked) == sorted(expected)
