"""Propose entries for the manually maintained synonym lookup, based on tag text and usage.

Tags that differ only in accents, case or spacing normalize to one *spelling*. A spelling missing
from the lookup can be mapped to one higher-priority spelling, using the best of these matches:

* ``typo``: it is one edit away from a frequent tag;
* ``mention``: it is free text that contains every word of a frequent tag;
* ``wording``: their words and short phrases have a Jaccard similarity of at least 0.5;
* ``usage``: each is the other's top co-occurring tag, and their star distributions nearly match.

If both have ratings, their mean scores must be close, which separates "not late" from "late".
Spellings already in the lookup are never remapped, so existing groups are never merged. Every
search is exact, and no threshold depends on the total number of reviews.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    size,
    struct,
    trim,
    try_divide,
    zeroifnull,
)

from kitchenstars.functions.scores import mean_score, sum_columns
from kitchenstars.functions.text import normalize_text, phrases, words
from kitchenstars.operators.components import with_component
from kitchenstars.operators.joins import salted_join
from kitchenstars.operators.ranking import top_per_group
from kitchenstars.operators.ratings import aggregate_ratings
from kitchenstars.operators.similar_text import (
    find_one_edit_pairs,
    jaccard_similarity_join,
)
from kitchenstars.reports.tags import aggregate_order_tags, find_cooccurring_tags
from kitchenstars.sources.tables import read_table
from kitchenstars.workspace import materialize

# Minimum support, in orders, for a synonym group, a frequent tag or a co-occurring tag pair.
MIN_ORDERS = 5
MIN_EDIT_SIMILARITY = 0.8
MIN_JACCARD_SIMILARITY = 0.5
MIN_STAR_OVERLAP = 0.9
MAX_STAR_GAP = 1.5


def propose_synonyms(reviews: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Propose new ``option`` to ``score_option`` mappings, with the evidence for each."""
    order_tags = materialize(aggregate_order_tags(reviews))
    tags = materialize(_get_raw_tags(reviews, order_tags, synonyms))
    spellings = materialize(_aggregate_spellings(tags))
    frequent = spellings.filter(col("n_orders") >= MIN_ORDERS)
    edges_by_evidence = {
        "typo": _find_typo_candidates(spellings, frequent),
        "mention": _find_containment_candidates(spellings, frequent),
        "wording": _find_jaccard_candidates(spellings),
        "usage": _find_cooccurrence_candidates(order_tags, tags),
    }
    candidates = (
        edges.withColumn("evidence", lit(name))
        for name, edges in edges_by_evidence.items()
    )
    edges = materialize(
        _select_best_matches(reduce(DataFrame.unionByName, candidates), spellings)
    )

    members = with_component(spellings, edges)
    groups = members.groupBy("component").agg(
        max_by("label", struct("weight", "node")).alias("score_option"),
        F.sum("n_orders").alias("group_orders"),
    )
    return (
        salted_join(members.select("node", "component"), groups, "component")
        .join(edges, "node", "left")
        .join(tags.filter(isnull("listed_as")), "node")
        .filter(
            (col("option") != col("score_option")) & (col("group_orders") >= MIN_ORDERS)
        )
        .fillna({"evidence": "spelling", "similarity": 1.0})
        .select(
            "option",
            "score_option",
            "evidence",
            "similarity",
            "n_orders",
            "group_orders",
        )
    )


def tag_synonym_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely synonyms among raw and free-text tags for manual approval."""
    reviews = read_table(spark, data_dir, "reviews")
    return propose_synonyms(reviews, read_table(spark, data_dir, "option_synonyms"))


def _get_raw_tags(
    reviews: DataFrame, order_tags: DataFrame, synonyms: DataFrame
) -> DataFrame:
    """Return non-blank tags from the reviews and the lookup, with ``node`` as the spelling ID."""
    return (
        reviews.groupBy("option")
        .agg(count_distinct("order_id").alias("n_orders"))
        .join(
            aggregate_ratings(order_tags, col("item").alias("option")).drop("n_orders"),
            "option",
            "left",
        )
        .join(synonyms.withColumnRenamed("score_option", "listed_as"), "option", "full")
        .filter(trim("option") != "")
        .withColumn("text", normalize_text(col("option")))
        .withColumn("node", md5("text"))
    )


def _aggregate_spellings(tags: DataFrame) -> DataFrame:
    """Aggregate by spelling. ``weight`` ranks by presence in the lookup, frequency, then brevity."""
    most_frequent = max_by("option", struct("n_orders", "option"))
    return (
        tags.groupBy("node", "text")
        .agg(
            *sum_columns("n_orders", "n_ratings", "star_sum"),
            coalesce(F.min("listed_as"), most_frequent).alias("label"),
            bool_or(isnotnull("listed_as")).alias("listed"),
        )
        .withColumn(
            "weight", struct("listed", "n_orders", (-F.length("text")).alias("brevity"))
        )
        .withColumn("words", words(col("text")))
        .withColumns(
            {"words": array_distinct("words"), "phrases": phrases(col("words"))}
        )
    )


def _find_typo_candidates(spellings: DataFrame, frequent: DataFrame) -> DataFrame:
    length = F.length("text")
    targets = frequent.select(col("node").alias("other"))
    return (
        salted_join(
            find_one_edit_pairs(spellings.select("node", "text")), targets, "other"
        )
        .join(spellings, "node")
        .select("node", "other", try_divide(length - 1, length).alias("similarity"))
        .filter(col("similarity") >= MIN_EDIT_SIMILARITY)
    )


def _find_containment_candidates(
    spellings: DataFrame, frequent: DataFrame
) -> DataFrame:
    """Find texts containing every word of a frequent tag, using its rarest word as the join key."""
    word = explode("words").alias("word")
    inverted_index = spellings.select("node", word)
    target_words = frequent.select(
        col("node").alias("other"), col("words").alias("needed"), word
    )
    target_words = salted_join(
        target_words, inverted_index.groupBy("word").count(), "word"
    )
    rarest_words = top_per_group(target_words, ["other"], ["count", "word"], 1)
    return (
        salted_join(
            salted_join(inverted_index, rarest_words, "word"), spellings, "node"
        )
        .filter(size(array_except("needed", "words")) == 0)
        .select("node", "other", (size("needed") / size("words")).alias("similarity"))
    )


def _find_jaccard_candidates(spellings: DataFrame) -> DataFrame:
    return jaccard_similarity_join(spellings, MIN_JACCARD_SIMILARITY).withColumnRenamed(
        "jaccard", "similarity"
    )


def _find_cooccurrence_candidates(order_tags: DataFrame, tags: DataFrame) -> DataFrame:
    pairs = find_cooccurring_tags(order_tags, MIN_ORDERS)
    pairs_by_tag = pairs.withColumn("option", explode(array("tag_a", "tag_b")))
    top_pairs = top_per_group(
        pairs_by_tag, ["option"], [desc("jaccard"), "tag_a", "tag_b"], 1
    )
    mutual_pairs = (
        top_pairs.filter(col("star_overlap") >= MIN_STAR_OVERLAP)
        .join(tags.select("option", "node"), "option")
        .groupBy("tag_a", "tag_b", col("jaccard").alias("similarity"))
        .agg(F.min("node").alias("node"), F.max("node").alias("other"))
        .filter(col("node") != col("other"))
    )
    return mutual_pairs.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", "similarity"
    )


def _select_best_matches(candidates: DataFrame, spellings: DataFrame) -> DataFrame:
    """Select each unmapped spelling's best higher-priority match with a similar mean score."""
    details = struct(
        struct("weight", "node").alias("standing"), mean_score().alias("stars")
    )
    sources = spellings.filter(~col("listed")).select("node", details.alias("follower"))
    targets = spellings.select(col("node").alias("other"), details.alias("leader"))
    valid_candidates = (
        candidates.join(sources, "node")
        .join(targets, "other")
        .filter(col("follower.standing") < col("leader.standing"))
        .filter(
            zeroifnull(F.abs(col("follower.stars") - col("leader.stars")))
            <= MAX_STAR_GAP
        )
    )
    best_matches = top_per_group(
        valid_candidates, ["node"], [desc("similarity"), "other", "evidence"], 1
    )
    return best_matches.select("node", "other", "evidence", "similarity")
