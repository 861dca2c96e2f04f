"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

1. Weight shingles by their rarity in the benchmark; shingles absent from it have zero weight. Only
   passages with nonzero weight are fingerprinted, and identical passages are deduplicated.
2. Compute a 64-bit SimHash for each item-sized window from prefix sums of the shingles' votes.
3. Split fingerprints into blocks. Two fingerprints within the Hamming radius differ by only a few
   bits in at least one block. Items are indexed under all such block variants, so an equi-join
   finds every pair (multi-index hashing; Norouzi, Punjani and Fleet, 2012).
4. Verify each candidate using the exact weighted similarity between the window and the item.

All steps run as built-in Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_repeat,
    bit_count,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    getbit,
    inline,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kitchenstars.llm.tasks import temp_column_name
from kitchenstars.operators.joins import salted_join, broadcast_if_small
from kitchenstars.workspace import materialize

BITS = 64
# A feature is a shingle hash with its weight in the low bits. Non-benchmark shingles map to 0.
MAX_WEIGHT = 15
# Stride for splitting long passages into overlapping chunks, as a multiple of the max item size.
ITEMS_PER_PASSAGE = 4


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a document window to a benchmark item.

    Shingles are ``words`` words long. A window must contain at least a ``similarity`` fraction of
    the item's shingle weight, and their fingerprints may differ by at most ``radius`` bits. An
    exact copy has distance 0. With the defaults, about 99% of windows at the similarity threshold
    fall within the radius.
    """

    words: int = 5
    similarity: float = 0.75
    radius: int = 17
    blocks: int = 6

    def block_bounds(self) -> list[tuple[int, int]]:
        """Return the half-open bit range ``[start, end)`` of each fingerprint block."""
        return list(
            pairwise(BITS * block // self.blocks for block in range(self.blocks + 1))
        )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best-matching window for each document and benchmark item it contains.

    Output columns are ``doc_id``, ``item_id``, ``first_word`` (zero-based), ``n_words``,
    ``distance`` (in bits) and ``similarity``. Ties go to the earliest window.

    Texts are lowercased and tokenized into runs of letters, marks and digits, without truncation.
    Null and empty texts never match. Items shorter than one shingle are ignored because they are
    too short to indicate copying. Duplicate rows count once, while a null ID or an ID shared by
    several texts is reported once per text. Other input columns are ignored.
    """
    matches = _find_matches(documents, benchmark, config)
    return matches.select("document.doc_id", *matches.columns[1:])


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return rows whose text contains no benchmark item, preserving all columns and duplicates."""
    join_key = temp_column_name(documents)
    contaminated = _find_matches(documents, benchmark, config).select(
        col("document").alias(join_key)
    )
    contaminated = broadcast_if_small(materialize(contaminated.distinct()))
    return (
        documents.withColumn(join_key, _document_key())
        .join(contaminated, join_key, "left_anti")
        .drop(join_key)
    )


def join_within_hamming_radius(
    probes: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join probes to items of the same ``size`` within the Hamming radius, adding ``distance``.

    ``probes`` must have a ``fingerprint`` column and ``items`` an ``item_fingerprint`` column.
    Each matching pair is returned once.
    """
    bounds = config.block_bounds()
    block_radius = config.radius // config.blocks

    def split_blocks(col_name: str) -> Column:
        blocks = (
            shiftright(col_name, low).bitwiseAND((1 << high - low) - 1)
            for low, high in bounds
        )
        return array(*blocks)

    max_width = max(high - low for low, high in bounds)
    bit_flips = (
        bits
        for count in range(block_radius + 1)
        for bits in combinations(range(max_width), count)
    )
    masks = expr(
        f"array({', '.join(str(sum(1 << bit for bit in bits)) for bits in bit_flips)})"
    )
    index = (
        items.select(
            "*", posexplode(split_blocks("item_fingerprint")).alias("block", "value")
        )
        .withColumn("flipped", explode(masks))
        .withColumn("value", col("value").bitwiseXOR(col("flipped")))
    )
    block_matches = transform(
        split_blocks("difference"), lambda block: bit_count(block) <= block_radius
    )
    return (
        probes.select(
            "*", posexplode(split_blocks("fingerprint")).alias("block", "value")
        )
        .join(broadcast_if_small(index), ["size", "block", "value"])
        .withColumn(
            "difference", col("fingerprint").bitwiseXOR(col("item_fingerprint"))
        )
        .withColumn("distance", bit_count("difference"))
        .filter(col("distance") <= config.radius)
        .filter(array_position(block_matches, True) == col("block") + 1)
        .drop("block", "value", "flipped", "difference")
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("digest"))


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = materialize(_build_item_features(benchmark, config.words))
    # Safe to collect: one row per item size, bounded by the word count of the longest item.
    min_weight_by_size = dict(items.groupBy("size").agg(F.min("weight")).collect())
    vocabulary = items.select(explode("features").alias("feature")).distinct()
    vocabulary = vocabulary.withColumn(
        "shingle", col("feature").bitwiseAND(~MAX_WEIGHT)
    )

    texts = documents.select(_document_key().alias("document"), "text")
    hits = _explode_shingles(texts, config.words).join(
        broadcast_if_small(vocabulary), "shingle"
    )
    min_weight = config.similarity * min(min_weight_by_size.values(), default=0)
    occurrences = materialize(
        _split_passages(hits, max(min_weight_by_size, default=1), min_weight)
    )
    passages = occurrences.select("passage_id", "passage").distinct()

    windows = materialize(
        _fingerprint_windows(passages, min_weight_by_size, config.similarity)
    )
    candidates = join_within_hamming_radius(
        windows, items.select("item", "size", "item_fingerprint"), config
    )
    verified = _select_best_windows(candidates, passages, items).filter(
        col("similarity") >= config.similarity
    )
    first_word = (col("position") + col("start")).alias("first_word")
    n_words = (col("size") + config.words - 1).alias("n_words")
    dissimilarity = (1 - col("similarity")).alias("shortfall")
    best_match = F.min(
        struct(dissimilarity, first_word, n_words, "distance", "similarity")
    )
    return (
        salted_join(occurrences.drop("passage"), materialize(verified), "passage_id")
        .groupBy("document", col("item.item_id").alias("item_id"))
        .agg(best_match.alias("best"))
        .select("document", "item_id", "best.*")
        .drop("shortfall")
    )


def _explode_shingles(texts: DataFrame, words: int) -> DataFrame:
    """Explode each text into one row per shingle, with its ``position`` and ``shingle`` hash."""
    tokens = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    last_start = F.size("words") - words
    shingle_tokens = (get("words", col("position") + offset) for offset in range(words))
    return (
        texts.withColumn("words", tokens)
        .withColumn(
            "position", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn("shingle", xxhash64(*shingle_tokens).bitwiseAND(~MAX_WEIGHT))
        .drop("text", "words")
    )


def _build_item_features(benchmark: DataFrame, words: int) -> DataFrame:
    """Compute the ``features``, ``size``, ``weight`` and fingerprint of each benchmark item."""
    item_key = struct("item_id", xxhash64("text").alias("digest"))
    texts = benchmark.select(item_key.alias("item"), "text").distinct()
    shingles = _explode_shingles(texts, words)
    normalized_idf = 1 - log(texts.count() + 2.0, count_distinct("item"))
    weights = shingles.groupBy("shingle").agg(
        ceil(MAX_WEIGHT * normalized_idf).alias("weight")
    )
    feature = col("shingle") + col("weight")
    items = (
        salted_join(shingles, weights, "shingle")
        .groupBy("item")
        .agg(collect_list(feature).alias("features"))
    )
    votes = aggregate(
        "features",
        array_repeat(lit(0).cast("long"), BITS),
        lambda acc, feature: transform(
            acc, lambda total, bit: total + _simhash_vote(feature, bit)
        ),
    )
    return items.withColumns(
        {
            "size": F.size("features"),
            "weight": _total_weight(array_distinct("features")),
            "item_fingerprint": _simhash_fingerprint(votes),
        }
    )


def _weight(feature: Column) -> Column:
    return feature.bitwiseAND(MAX_WEIGHT)


def _total_weight(features: Column) -> Column:
    return aggregate(
        features, lit(0).cast("long"), lambda acc, feature: acc + _weight(feature)
    )


def _simhash_vote(feature: Column, bit: Column) -> Column:
    return _weight(feature) * (2 * getbit(xxhash64(feature), bit) - 1)


def _simhash_fingerprint(votes: Column) -> Column:
    return aggregate(
        votes,
        lit(0).cast("long"),
        lambda acc, total: shiftleft(acc, 1).bitwiseOR((total > 0).cast("long")),
    )


def _split_passages(
    hits: DataFrame, max_item_size: int, min_weight: float
) -> DataFrame:
    """Split each document's shingle hits into passages at gaps that no window can span.

    Runs of hits below ``min_weight`` cannot match an item and are dropped. Each ``passage`` holds
    one feature per position, starting at ``position``. Passage length is bounded even when a
    document contains the entire benchmark.
    """
    sorted_hits = sort_array(collect_set(struct("position", "feature")))
    is_run_start = (
        f"i = 0 OR hits[i].position - hits[i - 1].position >= {max_item_size}"
    )
    boundaries_expr = (
        f"filter(sequence(0, size(hits)), i -> i = size(hits) OR {is_run_start})"
    )
    runs_expr = "zip_with(cuts, slice(cuts, 2, size(cuts)), (a, b) -> slice(hits, a + 1, b - a))"
    padding_expr = (
        "array_repeat(0L, hit.position - run[greatest(i - 1, 0)].position - 1)"
    )
    stride = ITEMS_PER_PASSAGE * max_item_size
    chunk_expr = f"struct(first + at AS position, slice(whole, at + 1, {stride + max_item_size}) AS passage)"
    return (
        hits.groupBy("document")
        .agg(sorted_hits.alias("hits"))
        .withColumn("cuts", expr(boundaries_expr))
        .select("document", explode(expr(runs_expr)).alias("run"))
        .filter(_total_weight(col("run.feature")) >= min_weight)
        .selectExpr(
            "document",
            "run[0].position AS first",
            f"flatten(transform(run, (hit, i) -> concat({padding_expr}, array(hit.feature)))) AS whole",
        )
        .selectExpr(
            "document",
            f"inline(transform(sequence(0, size(whole) - 1, {stride}), at -> {chunk_expr}))",
        )
        .withColumn("passage_id", xxhash64("passage"))
    )


def _fingerprint_windows(
    passages: DataFrame, min_weight_by_size: dict[int, int], similarity: float
) -> DataFrame:
    """Compute a ``fingerprint`` for each window with enough weight to match an item of its ``size``.

    Only windows starting at a hit are considered, since advancing a window to its first hit
    retains all of its hits.
    """
    window_spec = Window.partitionBy("passage_id").orderBy("start")
    window_spec = window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    feature = col("feature")
    votes_and_weight = [
        *(_simhash_vote(feature, lit(bit)) for bit in range(BITS)),
        _weight(feature),
    ]
    running_sums = array(
        *(F.sum(value).over(window_spec) for value in votes_and_weight)
    )
    initial_sums = array(array_repeat(lit(0).cast("long"), len(votes_and_weight)))
    ordered_sums = sort_array(collect_list(struct("start", "sums")))["sums"]
    prefix_sums = (
        passages.select("passage_id", posexplode("passage").alias("start", "feature"))
        .withColumn("sums", running_sums)
        .groupBy("passage_id")
        .agg(concat(initial_sums, ordered_sums).alias("sums"))
    )

    thresholds = ", ".join(
        f"({size}, {similarity * weight}D)"
        for size, weight in min_weight_by_size.items()
    )
    thresholds = expr(
        f"cast(array({thresholds}) AS array<struct<size: int, weight: double>>)"
    )

    def build_windows_at(start_sums: Column, start: Column) -> Column:
        def get_end_sums(size: Column | int) -> Column:
            return get("sums", least(start + size, F.size("sums") - 1))

        def meets_threshold(threshold: Column) -> Column:
            return (
                get_end_sums(threshold.size)[BITS] - start_sums[BITS]
                >= threshold.weight
            )

        def build_window(threshold: Column) -> Column:
            votes = zip_with(
                get_end_sums(threshold.size),
                start_sums,
                lambda end_sum, start_sum: end_sum - start_sum,
            )
            return struct(
                start, threshold.size, _simhash_fingerprint(F.slice(votes, 1, BITS))
            )

        return when(
            get_end_sums(1)[BITS] > start_sums[BITS],
            transform(F.filter(thresholds, meets_threshold), build_window),
        )

    windows = inline(flatten(array_compact(transform("sums", build_windows_at))))
    return prefix_sums.select(
        "passage_id", windows.alias("start", "size", "fingerprint")
    )


def _select_best_windows(
    candidates: DataFrame, passages: DataFrame, items: DataFrame
) -> DataFrame:
    """Select the candidate window with the highest exact ``similarity`` per passage and item."""

    def score_window(window: Column) -> Column:
        shared_features = array_intersect(
            F.slice("passage", window.start + 1, col("size")), "features"
        )
        similarity = (_total_weight(shared_features) / col("weight")).alias(
            "similarity"
        )
        return struct(
            similarity, (-window.start).alias("earliness"), window.alias("window")
        )

    pairs = candidates.groupBy("passage_id", "item").agg(
        collect_list(struct("start", "distance")).alias("windows")
    )
    return (
        salted_join(pairs.join(passages, "passage_id"), items, "item")
        .withColumn("best", array_max(transform("windows", score_window)))
        .select("passage_id", "item", "size", "best.similarity", "best.window.*")
    )
